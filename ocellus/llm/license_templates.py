"""Text templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text, the minimum fraction of it that must match, and its family of similar templates.

    When matches from the same family overlap, only the best one is reported.
    """

    label: str
    text: str
    min_score: float = 1.0
    family: str | None = None


# The three phrases that the licence summary counts separately.
BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Licence names, which require an exact phrase match.
MENTIONS = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

_NOTICE_SCORE = 0.7
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)

# Standard licence notices, fuzzy-matched so that edited versions are still detected.
NOTICES = (
    Template("agpl", _GNU_NOTICE.format("Affero General", "3"), _NOTICE_SCORE, "gnu"),
    Template("gpl-2", _GNU_NOTICE.format("General", "2"), _NOTICE_SCORE, "gnu"),
    Template("gpl-3", _GNU_NOTICE.format("General", "3"), _NOTICE_SCORE, "gnu"),
    Template("lgpl", _GNU_NOTICE.format("Lesser General", "2.1"), _NOTICE_SCORE, "gnu"),
    Template("lgpl", _GNU_NOTICE.format("Lesser General", "3"), _NOTICE_SCORE, "gnu"),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        _NOTICE_SCORE,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer",
        _NOTICE_SCORE,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        _NOTICE_SCORE,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        _NOTICE_SCORE,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        _NOTICE_SCORE,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        _NOTICE_SCORE,
    ),
)

TEMPLATES = (*BASE_PHRASES, *MENTIONS, *NOTICES)
