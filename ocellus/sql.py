"""Reference SQL queries for the jobs, in DuckDB's dialect.

Each query is stored in the ``sql`` folder next to its job and reads the exports as views of the same names.
The queries favour clarity over speed: the tests compare each job's output with its reference query.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

# ${package.name} expands to the query or common table expressions in that file.
_INCLUDE_PATTERN = re.compile(r"\$\{([\w.]+)\.(\w+)\}")


def read_sql(package: str, name: str) -> str:
    """Read ``sql/<name>.sql`` from a package, expanding includes recursively."""
    text = files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: read_sql(*match.groups()), text)


def sql_for(job: Callable) -> str:
    """Return the reference query equivalent to running a job with its default arguments."""
    return read_sql(_get_package(job), job.__name__)


def has_sql(job: Callable) -> bool:
    """Return whether a job has a reference SQL file."""
    package = _get_package(job)
    return (
        bool(package)
        and files(package).joinpath("sql", f"{job.__name__}.sql").is_file()
    )


def _get_package(job: Callable) -> str:
    return job.__module__.rpartition(".")[0]
