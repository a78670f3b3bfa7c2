"""Suffix sorting for repetitive text using prefix-free parsing (Boucher et al., WABI 2018).

The text is split wherever the rolling hash of a short window matches a trigger value, producing phrases
that overlap by that window. Each phrase ends in a trigger and has none in its interior, so no phrase suffix
is a proper prefix of another. Two text suffixes can therefore be compared by their phrase suffixes, with
ties broken by the sequences of phrases that follow. Only the dictionary of distinct phrases and the parse
need their own suffix arrays, and both are small for repetitive text.
"""

from __future__ import annotations

import numpy as np

from ocellus.llm import arrays

TRIGGER_BYTES = 6
MEAN_PHRASE_BYTES = 32

_PACKED_BYTES = 7


def sort_suffixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return ``starts`` sorted by the suffix at each position. ``text`` must be a non-empty byte array."""
    phrase_starts = np.append(
        0,
        1
        + np.flatnonzero(
            arrays.window_hashes(text[1:], TRIGGER_BYTES) % MEAN_PHRASE_BYTES == 1
        ),
    )
    phrase_ends = np.append(phrase_starts[1:] + TRIGGER_BYTES, len(text))
    phrases = arrays.binary_array(
        text[arrays.concat_ranges(phrase_starts, phrase_ends - phrase_starts)],
        arrays.lengths_to_offsets(phrase_ends - phrase_starts),
    )
    encoded = phrases.dictionary_encode()
    dictionary, offsets = arrays.byte_view(encoded.dictionary)
    dictionary_starts = offsets[encoded.indices.to_numpy()]

    dictionary_ranks = _dictionary_ranks(dictionary, offsets)
    parse_ranks = _suffix_ranks(
        dictionary_ranks[dictionary_starts],
        np.arange(len(phrase_starts), 0, -1),
        depth=1,
    )
    next_parse_ranks = np.append(parse_ranks[1:] + 1, 0)

    phrase_idx = np.searchsorted(phrase_starts, starts, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        dictionary_starts[phrase_idx] + starts - phrase_starts[phrase_idx]
    ]
    return starts[
        np.argsort(
            phrase_suffix_ranks * (len(phrase_starts) + 1)
            + next_parse_ranks[phrase_idx]
        )
    ]


def _dictionary_ranks(dictionary: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the rank of the phrase suffix at each dictionary position."""
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(dictionary)
    )
    packed_lengths = np.minimum(suffix_lengths, _PACKED_BYTES).astype(np.uint64)
    unused_bits = 64 - 8 * packed_lengths
    sort_keys = (
        arrays.read_64bit_windows(dictionary, ">u8") >> unused_bits << unused_bits
        | packed_lengths
    )
    return _suffix_ranks(sort_keys, suffix_lengths, _PACKED_BYTES)


def _suffix_ranks(
    sort_keys: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling, assigning equal ranks to equal suffixes.

    ``sort_keys`` orders the suffixes by their first ``depth`` symbols. ``suffix_lengths`` is in symbols.
    Each iteration sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    num_suffixes = len(sort_keys)
    ranks = np.zeros(num_suffixes, np.int64)
    tied = slots = np.arange(num_suffixes)
    while len(tied):
        order = np.argsort(sort_keys)
        tied = tied[order]
        is_group_start = arrays.changes(sort_keys[order])
        ranks[tied] = np.maximum.accumulate(slots * is_group_start)
        still_tied = ~(is_group_start & np.roll(is_group_start, -1)) & (
            suffix_lengths[tied] >= depth
        )
        tied, slots = tied[still_tied], slots[still_tied]
        next_ranks = (ranks.take(tied + depth, mode="clip") + 1) * (
            suffix_lengths[tied] > depth
        )
        sort_keys = ranks[tied] * (num_suffixes + 1) + next_ranks
        depth *= 2
    return ranks
