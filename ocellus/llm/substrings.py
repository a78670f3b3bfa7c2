"""Exact substring deduplication using suffix arrays (Lee et al., ACL 2022).

Only suffixes with the same first ``length`` bytes need to be adjacent, and those share an anchor.
Suffixes are therefore sorted in independent shards, partitioned by anchor (see ``stretches``). Each
shard consists mostly of near-duplicate passages, which makes it well suited to prefix-free parsing.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ocellus.llm import arrays
from ocellus.llm.corpus import materialize_with_cleanup
from ocellus.llm.stretches import (
    WindowingConfig,
    remove_spans,
    search_windows,
    spans_by_document,
    total_length,
)
from ocellus.llm.suffix_order import sort_suffixes

_SHARD_BYTES = 2**19


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, max_variants: int = 4096
) -> DataFrame:
    """Return all documents with ``kept_bytes``: the UTF-8 text with duplicate ``length``-byte substrings removed.

    Every occurrence is removed, including the first. Occurrences are detected in the original input and
    may overlap or share a document, but never cross document boundaries. ``removed_spans`` holds the
    ``start`` and ``length`` of each maximal removed run, ``n_removed`` their total length, and ``n_bytes``
    the original size. The output is binary because a run may end inside a multi-byte character.

    Null text is treated as empty. IDs are ignored, so they may be null or non-unique, and identical rows
    count as duplicates of each other. Texts are never truncated, and an empty input returns no rows.
    ``max_variants`` limits the work per task for very frequent substrings and does not affect the result.
    """
    config = WindowingConfig(
        arrays.ByteTokens, length, (max(length // 4, 1), length - length // 16)
    )
    search_fn = partial(_find_repeated_runs, length=length)
    spans = materialize_with_cleanup(
        docs.sparkSession,
        lambda: spans_by_document(
            search_windows(
                docs, config, search_fn, "length long", _SHARD_BYTES, max_variants
            )
        ),
    )
    return remove_spans(
        docs,
        spans,
        config,
        without=("n_bytes", "n_removed", "removed_spans", "kept_bytes"),
    ).select(
        "row.*",
        col("symbols").alias("n_bytes"),
        total_length("spans").alias("n_removed"),
        col("spans").alias("removed_spans"),
        col("kept").alias("kept_bytes"),
    )


def _find_repeated_runs(shard: pa.Table, length: int) -> pa.Table:
    """Return the runs of duplicate substrings in each variant of a shard."""
    text, offsets = arrays.byte_view(shard["data"].combine_chunks())
    starts, variant_idx = arrays.window_starts(offsets, length)
    anchors = shard["anchor"].to_numpy()
    has_copies = shard["copies"].to_numpy() > 1
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[starts[has_copies[variant_idx]]] = True

    # A variant with copies is already fully duplicated, so sort it only if a unique variant shares its anchor.
    needs_sort = np.isin(anchors, anchors[~has_copies])
    suffix_array = sort_suffixes(text, starts[needs_sort[variant_idx]])
    windows = sliding_window_view(text, length)
    batch_size = arrays.SLICE_BYTES // length + 1
    for batch_start in range(0, len(suffix_array), batch_size):
        positions = suffix_array[batch_start : batch_start + batch_size + 1]
        prefixes = windows[positions]
        matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_duplicate[positions[1:][matches_next]] = is_duplicate[
            positions[:-1][matches_next]
        ] = True

    starts, variant_idx = (
        starts[is_duplicate[starts]],
        variant_idx[is_duplicate[starts]],
    )
    is_run_start = arrays.changes(starts - np.arange(len(starts))) | arrays.changes(
        variant_idx
    )
    first_starts = starts[is_run_start]
    last_starts = starts[np.roll(is_run_start, -1)]
    variant_idx = variant_idx[is_run_start]
    return pa.table(
        {
            "anchor": anchors[variant_idx],
            "digest": shard["digest"].take(variant_idx),
            "offset": first_starts - offsets[variant_idx],
            "length": last_starts - first_starts + length,
        }
    )
