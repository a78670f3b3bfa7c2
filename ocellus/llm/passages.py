"""Passage-level deduplication using sharded Aho-Corasick automata.

The repeated passages of a large corpus do not fit in one automaton, and scanning the corpus once per
automaton would take quadratic time. Instead, each document is split into segments, and each segment is
matched against the only shard whose passages it can contain. See ``stretches`` for why no match is missed.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ocellus.llm import arrays
from ocellus.llm.corpus import DOC_KEY_TYPE, extract_doc_id, materialize_with_cleanup
from ocellus.llm.stretches import (
    WindowingConfig,
    remove_spans,
    search_windows,
    spans_by_document,
    total_length,
)

# The automaton scans a node's children linearly, so small automata are the fastest.
_SHARD_BYTES = 2**17
# Each distinct word in a shard is encoded as one code point, starting here to avoid the surrogate range.
_FIRST_CHARACTER = 0x10000


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, max_variants: int = 1024
) -> DataFrame:
    """Return all documents, removing every sequence of ``window`` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by
    document id, then by position in the input text. The remaining text keeps its layout.
    ``removed_spans`` holds the ``start`` and ``length`` of each removed span in words, ``n_removed`` is
    their total length, and ``n_words`` is the original word count.

    Null texts stay null and have no words. Null ids sort last, texts that share an id are ordered by
    hash, and duplicate rows are treated as one document and get the same result. Texts are never
    truncated, and empty input returns no rows. ``max_variants`` limits the work per task for very
    frequent phrases and does not affect the result.
    """

    def find_duplicate_spans() -> DataFrame:
        occurrences = _find_occurrences(docs, window, max_variants)
        is_first = (col("doc") == col("first_doc")) & (
            col("start") == col("first_start")
        )
        return spans_by_document(occurrences.filter(~is_first))

    spans = materialize_with_cleanup(docs.sparkSession, find_duplicate_spans)
    cleaned = remove_spans(
        docs,
        spans,
        _build_window_config(window),
        without=("n_words", "n_removed", "removed_spans"),
    )
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    return cleaned.withColumn("row", col("row").withField("text", text)).select(
        "row.*",
        col("symbols").alias("n_words"),
        total_length("spans").alias("n_removed"),
        col("spans").alias("removed_spans"),
    )


def find_repeated_passages(
    docs: DataFrame, window: int = 20, max_variants: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``first_doc_id`` and ``first_start`` for repeated passages.

    The result has one row per occurrence, including the first, using the same matching rules as
    ``remove_repeated_passages``. A long match is reported as a chain of overlapping passages.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _find_occurrences(docs, window, max_variants)
    ).select(
        extract_doc_id("doc").alias("doc_id"),
        "start",
        "length",
        extract_doc_id("first_doc").alias("first_doc_id"),
        "first_start",
    )


def _build_window_config(window: int) -> WindowingConfig:
    return WindowingConfig(arrays.WordTokens, window, (max(window // 3, 1),))


def _find_occurrences(docs: DataFrame, window: int, max_variants: int) -> DataFrame:
    match_schema = f"length long, first_doc {DOC_KEY_TYPE}, first_start long"
    return search_windows(
        docs,
        _build_window_config(window),
        partial(_locate_passages, window=window),
        match_schema,
        _SHARD_BYTES,
        max_variants,
    )


def _locate_passages(shard: pa.Table, window: int) -> pa.Table:
    """Match the shard's repeated passages with Aho-Corasick and link each match to its first occurrence."""
    words = arrays.WordTokens(shard["data"].combine_chunks())
    word_ids = words.as_array().dictionary_encode().indices.to_numpy()
    encoded_text = (
        (word_ids + _FIRST_CHARACTER).astype("<u4").tobytes().decode("utf-32-le")
    )
    passage_starts, passage_ends = _find_recurring_passages(
        word_ids, words.bounds, shard["copies"].to_numpy(), window
    )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, end) in enumerate(
        zip(passage_starts.tolist(), passage_ends.tolist())
    ):
        automaton.add_word(encoded_text[start:end], passage_id)
    automaton.make_automaton()
    match_ends, passage_ids = (
        np.array(
            list(automaton.iter(encoded_text)) if len(passage_starts) else [], np.int64
        )
        .reshape(-1, 2)
        .T
    )

    variant_ids = np.searchsorted(words.bounds, match_ends, "right") - 1
    offsets = (
        match_ends
        + 1
        - (passage_ends - passage_starts)[passage_ids]
        - words.bounds[variant_ids]
    )
    within_variant = offsets >= 0
    passage_ids = passage_ids[within_variant]
    variant_ids = variant_ids[within_variant]
    offsets = offsets[within_variant]

    doc_keys = shard["doc"].combine_chunks().take(variant_ids)
    match_starts = shard["start"].to_numpy()[variant_ids] + offsets
    order = np.lexsort(
        (
            match_starts,
            doc_keys.field("text_hash").to_numpy(),
            doc_keys.field("id").to_numpy(),
            passage_ids,
        )
    )
    first_match_indices = order[np.searchsorted(passage_ids[order], passage_ids)]
    return pa.table(
        {
            "anchor": shard["anchor"].take(variant_ids),
            "digest": shard["digest"].take(variant_ids),
            "offset": offsets,
            "length": (passage_ends - passage_starts)[passage_ids],
            "first_doc": doc_keys.take(first_match_indices),
            "first_start": match_starts[first_match_indices],
        }
    )


def _find_recurring_passages(
    word_ids: np.ndarray, bounds: np.ndarray, variant_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of one occurrence of each maximal chain of repeated windows that always co-occur."""
    starts, variant_ids = arrays.window_starts(bounds, window)
    hashes = arrays.window_hashes(word_ids, window)[starts]
    _, first_indices, hash_ids, hash_counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    is_repeated = np.bincount(hash_ids, variant_counts[variant_ids]) > 1

    successor_indices = np.flatnonzero(~arrays.changes(variant_ids))
    prev_ids = hash_ids[successor_indices - 1]
    next_ids = hash_ids[successor_indices]
    _, pair_ids, pair_counts = np.unique(
        prev_ids * len(hash_counts) + next_ids, return_inverse=True, return_counts=True
    )
    is_chain_start = np.ones(len(starts), bool)
    is_chain_start[successor_indices] = (
        pair_counts[pair_ids] < hash_counts[prev_ids]
    ) | (pair_counts[pair_ids] < hash_counts[next_ids])

    chain_starts = np.flatnonzero(is_chain_start)
    chain_ends = np.flatnonzero(np.roll(is_chain_start, -1))
    is_representative = is_repeated[hash_ids[chain_starts]] & (
        first_indices[hash_ids[chain_starts]] == chain_starts
    )
    return (
        starts[chain_starts[is_representative]],
        starts[chain_ends[is_representative]] + window,
    )
