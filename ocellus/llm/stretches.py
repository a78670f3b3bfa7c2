"""Co-locate identical windows of a corpus without shuffling one row per window.

A window's *anchor* is its n-gram with the minimum hash (Schleimer et al., "Winnowing", SIGMOD 2003).
It depends only on the window's content, so identical windows have the same anchor. Consecutive
windows that share an anchor form a *segment*, and the distinct texts among an anchor's segments are
its *variants*. This allows three optimisations, none of which misses a duplicate:

- a segment whose anchor occurs only once cannot contain a duplicate window and is skipped;
- each variant's text is processed once, regardless of how often it occurs;
- a task that holds all variants of an anchor sees every occurrence of their windows.

A skewed anchor with too many variants for one task, such as a phrase that appears in many contexts,
is split again using a longer n-gram. The final n-gram is the whole window, which has only one variant.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from ocellus.llm import arrays
from ocellus.llm.corpus import (
    DOC_KEY_TYPE,
    shuffle_join,
    nest_original_columns,
    document_key,
    store,
    materialize_with_metrics,
    text_or_empty,
)
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import first_per_group, union_by_name
from ocellus.sources.scratch import release

_VARIANT_KEY = ["anchor", "digest"]
_OCCURRENCE_COLUMNS = ["doc", "start", "region", "byte_start", "byte_length"]
_SEGMENT_SCHEMA = (
    f"anchor long, digest long, copies long, doc {DOC_KEY_TYPE}, start long"
)
_WINDOWS_PER_BATCH = 2**17


class WindowingConfig(NamedTuple):
    """The token type, the window size in tokens, and the anchor n-gram sizes in ascending order."""

    texts: type[arrays.ByteTokens | arrays.WordTokens]
    window: int
    grams: tuple[int, ...]


def search_windows(
    docs: DataFrame,
    reading: WindowingConfig,
    search_fn: Callable[[pa.Table], pa.Table],
    extra_schema: str,
    shard_bytes: int,
    max_variants: int,
) -> DataFrame:
    """Apply ``search_fn`` to variants sharded by anchor, and join each match to every occurrence of its variant.

    ``search_fn`` receives each variant's ``anchor``, ``digest``, ``data`` and ``copies`` count, plus the ``doc``
    and ``start`` of its first occurrence. It must return ``anchor``, ``digest``, an ``offset`` in tokens, and
    the columns declared in ``extra_schema``. In the result, ``doc`` and ``start`` replace the first three.
    """
    variants, occurrences, total_bytes = _find_shared_segments(
        docs, reading, max_variants
    )
    sharded = variants.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(total_bytes // shard_bytes + 1))
    )
    matches = sharded.groupBy("shard").applyInArrow(
        lambda shard: search_fn(shard),
        f"anchor long, digest long, offset long, {extra_schema}",
    )
    joined = lookup_join(occurrences, matches, _VARIANT_KEY)
    return joined.withColumn("start", col("start") + col("offset")).drop(
        *_VARIANT_KEY, "offset"
    )


def spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect the distinct ``spans`` (``start``, ``length``) per ``doc``. Their count is bounded by the text length."""
    return spans.groupBy("doc").agg(
        collect_set(struct("start", "length")).alias("spans")
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    reading: WindowingConfig,
    without: tuple[str, ...],
) -> DataFrame:
    """Return each document as ``row``, with its token count (``symbols``), merged ``spans`` and ``kept`` bytes."""

    @arrow_udf(
        "struct<symbols: long, spans: array<struct<start: long, length: long>>, kept: binary>"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        slices = arrays.slice_by_bytes(texts)
        return pa.concat_arrays(
            [
                _remove_spans_from_texts(reading.texts(texts[rows]), spans[rows])
                for rows in slices
            ]
        )

    joined = shuffle_join(
        nest_original_columns(docs, document_key(), without=without), spans
    )
    text = coalesce("row.text", lit("")).cast("binary")
    return joined.select("row", remove_spans_udf(text, "spans").alias("cut")).select(
        "row", "cut.*"
    )


def total_length(spans_column: str) -> Column:
    return aggregate(
        f"{spans_column}.length",
        lit(0).cast("long"),
        lambda total, length: total + length,
    )


def _find_shared_segments(
    docs: DataFrame, reading: WindowingConfig, max_variants: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the variants of all repeated anchors, their occurrences, and their total text size in bytes."""
    zero = lit(0).cast("long")
    regions = docs.select(
        document_key(), text_or_empty().cast("binary").alias("data")
    ).withColumns({"region": zero, "start": zero, "copies": zero + 1})
    variants, occurrences, total_bytes = [], [], 0
    for gram in sorted({*reading.grams, reading.window}):
        segments = _find_segments_with_repeated_anchor(regions, reading, gram)
        distinct_segments = store(
            segments.groupBy(*_VARIANT_KEY)
            .agg(
                F.sum("copies").alias("copies"),
                F.min(struct(*_OCCURRENCE_COLUMNS)).alias("first"),
            )
            .select(*_VARIANT_KEY, "copies", "first.*")
        )
        is_skewed = (col("count") > max_variants) & lit(gram < reading.window)
        skewed_anchors = store(
            distinct_segments.groupBy("anchor")
            .count()
            .filter(is_skewed)
            .select("anchor")
        )
        to_search = lookup_join(
            distinct_segments, skewed_anchors, "anchor", "left_anti"
        ).withColumn("crowded", lit(False))
        to_resplit = (
            lookup_join(segments, skewed_anchors, "anchor", "left_semi")
            .groupBy(*_VARIANT_KEY, *_OCCURRENCE_COLUMNS)
            .agg(F.sum("copies").alias("copies"), lit(True).alias("crowded"))
        )
        excerpts, metrics = materialize_with_metrics(
            _with_segment_text(to_search.unionByName(to_resplit), regions),
            settled=F.sum(when(~col("crowded"), octet_length("data"))),
            crowded=count_if("crowded"),
        )
        release(distinct_segments, skewed_anchors)

        variants.append(excerpts.filter(~col("crowded")).drop("crowded"))
        occurrences.append(segments.select(*_VARIANT_KEY, "doc", "start"))
        total_bytes += metrics["settled"]
        if not metrics["crowded"]:
            break
        region = xxhash64("start", "digest").alias("region")
        regions = excerpts.filter("crowded").select(
            "doc", "data", region, "start", "copies"
        )
    return union_by_name(variants), union_by_name(occurrences), total_bytes


def _find_segments_with_repeated_anchor(
    regions: DataFrame, reading: WindowingConfig, gram: int
) -> DataFrame:
    schema = f"{_SEGMENT_SCHEMA}, region long, byte_start long, byte_length long"
    segments = store(
        regions.mapInArrow(
            partial(_generate_segment_batches, reading=reading, gram=gram), schema
        )
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("copies").alias("seen"))
        .filter(col("seen") > 1)
    )
    shared_segments = store(
        lookup_join(segments, repeated_anchors, "anchor", "left_semi")
    )
    release(segments)
    return shared_segments


def _with_segment_text(segments: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each segment's text as ``data``. Segments are grouped first so each region's text is joined only once."""
    join_key = ["doc", "region"]
    region_segments = segments.groupBy(*join_key).agg(
        collect_list(struct(*segments.drop(*join_key).columns)).alias("wanted")
    )
    texts = first_per_group(regions.select(*join_key, "data"), join_key, "region")
    return texts.join(region_segments, join_key).mapInArrow(
        _generate_excerpt_batches, f"{_SEGMENT_SCHEMA}, crowded boolean, data binary"
    )


def _generate_segment_batches(
    regions: Iterable[pa.RecordBatch], reading: WindowingConfig, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(regions, "data"):
        texts = reading.texts(batch["data"])
        for text_idx, starts, ends, anchors, digests in _split_into_segments(
            texts.symbols(), texts.bounds, reading.window, gram
        ):
            byte_starts, byte_ends = texts.byte_range(starts, ends)
            yield pa.record_batch(
                {
                    "anchor": anchors.view(np.int64),
                    "digest": digests.view(np.int64),
                    "copies": batch["copies"].take(text_idx),
                    "doc": batch["doc"].take(text_idx),
                    "start": batch["start"].to_numpy()[text_idx]
                    + starts
                    - texts.bounds[text_idx],
                    "region": batch["region"].take(text_idx),
                    "byte_start": byte_starts - texts.byte_bounds[text_idx],
                    "byte_length": byte_ends - byte_starts,
                }
            )


def _split_into_segments(
    tokens: np.ndarray, text_offsets: np.ndarray, window: int, gram: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield segment text indices, starts, ends, anchors and digests. Each window is in exactly one segment."""
    grams_per_window = window - gram + 1
    text_boundaries = np.concatenate([text_offsets, text_offsets - window + 1])
    for batch_start in range(0, len(tokens) - window + 1, _WINDOWS_PER_BATCH):
        gram_hashes = arrays.window_hashes(
            tokens[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1], gram
        )
        # Pack the position into the low bits so ties resolve to the leftmost n-gram.
        minimizers = arrays.window_minima(
            gram_hashes >> 32 << 32 | np.arange(len(gram_hashes), dtype=np.uint64),
            grams_per_window,
        )
        is_start = arrays.changes(minimizers)
        is_start[
            text_boundaries[
                (text_boundaries >= batch_start)
                & (text_boundaries < batch_start + len(minimizers))
            ]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_start)
        next_starts = np.append(starts[1:], len(minimizers))
        text_idx = np.searchsorted(text_offsets, batch_start + starts, "right") - 1
        within_text = batch_start + starts + window <= text_offsets[text_idx + 1]
        starts = starts[within_text]
        next_starts = next_starts[within_text]
        text_idx = text_idx[within_text]
        anchors = gram_hashes[minimizers[starts].astype(np.uint32)]

        # Periodic text starts a new segment every period. Merge all but the first into longer segments,
        # which limits the segment count while ensuring the anchor is still counted as repeated.
        is_repeat = ~arrays.changes(anchors) & ~arrays.changes(text_idx)
        is_start = ~(is_repeat & np.roll(is_repeat, 1)) | arrays.changes(
            starts // grams_per_window
        )
        starts = starts[is_start]
        text_idx = text_idx[is_start]
        anchors = anchors[is_start]
        next_starts = next_starts[np.roll(is_start, -1)]

        ends = next_starts + window - 1
        digests = (ends - starts).astype(np.uint64)
        for offset in range(0, 2 * grams_per_window + window, gram):
            digests = (
                arrays.mix_bits(digests)
                + gram_hashes[np.minimum(starts + offset, ends - gram)]
            )
        yield text_idx, batch_start + starts, batch_start + ends, anchors, digests


def _generate_excerpt_batches(
    regions: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(regions, "data"):
        data, offsets = arrays.byte_view(batch["data"])
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        region_idx = arrays.parent_indices(batch["wanted"].offsets.to_numpy())
        starts = offsets[region_idx] + segments["byte_start"].to_numpy()
        lengths = segments["byte_length"].to_numpy()
        segments = segments.append_column("doc", batch["doc"].take(region_idx))
        for rows in arrays.slice_by_weight(lengths, arrays.SLICE_BYTES):
            excerpt_bytes = data[arrays.concat_ranges(starts[rows], lengths[rows])]
            excerpts = arrays.binary_array(
                excerpt_bytes, arrays.lengths_to_offsets(lengths[rows])
            )
            yield segments[rows].select(
                [*_VARIANT_KEY, "copies", "doc", "start", "crowded"]
            ).append_column("data", excerpts)


def _remove_spans_from_texts(
    texts: arrays.ByteTokens | arrays.WordTokens, spans: pa.Array
) -> pa.Array:
    text_idx = arrays.parent_indices(
        arrays.lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    flat_spans = spans.flatten()
    starts = texts.bounds[text_idx] + flat_spans.field("start").to_numpy()
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + flat_spans.field("length").to_numpy())[order]
    )
    is_start = arrays.changes(text_idx) | (starts > np.roll(ends, 1))
    text_idx = text_idx[is_start]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]

    byte_starts, byte_ends = texts.byte_range(starts, ends)
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(texts.data),
    )
    kept_bytes = texts.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts.bounds)))
    return arrays.struct_array(
        symbols=np.diff(texts.bounds),
        spans=arrays.list_array(
            arrays.struct_array(
                start=starts - texts.bounds[text_idx], length=ends - starts
            ),
            span_offsets,
        ),
        kept=arrays.binary_array(
            kept_bytes,
            texts.byte_bounds
            - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        ),
    )
