"""Prefix filtering to prune texts that only share a passage from oversized buckets, without pairwise comparison.

Two texts with similarity at least t each share at least a fraction t of their shingles. Any subset holding
more than 1 - t of a text's shingles therefore overlaps all of its matches (Chaudhuri et al., ICDE 2006). A
text is *distinctive* if its rare shingles form such a subset, as is typical for templated pages. It then only
needs comparing with the few texts that contain its rarest shingles, and can be dropped from oversized buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ocellus.llm import arrays
from ocellus.llm.corpus import store
from ocellus.llm.minhash import ShingleSets, SimilarityConfig
from ocellus.operators.joins import flag_matches, lookup_join

# Maximum document frequency of a rare shingle. Texts with too few rare shingles stay in the oversized buckets.
_MAX_DOC_FREQUENCY = 128


def rare_buckets(
    texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Build small candidate buckets such that each distinctive text shares a bucket with each of its matches.

    ``texts`` has columns ``node`` and ``text``. The result has one row per ``node`` with a rare shingle,
    giving its ``distinctive`` flag, its ``rare_buckets`` of at most ``block_size`` nodes each, and its
    ``rare_cell``, a key that near-duplicates usually share.
    """

    def covers_prefix(shingle_count: Column) -> Column:
        return (col("shingles") - shingle_count) / col(
            "shingles"
        ) < similarity.threshold

    node_window = Window.partitionBy("node")
    preceding_count = F.sum("count").over(node_window.orderBy("size", "bucket")) - col(
        "count"
    )
    members = store(
        _build_rare_shingle_buckets(
            texts, similarity, min(block_size, _MAX_DOC_FREQUENCY)
        )
        .withColumn("distinctive", covers_prefix(F.sum("count").over(node_window)))
        .withColumn("searches", col("distinctive") & ~covers_prefix(preceding_count))
    )
    candidate_buckets = (
        members.filter(col("searches") & (col("size") > 1)).select("bucket").distinct()
    )
    # Use band 0 so that no pair is skipped as already handled by an earlier bucket.
    bucket = struct("bucket", lit(0).alias("band"), "size")
    return store(
        flag_matches(members, candidate_buckets, "searched")
        .groupBy("node", "distinctive")
        .agg(
            collect_list(when(col("searched"), bucket)).alias("rare_buckets"),
            F.min(when(col("searches"), col("least"))).alias("rare_cell"),
        )
    )


def _build_rare_shingle_buckets(
    texts: DataFrame, similarity: SimilarityConfig, max_doc_frequency: int
) -> DataFrame:
    """Return one row per ``bucket`` and ``node``; a bucket's ``size`` nodes exclusively share ``count`` shingles."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
            node_columns = {
                "node": batch["node"].take(shingle_sets.text),
                "shingles": shingle_sets.sizes[shingle_sets.text],
            }
            yield pa.record_batch(
                {"shingle": shingle_sets.shingles.view("int64"), **node_columns}
            )

    postings = texts.mapInArrow(
        explode_shingles, "shingle long, node long, shingles long"
    )
    # Counts use map-side aggregation, so the postings of a frequent shingle are never shuffled to a single task.
    frequent_shingles = store(
        postings.groupBy("shingle")
        .count()
        .filter(col("count") > max_doc_frequency)
        .select("shingle")
    )
    return (
        lookup_join(postings, frequent_shingles, "shingle", "left_anti")
        .groupBy("shingle")
        .agg(sort_array(collect_list(struct("node", "shingles"))).alias("holders"))
        .groupBy("holders")
        .count()
        .select(
            xxhash64("holders.node").alias("bucket"),
            size("holders").cast("long").alias("size"),
            array_min("holders.node").alias("least"),
            "count",
            "holders",
        )
        .select("bucket", "size", "least", "count", inline("holders"))
    )
