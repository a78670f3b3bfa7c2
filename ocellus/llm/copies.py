"""Skew-aware exact deduplication that avoids shuffling the most heavily duplicated texts.

Misra-Gries summaries identify a small set of candidate heavy-hitter digests. These are counted exactly
and their canonical row ids are broadcast, so their duplicates are resolved map-side. Only the
remaining, infrequent digests are shuffled.
"""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from ocellus.llm.corpus import (
    nest_original_columns,
    store,
    materialize_with_metrics,
    text_or_empty,
)
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import first_per_group, top_per_group
from ocellus.sources.scratch import release

# Each summary covers at most 2 ** _BLOCK_BITS consecutive rows; _FAN_IN summaries are merged at a time.
_BLOCK_BITS = 18
_FAN_IN = 256


def find_duplicate_groups(docs: DataFrame, n_counters: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` for each document.

    Texts are compared by SHA-256 digest after lowercasing A-Z only, with null treated as empty. Exactly
    one row per group is marked as kept: the one with the largest id, with nulls ranked lowest and ties
    broken arbitrarily. At most ``n_counters`` digests are broadcast. Empty input returns no rows.
    """
    digests, heavy_hitters = _compute_digests_and_frequent_groups(docs, n_counters)
    infrequent = digests.join(broadcast(heavy_hitters), "digest", "left_anti")
    with_groups = digests.join(broadcast(heavy_hitters), "digest").unionByName(
        lookup_join(infrequent, _group_by_digest(infrequent), "digest")
    )
    return with_groups.select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("number") == col("winner.number")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, n_counters: int = 1024) -> DataFrame:
    """Deduplicate documents using the same rules as ``find_duplicate_groups``, preserving all columns."""
    digests, heavy_hitters = _compute_digests_and_frequent_groups(docs, n_counters)
    release(digests)
    joined = nest_original_columns(docs, "doc_id", _text_digest()).join(
        broadcast(heavy_hitters), "digest", "left"
    )
    candidates = joined.filter(
        col("winner").isNull() | col("doc_id").eqNullSafe(col("winner.doc_id"))
    )
    return first_per_group(candidates, ["digest"], desc("doc_id")).select("row.*")


def misra_gries(blocks: DataFrame, n_blocks: int, n_counters: int) -> DataFrame:
    """Return at most ``n_counters`` candidate heavy hitters from the ``item`` column.

    The result includes every value that occurs in more than ``1 / (n_counters + 1)`` of the rows.
    Each of the ``n_blocks`` values of ``block`` is summarised independently, and the summaries are merged
    in a tree (Agarwal et al., "Mergeable Summaries", PODS 2012). Both steps sum the counts per item and
    then subtract the count at rank ``n_counters + 1`` from all of them.
    """
    summaries = _decrement_counters(blocks.withColumn("weight", lit(1)), n_counters)
    while n_blocks > 1:
        n_blocks = ceil(n_blocks / _FAN_IN)
        summaries = _decrement_counters(
            summaries.withColumn("block", pmod(xxhash64("block"), lit(n_blocks))),
            n_counters,
        )
    return summaries.select("item")


def _decrement_counters(items: DataFrame, n_counters: int) -> DataFrame:
    counts = (
        items.repartition("block")
        .groupBy("block", "item")
        .agg(F.sum("weight").alias("weight"))
    )
    top_items = top_per_group(counts, ["block"], [desc("weight")], n_counters + 1)
    decrement = F.max(when(col("rank") > n_counters, col("weight")).otherwise(0)).over(
        Window.partitionBy("block")
    )
    return top_items.select(
        "block", "item", (col("weight") - decrement).alias("weight")
    ).filter(col("weight") > 0)


def _compute_digests_and_frequent_groups(
    docs: DataFrame, n_counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row digests with a unique row id (``number``), and the verified heavy-hitter groups."""
    with_row_ids = docs.select(
        "doc_id", _text_digest(), monotonically_increasing_id().alias("number")
    )
    is_block_start = col("number") % 2**_BLOCK_BITS == 0
    digests, metrics = materialize_with_metrics(
        with_row_ids, rows=count("*"), blocks=F.sum(is_block_start.cast("long"))
    )

    blocks = digests.select(
        shiftright("number", _BLOCK_BITS).alias("block"), col("digest").alias("item")
    )
    candidates = misra_gries(blocks, metrics["blocks"], n_counters).toDF("digest")
    exact_counts = _group_by_digest(
        digests.join(broadcast(candidates), "digest", "left_semi")
    )
    return digests, store(
        exact_counts.filter(
            col("group_size") > max(1, metrics["rows"] // (n_counters + 1))
        )
    )


def _group_by_digest(digests: DataFrame) -> DataFrame:
    canonical_row = F.max(struct("doc_id", "number"))
    return digests.groupBy("digest").agg(
        count("*").alias("group_size"), canonical_row.alias("winner")
    )


def _text_digest() -> Column:
    text = text_or_empty()
    # lower() is much faster than translate() but also changes letters outside A-Z, so use it only for ASCII.
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return unhex(sha2(lowercased, 256)).alias("digest")
