"""Find pairs of texts within edit distance two, without an all-pairs comparison.

Texts are joined on signatures that any matching pair must share, and only those candidates are compared.

* In a block with few rows, which is the usual case, the blocking key itself is the signature.
* In larger blocks, a short text's signatures are all its variants with up to two characters
  deleted (Bocek, Hunt and Stiller, 2007). Only nearly equal texts become candidates, even among
  thousands that share a surname.
* A long text has too many variants, so it is split into five segments instead. Two edits leave three
  of them intact, shifted by at most two positions (Li, Deng, Wang and Feng, VLDB 2011).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from ocellus.operators.joins import lookup_join, repartition_by_task_count, tiled_join
from ocellus.operators.relational import union_by_name
from ocellus.sources.scratch import materialize, materialize_with_metric

MAX_EDITS = 2

_MAX_SMALL_BLOCK_SIZE = 16
_SHORT_TEXT_LENGTH = 48
_SEGMENTS = 5
_TEXTS_PER_TASK = 2000

# The length difference between two texts, and the shift of the substring between the two edits.
_LENGTH_DELTAS_AND_SHIFTS = ((0, 0), (0, -1), (0, 1), (1, 0), (1, 1), (2, 1))


def near_text_pairs(
    df: DataFrame, blocking_keys: Sequence[str], tile_size: int = 1024
) -> DataFrame:
    """Return all pairs of rows with equal ``blocking_keys`` whose ``text`` is within edit distance two.

    ``df`` must have a unique, orderable ``record`` column. The result is exact and has the two records,
    ``a`` < ``b``, and their edit ``distance``. Texts are deduplicated before they are compared.
    """
    candidate_rows = lookup_join(
        df, df.groupBy(*blocking_keys).count().filter("count > 1"), blocking_keys
    )
    is_large_block = (col("count") > _MAX_SMALL_BLOCK_SIZE).alias("crowded")
    df = materialize(
        candidate_rows.select(
            struct(*blocking_keys).alias("block"), is_large_block, "text", "record"
        )
    )
    texts = df.groupBy("block", "crowded", "text").agg(count("*").alias("copies"))
    fuzzy_matches = _match_distinct_texts(texts, tile_size)

    exact_matches = texts.filter("copies > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "copies", "0 AS distance"
    )
    text_pairs = materialize(union_by_name([exact_matches, fuzzy_matches]))

    def join_records(side: str) -> DataFrame:
        aliased = df.selectExpr("block", f"text AS text_{side}", f"record AS {side}")
        return lookup_join(aliased, text_pairs, ["block", f"text_{side}"])

    pairs = tiled_join(
        join_records("a"),
        join_records("b"),
        ["block", "text_a", "text_b", "distance"],
        "copies",
        tile_size,
    )
    return pairs.filter("distance > 0 OR a < b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "distance"
    )


def _match_distinct_texts(texts: DataFrame, tile_size: int) -> DataFrame:
    with_ids = texts.withColumn("text_id", monotonically_increasing_id())
    texts, large_block_text_count = materialize_with_metric(
        with_ids, count_if("crowded")
    )
    block_signatures = texts.filter("NOT crowded").selectExpr(
        "text_id", "xxhash64(block) AS signature", "true AS own"
    )
    large_block_texts = repartition_by_task_count(
        texts.filter("crowded"), large_block_text_count / _TEXTS_PER_TASK, "text_id"
    )
    length = F.length("text")
    # Texts near the length threshold get both signature types, since their matches may be on either side of it.
    short_texts = large_block_texts.filter(length <= _SHORT_TEXT_LENGTH)
    long_texts = large_block_texts.filter(length > _SHORT_TEXT_LENGTH - MAX_EDITS)
    # Materialize because Spark's size estimate ignores the rows added by explode, so it might broadcast them.
    signatures = materialize(
        union_by_name(
            [
                block_signatures,
                _build_deletion_signatures(short_texts),
                _build_segment_signatures(long_texts),
            ]
        )
    )

    has_candidate_pair = (F.min("text_id") < F.max("text_id")) & bool_or("own")
    signature_counts = (
        signatures.groupBy("signature")
        .agg(when(has_candidate_pair, count("*")).alias("size"))
        .dropna()
    )
    candidates = materialize(
        lookup_join(signatures, signature_counts, "signature")
        .distinct()
        .join(texts, "text_id")
    )

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            "signature",
            "size",
            "block",
            f"text AS text_{side}",
            f"copies AS copies_{side}",
        )

    return (
        tiled_join(
            alias_side(candidates.filter("own"), "a"),
            alias_side(candidates, "b"),
            ["signature", "block"],
            "size",
            tile_size,
        )
        .withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .filter("distance > 0")
        .selectExpr(
            "block",
            "least(text_a, text_b) AS text_a",
            "greatest(text_a, text_b) AS text_b",
            "greatest(copies_a, copies_b) AS copies",
            "distance",
        )
        .distinct()
    )


def _build_deletion_signatures(texts: DataFrame) -> DataFrame:
    def delete_one_char(df: DataFrame, start_position: Column) -> DataFrame:
        """Emit one variant per position (``place``) with that character deleted. The position past the end is a no-op."""
        exploded = df.withColumn(
            "place", explode(sequence(start_position, F.length("text") + 1))
        )
        return exploded.withColumn("text", overlay("text", lit(""), "place", 1))

    variants = delete_one_char(
        delete_one_char(texts.withColumn("block", xxhash64("block")), lit(1)),
        col("place"),
    )
    return variants.select(
        "text_id", xxhash64("block", "text").alias("signature"), lit(True).alias("own")
    )


def _build_segment_signatures(texts: DataFrame) -> DataFrame:
    """Return each text's ``own`` signatures, plus probe signatures for matches of equal or shorter length."""
    masks = {
        (first, second, length_delta, shift if second > first + 1 else 0)
        for first, second in combinations(range(_SEGMENTS), 2)
        for length_delta, shift in _LENGTH_DELTAS_AND_SHIFTS
    }
    mask = expr(f"inline(array({', '.join(map(str, sorted(masks)))}))").alias(
        "first", "second", "growth", "shift"
    )
    length = F.length("text") - col("growth")

    def slice_segments(start: Column, stop: Column, offset: Column) -> Column:
        begin, end = (
            (length * segment / _SEGMENTS).cast("int") for segment in (start, stop)
        )
        return substring("text", begin + offset + 1, end - begin)

    first, second = col("first"), col("second")
    signature = xxhash64(
        "block",
        length,
        first,
        second,
        slice_segments(lit(0), first, lit(0)),
        slice_segments(first + 1, second, col("shift")),
        slice_segments(second + 1, lit(_SEGMENTS), col("growth")),
    )
    is_own_signature = (col("growth") == 0) & (col("shift") == 0)
    return texts.select("*", mask).select(
        "text_id", signature.alias("signature"), is_own_signature.alias("own")
    )
