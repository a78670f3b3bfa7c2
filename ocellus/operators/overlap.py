"""Set similarity joins for items that share many groups, such as products that share baskets or buyers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from ocellus.functions.amounts import zero_if_null
from ocellus.operators.joins import lookup_join, tiled_join
from ocellus.operators.relational import union_by_name, top_per_group
from ocellus.sources.scratch import materialize, materialize_with_metric

# Maximum number of groups deferred per item. A lower limit yields more candidates but never loses a pair.
_MAX_DEFERRED_GROUPS = 32

# Sketch overlap may be this many standard deviations below its expected value. Under 1% of pairs fall lower.
_SLACK = 2.33

_PAIR_COLUMNS = ["item_a", "item_b", "size_a", "size_b"]


def overlapping_pairs(
    memberships: DataFrame,
    group: Sequence[str],
    min_item_overlap: Callable[[Column], Column],
    min_pair_overlap: Callable[[Column, Column], Column],
    large_group_threshold: int = 256,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return exactly the pairs ``item_a`` < ``item_b`` with enough ``shared`` groups, along with their sizes.

    ``memberships`` has one row per ``item`` and group. An item's size is its number of groups, unless
    ``sizes`` provides a ``size`` for each ``item``. ``min_pair_overlap`` returns the overlap required for two
    sizes, and ``min_item_overlap`` the overlap that an item of a given size requires with any other item.

    Groups of up to ``large_group_threshold`` items have a bounded cost per member. Larger ones are excluded
    from candidate generation by a prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006): an item that needs
    k shared groups can defer its k - 1 largest, since any match must also share one of its other groups.
    Deferred groups are then looked up only for the candidate pairs. The rest of a large group is
    joined in tiles to distribute it across the cluster.
    """
    sizes = _count_groups_per_item(memberships) if sizes is None else sizes
    group_sizes = (
        memberships.groupBy(*group)
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    eligible_items = sizes.filter(col("size") >= min_item_overlap(col("size")))
    members, max_group_size = materialize_with_metric(
        lookup_join(
            lookup_join(memberships, group_sizes, group), eligible_items, "item"
        ),
        zero_if_null(F.max("group_size")),
    )
    min_overlap = min_pair_overlap(col("size_a"), col("size_b"))
    if max_group_size <= large_group_threshold:
        pair_counts = _count_shared_groups(
            members, group, min_overlap, large_group_threshold
        )
        return pair_counts.filter(col("shared") >= min_overlap).select(
            *_PAIR_COLUMNS, "shared"
        )

    deferred = materialize(
        _select_deferred_groups(members, group, min_item_overlap, large_group_threshold)
    )
    prefix_members = members.join(deferred, ["item", *group], "left_anti")
    deferred_counts = deferred.groupBy("item").agg(count("*").alias("unseen"))
    remaining_sizes = (
        prefix_members.filter(col("group_size") > large_group_threshold)
        .groupBy(*group)
        .count()
    )
    resized = lookup_join(prefix_members, remaining_sizes, group, "left").withColumn(
        "group_size", coalesce("count", "group_size")
    )
    pair_counts = _count_shared_groups(
        lookup_join(resized.drop("count"), deferred_counts, "item", "left"),
        group,
        min_overlap,
        large_group_threshold,
    )
    max_overlap = col("shared") + zero_if_null(greatest("unseen_a", "unseen_b"))
    candidates = materialize(
        pair_counts.filter(max_overlap >= min_overlap).select(*_PAIR_COLUMNS, "shared")
    )

    def match_deferred_groups(
        item_col: str, other_col: str, other_members: DataFrame
    ) -> DataFrame:
        probes = lookup_join(
            candidates, deferred.withColumnRenamed("item", item_col), item_col
        )
        matches = probes.join(
            other_members.withColumnRenamed("item", other_col),
            [other_col, *group],
            "left_semi",
        )
        return matches.select(*_PAIR_COLUMNS, lit(1).alias("shared"))

    partial_counts = union_by_name(
        [
            candidates,
            match_deferred_groups("item_a", "item_b", members),
            match_deferred_groups("item_b", "item_a", prefix_members),
        ]
    )
    return (
        partial_counts.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_overlap)
    )


def similar_pairs(
    memberships: DataFrame,
    group: Sequence[str],
    min_similarity: float,
    sketch_size: int,
) -> DataFrame:
    """Return pairs, as in ``overlapping_pairs``, whose groups have Jaccard similarity of at least ``min_similarity``.

    Candidates come from MinHash sketches: an item is represented by about ``sketch_size`` of its groups,
    those with the lowest hashes (Broder, 1997), so search cost does not grow with the groups per item.
    Each candidate's overlap is then counted exactly. There are no false negatives when both items fit within
    ``sketch_size``. For larger items right at the threshold, the false negative rate is under 1%.
    """
    numerator, denominator = Fraction(str(min_similarity)).as_integer_ratio()

    def min_exact_overlap(size_a: Column, size_b: Column) -> Column:
        return ceil((size_a + size_b) * numerator / (numerator + denominator))

    def lower_confidence_bound(expected: Column) -> Column:
        return greatest(floor(expected - _SLACK * sqrt(expected)), lit(1))

    def min_item_overlap(size: Column) -> Column:
        return least(
            ceil(size * numerator / denominator),
            lower_confidence_bound(lit(sketch_size * min_similarity)),
        )

    def min_pair_overlap(size_a: Column, size_b: Column) -> Column:
        sample_rate = sketch_size / greatest(size_a, size_b)
        overlap = min_exact_overlap(size_a, size_b)
        return when(
            sample_rate < 1, lower_confidence_bound(overlap * sample_rate)
        ).otherwise(overlap)

    sizes = materialize(_count_groups_per_item(memberships))
    normalized_hash = shiftrightunsigned(xxhash64(*group), 1) / 2.0**63
    sketches = (
        lookup_join(memberships, sizes, "item")
        .filter(normalized_hash * col("size") <= sketch_size)
        .drop("size")
    )
    candidates = materialize(
        overlapping_pairs(
            materialize(sketches),
            group,
            min_item_overlap,
            min_pair_overlap,
            sizes=sizes,
        )
    )

    is_exact = greatest("size_a", "size_b") <= sketch_size
    items_by_size = when(
        col("size_a") <= col("size_b"), array("item_a", "item_b")
    ).otherwise(array("item_b", "item_a"))
    probes = lookup_join(
        candidates.filter(~is_exact).withColumn("item", items_by_size[0]),
        memberships,
        "item",
    )
    matches = probes.withColumn("item", items_by_size[1]).join(
        memberships, ["item", *group], "left_semi"
    )
    exact_counts = candidates.filter(is_exact).union(
        matches.groupBy(*_PAIR_COLUMNS).count()
    )
    return exact_counts.filter(
        col("shared") >= min_exact_overlap(col("size_a"), col("size_b"))
    )


def _count_groups_per_item(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("item").agg(count("*").alias("size"))


def _select_deferred_groups(
    members: DataFrame,
    group: Sequence[str],
    min_item_overlap: Callable[[Column], Column],
    large_group_threshold: int,
) -> DataFrame:
    """Select each item's largest deferrable groups that exceed the combined size of its remaining groups.

    A deferred group costs one lookup per candidate from the other groups, so deferring a smaller one saves nothing.
    """
    large_group_members = members.filter(col("group_size") > large_group_threshold)
    ranked = top_per_group(
        large_group_members,
        ["item"],
        [desc("group_size"), *group],
        _MAX_DEFERRED_GROUPS,
    )
    deferrable = ranked.filter(col("rank") < min_item_overlap(col("size")))
    total_group_sizes = members.groupBy("item").agg(F.sum("group_size").alias("reach"))
    remaining_size = col("reach") - F.sum("group_size").over(Window.partitionBy("item"))
    with_remaining_size = deferrable.join(total_group_sizes, "item").withColumn(
        "remaining", remaining_size
    )
    return with_remaining_size.filter("group_size > remaining").select("item", *group)


def _count_shared_groups(
    members: DataFrame, group: Sequence[str], min_overlap: Column, tile_size: int
) -> DataFrame:
    item_cols = members.drop(*group, "group_size").columns
    a, b = (
        members.withColumnsRenamed({column: f"{column}_{side}" for column in item_cols})
        for side in "ab"
    )
    is_candidate = (col("item_a") < col("item_b")) & (
        least("size_a", "size_b") >= min_overlap
    )
    cooccurrences = (
        tiled_join(a, b, group, "group_size", tile_size)
        .filter(is_candidate)
        .drop(*group)
    )
    return cooccurrences.groupBy(*cooccurrences.columns).agg(count("*").alias("shared"))
