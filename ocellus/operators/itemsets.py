"""Frequent itemsets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    row_number,
    size,
    sort_array,
)

from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import union_by_name
from ocellus.sources.scratch import materialize, materialize_with_metric, release


def frequent_itemsets(memberships: DataFrame, min_count: int) -> DataFrame:
    """Return sorted ``items`` and ``count`` for itemsets of two or more items in at least ``min_count`` baskets.

    ``memberships`` has one row per ``basket`` and ``item``. Itemsets are extended one item at a time,
    pruning infrequent ones at each level. Every step is a sum with map-side combining, so a popular
    item's baskets stay distributed, whereas FP-growth builds them into one tree in a single task.
    """
    # There are at most memberships / min_count frequent items, few enough to number in one task. Ordering
    # rarest first leaves common items in the basket suffixes, so suffixes are often equal and can be merged.
    item_counts = memberships.groupBy("item").count().filter(col("count") >= min_count)
    item_codes = materialize(
        item_counts.select(
            "item", row_number().over(Window.orderBy("count", "item")).alias("code")
        )
    )
    baskets = (
        lookup_join(memberships, item_codes, "item")
        .groupBy("basket")
        .agg(sort_array(collect_list("code")).alias("rest"))
        .selectExpr("CAST(array() AS array<int>) AS codes", "rest", "1 AS count")
    )

    prefixes = materialize(_merge_itemset_counts(_extend_itemsets(baskets)))
    levels = []
    while True:
        candidates = _extend_itemsets(prefixes)
        support_counts = candidates.groupBy("codes").agg(F.sum("count").alias("count"))
        frequent, frequent_count = materialize_with_metric(
            support_counts.filter(col("count") >= min_count), count("*")
        )
        levels.append(frequent)
        # A frequent set of k + 1 items has k + 1 frequent subsets of k items.
        if frequent_count < len(levels) + 2:
            break
        previous = prefixes
        prefixes = materialize(
            _merge_itemset_counts(
                lookup_join(candidates, frequent, "codes", "left_semi")
            )
        )
        release(previous)

    exploded = union_by_name(levels).select(
        "codes", "count", explode("codes").alias("code")
    )
    items = sort_array(collect_list("item")).alias("items")
    decoded = (
        lookup_join(exploded, item_codes, "code").groupBy("codes", "count").agg(items)
    )
    return decoded.select("items", "count")


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``codes`` and keeping only the later items in ``rest``."""
    return prefixes.selectExpr("*", "posexplode(rest) AS (place, code)").selectExpr(
        "array_append(codes, code) AS codes",
        "slice(rest, place + 2, size(rest)) AS rest",
        "count",
    )


def _merge_itemset_counts(candidates: DataFrame) -> DataFrame:
    return (
        candidates.filter(size("rest") > 0)
        .groupBy("codes", "rest")
        .agg(F.sum("count").alias("count"))
    )
