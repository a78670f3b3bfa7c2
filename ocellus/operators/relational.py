"""Unions, per-group limits, global aggregates, placeholder rows and relational division."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from ocellus.operators.joins import lookup_join


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies this window group limit on the map side, so a skewed group shuffles at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def top_in_rankings(
    df: DataFrame,
    keys: Sequence[str],
    rankings: Mapping[str, Sequence[Column | str]],
    n: int,
) -> DataFrame:
    """Return the distinct rows in their group's top ``n`` for any ranking, with a boolean column named after each.

    Each ranking is a separate window group limit, which Spark applies before the shuffle. Combining the
    window filters with OR would sort each entire group in a single task.
    """
    ranked_df = union_by_name(
        top_per_group(df, keys, order_by, n, flag)
        for flag, order_by in rankings.items()
    )
    return ranked_df.groupBy(*df.columns).agg(
        *[(count(flag) > 0).alias(flag) for flag in rankings]
    )


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, for comparison with individual rows.

    The subquery also references every column. Otherwise column pruning would give it a different plan
    and the input would be scanned twice; with identical plans Spark reuses the shuffle. A skew-optimized
    join is not reused but recomputed without skew handling, so materialize such a DataFrame first.
    """
    all_columns_hash = F.max(xxhash64(*df.columns))
    return (
        df.agg(struct(agg_expr.alias("value"), all_columns_hash))
        .scalar()
        .getField("value")
    )


def with_placeholder_if_empty(df: DataFrame, *values: Any) -> DataFrame:
    """Return the rows of ``df``, or a single row of ``values`` if it is empty.

    The emptiness check is a single-row aggregate that reuses the input's shuffles (see ``global_aggregate``).
    """
    probe_df = df.agg(F.max(xxhash64(*df.columns)).alias("any_row"))
    return df.union(
        probe_df.filter(col("any_row").isNull()).select(
            inline(array(_literal_struct(df, values)))
        )
    )


def top_or_placeholder(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int | None,
    *values: Any,
    placeholder: bool = True,
) -> DataFrame:
    """Return the top ``n`` rows sorted by ``order_by``, or all rows if ``n`` is None.

    If the result is empty and ``placeholder`` is true, return a single row of ``values`` instead.
    """
    if not placeholder:
        return df.orderBy(*order_by) if n is None else df.orderBy(*order_by).limit(n)
    if n is None:
        # Sort the placeholder last and keep it only if it is also the first row, i.e. the input is empty.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            inline(array(_literal_struct(df, values))), "id"
        )
        sorted_df = (
            df.withColumn("_last", lit(-1))
            .union(placeholder_df)
            .orderBy("_last", *order_by)
        )
        return sorted_df.filter(
            (monotonically_increasing_id() == 0) | (col("_last") < 0)
        ).drop("_last")
    # At most n rows remain, so they can be collected into an array and checked for emptiness without a shuffle.
    collected_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(collect_list(struct(*df.columns)).alias("rows"))
    )
    rows = when(size("rows") > 0, col("rows")).otherwise(
        array(_literal_struct(df, values))
    )
    return collected_df.select(inline(rows)).orderBy(*order_by)


def _literal_struct(df: DataFrame, values: Sequence[Any]) -> Column:
    return struct(*map(lit, values)).cast(df.schema.toNullable())


def relational_divide(
    candidates_df: DataFrame,
    pairs_df: DataFrame,
    required_df: DataFrame,
    key: str,
    item: str,
) -> DataFrame:
    """Return the candidates whose ``key`` is paired with every required ``item`` (relational division).

    Matches are counted rather than enumerated, so ``required_df`` may be of any size. If it is empty,
    every candidate qualifies.
    """
    divisor_df = required_df.select(item).filter(col(item).isNotNull()).distinct()
    match_counts_df = (
        lookup_join(pairs_df, divisor_df, item, "left_semi")
        .groupBy(key)
        .agg(count_distinct(item).alias("_matched"))
    )
    has_all_items = coalesce("_matched", lit(0)) == global_aggregate(
        divisor_df, count("*")
    )
    return (
        candidates_df.join(match_counts_df, key, "left")
        .filter(has_all_items)
        .select(*candidates_df.columns)
    )
