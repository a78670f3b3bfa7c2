"""Running totals, row positions and exact order statistics over groups of any size.

A plain window sorts a whole group in one task. These operators split the sort order into blocks,
process each block independently, and combine the results using only one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lag,
    lead,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
)

from ocellus.functions.amounts import zero_if_null
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import first_per_group
from ocellus.sources.scratch import materialize

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each entry of ``totals``.

    ``block`` must be non-decreasing along ``order_by``. Both the size of a block and the number of blocks
    per group must be small enough for one task. Null keys form a group like any other.
    """
    blocked = df.withColumn("_scope", struct(*keys, block.alias("_block")))
    offset_window = (
        Window.partitionBy(*[f"_scope.{key}" for key in keys])
        .orderBy("_scope._block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = blocked.groupBy("_scope").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    offsets = block_totals.select(
        "_scope",
        *[F.sum(name).over(offset_window).alias(f"_before_{name}") for name in totals],
    )

    running_window = (
        Window.partitionBy("_scope")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = blocked.withColumns(
        {
            f"_within_{name}": F.sum(value).over(running_window)
            for name, value in totals.items()
        }
    )
    return local_totals.join(offsets, "_scope").select(
        *df.columns,
        *[
            (zero_if_null(f"_before_{name}") + zero_if_null(f"_within_{name}")).alias(
                name
            )
            for name in totals
        ],
    )


def materialize_with_block_index(sorted_df: DataFrame) -> DataFrame:
    """Materialize a sorted DataFrame with each row's range partition ID as ``block`` and its ``index`` within it."""
    index = monotonically_increasing_id().bitwiseAND(2**_INDEX_BITS - 1)
    return materialize(
        sorted_df.withColumns({"block": spark_partition_id(), "index": index})
    )


def with_position(sorted_df: DataFrame, position_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame."""
    blocks = materialize_with_block_index(sorted_df)
    offset = F.sum("count").over(Window.orderBy("block")) - col("count")
    offsets = blocks.groupBy("block").count().select("block", offset.alias("_before"))
    # Broadcast explicitly: there is one offset per partition, but Spark estimates them as large as the table.
    with_offsets = lookup_join(blocks, broadcast(offsets), "block")
    return with_offsets.select(
        (col("_before") + col("index") + 1).alias(position_col), *sorted_df.columns
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the group's preceding row, or null for its first row.

    Keys must not be null. When a group spans several blocks, the last row of each is carried over to the
    next. The output includes ``block``, which ``running_totals`` can reuse for the same ordering.
    """
    blocks = materialize_with_block_index(df.orderBy(*keys, *order_by)).withColumn(
        "_values", struct(*value_cols)
    )
    last_rows = first_per_group(blocks, ["block"], desc("index"))
    boundary_rows = last_rows.select(
        lead("block").over(Window.orderBy("block")).alias("block"),
        *keys,
        col("_values").alias("_handed_on"),
    )
    return (
        blocks.withColumn(
            "_within",
            lag("_values").over(Window.partitionBy("block", *keys).orderBy("index")),
        )
        .join(boundary_rows, ["block", *keys], "left")
        .select(
            *df.columns, "block", coalesce("_within", "_handed_on").alias("previous")
        )
    )


def values_at_ranks(
    histogram: DataFrame,
    get_ranks: Callable[[Column], Sequence[Column]],
    block_width: int,
) -> DataFrame:
    """Return exact order statistics: a ``group``, ``value`` row for each requested rank in each group.

    ``histogram`` has a non-null ``group`` and ``value`` with a ``count``. ``get_ranks`` maps a group's
    size to the requested ranks, which are 1-based in ascending order. Values are first counted in
    blocks of ``block_width``, and only the blocks containing a requested rank are sorted.
    """
    blocked = histogram.select(
        "group", "value", "count", floor(col("value") / block_width).alias("block")
    )
    group_window = Window.partitionBy("group")
    target_blocks = (
        blocked.groupBy("group", "block")
        .agg(F.sum("count").alias("held"))
        .withColumn(
            "before", F.sum("held").over(group_window.orderBy("block")) - col("held")
        )
        .withColumn("size", F.sum("held").over(group_window))
        .withColumn(
            "ranks", array(*[rank - col("before") for rank in get_ranks(col("size"))])
        )
        .select(
            "group",
            "block",
            F.filter("ranks", lambda rank: rank.between(1, col("held"))).alias("ranks"),
        )
        .filter(size("ranks") > 0)
    )
    running_window = (
        Window.partitionBy("group", "block")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked.join(materialize(target_blocks), ["group", "block"])
        .withColumn("through", F.sum("count").over(running_window))
        .withColumn("rank", explode("ranks"))
        .filter(col("rank").between(col("through") - col("count") + 1, col("through")))
        .select("group", "value")
    )
