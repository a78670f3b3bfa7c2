"""Skew-resistant joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    concat_ws,
    date_sub,
    explode,
    expr,
    floor,
    last,
    lead,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    unix_date,
    when,
    xxhash64,
)

from ocellus.functions.amounts import total
from ocellus.functions.fields import any_null
from ocellus.sources.scratch import materialize_with_metric

_UNBOUNDED_PARTITIONS = 2**30
_BYTES_PER_HASH_ENTRY = 64
_DAYS_PER_PERIOD = 128
_ROWS_PER_TASK = 500_000
_SIEVE_ROWS = 2**19


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from Spark's planner without moving any rows."""
    return df.coalesce(_UNBOUNDED_PARTITIONS)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it estimates it to be small, and otherwise splits the skewed
    partitions of ``df``. Splitting requires the join to read two shuffles directly, which is not the case
    when the table was just grouped or joined on the same key, so its partitioning is cleared first.
    """
    return df.join(
        clear_partitioning(lookup_df), on if isinstance(on, str) else list(on), how
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that grows with the data is never broadcast.

    Spark estimates column sizes from compressed file sizes, so millions of keys can look like a few megabytes.
    """
    return df.hint("merge")


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match ``keys_df`` on all its columns. Keys must be distinct."""
    joined = lookup_join(
        df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left"
    )
    return joined.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def flag_large_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Apply ``flag_matches`` without broadcasting the keys. Null keys never match and are salted to avoid skew."""

    def salt_null_keys(side: DataFrame) -> DataFrame:
        return side.withColumn(
            "_lot", when(any_null(keys_df.columns), F.hash(*side.columns)).otherwise(0)
        )

    return flag_matches(
        salt_null_keys(df), disable_broadcast(salt_null_keys(keys_df)), flag_col
    ).drop("_lot")


def flag_unmatched(
    df: DataFrame,
    source_df: DataFrame,
    keys_df: DataFrame,
    flag_col: str,
    max_broadcast_bytes: int = 2**26,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key has no nulls and is missing from the large ``keys_df``.

    ``source_df`` must be cheap to read and contain every key in ``df``. Only its distinct keys are joined to
    ``keys_df``. If the measured size of the unmatched keys fits in ``max_broadcast_bytes``, ``df`` is not shuffled.
    """
    source_keys = source_df.select(*keys_df.columns).dropna().distinct()
    size_metric = total(
        octet_length(concat_ws("", *keys_df.columns)) + _BYTES_PER_HASH_ENTRY
    )
    unmatched_keys, size_bytes = materialize_with_metric(
        source_keys.join(disable_broadcast(keys_df), keys_df.columns, "left_anti"),
        size_metric,
    )
    if size_bytes <= max_broadcast_bytes:
        return flag_matches(df, broadcast(unmatched_keys), flag_col)
    return flag_large_matches(df, unmatched_keys, flag_col)


def find_existing_keys(keys_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``keys_df`` that occur in the same columns of a much larger ``target_df``.

    The target is filtered before deduplication, so looking up a few keys costs only a scan.
    """
    return sparse_lookup_join(
        target_df.select(*keys_df.columns),
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    ).distinct()


def prefilter_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the key columns of a large ``df`` for an exact join, dropping most rows that cannot match ``keys_df``.

    Composite keys are Bloom-filtered on their first column. Single-column keys are narrow enough to skip the filter.
    """
    projected = df.select(*keys)
    return (
        projected if len(keys) == 1 else bloom_filter_rows(projected, keys_df, keys[:1])
    )


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``."""
    return df.join(*_build_bloom_filter(df, keys_df, keys), "left_semi")


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup_join`` with a low match rate, using a Bloom filter to avoid shuffling most unmatched rows.

    Works even if the lookup table is too large to broadcast. ``how`` is inner, left_semi, left or left_anti.
    The last two read ``df`` twice.
    """
    bloom_filter, might_match = _build_bloom_filter(df, lookup_df, on)
    joined = lookup_join(
        df.join(bloom_filter, might_match, "left_semi"), lookup_df, on, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        df.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a bounded-size Bloom filter table, with three bits set per key, and the join condition to probe it.

    A saturated filter gives more false positives but no false negatives. Keys containing a null never pass.
    """
    common_schema = df.select(*keys).union(keys_df.select(*keys)).schema
    key_hash = xxhash64(
        *[col(field.name).try_cast(field.dataType) for field in common_schema]
    )
    slot = pmod(key_hash, lit(_SIEVE_ROWS))
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    first, second, third = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
    return broadcast(bloom_filter), (slot == col("_slot")) & (
        col("_bits").bitwiseAND(mask) == mask
    ) & ~any_null(keys)


def forward_fill(
    dates: DataFrame, changes: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add to each row the value columns of the latest change with the same keys on or before its ``date_col``.

    Both inputs have at most one row per key and date, so the date range bounds the largest window partition.
    """
    return (
        _build_timeline(dates, changes, keys, date_col)
        .filter(col("_change").isNull())
        .select(*dates.columns, "_latest.*")
    )


def as_of_join(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to its latest change, like ``forward_fill`` but for any number of rows per key and date.

    ``df`` is never sorted by time. Changes are forward-filled to the start of each period that has
    rows, and each row is then matched against the few validity intervals for its key and period.
    """
    period = date_sub(date_col, pmod(unix_date(date_col), lit(_DAYS_PER_PERIOD)))
    period_starts = df.select(*keys, period.alias(date_col)).distinct()
    key_aliases = {key: f"_changed_{key}" for key in keys}
    intervals = _build_timeline(period_starts, changes, keys, date_col).select(
        *[col(key).alias(name) for key, name in key_aliases.items()],
        period.alias("_period"),
        col(date_col).alias("_since"),
        "_until",
        "_latest",
    )
    on = [col(key) == col(name) for key, name in key_aliases.items()]
    on += [
        period == col("_period"),
        expr(f"{date_col} >= _since AND ({date_col} < _until OR _until IS NULL)"),
    ]
    return df.join(clear_partitioning(intervals), on, "left").select(
        *df.columns, "_latest.*"
    )


def _build_timeline(
    dates: DataFrame, changes: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Union dates and changes, adding the ``_latest`` change and the next entry's date as ``_until``."""
    change_events = changes.select(
        *keys, date_col, struct(*changes.drop(*keys, date_col).columns).alias("_change")
    )
    window = Window.partitionBy(*keys).orderBy(date_col, col("_change").isNull())
    latest = last("_change", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    entries = dates.unionByName(change_events, allowMissingColumns=True)
    return entries.withColumns(
        {"_latest": latest, "_until": lead(date_col).over(window)}
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    point: Column,
    bounds: tuple[Column, Column],
    bin_width: int,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the ranges with the same keys that contain it. Both integer bounds are inclusive.

    Each range is replicated to every bin it overlaps and each point probes only its own bin, which
    makes this an equi-join. Narrower bins increase replication but spread a hot key over more tasks.
    """
    lower, upper = bounds
    bins = sequence(floor(lower / bin_width), floor(upper / bin_width))
    range_keys = {key: f"_range_{key}" for key in keys}
    binned = ranges.withColumnsRenamed(range_keys).withColumn("_bin", explode(bins))
    on = [col(key) == col(range_key) for key, range_key in range_keys.items()]
    on += [floor(point / bin_width) == col("_bin"), point.between(lower, upper)]
    return points.join(clear_partitioning(binned), on, how).drop(
        "_bin", *range_keys.values()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size_col: str,
    tile_size: int,
) -> DataFrame:
    """Run a many-to-many equi-join in which each task outputs at most about ``tile_size`` squared rows per key.

    Spark detects skew by input size, so it misses keys that are large only in the output. Both sides
    must provide the row count of each key in ``size_col``. A large key is split into a grid of tiles:
    the left side is salted across grid rows and the right side across grid columns.
    """
    num_tiles = ceil(col(size_col) / tile_size)

    def salt_and_replicate(
        side: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = side.withColumn(salt_col, pmod(xxhash64(*side.columns), num_tiles))
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), num_tiles - 1))
        ).drop(size_col)
        # An explicit partition count stops AQE from coalescing tiles because their input is small.
        return replicated.repartition(
            get_shuffle_partitions(side), *keys, "_row", "_column"
        )

    tiled_left = salt_and_replicate(left, "_row", "_column").hint("merge")
    return tiled_left.join(
        salt_and_replicate(right, "_column", "_row"), [*keys, "_row", "_column"]
    ).drop("_row", "_column")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by keys, scaling the partition count with the approximate ``row_count`` to bound task size.

    Use before an aggregation or ranking that retains most rows. Spark would otherwise run a partial pass
    over each whole input split, which buffers or spills millions of rows for no benefit.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(
            row_count // _ROWS_PER_TASK,
            min(row_count * cores // _ROWS_PER_TASK, cores - 1),
        )
        + 1,
        *keys,
    )


def repartition_by_task_count(
    df: DataFrame, task_count: float, *keys: str
) -> DataFrame:
    """Repartition by keys into about ``task_count`` partitions, for work that is not proportional to input size."""
    return df.repartition(min(int(task_count) + 1, get_shuffle_partitions(df)), *keys)
