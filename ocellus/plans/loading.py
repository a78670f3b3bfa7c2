"""Bulk load raw, positional rows into the fifteen tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    map_from_arrays,
    size,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from ocellus.functions.amounts import sum_money, zero_if_null, total
from ocellus.functions.fields import any_null, parse_fields
from ocellus.model import TABLES, ForeignKey, Table, dependency_levels
from ocellus.operators.constraints import flag_orphans
from ocellus.operators.hierarchy import BROKEN, resolve_parent_chains
from ocellus.operators.joins import flag_matches, lookup_join
from ocellus.operators.relational import union_by_name
from ocellus.outcomes import (
    BAD_SHAPE,
    BAD_VALUE,
    DUPLICATE_KEY,
    LOADED,
    NULL_KEY,
    ORPHAN,
)
from ocellus.session import run_concurrently
from ocellus.sources.catalog import Namespace
from ocellus.sources.exports import Source, Tables, open_exports
from ocellus.sources.literals import literal_rows
from ocellus.sources.scratch import materialize, scratch_scope
from ocellus.sources.warehouse import Warehouse, append

QUARANTINE = "load_quarantine"

_INPUT_FINGERPRINT_KEY = "load.input"
_REJECTED_COLUMNS = ["row_no", "table_name", "fields", "outcome"]


def bulk_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load ``load_rows`` into the fifteen tables and return the outcome of each row.

    A row is rejected by the first check it fails: ``bad_shape``, ``bad_value``, ``null_key``, ``duplicate_key``
    (an earlier valid row has the same key) or ``orphan`` (a parent was not loaded). Parents may appear
    after their children. A rerun with the same ``output`` resumes where the load stopped, and fails if
    the input has changed. If ``namespace`` is given, its catalog tables are also populated.
    """
    raw_df = open_exports(spark, source)["load_rows"]
    warehouse = Warehouse(spark, output)
    load_tables(raw_df, warehouse)
    if namespace:
        Namespace(spark, namespace).fill(warehouse)
    return raw_df.join(
        warehouse[QUARANTINE].select("row_no", "outcome"), "row_no", "left"
    ).select(
        "row_no",
        lower("table_name").alias("table_name"),
        coalesce("outcome", lit(LOADED)).alias("outcome"),
    )


def load_tables(raw_df: DataFrame, warehouse: Warehouse) -> None:
    """Load raw rows into the warehouse's model tables in dependency order, skipping tables already loaded.

    Each table is committed atomically with its rejected rows and its completion marker.
    """
    _require_same_input(raw_df, warehouse)
    warehouse.declare({name: table.schema for name, table in TABLES.items()})
    pending_steps = [
        step
        for step in (BAD_SHAPE, *TABLES)
        if _step_completed_key(step) not in warehouse.notes
    ]
    if not pending_steps:
        return
    levels = [[table.name for table in level] for level in dependency_levels()]
    levels[0].append(BAD_SHAPE)
    with scratch_scope(warehouse.spark):
        # Partition the rows by target table in one pass, so each step scans only its own partition.
        routed = materialize(
            _route_rows(raw_df).filter(col("step").isin(pending_steps)),
            partition_by="step",
        )
        for level in levels:
            steps = [step for step in level if step in pending_steps]
            run_concurrently(
                warehouse.spark, partial(_load_step, routed, warehouse), steps
            )


def _require_same_input(raw_df: DataFrame, warehouse: Warehouse) -> None:
    """Record an order-independent input fingerprint on the first load, and raise if a later input differs."""
    row_hash = xxhash64(to_json(struct("row_no", "table_name", "fields")))
    fingerprint = "{} rows, checksum {}".format(
        *raw_df.agg(count("*"), total(row_hash.cast("decimal(28,0)"))).first()
    )
    if _INPUT_FINGERPRINT_KEY not in warehouse.notes:
        warehouse.publish({}, {_INPUT_FINGERPRINT_KEY: fingerprint})
    if warehouse.notes[_INPUT_FINGERPRINT_KEY] != fingerprint:
        raise ValueError(
            f"{warehouse.root} holds the load of another input ({warehouse.notes[_INPUT_FINGERPRINT_KEY]})."
        )


def _load_step(routed: DataFrame, warehouse: Warehouse, step: str) -> None:
    step_df = routed.filter(col("step") == step)
    if step == BAD_SHAPE:
        validated_df = step_df.withColumn("outcome", lit(BAD_SHAPE))
        tables = {}
    else:
        validated_df = _validate_rows(step_df, TABLES[step], warehouse)
        tables = {
            step: validated_df.filter(col("outcome").isNull()).select(
                *TABLES[step].columns
            )
        }
    rejected_df = validated_df.filter(col("outcome").isNotNull()).select(
        *_REJECTED_COLUMNS
    )
    warehouse.publish(
        {**tables, QUARANTINE: append(rejected_df)}, {_step_completed_key(step): True}
    )


def _step_completed_key(step: str) -> str:
    return f"load.{step}"


def _route_rows(raw_df: DataFrame) -> DataFrame:
    """Add a ``step`` column that routes each raw row to its target table or to ``bad_shape``."""
    field_counts = map_from_arrays(
        lit(list(TABLES)), lit([len(table.fields) for table in TABLES.values()])
    )
    has_valid_shape = try_element_at(field_counts, "table_name") == size("fields")
    normalized_df = raw_df.withColumn("table_name", lower("table_name"))
    return normalized_df.withColumn(
        "step", when(has_valid_shape, col("table_name")).otherwise(BAD_SHAPE)
    )


def _reject(df: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return df.withColumn("outcome", coalesce("outcome", when(condition, outcome)))


def _validate_rows(raw_df: DataFrame, table: Table, loaded_tables: Tables) -> DataFrame:
    """Parse and validate a table's rows. Rejected rows have an ``outcome`` and retain their raw ``fields``."""
    values, has_bad_value = parse_fields(
        [col("fields")[index] for index in range(len(table.fields))], table
    )
    validated_df = raw_df.select(
        "row_no",
        "table_name",
        "fields",
        *values,
        when(has_bad_value, BAD_VALUE).alias("outcome"),
    )
    validated_df = _reject(validated_df, any_null(table.key), NULL_KEY)

    duplicate_keys_df = (
        validated_df.filter(col("outcome").isNull())
        .groupBy(*table.key)
        .agg(F.min("row_no").alias("first_row"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    validated_df = _reject(
        lookup_join(validated_df, duplicate_keys_df, table.key, "left"),
        col("row_no") > col("first_row"),
        DUPLICATE_KEY,
    )

    self_referencing_fks = [fk for fk in table.foreign_keys if fk.parent == table.name]
    for fk in table.foreign_keys:
        if fk not in self_referencing_fks:
            validated_df = _reject(
                flag_orphans(validated_df, loaded_tables[fk.parent], fk, ORPHAN),
                col(ORPHAN),
                ORPHAN,
            ).drop(ORPHAN)
    if not self_referencing_fks:
        # No checks remain, so valid rows can be materialized without their raw fields.
        validated_df = validated_df.withColumn(
            "fields", when(col("outcome").isNotNull(), col("fields"))
        )
    validated_df = materialize(validated_df.select(*_REJECTED_COLUMNS, *table.columns))
    for fk in self_referencing_fks:
        validated_df = _reject_broken_chains(validated_df, fk)
    return validated_df


def _reject_broken_chains(df: DataFrame, fk: ForeignKey) -> DataFrame:
    """Reject rows as orphans if they or any of their ancestors violate the self-referencing foreign key."""
    (key_col,), (parent_col,) = TABLES[fk.child].key, fk.columns
    chains_df = resolve_parent_chains(
        df.filter(col("outcome").isNull())
        .select(key_col, parent_col)
        .toDF("node", "parent")
    )
    orphan_keys_df = chains_df.filter(col("ending") == BROKEN).select(
        col("node").alias(key_col)
    )
    return _reject(flag_matches(df, orphan_keys_df, ORPHAN), col(ORPHAN), ORPHAN)


def table_totals(spark: SparkSession, store: Tables) -> DataFrame:
    """Return each model table's ``row_count``, ``total_quantity`` and ``total_money`` (the sum of all money columns)."""

    def select_measures(table: Table) -> DataFrame:
        amount = sum(
            (zero_if_null(field.name) for field in table.fields if field.scale), lit(0)
        )
        quantity = col("quantity") if "quantity" in table.columns else lit(0)
        return store[table.name].select(
            lit(table.name).alias("table_name"),
            lit(1).alias("rows"),
            quantity.alias("units"),
            amount.alias("money"),
        )

    table_names_df = literal_rows(
        spark, "table_name string", [(name,) for name in TABLES]
    )
    return (
        union_by_name([table_names_df, *map(select_measures, TABLES.values())])
        .groupBy("table_name")
        .agg(
            total("rows").alias("row_count"),
            total("units").alias("total_quantity"),
            sum_money("money").alias("total_money"),
        )
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return loaded and rejected row counts, quantity and money totals per stored table, for source reconciliation."""
    rejected_counts_df = warehouse[QUARANTINE].groupBy("table_name").count()
    return (
        table_totals(warehouse.spark, warehouse)
        .join(rejected_counts_df, "table_name", "left")
        .select(
            "table_name",
            col("row_count").alias("loaded_rows"),
            zero_if_null("count").alias("rejected_rows"),
            "total_quantity",
            "total_money",
        )
    )
