"""Build the fifteen tables from the ten exports, enforcing primary and foreign key constraints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from ocellus.functions.fields import any_null
from ocellus.model import SET_NULL, ForeignKey, Table, dependency_levels
from ocellus.operators.constraints import flag_orphans, select_parent_keys
from ocellus.operators.joins import (
    flag_unmatched,
    repartition_by_row_count,
    disable_broadcast,
)
from ocellus.operators.relational import union_by_name
from ocellus.outcomes import NULL_KEY, ORPHAN
from ocellus.plans.loading import table_totals
from ocellus.session import run_concurrently
from ocellus.sources.catalog import Namespace
from ocellus.sources.exports import Source, Tables, exported_rows, open_exports
from ocellus.sources.literals import literal_rows
from ocellus.sources.scratch import materialize_with_metric
from ocellus.sources.warehouse import Warehouse

QUARANTINE = "import_quarantine"

_COUNT_EXPRESSIONS = {
    "source_rows": "coalesce(sum(copies), 0)",
    "null_key_rows": f"count_if(reason = '{NULL_KEY}')",
    "repeat_rows": "coalesce(sum(copies - 1), 0)",
    "orphan_rows": f"count_if(reason = '{ORPHAN}')",
    "cleared_refs": "count_if(reason IS NULL AND cleared)",
}


@dataclass(frozen=True, eq=False)
class _ValidationResult:
    """The valid rows, rejected rows and audit counts for one table."""

    kept: DataFrame
    rejected: DataFrame
    counts: tuple[int, ...]


def import_exports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the fifteen tables, overwriting existing ones, and return audit counts covering every exported row.

    Rows with a null key and orphans are quarantined along with their children. Duplicate keys keep the
    latest received row, or the first entry for contacts. Unmatched optional foreign keys are set to
    null. If ``namespace`` is given, its catalog tables are also populated.
    """
    warehouse = Warehouse(spark, output)
    counts_df = import_tables(open_exports(spark, source), warehouse)
    if namespace:
        Namespace(spark, namespace).fill(warehouse)
    return counts_df.join(table_totals(spark, warehouse), "table_name").select(
        *counts_df.columns[:-1], col("row_count").alias("stored_rows"), "cleared_refs"
    )


def import_tables(exports: Tables, warehouse: Warehouse) -> DataFrame:
    """Publish the fifteen tables and the quarantine in one commit, and return counts of source and excluded rows."""
    results = _validate_exports(warehouse.spark, exports)
    tables = {name: result.kept for name, result in results.items()}
    warehouse.publish(
        {
            **tables,
            QUARANTINE: union_by_name(result.rejected for result in results.values()),
        }
    )
    schema = ", ".join(
        ["table_name string", *(f"{name} bigint" for name in _COUNT_EXPRESSIONS)]
    )
    return literal_rows(
        warehouse.spark,
        schema,
        [(name, *result.counts) for name, result in results.items()],
    )


def clean_exports(spark: SparkSession, exports: Tables) -> dict[str, DataFrame]:
    """Return the fifteen tables that ``import_exports`` would publish."""
    return {
        name: result.kept for name, result in _validate_exports(spark, exports).items()
    }


def _validate_exports(
    spark: SparkSession, exports: Tables
) -> dict[str, _ValidationResult]:
    results: dict[str, _ValidationResult] = {}
    for level in dependency_levels():
        level_results = run_concurrently(
            spark,
            lambda table: _validate_rows(
                exported_rows(exports, table.name), table, results
            ),
            level,
        )
        results |= {table.name: result for table, result in zip(level, level_results)}
    return results


def _validate_rows(
    source_df: DataFrame, table: Table, parent_results: dict[str, _ValidationResult]
) -> _ValidationResult:
    def check_foreign_key(df: DataFrame, fk: ForeignKey) -> DataFrame:
        # A self-referencing foreign key is declared last, so the other checks have already identified the valid rows.
        parent_df = (
            df.filter("reason IS NULL")
            if fk.parent == table.name
            else parent_results[fk.parent].kept
        )
        is_orphan = col(ORPHAN)
        if fk.on_delete == SET_NULL:
            flagged_df = flag_unmatched(
                df, source_df, select_parent_keys(parent_df, fk), ORPHAN
            )
            updates = {column: when(~is_orphan, col(column)) for column in fk.columns}
            updates["cleared"] = col("cleared") | is_orphan
        else:
            flagged_df = flag_orphans(df, parent_df, fk, ORPHAN)
            updates = {"reason": coalesce("reason", when(is_orphan, ORPHAN))}
        return flagged_df.withColumns(updates).drop(ORPHAN)

    has_null_key = any_null(table.key)
    initial_status = {"reason": when(has_null_key, NULL_KEY), "cleared": lit(False)}
    validated_df = source_df.select(*table.columns, lit(1).alias("copies")).withColumns(
        initial_status
    )
    foreign_keys = table.foreign_keys
    if table.key_size > 1:
        identifying_fk, *foreign_keys = foreign_keys
        deduplicated_df = _deduplicate_by_key(
            source_df,
            table,
            select_parent_keys(
                parent_results[identifying_fk.parent].kept, identifying_fk
            ),
        )
        validated_df = deduplicated_df.withColumn("cleared", lit(False)).unionByName(
            validated_df.filter(has_null_key)
        )
    validated_df = reduce(check_foreign_key, foreign_keys, validated_df)

    validated_df, counts = materialize_with_metric(
        validated_df, expr(f"array({', '.join(_COUNT_EXPRESSIONS.values())})")
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        lit(table.name).alias("table_name"),
        "reason",
        to_json(struct(*table.columns)).alias("row"),
    )
    return _ValidationResult(
        validated_df.filter("reason IS NULL").select(*table.columns),
        rejected_df,
        tuple(counts),
    )


def _deduplicate_by_key(
    df: DataFrame, table: Table, parent_keys_df: DataFrame
) -> DataFrame:
    """Return one row per non-null key: its model columns, ``copies`` count, and a ``reason`` if its parent is missing.

    The parent key is a prefix of the composite key, so one shuffle serves both the aggregation and the join.
    """
    precedence = -col("entry_no") if "entry_no" in df.columns else col("received_at")
    agg_exprs = [
        max_by(column, precedence).alias(column)
        for column in table.columns[table.key_size :]
    ]
    return (
        repartition_by_row_count(
            df.filter(~any_null(table.key)),
            df.count() + parent_keys_df.count(),
            *parent_keys_df.columns,
        )
        .groupBy(*table.key)
        .agg(*agg_exprs, count("*").alias("copies"))
        .join(
            disable_broadcast(parent_keys_df.withColumn("owned", lit(True))),
            parent_keys_df.columns,
            "left",
        )
        .select(
            *table.columns,
            "copies",
            when(col("owned").isNull(), ORPHAN).alias("reason"),
        )
    )
