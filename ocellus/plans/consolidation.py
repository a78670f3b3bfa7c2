"""Consolidate the chain's exports and a new branch's raw rows into one persistent database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, to_json

from ocellus.model import TABLES
from ocellus.operators.joins import disable_broadcast, prefilter_keys
from ocellus.operators.relational import union_by_name
from ocellus.outcomes import CLASH
from ocellus.plans import importing, loading
from ocellus.sources.catalog import CatalogWarehouse
from ocellus.sources.exports import Source, open_exports
from ocellus.sources.scratch import materialize, scratch_scope
from ocellus.sources.warehouse import Warehouse

QUARANTINE_TABLE = "consolidation_quarantine"
COUNTS_TABLE = "consolidation_counts"


def consolidate_branch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Import the exports into the fifteen tables of a new catalog namespace, merge in the branch, and return row counts.

    The exports are cleaned as in ``import_exports``, and ``load_rows`` as in ``bulk_load``. On a key
    conflict, the existing row is kept and the branch's child rows reference it. Conflicting and rejected
    rows are written to ``consolidation_quarantine`` with their source and reason. They are recorded before
    any branch row is inserted, so a rerun with the same ``output`` only inserts the missing rows.
    """
    inputs = open_exports(spark, source)
    warehouse = CatalogWarehouse(spark, output, namespace)
    warehouse.namespace.create_tables()
    if importing.QUARANTINE not in warehouse:
        importing.import_tables(inputs, warehouse)
    branch = Warehouse(spark, f"{warehouse.root}/branch-load")
    loading.load_tables(inputs["load_rows"], branch)
    if COUNTS_TABLE not in warehouse:
        with scratch_scope(spark):
            _publish_branch_audit(branch, warehouse)
    warehouse.namespace.add_missing(branch)

    totals_df = loading.table_totals(
        spark, warehouse.namespace.tables()
    ).withColumnRenamed("row_count", "stored_rows")
    return warehouse[COUNTS_TABLE].join(totals_df, "table_name")


def _publish_branch_audit(branch: Warehouse, warehouse: Warehouse) -> None:
    def find_key_conflicts(name: str) -> DataFrame:
        incoming_df, key = branch[name], TABLES[name].key
        matched_df = incoming_df.join(
            disable_broadcast(prefilter_keys(warehouse[name], incoming_df, key)),
            key,
            "left_semi",
        )
        return matched_df.select(
            lit(name).alias("table_name"),
            to_json(struct(*TABLES[name].columns)).alias("row"),
        )

    def count_rows(store: Warehouse, count_col: str) -> DataFrame:
        return loading.table_totals(store.spark, store).select(
            "table_name", col("row_count").alias(count_col)
        )

    conflicts_df = materialize(union_by_name(map(find_key_conflicts, TABLES)))
    rejected_df = branch[loading.QUARANTINE].select(
        "table_name",
        col("outcome").alias("reason"),
        to_json(struct("row_no", "fields")).alias("row"),
    )
    quarantine_by_source = {
        "exports": warehouse[importing.QUARANTINE],
        "branch": union_by_name(
            [rejected_df, conflicts_df.withColumn("reason", lit(CLASH))]
        ),
    }
    counts_df = (
        count_rows(warehouse, "export_rows")
        .join(count_rows(branch, "branch_rows"), "table_name")
        .join(
            conflicts_df.groupBy("table_name").agg(count("*").alias("clash_rows")),
            "table_name",
            "left",
        )
        .fillna(0)
        .withColumn("branch_rows", col("branch_rows") - col("clash_rows"))
    )
    quarantine_df = union_by_name(
        df.select(lit(source).alias("source"), "*")
        for source, df in quarantine_by_source.items()
    )
    warehouse.publish({QUARANTINE_TABLE: quarantine_df, COUNTS_TABLE: counts_df})
