"""Run the full lifecycle of a store's tables from a single entry point."""

from __future__ import annotations

from collections import ChainMap
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ocellus.changes.script import change_model_tables
from ocellus.functions.amounts import sum_money
from ocellus.functions.periods import REPORTING_DATE, resolve_as_of
from ocellus.model import TABLES
from ocellus.operators.joins import disable_broadcast
from ocellus.plans.loading import load_tables, table_totals
from ocellus.plans.reporting import report_digest, save_reports
from ocellus.sources.catalog import CatalogWarehouse, IncompleteDropError
from ocellus.sources.exports import Source, open_exports
from ocellus.sources.warehouse import Warehouse


def store_lifecycle(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = REPORTING_DATE,
    namespace: str | None = None,
) -> DataFrame:
    """Create the tables, load ``load_rows``, run reports, apply the change script, rerun reports and drop the tables.

    Loaded tables are stored in the new catalog namespace ``namespace`` and their changed versions in
    ``<namespace>_changed``. Reports and quarantine tables remain in ``output`` after the drop. A rerun with
    the same ``output`` resumes at the first incomplete stage. If it runs in a new application without a
    metastore, the earlier tables are no longer registered in the catalog, which cannot delete their files.
    The drop then remains incomplete and raises an ``IncompleteDropError`` listing exactly those directories.

    Returns the row count and main total of every table and report, ``before`` and ``after`` the changes.
    """
    as_of = resolve_as_of(as_of)
    inputs = open_exports(spark, source)
    warehouse = CatalogWarehouse(spark, output, namespace)
    namespace = warehouse.namespace.name
    changed_namespace = f"{namespace}_changed"

    def apply_changes() -> None:
        warehouse.use(changed_namespace)
        change_model_tables(warehouse, inputs["change_log"])

    def drop_tables() -> None:
        warehouse.withdraw(TABLES)
        remaining_dirs = []
        for name in (changed_namespace, namespace):
            warehouse.use(name)
            with suppress(IncompleteDropError):
                warehouse.namespace.drop_tables()
            remaining_dirs += warehouse.namespace.unmanaged_folders()
        if remaining_dirs:
            raise IncompleteDropError(remaining_dirs)

    stages = {
        "create": warehouse.namespace.create_tables,
        "load": lambda: load_tables(inputs["load_rows"], warehouse),
        "report_before": lambda: _publish_census(warehouse, as_of, "before"),
        "change": apply_changes,
        "report_after": lambda: _publish_census(warehouse, as_of, "after"),
        "drop": drop_tables,
    }
    for name, run_stage in stages.items():
        if f"lifecycle.{name}" not in warehouse.notes:
            run_stage()
            warehouse.publish({}, {f"lifecycle.{name}": True})
    return warehouse["before/census"].union(warehouse["after/census"])


def _publish_census(warehouse: Warehouse, as_of: date, stage: str) -> None:
    # Disable broadcast: the reports run concurrently, and each would collect its own copy of these tables.
    parent_tables = {
        name: disable_broadcast(warehouse[name])
        for name in ("customer", "employee", "product", "warranty")
    }
    save_reports(ChainMap(parent_tables, warehouse), warehouse, as_of, stage)
    table_totals_df = table_totals(warehouse.spark, warehouse).select(
        "table_name", "row_count", "total_quantity"
    )
    report_totals_df = (
        report_digest(warehouse, stage)
        .groupBy(col("report").alias("object_name"))
        .agg(count("*").alias("row_count"), sum_money("measure").alias("total"))
    )
    warehouse.publish(
        {
            f"{stage}/census": report_totals_df.union(table_totals_df).select(
                lit(stage).alias("stage"), "*"
            )
        }
    )
