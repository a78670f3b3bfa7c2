"""Incremental upserts of the purchase feed and refreshes of its aggregates.

The tables are partitioned by purchase month, and each batch overwrites only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from ocellus.functions.amounts import sum_money, total
from ocellus.functions.periods import month_label, truncate_to_month
from ocellus.model import TABLES
from ocellus.sources.warehouse import Warehouse, Write

PURCHASES_TABLE = "current_purchases"
MONTHLY_SALES_TABLE = "monthly_product_sales"

_LAST_RUN = f"{MONTHLY_SALES_TABLE}.last_run"


def collect_distinct_months(df: DataFrame, date_column: str) -> list[str]:
    """Return the sorted distinct month labels of a column. Only one row per month is collected to the driver."""
    months = df.select(truncate_to_month(date_column).alias("month")).distinct()
    return sorted(label for (label,) in months.select(month_label("month")).collect())


def merge_purchases(
    warehouse: Warehouse, batch: DataFrame, table: str = PURCHASES_TABLE
) -> list[str]:
    """Upsert purchases into a table with one row per key and return the months that were overwritten.

    Keeps the most recently received row for each key, along with ``first_received_at``. The merge
    is idempotent and independent of batch order.
    """
    key_columns = TABLES["buys_details"].key
    months = collect_distinct_months(batch, "buy_date")
    versions = batch.withColumn("first_received_at", col("received_at"))
    if table in warehouse:
        versions = versions.unionByName(warehouse.read(table, months))
    merged = (
        versions.groupBy(*key_columns)
        .agg(
            max_by(struct(*batch.drop(*key_columns).columns), "received_at").alias(
                "latest"
            ),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select(*key_columns, "latest.*", "first_received_at")
    )
    warehouse.publish({table: Write(merged, month_label("buy_date"), replaces=months)})
    return months


def refresh_monthly_sales(warehouse: Warehouse, batch: DataFrame, run_id: int) -> None:
    """Incrementally refresh ``monthly_product_sales`` with new, late-arriving and corrected purchases.

    Run IDs must be increasing. Completed runs are skipped, and failed runs can be retried.
    """
    if _LAST_RUN in warehouse.notes and run_id <= warehouse.notes[_LAST_RUN]:
        return
    months = merge_purchases(warehouse, batch)
    summary = (
        warehouse.read(PURCHASES_TABLE, months)
        .groupBy(truncate_to_month("buy_date").alias("month"), "product_id")
        .agg(
            count("*").alias("purchases"),
            total("quantity").alias("units"),
            sum_money("total_sale_value").alias("billed"),
        )
        .select(
            month_label("month").alias("year_month"),
            "product_id",
            "purchases",
            "units",
            "billed",
        )
        .withColumn("written_in_run", lit(run_id))
    )
    warehouse.publish(
        {MONTHLY_SALES_TABLE: Write(summary, col("year_month"), replaces=months)},
        {_LAST_RUN: run_id},
    )
