"""Derived tables shared by reports, analyses, streaming jobs and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from ocellus.functions.periods import truncate_to_month
from ocellus.model import TABLES
from ocellus.operators.joins import repartition_by_row_count
from ocellus.operators.relational import union_by_name
from ocellus.sources.exports import ModelView, Tables, exported_rows


def latest_versions(exports: Tables, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a detail feed, keeping the most recently received row for each business key.

    If ``by`` lists some or all key columns, the feed is first repartitioned on them to bound task size.
    """
    feed = exports[name]
    key_columns = TABLES[name].key
    latest_values = [
        max_by(column, "received_at").alias(column)
        for column in feed.drop(*key_columns).columns
    ]
    return (
        (repartition_by_row_count(feed, feed.count(), *by) if by else feed)
        .groupBy(*key_columns)
        .agg(*latest_values)
    )


def units_per_product(store: Tables) -> DataFrame:
    """Return ``units`` sold per product. Pre-aggregating prevents best sellers from skewing downstream joins."""
    return (
        store["buys_details"]
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )


def monthly_units(purchases: DataFrame) -> DataFrame:
    """Return ``units`` sold per product and ``month``."""
    return purchases.groupBy(
        "product_id", truncate_to_month("buy_date").alias("month")
    ).agg(F.sum("quantity").alias("units"))


def customer_details(store: Tables) -> DataFrame:
    """Return each customer's person record, keyed by ``cust_person_id``."""
    persons = store["person"].withColumnRenamed("person_id", "cust_person_id")
    if isinstance(store, ModelView):
        # Both tables come from the same export, so a filter can replace the join.
        return exported_rows(store.exports, "customer").select(*persons.columns)
    return persons.join(store["customer"], "cust_person_id", "left_semi")


def stock_movements(deliveries: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union deliveries (``units_in``) and purchases (``units_out``), with ``product_id`` and ``stock_date``.

    The inputs may be batch or streaming DataFrames.
    """
    return union_by_name(
        [
            deliveries.selectExpr(
                "product_id", "supply_date AS stock_date", "quantity AS units_in"
            ),
            purchases.selectExpr(
                "product_id", "buy_date AS stock_date", "quantity AS units_out"
            ),
        ]
    )
