"""Supplier delivery listings and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    lit,
    month,
    nullif,
    quarter,
    year,
)

from ocellus.functions.amounts import zero_if_null, rounded_ratio, total
from ocellus.functions.periods import truncate_to_month
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import with_placeholder_if_empty
from ocellus.reports import NO_DATA
from ocellus.sources.exports import Source, open_store
from ocellus.views import stock_movements


def stock_movement_log(spark: SparkSession, source: Source) -> DataFrame:
    """Combine all deliveries and purchases into a single stock movement log."""
    store = open_store(spark, source)
    return stock_movements(store["supplies_details"], store["buys_details"])


def product_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return every product with its delivery count and mean unit cost."""
    store = open_store(spark, source)
    mean_cost = rounded_ratio(F.sum("unit_cost"), count("unit_cost")).alias("mean_cost")
    costs = (
        store["supplies_details"]
        .groupBy("product_id")
        .agg(count("*").alias("deliveries"), mean_cost)
    )
    with_costs = store["product"].join(costs, "product_id", "left")
    return with_costs.select(
        "product_id",
        "price",
        zero_if_null("deliveries").alias("deliveries"),
        "mean_cost",
    )


def delivery_markups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ratio of list price to unit cost for each delivery, or null if the cost is zero."""
    store = open_store(spark, source)
    markup = col("price").cast("double") / nullif("unit_cost", lit(0))
    with_prices = lookup_join(store["supplies_details"], store["product"], "product_id")
    return with_prices.select(
        "supplier_id", "product_id", "supply_date", markup.alias("markup")
    )


def products_priced_below_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return products listed below their lowest unit cost, or a ``No data`` row if there are none."""
    store = open_store(spark, source)
    costs = (
        store["supplies_details"]
        .groupBy("product_id")
        .agg(F.min("unit_cost").alias("lowest_cost"))
    )
    below_cost = (
        store["product"].join(costs, "product_id").filter("price < lowest_cost")
    )
    return with_placeholder_if_empty(
        below_cost.select("product_id", "model", "price", "lowest_cost"),
        0,
        NO_DATA,
        0,
        0,
    )


def oversold_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return product-months with more units sold than supplied, excluding those with no deliveries."""
    store = open_store(spark, source)

    def sum_units_by_month(table: str, date_col: str, output_col: str) -> DataFrame:
        by_month = store[table].groupBy(
            "product_id", truncate_to_month(date_col).alias("month_start")
        )
        return by_month.agg(total("quantity").alias(output_col))

    sold = sum_units_by_month("buys_details", "buy_date", "sold")
    supplied = sum_units_by_month("supplies_details", "supply_date", "supplied")
    return sold.join(supplied, ["product_id", "month_start"]).filter("sold > supplied")


def deliveries_by_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Sum delivered units by numeric year, quarter and month, for pivoting."""
    supply_date = col("supply_date")
    date_parts = [
        year(supply_date).alias("year"),
        quarter(supply_date).alias("quarter"),
        month(supply_date).alias("month"),
    ]
    return (
        open_store(spark, source)["supplies_details"]
        .groupBy(*date_parts)
        .agg(total("quantity").alias("units"))
    )


def deliveries_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up delivered units by supplier and year (level 0), by supplier (1) and overall (2)."""
    deliveries = open_store(spark, source)["supplies_details"].withColumn(
        "year", year("supply_date")
    )
    yearly_units = deliveries.groupBy("supplier_id", "year").agg(
        F.sum("quantity").alias("units")
    )
    rollup = yearly_units.rollup("supplier_id", "year")
    return rollup.agg(
        bit_count(grouping_id()).alias("level"), total("units").alias("units")
    )
