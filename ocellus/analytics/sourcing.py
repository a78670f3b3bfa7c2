"""Supplier cost trends and category rankings. Corrected deliveries are deduplicated to the latest version received."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    first,
    lag,
    lead,
    nvl2,
    when,
)

from ocellus.changes.updates import get_latest_updates
from ocellus.functions.amounts import safe_divide
from ocellus.functions.periods import REPORTING_DATE, resolve_as_of, quarter_start
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import top_in_rankings, top_or_placeholder
from ocellus.reports import NO_DATA
from ocellus.sources.exports import Source, Tables, open_exports
from ocellus.sources.scratch import materialize
from ocellus.views import latest_versions


def supplier_cost_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each positive unit cost with the supplier's previous and first cost for that product.

    ``new_price`` is the list price after applying the change log, and ``price_index`` is its ratio to the
    current price. ``rise_not_followed`` flags costs whose ``cost_index`` exceeds both 1 and ``price_index``.
    """
    exports = open_exports(spark, source)
    prices = (
        exports["products"]
        .join(
            get_latest_updates(exports["change_log"], ["set_price"]),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            "price",
            nvl2("set_price", "set_price.value", "price").alias("new_price"),
        )
    )
    # Window partition size is bounded because a supplier delivers a product at most once a day.
    delivery_window = Window.partitionBy("supplier_id", "product_id").orderBy(
        "supply_date"
    )
    cost = col("unit_cost")
    first_cost = col("first_cost")
    price = col("price")
    window_columns = {
        "first_cost": first(cost).over(delivery_window),
        "previous_cost": lag(cost).over(delivery_window),
        "is_latest": lead(cost).over(delivery_window).isNull(),
    }
    costs = (
        latest_versions(exports, "supplies_details")
        .filter(cost > 0)
        .withColumns(window_columns)
    )
    price_index = when(price > 0, safe_divide("new_price", price))
    cost_outpaces_price = (cost > first_cost) & (
        cost * price > col("new_price") * first_cost
    )
    return lookup_join(costs, prices, "product_id", "left").select(
        "supplier_id",
        "product_id",
        "supply_date",
        "unit_cost",
        "previous_cost",
        safe_divide(cost, first_cost).alias("cost_index"),
        "is_latest",
        "new_price",
        price_index.alias("price_index"),
        when(price_index.isNotNull(), cost_outpaces_price).alias("rise_not_followed"),
    )


def leading_suppliers(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    top_n: int = 3,
    placeholder: bool = True,
) -> DataFrame:
    """Return the top suppliers per category by units, product count and number of lowest-cost products.

    ``cheapest_count`` counts the products with two or more suppliers for which this supplier charged the lowest
    cost, including ties. Uses only deliveries with a positive quantity and cost in the four quarters before ``as_of``.
    """
    return rank_suppliers(open_exports(spark, source), as_of, top_n, placeholder)


def rank_suppliers(
    exports: Tables, as_of: date | None = None, top_n: int = 3, placeholder: bool = True
) -> DataFrame:
    """Compute ``leading_suppliers`` from exports that are already open. ``as_of`` defaults to today."""
    period_end = quarter_start(resolve_as_of(as_of))
    in_period = (col("supply_date") >= period_end.replace(year=period_end.year - 1)) & (
        col("supply_date") < period_end
    )
    supplier_products = materialize(
        latest_versions(exports, "supplies_details")
        .filter(in_period & (col("quantity") > 0) & (col("unit_cost") > 0))
        .groupBy("product_id", "supplier_id")
        .agg(F.sum("quantity").alias("units"), F.min("unit_cost").alias("cost"))
    )
    best_cost = when(count("*") > 1, F.min("cost")).alias("best_cost")
    products = (
        supplier_products.groupBy("product_id")
        .agg(best_cost)
        .join(exports["products"], "product_id")
    )
    supplier_metrics = (
        lookup_join(supplier_products, products, "product_id")
        .groupBy("category", "supplier_id")
        .agg(
            F.sum("units").alias("units"),
            count("*").alias("product_count"),
            count_if(col("cost") == col("best_cost")).alias("cheapest_count"),
        )
    )
    metric_by_flag = {
        "top_units": "units",
        "top_products": "product_count",
        "top_cheapest": "cheapest_count",
    }
    rankings = {
        flag: [desc(metric), "supplier_id"] for flag, metric in metric_by_flag.items()
    }
    top_suppliers = top_in_rankings(supplier_metrics, ["category"], rankings, top_n)
    sort_order = [asc_nulls_last("category"), "supplier_id"]
    placeholder_row = (NO_DATA, 0, 0, 0, 0, False, False, False)
    return top_or_placeholder(
        top_suppliers, sort_order, None, *placeholder_row, placeholder=placeholder
    )
