"""Approximate aggregations that accept a bounded error in exchange for sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from ocellus.functions.periods import (
    month_label,
    truncate_to_month,
    quarter_label,
    truncate_to_quarter,
)
from ocellus.operators.joins import lookup_join
from ocellus.sources.exports import Source, Tables, open_store
from ocellus.sources.warehouse import Warehouse

# HyperLogLog with 2**14 registers: about 8 KiB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _get_purchases_with_products(store: Tables) -> DataFrame:
    return lookup_join(store["buys_details"], store["product"], "product_id")


def reach_summaries(store: Tables) -> DataFrame:
    """Return the purchase count and a mergeable HyperLogLog sketch of buyers per month and brand."""
    return (
        _get_purchases_with_products(store)
        .groupBy(truncate_to_month("buy_date").alias("month"), "brand")
        .agg(
            count("*").alias("purchases"),
            hll_sketch_agg("cust_person_id", SKETCH_PRECISION).alias("buyers"),
        )
        .select(
            month_label("month").alias("year_month"), "brand", "purchases", "buyers"
        )
    )


def merge_reach_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate purchases and estimated buyers by month and brand (level 0), month (1), brand (2) and overall (3)."""
    return (
        summaries.cube("year_month", "brand")
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("purchases").alias("purchases"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
        .select("level", "year_month", "brand", "purchases", "buyers_estimate")
    )


def approx_customer_reach(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by month and brand, with all subtotals.

    Purchases are scanned once to build the ``reach_summaries`` table; all levels are aggregated from it.
    """
    warehouse = Warehouse(spark, output)
    warehouse.publish({"reach_summaries": reach_summaries(open_store(spark, source))})
    return merge_reach_summaries(warehouse["reach_summaries"])


def approx_purchase_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of billed value per quarter and category."""
    # Spark's quantile sketch stores doubles. Integer cents lose no precision, so each result is an observed value.
    cents = (col("total_sale_value") * 100).cast("bigint")
    group_quantiles = (
        _get_purchases_with_products(open_store(spark, source))
        .filter(col("total_sale_value").isNotNull())
        .groupBy(truncate_to_quarter("buy_date").alias("quarter"), "category")
        .agg(
            count("*").alias("value_count"),
            percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "cents"
            ),
        )
    )
    quantile_columns = [
        (col("cents")[index].cast("decimal(10,0)") / 100)
        .cast("decimal(10,2)")
        .alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return group_quantiles.select(
        quarter_label("quarter").alias("quarter_label"),
        "category",
        "value_count",
        *quantile_columns,
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, min_percent: float = 1
) -> DataFrame:
    """Return the products that account for at least ``min_percent`` of their brand's purchases.

    This implementation returns exact counts. Aggregating by product first is cheaper than a heavy-hitter
    sketch, which would need a brand lookup for every purchase.
    """
    store = open_store(spark, source)
    product_brands = (
        store["product"].select("product_id", "brand").filter(col("brand").isNotNull())
    )
    product_counts = (
        store["buys_details"]
        .groupBy("product_id")
        .count()
        .join(product_brands, "product_id")
    )
    brand_totals = product_counts.groupBy("brand").agg(
        F.sum("count").alias("brand_purchases")
    )
    return (
        lookup_join(product_counts, brand_totals, "brand")
        .filter(col("count") * 100 >= col("brand_purchases") * min_percent)
        .select(
            "brand",
            "product_id",
            "brand_purchases",
            col("count").alias("purchases_estimate"),
        )
    )
