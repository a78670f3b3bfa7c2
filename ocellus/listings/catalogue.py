"""Product catalogue listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    regexp_extract,
    when,
)

from ocellus.functions.amounts import list_value, sum_money, rounded_ratio, total
from ocellus.functions.text import normalize_text
from ocellus.operators.relational import global_aggregate, top_in_rankings
from ocellus.sources.exports import Source, open_store
from ocellus.views import units_per_product


def product_catalogue(spark: SparkSession, source: Source) -> DataFrame:
    """Return every product with all its attributes."""
    return open_store(spark, source)["product"]


def price_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the title and list price for each product's price tag."""
    title = concat_ws(" ", "brand", "model", "color").alias("title")
    return product_catalogue(spark, source).select(
        "product_id", title, col("price").alias("list_price")
    )


def price_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return products sorted by brand, then by descending price."""
    products_df = product_catalogue(spark, source).select(
        "brand", "price", "product_id", "model"
    )
    return products_df.orderBy(
        asc_nulls_last("brand"), desc_nulls_last("price"), "product_id"
    )


def category_range(
    spark: SparkSession, source: Source, pattern: str = "%sunglasses%"
) -> DataFrame:
    """Return products whose category matches a case-insensitive LIKE pattern."""
    matching_df = product_catalogue(spark, source).filter(
        col("category").ilike(pattern)
    )
    return matching_df.select("product_id", "model", "category")


def price_tiers(
    spark: SparkSession, source: Source, mid_from: int = 100, top_from: int = 300
) -> DataFrame:
    """Assign each product a price tier: ``entry``, ``mid``, ``top``, or ``unpriced`` if it has no positive price."""
    price = col("price")
    tier = (
        when(price >= top_from, "top")
        .when(price >= mid_from, "mid")
        .when(price > 0, "entry")
    )
    return product_catalogue(spark, source).select(
        "product_id", "price", tier.otherwise("unpriced").alias("tier")
    )


def products_above_mean_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return products priced above the mean list price."""
    products_df = product_catalogue(spark, source).select(
        "product_id", "model", "price"
    )
    return products_df.filter(
        col("price")
        > products_df.agg(avg(col("price").cast("decimal(22,14)"))).scalar()
    )


def price_extremes_per_brand(
    spark: SparkSession, source: Source, top_n: int = 3
) -> DataFrame:
    """Return each brand's ``top_n`` highest-priced (``dearest``) and lowest-priced (``cheapest``) products."""
    priced_df = (
        product_catalogue(spark, source)
        .filter("price > 0")
        .select("brand", "product_id", "price")
    )
    rankings = {
        "dearest": [desc("price"), "product_id"],
        "cheapest": ["price", "product_id"],
    }
    return top_in_rankings(priced_df, ["brand"], rankings, top_n)


def brand_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Count products and distinct spellings per normalized (lowercased and trimmed) brand name."""
    grouped_by_brand = product_catalogue(spark, source).groupBy(
        normalize_text("brand").alias("plain_brand")
    )
    return grouped_by_brand.agg(
        count("*").alias("products"), count_distinct("brand").alias("spellings")
    )


def frame_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each product's size into ``millimetres``; null unless it is an integer with an optional ``mm`` suffix."""
    digits = regexp_extract("size_mm", r"\A([0-9]+)( ?mm)?\z", 1)
    return product_catalogue(spark, source).select(
        "product_id", "size_mm", digits.try_cast("int").alias("millimetres")
    )


def best_selling_products(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by units sold."""
    units_sold_df = (
        open_store(spark, source)["buys_details"]
        .groupBy("product_id")
        .agg(total("quantity").alias("units"))
    )
    return units_sold_df.orderBy(desc("units"), "product_id").limit(top_n)


def buyers_per_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of distinct buyers per product."""
    purchases_df = open_store(spark, source)["buys_details"]
    return purchases_df.groupBy("product_id").agg(
        count_distinct("cust_person_id").alias("buyers")
    )


def often_returned_products(
    spark: SparkSession, source: Source, min_percent: float = 1
) -> DataFrame:
    """Find products for which at least ``min_percent`` percent of the purchase rows are returns."""
    return (
        open_store(spark, source)["buys_details"]
        .groupBy("product_id")
        .agg(
            count("*").alias("purchases"),
            count_if(col("quantity") < 0).alias("returned"),
        )
        .filter(col("returned") * 100 >= col("purchases") * min_percent)
    )


def category_revenue_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's revenue at list price and its percentage of the total."""
    store = open_store(spark, source)
    units_sold_df = units_per_product(store).join(store["product"], "product_id")
    category_revenue_df = units_sold_df.groupBy("category").agg(
        sum_money(list_value("units")).alias("revenue")
    )
    revenue_share = rounded_ratio(
        col("revenue") * 100, global_aggregate(category_revenue_df, F.sum("revenue"))
    )
    return category_revenue_df.withColumn("pct_of_total", revenue_share)
