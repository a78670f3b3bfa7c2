"""Reports on suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first

from ocellus.functions.amounts import MONEY_TOTAL_TYPE, list_value, rounded_ratio
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import (
    relational_divide,
    global_aggregate,
    top_or_placeholder,
)
from ocellus.reports import NO_DATA
from ocellus.sources.exports import Source, open_store
from ocellus.views import units_per_product

HOUSE_BRAND = "Quorvane"


def supplier_revenue_share(
    spark: SparkSession, source: Source, top_n: int | None = 5, placeholder: bool = True
) -> DataFrame:
    """Return the top suppliers by list-price revenue, with their percentage of total attributed revenue.

    A product's full revenue is attributed to each of its suppliers. For shares that sum to the
    actual revenue, see ``supplier_revenue_allocated``.
    """
    store = open_store(spark, source)
    product_sales = units_per_product(store).join(store["product"], "product_id")
    supplier_totals = (
        lookup_join(store["supplies"].distinct(), product_sales, "product_id")
        .groupBy("supplier_id")
        .agg(
            F.sum(list_value("units")).cast(MONEY_TOTAL_TYPE).alias("supplier_revenue")
        )
        .join(store["supplier"], "supplier_id")
        .select("supplier_id", "name", "supplier_revenue")
    )
    grand_total = global_aggregate(supplier_totals, F.sum("supplier_revenue"))
    shares = supplier_totals.withColumn(
        "pct_of_total", rounded_ratio(col("supplier_revenue") * 100, grand_total)
    )
    order_by = [desc_nulls_first("supplier_revenue"), "supplier_id"]
    return top_or_placeholder(
        shares, order_by, top_n, 0, NO_DATA, 0, 0, placeholder=placeholder
    )


def suppliers_covering_all(
    spark: SparkSession, source: Source, required: DataFrame | None = None
) -> DataFrame:
    """Return suppliers that supply every ``product_id`` in ``required`` (default: all house-brand products)."""
    store = open_store(spark, source)
    if required is None:
        required = store["product"].filter(col("brand") == HOUSE_BRAND)
    suppliers = store["supplier"].select("supplier_id", "name")
    return relational_divide(
        suppliers, store["supplies"], required, key="supplier_id", item="product_id"
    )
