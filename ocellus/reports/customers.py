"""Reports on customer purchases, payment methods and warranties."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    grouping_id,
    lit,
    when,
)

from ocellus.functions.amounts import rounded_ratio
from ocellus.functions.periods import (
    REPORTING_DATE,
    age_on,
    resolve_as_of,
    quarter_label,
    truncate_to_quarter,
)
from ocellus.functions.text import extract_first_number
from ocellus.operators.joins import disable_broadcast, lookup_join
from ocellus.operators.relational import top_or_placeholder
from ocellus.reports import NO_DATA
from ocellus.sources.exports import Source, open_store
from ocellus.views import customer_details


def top_models_by_age(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    min_age: int = 30,
    max_age: int = 40,
    top_n: int | None = 3,
    placeholder: bool = True,
) -> DataFrame:
    """Return the best-selling models among customers in the given age range (inclusive) on ``as_of``.

    Products with the same model name are aggregated together.
    """
    as_of = resolve_as_of(as_of)
    store = open_store(spark, source)
    customers = customer_details(store).filter(
        age_on(lit(as_of), col("dob")).between(min_age, max_age)
    )
    model_totals = (
        lookup_join(
            store["buys_details"],
            disable_broadcast(customers),
            "cust_person_id",
            "left_semi",
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(store["product"], "product_id")
        .groupBy("model")
        .agg(F.sum("units").alias("total_purchased"))
    )
    order_by = [desc_nulls_first("total_purchased"), asc_nulls_last("model")]
    return top_or_placeholder(
        model_totals, order_by, top_n, NO_DATA, 0, placeholder=placeholder
    )


def top_payment_method(
    spark: SparkSession, source: Source, top_n: int | None = 1, placeholder: bool = True
) -> DataFrame:
    """Return the most used payment method with its exact distinct customer count."""
    store = open_store(spark, source)
    method_counts = (
        store["buys_details"]
        .groupBy("cust_person_id", "payment_method")
        .count()
        .join(store["customer"].select("cust_person_id"), "cust_person_id")
        .groupBy("payment_method")
        .agg(
            F.sum("count").alias("usage_count"), count("*").alias("distinct_customers")
        )
    )
    order_by = [desc("usage_count"), asc_nulls_last("payment_method")]
    return top_or_placeholder(
        method_counts, order_by, top_n, NO_DATA, 0, 0, placeholder=placeholder
    )


def warranty_rollup(
    spark: SparkSession, source: Source, placeholder: bool = True
) -> DataFrame:
    """Roll up the count of purchases under warranty and their average warranty length by quarter and status.

    The grand total comes first and each quarter ends with its subtotal. Warranty length is the first
    number in ``period``, regardless of its unit.
    """
    store = open_store(spark, source)
    purchase_counts = (
        lookup_join(store["buys_details"], store["warranty"], "warr_no")
        .groupBy(truncate_to_quarter("buy_date").alias("quarter"), "status", "period")
        .agg(count("*").alias("purchases"))
        .withColumn("months", extract_first_number("period", 9))
    )
    weight = when(col("months").isNotNull(), col("purchases").cast("decimal(20,0)"))
    rollup = (
        purchase_counts.withColumn("year_quarter", quarter_label("quarter", " "))
        .rollup("year_quarter", "status")
        .agg(
            F.sum("purchases").alias("warranty_count"),
            rounded_ratio(F.sum(weight * col("months")), F.sum(weight)).alias(
                "avg_warranty_months"
            ),
            grouping_id().alias("level"),
        )
    )
    order_by = [asc_nulls_first("year_quarter"), asc_nulls_last("status"), "level"]
    return top_or_placeholder(
        rollup, order_by, None, NO_DATA, NO_DATA, 0, 0, 0, placeholder=placeholder
    ).drop("level")
