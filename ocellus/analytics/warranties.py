"""Warranty refund exposure and claim rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    when,
)

from ocellus.functions.amounts import sum_money, safe_divide
from ocellus.functions.periods import truncate_to_month
from ocellus.functions.text import extract_first_number, normalize_text
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import first_per_group
from ocellus.sources.exports import Source, Tables, open_store
from ocellus.sources.scratch import materialize


def get_started_warranties(store: Tables) -> DataFrame:
    """Return warranties linked to a purchase, with the ``buy_date`` and ``product_id`` of the earliest purchase."""
    covered_purchases = (
        store["buys_details"]
        .select("warr_no", "buy_date", "product_id")
        .filter(col("warr_no").isNotNull())
    )
    return first_per_group(
        covered_purchases, ["warr_no"], "buy_date", "product_id"
    ).join(store["warranty"], "warr_no")


def is_claimed() -> Column:
    """Return whether the status is ``claimed`` after normalizing case and whitespace, or null if it is null."""
    return normalize_text("status") == "claimed"


def warranty_exposure_by_month(
    spark: SparkSession,
    source: Source,
    first: date = date(2022, 1, 1),
    last: date = date(2027, 12, 1),
) -> DataFrame:
    """Compute active warranties and refund exposure by brand at each month start from ``first`` to ``last``.

    Coverage starts on the earliest purchase date. Its length in months is the first number in ``period``.
    """
    store = open_store(spark, source)
    expiry_date = add_months("buy_date", extract_first_number("period", 4).cast("int"))
    first_month = date_add(last_day(date_sub("buy_date", 1)), 1)
    # Pre-aggregate warranties with the same coverage period before exploding to one row per month.
    coverage_periods = (
        lookup_join(
            get_started_warranties(store), store["product"], "product_id", "left"
        )
        .groupBy(
            "brand",
            first_month.alias("first_month"),
            truncate_to_month(date_sub(expiry_date, 1)).alias("last_month"),
        )
        .agg(count("*").alias("warranties"), F.sum("refund_amt").alias("refunds"))
    )
    start = greatest("first_month", truncate_to_month(lit(first)))
    stop = least("last_month", lit(last))
    in_range = col("last_month").isNotNull() & (start <= stop)
    months = when(in_range, sequence(start, stop, expr("INTERVAL 1 MONTH")))
    return (
        coverage_periods.withColumn("month_start", explode(months))
        .groupBy("month_start", "brand")
        .agg(
            F.sum("warranties").alias("in_force"),
            sum_money("refunds").alias("refund_exposure"),
        )
    )


def warranty_claim_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute claim rates and refunds by brand and material, including each rate's ratio to the overall rate."""
    store = open_store(spark, source)
    claim_totals = materialize(
        lookup_join(get_started_warranties(store), store["product"], "product_id")
        .groupBy("brand", "material")
        .agg(
            count("*").alias("warranty_count"),
            count_if(is_claimed()).alias("claims"),
            sum_money(when(is_claimed(), col("refund_amt"))).alias("refunds"),
        )
    )
    claim_rate = safe_divide("claims", "warranty_count")
    overall_rate = claim_totals.agg(
        safe_divide(F.sum("claims"), F.sum("warranty_count"))
    ).scalar()
    return claim_totals.select(
        "brand",
        "material",
        "warranty_count",
        "claims",
        claim_rate.alias("claim_rate"),
        safe_divide(claim_rate, overall_rate).alias("rate_vs_overall"),
        "refunds",
    )
