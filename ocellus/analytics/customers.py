"""Customer profiles, RFM scores and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    datediff,
    first,
    lit,
    struct,
    when,
)

from ocellus.functions.amounts import (
    MONEY_TOTAL_TYPE,
    sum_money,
    zero_if_null,
    safe_divide,
)
from ocellus.functions.periods import (
    REPORTING_DATE,
    month_label,
    month_number,
    truncate_to_month,
    resolve_as_of,
)
from ocellus.operators.joins import lookup_join
from ocellus.operators.ordered import values_at_ranks
from ocellus.sources.exports import Source, Tables, open_store
from ocellus.sources.scratch import materialize

SCORE_LEVELS = 5


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize purchases, favourite brand, warranties and prescriptions for each customer, active or not.

    The favourite brand is the one with the most purchases. Ties go to the first brand by name.
    """
    store = open_store(spark, source)
    purchases = store["buys_details"]
    brand_rank_key = when(col("brand").isNotNull(), struct(-col("purchases"), "brand"))
    purchase_stats = (
        lookup_join(purchases, store["product"], "product_id", "left")
        .groupBy("cust_person_id", "brand")
        .agg(
            count("*").alias("purchases"),
            F.sum("total_sale_value").alias("billed"),
            F.min("buy_date").alias("first_purchase"),
            F.max("buy_date").alias("last_purchase"),
        )
        .groupBy("cust_person_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("billed").alias("billed"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            F.min(brand_rank_key).getField("brand").alias("favourite_brand"),
        )
    )
    active_warranties = store["warranty"].filter("status = 'Active'")
    warranty_stats = (
        lookup_join(
            purchases.select("cust_person_id", "warr_no").distinct(),
            active_warranties,
            "warr_no",
        )
        .groupBy("cust_person_id")
        .agg(count("*").alias("active_warranties"))
    )
    prescription_stats = (
        store["prescription"]
        .groupBy("cust_person_id")
        .agg(
            count("*").alias("prescription_count"),
            F.max("issue_date").alias("last_prescription"),
        )
    )
    profile = store["customer"]
    for stats in (purchase_stats, warranty_stats, prescription_stats):
        profile = profile.join(stats, "cust_person_id", "left")
    return profile.select(
        "cust_person_id",
        zero_if_null("purchases").alias("purchases"),
        zero_if_null("billed").cast(MONEY_TOTAL_TYPE).alias("billed"),
        "first_purchase",
        "last_purchase",
        "favourite_brand",
        zero_if_null("active_warranties").alias("active_warranties"),
        zero_if_null("prescription_count").alias("prescription_count"),
        "last_prescription",
    )


def compute_rfm_metrics(store: Tables, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, distinct purchase days and billed value before ``as_of``."""
    return (
        store["buys_details"]
        .filter(col("buy_date") < as_of)
        .groupBy("cust_person_id")
        .agg(
            datediff(lit(as_of), F.max("buy_date")).alias("recency_days"),
            count_distinct("buy_date").alias("visits"),
            sum_money("total_sale_value").alias("billed"),
        )
        .join(store["customer"].select("cust_person_id"), "cust_person_id")
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Score each buyer by exact quintile, from 1 (worst) to 5, on recency, frequency and monetary value.

    Scores depend on the fraction of buyers who rank strictly lower, so ties get the same score.
    This needs only four cut points per metric and avoids sorting the customers.
    """
    as_of = resolve_as_of(as_of)
    rfm_metrics = materialize(compute_rfm_metrics(open_store(spark, source), as_of))
    score_inputs = {
        "r_score": -col("recency_days"),
        "f_score": col("visits"),
        "m_score": col("billed"),
    }
    values = rfm_metrics.select(
        *[
            metric.cast(MONEY_TOTAL_TYPE).alias(name)
            for name, metric in score_inputs.items()
        ]
    )
    histogram = (
        values.unpivot([], list(score_inputs), "group", "value")
        .groupBy("group", "value")
        .count()
    )

    def get_quintile_ranks(row_count: Column) -> list[Column]:
        return [
            ceil(row_count * level / SCORE_LEVELS) for level in range(1, SCORE_LEVELS)
        ]

    cut_points = values_at_ranks(
        histogram, get_quintile_ranks, block_width=100
    ).collect()

    def compute_score(name: str) -> Column:
        return sum(
            (
                (score_inputs[name] > cut.value).cast("int")
                for cut in cut_points
                if cut.group == name
            ),
            lit(1),
        )

    return rfm_metrics.withColumns({name: compute_score(name) for name in score_inputs})


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly active buyers, retention and billed value for each cohort, by first purchase month."""
    cohort_activity = (
        open_store(spark, source)["buys_details"]
        .groupBy("cust_person_id", truncate_to_month("buy_date").alias("month"))
        .agg(F.sum("total_sale_value").alias("billed"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("cust_person_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_buyers"), sum_money("billed").alias("billed"))
        .withColumn(
            "cohort_size",
            first("active_buyers").over(Window.partitionBy("cohort").orderBy("month")),
        )
    )
    return cohort_activity.select(
        month_label("cohort").alias("cohort_month"),
        (month_number("month") - month_number("cohort")).alias("months_since"),
        "cohort_size",
        "active_buyers",
        safe_divide("active_buyers", "cohort_size").alias("retention"),
        "billed",
    )
