"""Prescription progression, sales conversion and recall analytics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    avg,
    col,
    count,
    datediff,
    desc,
    explode,
    floor,
    get,
    lit,
    sequence,
    unix_date,
)

from ocellus.functions.amounts import sum_money, zero_if_null, safe_divide
from ocellus.functions.periods import REPORTING_DATE, resolve_as_of
from ocellus.functions.text import (
    DIOPTRE_TYPE,
    is_usable_email,
    is_usable_phone,
    extract_optical_reading,
)
from ocellus.operators.joins import forward_fill, lookup_join, tiled_join
from ocellus.operators.ordered import with_previous
from ocellus.operators.relational import first_per_group, union_by_name
from ocellus.sources.exports import Source, open_exports, open_store
from ocellus.sources.scratch import materialize

# Attribution window: maximum number of days between a prescription and a follow-up purchase.
FOLLOW_UP_DAYS = 30

RECALL_MONTHS = 24

_DAYS_PER_BIN = 8


def dated(prescriptions: DataFrame) -> DataFrame:
    """Return prescriptions with a non-null customer ID and issue date."""
    return prescriptions.filter("cust_person_id IS NOT NULL AND issue_date IS NOT NULL")


def join_follow_up_purchases(
    prescriptions: DataFrame, purchases: DataFrame, tile_size: int = 1024
) -> DataFrame:
    """Join each prescription to the customer's purchases within the follow-up period.

    Uses a range join keyed on customer and date bin. Bins with over ``tile_size`` rows on either side are tiled.
    """
    issue_day = unix_date("issue_date")
    join_keys = ["cust_person_id", "bin"]
    bins = sequence(
        floor(issue_day / _DAYS_PER_BIN),
        floor((issue_day + FOLLOW_UP_DAYS) / _DAYS_PER_BIN),
    )
    binned_prescriptions = prescriptions.withColumn("bin", explode(bins))
    binned_purchases = purchases.withColumn(
        "bin", floor(unix_date("buy_date") / _DAYS_PER_BIN)
    )
    counts = (
        union_by_name([binned_prescriptions, binned_purchases])
        .groupBy(*join_keys)
        .agg(array(count("issue_date"), count("buy_date")).alias("rows"))
    )
    bin_sizes = materialize(
        counts.filter(array_min("rows") > 0).select(
            *join_keys, array_max("rows").alias("size")
        )
    )
    pairs = tiled_join(
        lookup_join(binned_prescriptions, bin_sizes, join_keys),
        lookup_join(binned_purchases, bin_sizes, join_keys),
        join_keys,
        "size",
        tile_size,
    )
    return pairs.filter(
        datediff("buy_date", "issue_date").between(0, FOLLOW_UP_DAYS)
    ).drop("bin")


def prescription_progression(spark: SparkSession, source: Source) -> DataFrame:
    """Return the readings per prescription and eye, with the change since the customer's previous reading.

    ``equivalent`` is the spherical equivalent: the sphere plus half the cylinder. Rows without a
    parseable sphere value are dropped.
    """
    eye_details = dated(open_store(spark, source)["prescription"]).unpivot(
        ["prescription_id", "cust_person_id", "issue_date"],
        [col("left_details").alias("left"), col("right_details").alias("right")],
        "eye",
        "details",
    )
    # Materialize to avoid parsing the text twice, since the sort samples its input first.
    readings = materialize(
        eye_details.withColumn("sphere", extract_optical_reading("details", "SPH"))
        .filter(col("sphere").isNotNull())
        .withColumn(
            "cylinder",
            zero_if_null(extract_optical_reading("details", "CYL")).cast(DIOPTRE_TYPE),
        )
        .withColumn(
            "equivalent", (col("sphere") + col("cylinder") / 2).cast(DIOPTRE_TYPE)
        )
        .drop("details")
    )
    readings_with_previous = with_previous(
        readings,
        ["cust_person_id", "eye"],
        ["issue_date", "prescription_id"],
        ["issue_date", "equivalent"],
    )
    return readings_with_previous.select(
        "prescription_id",
        "eye",
        "cust_person_id",
        "sphere",
        "cylinder",
        "equivalent",
        datediff("issue_date", "previous.issue_date").alias("days_since"),
        (col("equivalent") - col("previous.equivalent"))
        .cast(DIOPTRE_TYPE)
        .alias("equivalent_change"),
    )


def prescription_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each optometrist's 30-day prescription conversion rate and mean days to purchase.

    A sale is attributed only to the customer's latest prescription, with ties broken by highest ID.
    """
    store = open_store(spark, source)
    prescriptions = dated(store["prescription"])
    daily_prescriptions = first_per_group(
        prescriptions, ["cust_person_id", "issue_date"], desc("prescription_id")
    ).selectExpr(
        "cust_person_id", "issue_date AS buy_date", "issue_date", "opti_emp_person_id"
    )
    daily_sales = (
        store["buys_details"]
        .filter("quantity > 0")
        .groupBy("cust_person_id", "buy_date")
        .agg(F.sum("total_sale_value").alias("billed"))
    )
    conversions = (
        forward_fill(daily_sales, daily_prescriptions, ["cust_person_id"], "buy_date")
        .withColumn("days", datediff("buy_date", "issue_date"))
        .filter(col("days") <= FOLLOW_UP_DAYS)
        .groupBy("cust_person_id", "issue_date", "opti_emp_person_id")
        .agg(F.min("days").alias("days"), F.sum("billed").alias("billed"))
    )
    return (
        union_by_name(
            [prescriptions.select("opti_emp_person_id", "prescription_id"), conversions]
        )
        .groupBy("opti_emp_person_id")
        .agg(
            count("prescription_id").alias("prescription_count"),
            count("days").alias("converted"),
            safe_divide(count("days"), count("prescription_id")).alias(
                "conversion_rate"
            ),
            avg("days").alias("mean_days_to_buy"),
            sum_money("billed").alias("billed"),
        )
    )


def prescription_recall_list(
    spark: SparkSession, source: Source, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Return customers whose last eye test is at least two years old, with their first usable phone and email."""
    as_of = resolve_as_of(as_of)
    exports = open_exports(spark, source)
    latest_prescriptions = first_per_group(
        dated(exports["prescriptions"]),
        ["cust_person_id"],
        desc("issue_date"),
        desc("prescription_id"),
    )
    due_for_recall = latest_prescriptions.filter(
        col("issue_date") <= add_months(lit(as_of), -RECALL_MONTHS)
    )
    customers = (
        exports["persons"]
        .filter("is_customer")
        .withColumnRenamed("person_id", "cust_person_id")
    )
    return due_for_recall.join(customers, "cust_person_id").select(
        "cust_person_id",
        "prescription_id",
        "opti_emp_person_id",
        "issue_date",
        datediff(lit(as_of), "issue_date").alias("days_since"),
        get(F.filter("contacts.phone", is_usable_phone), 0).alias("phone"),
        get(F.filter("contacts.email", is_usable_email), 0).alias("email"),
    )
