"""Reports on sellers and optometrists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first, when

from ocellus.functions.amounts import (
    MONEY_TOTAL_TYPE,
    list_value,
    zero_if_null,
    rounded_ratio,
)
from ocellus.functions.periods import quarter_label, truncate_to_quarter
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import (
    global_aggregate,
    top_in_rankings,
    top_or_placeholder,
)
from ocellus.reports import NO_DATA
from ocellus.sources.exports import Source, open_store


def top_staff_by_quarter(
    spark: SparkSession, source: Source, top_n: int = 3, placeholder: bool = True
) -> DataFrame:
    """Return each quarter's top sellers by units and by list value, with a flag for each ranking.

    Sellers missing from the employee table still occupy a rank but are excluded from the result.
    """
    store = open_store(spark, source)
    # There are too few sales per seller, product and quarter to benefit from pre-aggregating before the join.
    totals = (
        lookup_join(store["sells_details"], store["product"], "product_id")
        .groupBy(truncate_to_quarter("date_sold").alias("quarter"), "emp_person_id")
        .agg(
            F.sum("quantity").alias("total_qty"),
            F.sum(list_value()).cast(MONEY_TOTAL_TYPE).alias("total_value"),
        )
    )
    qty_desc = desc_nulls_first("total_qty")
    value_desc = desc_nulls_first("total_value")
    rankings = {
        "qty": [qty_desc, value_desc, "emp_person_id"],
        "value": [value_desc, qty_desc, "emp_person_id"],
    }
    top_sellers = (
        top_in_rankings(totals, ["quarter"], rankings, top_n)
        .join(store["employee"], "emp_person_id")
        .select(
            quarter_label("quarter").alias("quarter_label"),
            "emp_person_id",
            "emp_id",
            "total_qty",
            "total_value",
            *[
                when(col(name), f"Top-{top_n}-by-{name}").alias(f"top_{name}_flag")
                for name in rankings
            ],
        )
    )
    order_by = [
        "quarter_label",
        desc_nulls_first("total_qty"),
        desc_nulls_first("total_value"),
        "emp_person_id",
    ]
    placeholder_row = (NO_DATA, None, NO_DATA, 0, 0, None, None)
    return top_or_placeholder(
        top_sellers, order_by, None, *placeholder_row, placeholder=placeholder
    )


def prescription_workload(
    spark: SparkSession, source: Source, placeholder: bool = True
) -> DataFrame:
    """Return the prescription count per optometrist, highest first, with the overall average."""
    store = open_store(spark, source)
    prescription_counts = store["prescription"].groupBy("opti_emp_person_id").count()
    workload = (
        store["optometrist"]
        .join(prescription_counts, "opti_emp_person_id", "left")
        .select(
            "opti_emp_person_id",
            "opt_emp_id",
            zero_if_null("count").alias("num_prescriptions"),
        )
    )
    mean = global_aggregate(
        workload, rounded_ratio(F.sum("num_prescriptions"), count("*"))
    )
    workload_with_mean = workload.withColumn("avg_prescriptions_per_optometrist", mean)
    order_by = [desc("num_prescriptions"), "opti_emp_person_id"]
    return top_or_placeholder(
        workload_with_mean, order_by, None, 0, NO_DATA, 0, 0, placeholder=placeholder
    )
