"""Listings of customers, staff and prescriptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc_nulls_first,
    floor,
    lit,
    lower,
    months_between,
    row_number,
    size,
    struct,
)

from ocellus.functions.amounts import sum_money, zero_if_null, rounded_ratio, total
from ocellus.functions.fields import parse_field
from ocellus.functions.periods import (
    REPORTING_DATE,
    age_on,
    resolve_as_of,
    truncate_to_quarter,
)
from ocellus.model import TABLES
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import global_aggregate
from ocellus.sources.exports import Source, open_exports, open_store
from ocellus.views import customer_details


def customers_in_age_range(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    min_age: int = 30,
    max_age: int = 40,
) -> DataFrame:
    """Return customers whose age on ``as_of`` is between ``min_age`` and ``max_age``, inclusive."""
    as_of = resolve_as_of(as_of)
    customers = customer_details(open_store(spark, source)).withColumn(
        "age", age_on(lit(as_of), col("dob"))
    )
    return customers.filter(col("age").between(min_age, max_age)).select(
        "cust_person_id", "f_name", "l_name", "age"
    )


def contact_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the phone numbers and email addresses recorded for each person."""
    store = open_store(spark, source)
    contacts = store["person"].join(store["person_contact"], "person_id", "left")
    return contacts.groupBy("person_id").agg(
        count("phone").alias("phones"), count("email").alias("emails")
    )


def big_spenders(
    spark: SparkSession, source: Source, mean_multiplier: int = 3
) -> DataFrame:
    """Return buyers whose billed total exceeds ``mean_multiplier`` times the mean across all buyers."""
    purchases = open_store(spark, source)["buys_details"]
    buyers = purchases.groupBy("cust_person_id").agg(
        sum_money("total_sale_value").alias("billed")
    )
    totals = global_aggregate(
        buyers, struct(F.sum("billed").alias("billed"), count("*").alias("buyers"))
    )
    return buyers.filter(
        col("billed") * totals["buyers"] > totals["billed"] * mean_multiplier
    )


def visit_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's distinct purchase dates in chronological order."""
    visits = (
        open_store(spark, source)["buys_details"]
        .select("cust_person_id", "buy_date")
        .distinct()
    )
    return visits.withColumn(
        "visit",
        row_number().over(Window.partitionBy("cust_person_id").orderBy("buy_date")),
    )


def incoming_birth_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and parsed birth date for each person in a raw load."""
    person_table = TABLES["person"]
    load_rows = open_exports(spark, source)["load_rows"]
    persons = load_rows.filter(
        (lower("table_name") == person_table.name)
        & (size("fields") == len(person_table.fields))
    )
    raw_dob = col("fields")[person_table.columns.index("dob")]
    return persons.select(
        "row_no",
        raw_dob.alias("raw_value"),
        parse_field(raw_dob, person_table.field("dob")).alias("dob"),
    )


def staff_with_supervisors(spark: SparkSession, source: Source) -> DataFrame:
    """Return every employee with their supervisor's ``emp_id``, or null if it is unknown."""
    staff = open_store(spark, source)["employee"]
    supervisors = staff.selectExpr(
        "emp_person_id AS supervisor_emp_person_id", "emp_id AS supervisor_emp_id"
    )
    joined = lookup_join(staff, supervisors, "supervisor_emp_person_id", "left")
    return joined.select("emp_person_id", "emp_id", "supervisor_emp_id")


def staff_by_target(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees sorted by sales target in descending order, nulls first."""
    staff = open_store(spark, source)["employee"].select(
        "emp_person_id", "position", "sales_target"
    )
    return staff.orderBy(desc_nulls_first("sales_target"), "emp_person_id")


def pay_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's salary and sales target, replacing nulls with 0."""
    amounts = [
        zero_if_null(column).alias(column) for column in ("salary", "sales_target")
    ]
    return open_store(spark, source)["employee"].select("emp_person_id", *amounts)


def mean_salary_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean salary per position, ignoring null salaries."""
    by_position = open_store(spark, source)["employee"].groupBy("position")
    return by_position.agg(
        avg(col("salary").cast("decimal(22,14)")).cast("double").alias("mean_salary")
    )


def salaries_beside_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's salary along with the overall mean salary."""
    staff = open_store(spark, source)["employee"].select("emp_person_id", "salary")
    return staff.withColumn(
        "mean_salary",
        staff.agg(rounded_ratio(F.sum("salary"), count("salary"))).scalar(),
    )


def staff_tenure(
    spark: SparkSession, source: Source, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Return each employee's tenure in fractional months, from hire date to ``as_of``."""
    as_of = resolve_as_of(as_of)
    months = months_between(lit(as_of), "hire_date", roundOff=False)
    return open_store(spark, source)["employee"].select(
        "emp_person_id", "hire_date", months.alias("months")
    )


def staff_by_years_of_service(
    spark: SparkSession, source: Source, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Count employees by completed years of service."""
    years = floor(col("months") / 12).alias("years")
    return (
        staff_tenure(spark, source, as_of)
        .groupBy(years)
        .agg(count("*").alias("employees"))
    )


def units_by_seller(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the units sold by each employee."""
    return (
        open_store(spark, source)["sells_details"]
        .groupBy("emp_person_id")
        .agg(total("quantity").alias("units"))
    )


def active_sellers_by_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct employees with a sale in each quarter."""
    by_quarter = open_store(spark, source)["sells_details"].groupBy(
        truncate_to_quarter("date_sold").alias("quarter_start")
    )
    return by_quarter.agg(count_distinct("emp_person_id").alias("sellers"))


def prescription_expiry(
    spark: SparkSession, source: Source, valid_months: int = 24
) -> DataFrame:
    """Return the expiry date of each prescription."""
    expires_on = add_months("issue_date", valid_months).alias("expires_on")
    return open_store(spark, source)["prescription"].select(
        "prescription_id", "cust_person_id", "issue_date", expires_on
    )


def valid_prescriptions(
    spark: SparkSession, source: Source, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Return prescriptions that are valid on ``as_of``, with the number of days until expiry."""
    as_of = resolve_as_of(as_of)
    issued = prescription_expiry(spark, source).filter(col("issue_date") <= as_of)
    return issued.withColumn("days_left", datediff("expires_on", lit(as_of))).filter(
        "days_left > 0"
    )
