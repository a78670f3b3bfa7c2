"""Staff target attainment, reporting hierarchy and sales reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit, max_by, struct, when

from ocellus.functions.amounts import (
    MONEY_TOTAL_TYPE,
    list_value,
    zero_if_null,
    safe_divide,
)
from ocellus.model import TABLES
from ocellus.operators.hierarchy import resolve_parent_chains, subtree_totals
from ocellus.operators.joins import lookup_join
from ocellus.operators.ordered import running_totals
from ocellus.operators.relational import union_by_name
from ocellus.sources.exports import Source, Tables, open_exports, open_store
from ocellus.sources.scratch import materialize

# Width of the sales value blocks used for ranking, so that a large team is not processed by a single task.
_VALUE_PER_BLOCK = 1000


def _aggregate_sales_value(
    sales: DataFrame, products: DataFrame, *keys: str
) -> DataFrame:
    return (
        lookup_join(sales, products, "product_id")
        .groupBy(*keys)
        .agg(F.sum(list_value()).alias("value"))
    )


def _get_supervisor_edges(store: Tables) -> DataFrame:
    return store["employee"].withColumnsRenamed(
        {"emp_person_id": "node", "supervisor_emp_person_id": "parent"}
    )


def staff_target_attainment(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Compare each employee's list-price sales in ``year`` with their target, and rank sales within each team.

    ``reached_on`` is the first date on which end-of-day cumulative sales met the target. Teams are grouped
    by supervisor, and ties share a rank. Employees without a positive target are excluded.
    """
    store = open_store(spark, source)
    staff = store["employee"].select(
        "emp_person_id", "supervisor_emp_person_id", "sales_target"
    )
    targets = staff.filter("sales_target > 0")
    daily_sales = (
        _aggregate_sales_value(
            store["sells_details"], store["product"], "emp_person_id", "date_sold"
        )
        .filter(col("date_sold").between(date(year, 1, 1), date(year, 12, 31)))
        .withColumn(
            "so_far",
            F.sum("value").over(
                Window.partitionBy("emp_person_id").orderBy("date_sold")
            ),
        )
    )
    employee_totals = materialize(
        targets.join(daily_sales, "emp_person_id", "left")
        .groupBy(*targets.columns)
        .agg(
            zero_if_null(F.sum("value")).cast(MONEY_TOTAL_TYPE).alias("sales_value"),
            F.min(when(col("so_far") >= col("sales_target"), col("date_sold"))).alias(
                "reached_on"
            ),
        )
    ).withColumn("team", struct("supervisor_emp_person_id"))

    tie_counts = employee_totals.groupBy("team", "sales_value").agg(
        count("*").alias("tied")
    )
    block = floor(-col("sales_value") / _VALUE_PER_BLOCK)
    cumulative_counts = running_totals(
        tie_counts, ["team"], block, [desc("sales_value")], {"as_good": col("tied")}
    )
    return lookup_join(
        employee_totals, cumulative_counts, ["team", "sales_value"]
    ).select(
        *targets.columns,
        "sales_value",
        safe_divide("sales_value", "sales_target").alias("attainment"),
        "reached_on",
        (col("as_good") - col("tied") + 1).cast("int").alias("team_rank"),
    )


def staff_sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return unit mismatches between staff sales and customer purchases by product and date.

    Both sides are deduplicated to the latest version of each key.
    """
    exports = open_exports(spark, source)

    def get_latest_units(table: str, units_col: str) -> DataFrame:
        party_col, product_col, date_col = TABLES[table].key
        latest_quantity = zero_if_null(max_by("quantity", "received_at")).alias(
            units_col
        )
        return (
            exports[table]
            .groupBy(party_col, product_col, col(date_col).alias("sale_date"))
            .agg(latest_quantity)
            .drop(party_col)
        )

    staff_units = col("staff_units")
    customer_units = col("customer_units")
    mismatch_type = (
        when(customer_units.isNull(), "staff_only")
        .when(staff_units.isNull(), "customer_only")
        .otherwise("units_differ")
    )
    return (
        union_by_name(
            [
                get_latest_units("sells_details", "booked"),
                get_latest_units("buys_details", "bought"),
            ]
        )
        .groupBy("product_id", "sale_date")
        .agg(
            F.sum("booked").alias("staff_units"),
            F.sum("bought").alias("customer_units"),
        )
        .filter(~staff_units.eqNullSafe(customer_units))
        .withColumns(
            {
                "difference": zero_if_null(staff_units) - zero_if_null(customer_units),
                "finding": mismatch_type,
            }
        )
    )


def supervisor_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each employee's supervisor chain and classify its ending as ``top``, ``broken`` or ``loop``.

    ``in_loop`` flags employees who are part of a cycle, not those whose chain only leads into one.
    """
    return resolve_parent_chains(
        _get_supervisor_edges(open_store(spark, source))
    ).select(
        col("node").alias("emp_person_id"),
        "ending",
        col("last").alias("top_person_id"),
        col("depth").cast("int").alias("depth"),
        col("loop_id").isNotNull().alias("in_loop"),
    )


def team_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up headcount, payroll and list-price sales for each employee and their direct and indirect reports."""
    store = open_store(spark, source)
    units_sold = (
        store["sells_details"]
        .groupBy("emp_person_id", "product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    employee_sales = _aggregate_sales_value(
        units_sold, store["product"], "emp_person_id"
    ).withColumnRenamed("emp_person_id", "node")
    nodes = materialize(
        _get_supervisor_edges(store)
        .join(employee_sales, "node", "left")
        .select(
            "node",
            "parent",
            lit(1).cast("bigint").alias("team_size"),
            zero_if_null("salary").cast(MONEY_TOTAL_TYPE).alias("team_salary"),
            zero_if_null("value").cast(MONEY_TOTAL_TYPE).alias("team_value"),
        )
    )
    team_totals = subtree_totals(nodes, ["team_size", "team_salary", "team_value"])
    return team_totals.join(
        nodes.selectExpr("node", "team_value AS own_value"), "node"
    ).select(
        col("node").alias("emp_person_id"),
        "team_size",
        "team_salary",
        "own_value",
        "team_value",
    )
