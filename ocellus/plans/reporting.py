"""Run the ten standard reports concurrently and save the results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ocellus.changes.script import apply_script_to_exports
from ocellus.functions.amounts import MONEY_TOTAL_TYPE
from ocellus.functions.periods import REPORTING_DATE, resolve_as_of
from ocellus.operators.ordered import with_position
from ocellus.operators.relational import union_by_name
from ocellus.reports import customers, products, staff, suppliers
from ocellus.session import run_concurrently
from ocellus.sources.exports import ModelView, Source, Tables, open_exports, open_store
from ocellus.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """A report definition: its builder, its main measure column, and whether it takes an ``as_of`` date."""

    build: Callable[..., DataFrame]
    measure: str
    dated: bool = False

    @property
    def name(self) -> str:
        return self.build.__name__


REPORTS = (
    Report(products.brand_profitability, "total_revenue"),
    Report(customers.top_models_by_age, "total_purchased", dated=True),
    Report(staff.top_staff_by_quarter, "total_qty"),
    Report(products.underperforming_products, "total_qty", dated=True),
    Report(products.category_sales_cube, "total_sold"),
    Report(products.seasonal_sellouts, "total_sold"),
    Report(customers.top_payment_method, "usage_count"),
    Report(staff.prescription_workload, "num_prescriptions"),
    Report(suppliers.supplier_revenue_share, "supplier_revenue"),
    Report(customers.warranty_rollup, "warranty_count"),
)


def save_reports(store: Tables, warehouse: Warehouse, as_of: date, prefix: str) -> None:
    """Publish all reports in one commit as ``<prefix>/<report>``, each with a ``row_position`` column."""

    def build_report(report: Report) -> tuple[str, DataFrame]:
        report_df = report.build(
            warehouse.spark, store, **({"as_of": as_of} if report.dated else {})
        )
        return f"{prefix}/{report.name}", with_position(
            report_df, "row_position"
        ).sortWithinPartitions("row_position")

    warehouse.publish(
        dict(run_concurrently(warehouse.spark, build_report, REPORTS)),
        {f"{prefix}.as_of": as_of.isoformat()},
    )


def report_digest(warehouse: Warehouse, prefix: str) -> DataFrame:
    """Return the ``report``, ``row_position``, ``label`` (first report column) and ``measure`` of each saved row."""

    def build_digest(report: Report) -> DataFrame:
        report_df = warehouse[f"{prefix}/{report.name}"]
        return report_df.select(
            lit(report.name).alias("report"),
            "row_position",
            col(report_df.columns[1]).cast("string").alias("label"),
            col(report.measure).cast(MONEY_TOTAL_TYPE).alias("measure"),
        )

    return union_by_name(map(build_digest, REPORTS))


def report_suite(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """Save the ten reports under ``reports``, overwriting any previous run, and return their digest."""
    as_of = resolve_as_of(as_of)
    warehouse = Warehouse(spark, output)
    save_reports(open_store(spark, source), warehouse, as_of, "reports")
    return report_digest(warehouse, "reports")


def reports_after_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """Save the reports under ``before``, apply the change script, and save them again under ``after``.

    Returns the digest of the ``after`` reports.
    """
    as_of = resolve_as_of(as_of)
    exports = open_exports(spark, source)
    warehouse = Warehouse(spark, output)

    def save_snapshot(prefix: str) -> None:
        tables = (
            apply_script_to_exports(warehouse, exports)
            if prefix == "after"
            else exports
        )
        save_reports(ModelView(tables), warehouse, as_of, prefix)

    # The change script does not mutate the exports, so both report sets can run concurrently.
    run_concurrently(spark, save_snapshot, ["before", "after"])
    return report_digest(warehouse, "after")
