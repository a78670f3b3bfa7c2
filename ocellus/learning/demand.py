"""Forecasts of monthly unit demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from ocellus.functions.amounts import zero_if_null, safe_divide, total
from ocellus.functions.periods import month_number
from ocellus.sources.exports import Source, open_store
from ocellus.sources.scratch import materialize
from ocellus.sources.warehouse import Warehouse
from ocellus.views import monthly_units

# Mean units per calendar month at which category and chain-wide seasonality are weighted equally.
SEASON_PRIOR_UNITS = 100


def demand_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut: date = date(2024, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast units per brand and category for up to twelve months from the month of ``cut``.

    The baseline is each series' trailing 12-month mean. The forecast multiplies it by the category's
    seasonal index and the chain-wide growth factor, both estimated from sales before the cutoff month.
    Individual series are too noisy to estimate their own seasonality. Actual units are included where known.
    """
    if not 1 <= months <= 12:
        raise ValueError("A forecast covers 1 to 12 months.")
    store = open_store(spark, source)
    start_month = lit(cut.replace(day=1))
    # ``step`` is the month offset from the cutoff; historical months are negative.
    sales_df = materialize(
        monthly_units(store["buys_details"].filter("quantity > 0"))
        .join(store["product"].dropna(subset=["brand", "category"]), "product_id")
        .groupBy(
            "brand",
            "category",
            (month_number("month") - month_number(start_month)).alias("step"),
        )
        .agg(F.sum("units").alias("units"))
    )
    history_df = sales_df.filter("step < 0")
    trailing_year_units = total(when(col("step") >= -12, col("units")))
    baseline_df = history_df.groupBy("brand", "category").agg(
        (trailing_year_units / 12).alias("baseline_units")
    )

    warehouse = Warehouse(spark, output)
    warehouse.publish({"demand_factors": _compute_monthly_factors(history_df)})
    forecasts_df = (
        baseline_df.join(
            warehouse["demand_factors"].filter(col("step") < months), "category"
        )
        .join(sales_df, ["brand", "category", "step"], "left")
        .select(
            "brand",
            "category",
            add_months(start_month, "step").alias("month_start"),
            zero_if_null("units").alias("actual_units"),
            "baseline_units",
            (col("baseline_units") * col("season") * col("growth")).alias(
                "forecast_units"
            ),
        )
    )
    errors_df = forecasts_df.groupBy("month_start").agg(
        F.sum("actual_units").alias("actual_units"),
        F.sum(F.abs(col("baseline_units") - col("actual_units"))).alias(
            "baseline_error"
        ),
        F.sum(F.abs(col("forecast_units") - col("actual_units"))).alias(
            "forecast_error"
        ),
    )
    warehouse.publish({"demand_forecasts": forecasts_df, "demand_errors": errors_df})
    return warehouse["demand_forecasts"]


def _compute_monthly_factors(history_df: DataFrame) -> DataFrame:
    """Estimate ``season`` and ``growth`` factors per category and ``step`` of the next year from the full history."""
    step_of_year = pmod("step", lit(12)).alias("step")
    monthly_totals_df = history_df.groupBy("step").agg(F.sum("units").alias("units"))
    observed_df = (
        history_df.groupBy("category", step_of_year)
        .agg(F.sum("units").alias("units"))
        .join(
            monthly_totals_df.groupBy(step_of_year).agg(count("*").alias("years")),
            "step",
        )
        .select("category", "step", safe_divide("units", "years").alias("units"))
    )
    calendar_df = (
        history_df.select("category")
        .distinct()
        .withColumn("step", explode(sequence(lit(0), lit(11))))
    )
    category_units_df = materialize(
        calendar_df.join(observed_df, ["category", "step"], "left").fillna(0)
    )

    # Compare only months that also had sales a year earlier, or a short history would inflate year-over-year growth.
    year_over_year_df = monthly_totals_df.join(
        monthly_totals_df.selectExpr("step + 12 AS step", "units AS year_before"),
        "step",
    )
    growth_factor = year_over_year_df.agg(
        safe_divide(F.sum("units"), F.sum("year_before"))
    ).scalar()
    chain_units_df = category_units_df.groupBy("step").agg(
        F.sum("units").alias("units")
    )
    chain_seasonal_index = coalesce(
        safe_divide("units", chain_units_df.agg(avg("units")).scalar()), lit(1.0)
    )
    category_mean = avg("units").over(Window.partitionBy("category"))
    seasonal_index = (col("units") + SEASON_PRIOR_UNITS * col("chain_season")) / (
        category_mean + SEASON_PRIOR_UNITS
    )
    return category_units_df.join(
        chain_units_df.select("step", chain_seasonal_index.alias("chain_season")),
        "step",
    ).select(
        "category",
        "step",
        seasonal_index.alias("season"),
        coalesce(growth_factor, lit(1.0)).alias("growth"),
    )
