"""Reports on brand and product sales."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    expr,
    grouping_id,
    lit,
    lower,
    nullif,
    pmod,
    sequence,
    signum,
    try_divide,
    when,
)

from ocellus.functions.amounts import (
    MONEY_TOTAL_TYPE,
    list_value,
    zero_if_null,
    safe_divide,
    total,
)
from ocellus.functions.periods import (
    REPORTING_DATE,
    month_label,
    truncate_to_month,
    resolve_as_of,
    previous_quarter,
    quarter_end,
    quarter_label,
    truncate_to_quarter,
    quarter_start,
    season_name,
    season_number,
)
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import (
    global_aggregate,
    union_by_name,
    top_or_placeholder,
    top_per_group,
)
from ocellus.reports import NO_DATA
from ocellus.sources.exports import Source, Tables, open_store
from ocellus.views import units_per_product


def brand_profitability(
    spark: SparkSession,
    source: Source,
    min_margin: Decimal = Decimal("0.20"),
    top_n: int | None = None,
    placeholder: bool = True,
) -> DataFrame:
    """Return revenue, cost, profit and margin for brands above ``min_margin``, highest margin first.

    Revenue is at list price. A product's cost is the unweighted average unit cost of its deliveries,
    or zero if unknown.
    """
    store = open_store(spark, source)
    # The casts preserve 15 decimal places so that a margin exactly at the threshold compares correctly.
    mean_cost = try_divide(
        F.sum("unit_cost"), count("unit_cost").cast("decimal(15,0)")
    ).cast("decimal(23,15)")
    unit_costs = (
        store["supplies_details"]
        .groupBy("product_id")
        .agg(mean_cost.alias("mean_cost"))
    )
    cost = col("units").cast("decimal(14,0)") * zero_if_null("mean_cost").cast(
        "decimal(23,15)"
    )
    brand_totals = (
        units_per_product(store)
        .join(store["product"], "product_id")
        .join(unit_costs, "product_id", "left")
        .groupBy("brand")
        .agg(
            F.sum(list_value("units")).cast("decimal(26,2)").alias("revenue"),
            F.sum(cost).cast("decimal(32,9)").alias("cost"),
        )
    )
    revenue = col("revenue")
    profit = col("revenue") - col("cost")
    excess_profit = profit - revenue * Decimal(str(min_margin))
    profitable_brands = brand_totals.filter(
        signum(excess_profit) * signum(revenue) > 0
    ).select(
        "brand",
        revenue.cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
        col("cost").cast("double").alias("total_cost"),
        profit.cast("double").alias("total_profit"),
        safe_divide(profit, revenue).alias("profit_margin"),
    )
    order_by = [desc("profit_margin"), asc_nulls_last("brand")]
    return top_or_placeholder(
        profitable_brands, order_by, top_n, NO_DATA, 0, 0, 0, 0, placeholder=placeholder
    )


def underperforming_products(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    top_n: int | None = 5,
    placeholder: bool = True,
) -> DataFrame:
    """Return the lowest-selling products with below-average sales in the quarter before ``as_of``.

    Products with no sales are excluded from both the result and the average.
    """
    as_of = resolve_as_of(as_of)
    store = open_store(spark, source)
    totals = _product_totals(store, *previous_quarter(as_of))
    below_mean = totals.filter(
        col("total_qty") < global_aggregate(totals, _mean_total_ceiling())
    )
    enriched = below_mean.join(store["product"], "product_id").select(
        "product_id", "model", "total_qty"
    )
    return top_or_placeholder(
        enriched,
        ["total_qty", "product_id"],
        top_n,
        0,
        NO_DATA,
        0,
        placeholder=placeholder,
    )


def underperformers_backfill(
    spark: SparkSession,
    source: Source,
    first: date = date(2021, 10, 1),
    last: date = date(2025, 6, 30),
    top_n: int = 5,
) -> DataFrame:
    """Backfill ``underperforming_products`` for every quarter from ``first`` to ``last`` in one pass.

    Each quarter without results gets a ``No data`` placeholder row.
    """
    store = open_store(spark, source)
    first = quarter_start(first)
    last = quarter_end(last)
    totals = _product_totals(
        store, first, last, truncate_to_quarter("buy_date").alias("quarter")
    )
    thresholds = totals.groupBy("quarter").agg(_mean_total_ceiling().alias("limit"))
    enriched = totals.join(store["product"].select("product_id", "model"), "product_id")
    ranked = top_per_group(
        enriched,
        ["quarter"],
        [asc_nulls_last("total_qty"), "product_id"],
        top_n,
        "row_position",
    )
    below_mean = ranked.join(thresholds, "quarter").filter(
        col("total_qty") < col("limit")
    )

    quarter_starts = sequence(lit(first), lit(last), expr("INTERVAL 3 MONTHS"))
    quarters = spark.range(1, numPartitions=1).select(
        explode(quarter_starts).alias("quarter")
    )
    return quarters.join(below_mean, "quarter", "left").select(
        quarter_label("quarter").alias("quarter_label"),
        coalesce("row_position", lit(1)).alias("row_position"),
        zero_if_null("product_id").alias("product_id"),
        when(col("row_position").isNull(), NO_DATA)
        .otherwise(col("model"))
        .alias("model"),
        zero_if_null("total_qty").alias("total_qty"),
    )


def _product_totals(
    store: Tables, first: date, last: date, *period_cols: Column
) -> DataFrame:
    purchases = store["buys_details"].filter(
        col("buy_date").between(first, last) & col("product_id").isNotNull()
    )
    return purchases.groupBy(*period_cols, "product_id").agg(
        F.sum("quantity").alias("total_qty")
    )


def _mean_total_ceiling() -> Column:
    """Return the ceiling of the mean ``total_qty``. For integers, ``x < ceil(mean)`` is equivalent to ``x < mean``."""
    total_units = F.sum("total_qty")
    product_count = nullif(count("total_qty"), lit(0))
    return call_function(
        "div", total_units + pmod(-total_units, product_count), product_count
    )


def category_sales_cube(
    spark: SparkSession,
    source: Source,
    contains: str = "sunglasses",
    top_n: int | None = 5,
    placeholder: bool = True,
) -> DataFrame:
    """Return a category's units sold by month and brand with all subtotals, earliest month first.

    Rolled-up dimensions are null. Pass ``top_n=None`` for the full cube.
    """
    sales = _category_sales(open_store(spark, source), contains)
    monthly_brand_totals = sales.groupBy("month", "brand").agg(
        F.sum("units").alias("units")
    )
    cube = (
        monthly_brand_totals.withColumn("year_month", month_label("month"))
        .cube("year_month", "brand")
        .agg(F.sum("units").alias("total_sold"), grouping_id().alias("level"))
    )
    order_by = [
        asc_nulls_last("year_month"),
        desc_nulls_first("total_sold"),
        asc_nulls_last("brand"),
        "level",
    ]
    return top_or_placeholder(
        cube, order_by, top_n, NO_DATA, NO_DATA, 0, 0, placeholder=placeholder
    ).drop("level")


def peak_category_months(
    spark: SparkSession, source: Source, contains: str = "sunglasses", top_n: int = 5
) -> DataFrame:
    """Return a category's top months by units sold, for peak demand planning."""
    sales = _category_sales(open_store(spark, source), contains)
    monthly_totals = sales.groupBy("month").agg(total("units").alias("total_sold"))
    labelled = monthly_totals.select(
        month_label("month").alias("year_month"), "total_sold"
    )
    return labelled.orderBy(desc("total_sold"), "year_month").limit(top_n)


def _category_sales(store: Tables, contains: str) -> DataFrame:
    """Return ``month``, ``brand`` and ``units`` for purchases matching a case-insensitive category substring."""
    products = store["product"].filter(lower("category").contains(contains.lower()))
    purchases = lookup_join(store["buys_details"], products, "product_id")
    return purchases.select(
        truncate_to_month("buy_date").alias("month"),
        "brand",
        col("quantity").alias("units"),
    )


def seasonal_sellouts(
    spark: SparkSession, source: Source, placeholder: bool = True
) -> DataFrame:
    """Return products whose sales met or exceeded their supply in a season, to prioritize restocking.

    Seasons are aggregated across years and stock does not carry over. Seasons with no deliveries
    are excluded.
    """
    store = open_store(spark, source)

    def get_units(table: str, date_col: str, alias: str) -> DataFrame:
        return store[table].select(
            "product_id",
            season_number(date_col).alias("season"),
            col("quantity").alias(alias),
        )

    sold_out = (
        union_by_name(
            [
                get_units("buys_details", "buy_date", "sold"),
                get_units("supplies_details", "supply_date", "supplied"),
            ]
        )
        .groupBy("product_id", "season")
        .agg(
            F.sum("sold").alias("total_sold"), F.sum("supplied").alias("total_supplied")
        )
        .filter(col("total_sold") >= col("total_supplied"))
        .join(store["product"], "product_id")
        .select(
            "product_id",
            "model",
            season_name("season").alias("season"),
            "total_sold",
            "total_supplied",
        )
    )
    order_by = ["season", "product_id"]
    return top_or_placeholder(
        sold_out, order_by, None, 0, NO_DATA, NO_DATA, 0, 0, placeholder=placeholder
    )
