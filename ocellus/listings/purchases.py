"""Purchase and warranty listings and aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, month, weekday, year

from ocellus.functions.amounts import list_value, sum_money, rounded_ratio, total
from ocellus.functions.periods import (
    REPORTING_DATE,
    month_label,
    resolve_as_of,
    previous_quarter,
    quarter_label,
    quarter_start,
    season_name,
    season_number,
)
from ocellus.functions.text import extract_first_number
from ocellus.operators.joins import lookup_join
from ocellus.sources.exports import Source, open_store
from ocellus.sources.literals import literal_rows
from ocellus.views import customer_details

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Summer and December.
PEAK_MONTHS = (6, 7, 8, 12)

_PURCHASE_KEY = ["cust_person_id", "product_id", "buy_date"]


def _read_purchases(spark: SparkSession, source: Source) -> DataFrame:
    return open_store(spark, source)["buys_details"]


def returned_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Filter purchases to returns (rows with a negative quantity)."""
    return _read_purchases(spark, source).filter(col("quantity") < 0)


def misbilled_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Find sales billed at zero or less, and returns or zero-quantity rows billed a positive amount."""
    quantity = col("quantity")
    amount = col("total_sale_value")
    return _read_purchases(spark, source).filter(
        ((quantity > 0) & (amount <= 0)) | ((quantity <= 0) & (amount > 0))
    )


def peak_season_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases made in the peak months of any year."""
    return _read_purchases(spark, source).filter(month("buy_date").isin(*PEAK_MONTHS))


def receipt_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich purchases with product brand, model and list price, dropping those with no matching product."""
    store = open_store(spark, source)
    line_items = lookup_join(store["buys_details"], store["product"], "product_id")
    return line_items.select(
        *_PURCHASE_KEY, "brand", "model", "price", "quantity", "total_sale_value"
    )


def purchase_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchase's list value and discount (list value minus billed amount)."""
    discount = list_value() - col("total_sale_value")
    return receipt_lines(spark, source).select(
        *_PURCHASE_KEY, list_value().alias("list_value"), discount.alias("discount")
    )


def unit_prices_paid(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billed amount per unit for each purchase, rounded to the cent."""
    return _read_purchases(spark, source).select(
        *_PURCHASE_KEY,
        rounded_ratio("total_sale_value", "quantity").alias("unit_price"),
    )


def brand_units_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Sum purchased units by customer state and brand."""
    store = open_store(spark, source)
    with_customers = lookup_join(
        store["buys_details"], customer_details(store), "cust_person_id"
    )
    with_products = lookup_join(with_customers, store["product"], "product_id")
    return with_products.groupBy("state", "brand").agg(total("quantity").alias("units"))


def takings_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the purchase count and billed total per day."""
    by_day = _read_purchases(spark, source).groupBy("buy_date")
    return by_day.agg(
        count("*").alias("purchases"), sum_money("total_sale_value").alias("billed")
    )


def _aggregate_sales_by_period(
    period: Column, spark: SparkSession, source: Source
) -> DataFrame:
    by_period = takings_by_day(spark, source).groupBy(period)
    return by_period.agg(
        total("purchases").alias("purchases"), sum_money("billed").alias("billed")
    )


def takings_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the purchase count and billed total per month."""
    return _aggregate_sales_by_period(
        month_label("buy_date").alias("year_month"), spark, source
    )


def takings_by_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the purchase count and billed total per quarter."""
    return _aggregate_sales_by_period(
        quarter_label("buy_date").alias("quarter_label"), spark, source
    )


def takings_by_season(spark: SparkSession, source: Source) -> DataFrame:
    """Return the purchase count and billed total per season, aggregated across years."""
    return _aggregate_sales_by_period(
        season_name(season_number("buy_date")).alias("season"), spark, source
    )


def takings_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Return the purchase count and billed total per day of the week, zero-filling days with no sales."""
    weekdays = literal_rows(
        spark, "day_number int, weekday string", enumerate(WEEKDAYS, start=1)
    )
    sales = _aggregate_sales_by_period(
        (weekday("buy_date") + 1).alias("day_number"), spark, source
    )
    return weekdays.join(sales, "day_number", "left").fillna(0)


def latest_quarter_takings(
    spark: SparkSession, source: Source, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Return quarter-to-date daily sales through ``as_of``, falling back to the previous quarter if empty."""
    as_of = resolve_as_of(as_of)
    daily_sales = takings_by_day(spark, source)
    qtd_sales = daily_sales.filter(col("buy_date").between(quarter_start(as_of), as_of))
    return qtd_sales.union(
        daily_sales.filter(
            col("buy_date").between(*previous_quarter(as_of)) & ~qtd_sales.exists()
        )
    )


def payments_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count purchases by year and payment method (level 0), by year (1), by method (2) and overall (3)."""
    counts = (
        _read_purchases(spark, source)
        .groupBy(year("buy_date").alias("year"), "payment_method")
        .count()
    )
    cube = counts.cube("year", "payment_method")
    return cube.agg(
        grouping_id().cast("int").alias("level"), F.sum("count").alias("purchases")
    )


def average_basket(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the basket count and the mean units and billed amount per basket."""
    baskets = _read_purchases(spark, source).groupBy("cust_person_id", "buy_date")
    return baskets.agg(
        total("quantity").alias("units"), total("total_sale_value").alias("billed")
    ).agg(
        count("*").alias("baskets"),
        rounded_ratio(F.sum("units"), count("*")).alias("mean_units"),
        rounded_ratio(F.sum("billed"), count("*")).alias("mean_billed"),
    )


def warranty_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each warranty's length in months as the reports parse it: the first number in ``period``."""
    return open_store(spark, source)["warranty"].select(
        "warr_no", "period", extract_first_number("period", 9).alias("months")
    )
