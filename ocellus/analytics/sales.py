"""Sales by period, brand, region, age and payment method."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    expr,
    floor,
    grouping_id,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from ocellus.functions.amounts import (
    MONEY_TOTAL_TYPE,
    list_value,
    sum_money,
    zero_if_null,
    safe_divide,
    total,
)
from ocellus.functions.periods import age_on, month_label, truncate_to_month
from ocellus.functions.text import normalize_text, null_if_empty
from ocellus.operators.joins import (
    repartition_by_row_count,
    disable_broadcast,
    lookup_join,
)
from ocellus.operators.ordered import (
    materialize_with_block_index,
    running_totals,
    values_at_ranks,
)
from ocellus.operators.relational import global_aggregate, top_per_group
from ocellus.sources.exports import Source, Tables, open_store
from ocellus.sources.scratch import materialize
from ocellus.views import customer_details, monthly_units, units_per_product

# A product is in class A or B if the cumulative revenue share of higher-ranked products is below that threshold.
ABC_LIMITS = (Decimal("0.80"), Decimal("0.95"))


def sales_cube_full(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of units, list revenue, billed value and discount by month, brand and category.

    ``level`` is the grouping ID, a bitmask of the aggregated dimensions (month = 4, brand = 2,
    category = 1). It distinguishes subtotals from actual null values.
    """
    store = open_store(spark, source)
    quantity = col("quantity")
    billed = col("total_sale_value")
    monthly_sales = (
        store["buys_details"]
        .withColumn("complete", quantity.isNotNull() & billed.isNotNull())
        .groupBy("product_id", truncate_to_month("buy_date").alias("month"), "complete")
        .agg(
            count("*").alias("purchases"),
            F.sum(quantity).alias("units"),
            F.sum(billed).alias("billed"),
        )
    )
    counts = {"purchases": col("purchases"), "units": col("units")}
    amounts = {
        "list_revenue": list_value("units"),
        "billed": col("billed"),
        "discount": when(col("complete"), list_value("units") - col("billed")),
    }
    # Pre-aggregate to the cube's finest grain, since the cube expands each input row into eight.
    pre_aggregated = (
        monthly_sales.join(store["product"], "product_id")
        .groupBy("month", "brand", "category")
        .agg(
            *[
                F.sum(measure).alias(name)
                for name, measure in (counts | amounts).items()
            ]
        )
    )
    return (
        pre_aggregated.withColumn("year_month", month_label("month"))
        .cube("year_month", "brand", "category")
        .agg(
            grouping_id().cast("int").alias("level"),
            *[total(name).alias(name) for name in counts],
            *[sum_money(name).alias(name) for name in amounts],
        )
        .select("level", "year_month", "brand", "category", *counts, *amounts)
    )


def regional_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up customers, purchases and billed value by city (level 0), state (1) and grand total (2).

    ``share_of_parent`` is a city's share of its state's billed value, or a state's share of the grand total.
    """
    store = open_store(spark, source)
    customer_totals = (
        store["buys_details"]
        .groupBy("cust_person_id")
        .agg(
            lit(1).alias("customers"),
            count("*").alias("purchases"),
            F.sum("total_sale_value").alias("billed"),
        )
        .join(customer_details(store), "cust_person_id")
    )
    # Customer counts are additive across regions because each customer has one address.
    agg_exprs = [
        F.sum("customers").alias("customers"),
        F.sum("purchases").alias("purchases"),
        sum_money("billed").alias("billed"),
    ]
    city_totals = customer_totals.groupBy("state", "city").agg(*agg_exprs)
    region_totals = city_totals.rollup("state", "city").agg(
        grouping_id().alias("totalled"), *agg_exprs
    )

    level = bit_count("totalled")
    state_billed = F.max(when(level == 1, col("billed"))).over(
        Window.partitionBy("state")
    )
    parent_billed = when(level == 0, state_billed).when(
        level == 1, global_aggregate(city_totals, F.sum("billed"))
    )
    return region_totals.select(
        level.alias("level"),
        "state",
        "city",
        "customers",
        "purchases",
        "billed",
        safe_divide("billed", parent_billed).alias("share_of_parent"),
    )


def top_models_per_age_band(
    spark: SparkSession, source: Source, top_n: int = 3
) -> DataFrame:
    """Return the best-selling models per ten-year age band, using the customer's age on the purchase date."""
    store = open_store(spark, source)
    purchases = store["buys_details"]
    products = store["product"].filter(col("model").isNotNull())
    with_customers = lookup_join(
        purchases, disable_broadcast(customer_details(store)), "cust_person_id"
    ).filter("dob <= buy_date")
    age_band = (age_on(col("buy_date"), col("dob")) / 10).cast("int") * 10
    with_products = lookup_join(
        with_customers.withColumn("age_band", age_band),
        disable_broadcast(products),
        "product_id",
    )
    model_sales = (
        repartition_by_row_count(
            with_products, purchases.count(), "model", "cust_person_id"
        )
        .groupBy("age_band", "model")
        .agg(
            total("quantity").alias("units"),
            count_distinct("cust_person_id").alias("buyers"),
        )
    )
    top_models = top_per_group(
        model_sales, ["age_band"], [desc("units"), "model"], top_n, "model_rank"
    )
    return top_models.select("age_band", "model_rank", "model", "units", "buyers")


def payment_mix_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of purchases, billed value and exact median purchase value by month and payment method.

    Method names are normalized for case and surrounding whitespace. Missing methods are reported as ``unknown``.
    """
    method = coalesce(null_if_empty(normalize_text("payment_method")), lit("unknown"))
    histogram = materialize(
        open_store(spark, source)["buys_details"]
        .groupBy(
            truncate_to_month("buy_date").alias("month"),
            "payment_method",
            col("total_sale_value").alias("value"),
        )
        .count()
        .select(
            struct("month", method.alias("method")).alias("group"), "value", "count"
        )
    )

    def get_median_ranks(row_count: Column) -> list[Column]:
        return [ceil(row_count / 2), floor(row_count / 2) + 1]

    middle_values = values_at_ranks(
        histogram.filter(col("value").isNotNull()), get_median_ranks, block_width=25
    )
    medians = middle_values.groupBy("group").agg(
        avg("value").cast("double").alias("median_value")
    )
    method_totals = histogram.groupBy("group").agg(
        F.sum("count").alias("purchases"),
        sum_money(col("value") * col("count")).alias("billed"),
    )
    return method_totals.join(medians, "group", "left").select(
        month_label("group.month").alias("year_month"),
        "group.method",
        "purchases",
        safe_divide(
            "purchases", F.sum("purchases").over(Window.partitionBy("group.month"))
        ).alias("share"),
        "billed",
        "median_value",
    )


def brand_growth_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute list revenue and trend metrics per brand for every month from its first sale to its last.

    Year-over-year growth is null unless the revenue twelve months earlier was positive.
    """
    store = open_store(spark, source)
    monthly_revenue = (
        monthly_units(store["buys_details"])
        .join(store["product"].filter(col("brand").isNotNull()), "product_id")
        .groupBy("brand", "month")
        .agg(F.sum(list_value("units")).alias("revenue"))
    )
    gap_end = coalesce(
        date_sub(lead("month").over(Window.partitionBy("brand").orderBy("month")), 1),
        "month",
    )
    gap_filled = (
        monthly_revenue.withColumn("gap_end", gap_end)
        .withColumn(
            "month_start",
            explode(sequence("month", "gap_end", expr("INTERVAL 1 MONTH"))),
        )
        .withColumn(
            "revenue",
            zero_if_null(when(col("month_start") == col("month"), col("revenue"))),
        )
    )
    brand_window = Window.partitionBy("brand").orderBy("month_start")
    revenue = col("revenue")
    prior_year = lag("revenue", 12).over(brand_window)
    rolling_window = brand_window.rowsBetween(-2, Window.currentRow)
    return gap_filled.select(
        "brand",
        "month_start",
        revenue.cast(MONEY_TOTAL_TYPE).alias("revenue"),
        (revenue - lag("revenue").over(brand_window))
        .cast(MONEY_TOTAL_TYPE)
        .alias("change_on_month"),
        when(prior_year > 0, safe_divide(revenue - prior_year, prior_year)).alias(
            "growth_on_year"
        ),
        safe_divide(
            F.sum("revenue").over(rolling_window), count("*").over(rolling_window)
        ).alias("mean_3_months"),
    )


def _compute_product_revenue(store: Tables) -> DataFrame:
    product_sales = units_per_product(store).join(store["product"], "product_id")
    return product_sales.select(
        "product_id", zero_if_null(list_value("units")).alias("revenue")
    )


def supplier_revenue_allocated(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each product's list revenue to its suppliers in proportion to units delivered.

    Products with no deliveries are allocated to a null supplier, so allocations sum to total revenue.
    """
    store = open_store(spark, source)
    supplier_units = (
        store["supplies_details"]
        .filter("quantity > 0 AND product_id IS NOT NULL")
        .groupBy("product_id", "supplier_id")
        .agg(F.sum("quantity").alias("units"))
    )
    product_units = supplier_units.groupBy("product_id").agg(
        F.sum("units").alias("all_units")
    )
    products = _compute_product_revenue(store).join(product_units, "product_id", "left")
    is_sole_source = col("units").eqNullSafe(col("all_units"))
    share = coalesce(safe_divide("units", "all_units"), lit(1.0))
    return (
        products.join(supplier_units, "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("product_count"),
            F.sum(col("revenue") * share).alias("allocated_revenue"),
            sum_money(when(is_sole_source, col("revenue"))).alias(
                "sole_source_revenue"
            ),
        )
        .join(store["supplier"], "supplier_id", "left")
        .select(
            "supplier_id",
            "name",
            "product_count",
            "allocated_revenue",
            "sole_source_revenue",
        )
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products with positive list revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = _compute_product_revenue(open_store(spark, source)).filter(
        "revenue > 0"
    )
    blocks = materialize_with_block_index(
        product_revenue.orderBy(desc("revenue"), "product_id")
    )
    measures = {"revenue_rank": lit(1), "so_far": col("revenue")}
    ranked = running_totals(blocks, [], col("block"), ["index"], measures)
    ranked = ranked.withColumn("everything", blocks.agg(F.sum("revenue")).scalar())

    def is_preceding_share_below(threshold: Decimal) -> Column:
        return col("so_far") - col("revenue") < col("everything") * threshold

    below_a_limit, below_b_limit = map(is_preceding_share_below, ABC_LIMITS)
    return ranked.select(
        "product_id",
        col("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        "revenue_rank",
        safe_divide("so_far", "everything").alias("cumulative_share"),
        when(below_a_limit, "A")
        .when(below_b_limit, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
