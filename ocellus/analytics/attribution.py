"""Attribution of purchases to employees. No join key links the two, so the match is inferred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from ocellus.functions.amounts import (
    MONEY_TOTAL_TYPE,
    list_value,
    sum_money,
    safe_divide,
)
from ocellus.functions.periods import quarter_label, truncate_to_quarter
from ocellus.model import TABLES
from ocellus.operators.joins import as_of_join, repartition_by_row_count, lookup_join
from ocellus.operators.ordered import running_totals
from ocellus.operators.relational import union_by_name
from ocellus.sources.exports import Source, Tables, open_exports
from ocellus.sources.scratch import materialize, materialize_with_metric, release
from ocellus.views import latest_versions

_PRODUCT_DAY_KEY = ["product_id", "buy_date"]


def attribute_purchases_to_staff(
    spark: SparkSession, source: Source, block_size: int = 100_000
) -> DataFrame:
    """Return the latest version of each purchase with the employee who most likely made the sale.

    ``evidence`` identifies the matching rule, from strongest to weakest:

    * ``same_quantity``: the employee booked that product and quantity on that day;
    * ``same_day``: the employee booked the product on that day, and no purchase matches the quantity;
    * ``usual_seller``: no booking remains, so the product's top seller among those hired by then is used;
    * ``none``: no employee hired by then has ever sold the product, so the employee is null.

    A booking matches at most one purchase. ``confidence`` is the probability that the attribution is
    correct, assuming indistinguishable candidates are equally likely. Each purchase appears once, so
    summing ``total_sale_value`` by employee does not double count.

    A skewed product-day key (more than ``block_size`` rows) is split across tasks in ranges of
    ``block_size`` person ids. This does not affect the result.
    """
    exports = open_exports(spark, source)
    purchases = _latest(exports, "buys_details").drop("warr_no", "payment_method")
    staff = exports["employees"].select("emp_person_id", "hire_date")
    bookings = materialize(
        lookup_join(_latest(exports, "sells_details"), staff, "emp_person_id")
        .withColumnRenamed("date_sold", "buy_date")
        .filter("hire_date IS NULL OR hire_date <= buy_date")
    )
    matches = _match_bookings(
        purchases,
        bookings.drop("hire_date"),
        _select_product_days(exports, bookings),
        block_size,
    )
    attribution = coalesce("booked", "usual")
    return as_of_join(
        matches, _get_top_sellers(bookings), ["product_id"], "buy_date"
    ).select(
        *purchases.columns,
        attribution["emp_person_id"].alias("emp_person_id"),
        coalesce(attribution["evidence"], lit("none")).alias("evidence"),
        attribution["confidence"].alias("confidence"),
    )


def billed_value_by_employee(
    spark: SparkSession, source: Source, guesses: bool = True
) -> DataFrame:
    """Compare each employee's billed value with their bookings at list price, per quarter.

    Each purchase is credited in full to the employee from ``attribute_purchases_to_staff``, which may be
    null. If ``guesses`` is false, all purchases without a matching booking get a null employee.
    """
    exports = open_exports(spark, source)
    credited_employee = when(
        lit(guesses) | (col("evidence") != "usual_seller"), col("emp_person_id")
    )
    billed = attribute_purchases_to_staff(spark, exports).withColumn(
        "emp_person_id", credited_employee
    )
    sales = lookup_join(
        _latest(exports, "sells_details"),
        exports["employees"],
        "emp_person_id",
        "left_semi",
    )
    booked = lookup_join(sales, exports["products"], "product_id", "left")
    metrics = {
        "purchases": F.count("buy_date"),
        "billed_value": sum_money("total_sale_value"),
        "staff_sales": F.count("date_sold"),
        "booked_value": sum_money(list_value()),
    }
    return (
        union_by_name([billed, booked])
        .groupBy(
            truncate_to_quarter(coalesce("buy_date", "date_sold")).alias("quarter"),
            "emp_person_id",
        )
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(exports["employees"], "emp_person_id", "left")
        .select(
            quarter_label("quarter").alias("quarter_label"),
            "emp_person_id",
            "emp_id",
            *metrics,
        )
        .withColumn(
            "difference",
            (col("billed_value") - col("booked_value")).cast(MONEY_TOTAL_TYPE),
        )
    )


def _latest(exports: Tables, table_name: str) -> DataFrame:
    return latest_versions(exports, table_name, by=TABLES[table_name].key).drop(
        "received_at"
    )


def _select_product_days(exports: Tables, bookings: DataFrame) -> DataFrame:
    """Select the product-day key of every booking and purchase version. Reading these needs no shuffle."""
    return union_by_name([exports["buys_details"], bookings]).select(*_PRODUCT_DAY_KEY)


def _attribution_struct(seller: Column, evidence: Column, confidence: Column) -> Column:
    return struct(
        seller.alias("emp_person_id"),
        evidence.alias("evidence"),
        confidence.alias("confidence"),
    )


def _match_bookings(
    purchases: DataFrame, bookings: DataFrame, product_days: DataFrame, block_size: int
) -> DataFrame:
    """Return the purchases with the attribution struct ``booked``, which is null if no booking matches.

    Within each product and day, rows with a same-quantity match on the other side are ranked by quantity
    and person, and the remaining rows are ranked separately in the same order. A purchase matches the
    booking with the same rank in the same group.
    """
    row_count = product_days.count()
    day_key = struct(*_PRODUCT_DAY_KEY)
    skewed_counts = (
        repartition_by_row_count(product_days, row_count, *_PRODUCT_DAY_KEY)
        .groupBy(*_PRODUCT_DAY_KEY)
        .count()
        .filter(col("count") > block_size)
    )
    skewed_keys, has_skew = materialize_with_metric(
        skewed_counts.select(day_key.alias("day")), F.count("*") > 0
    )
    if not has_skew:
        return _match_bookings_by_day(purchases, bookings, row_count)

    def filter_by_skew(how: str) -> list[DataFrame]:
        return [
            lookup_join(df.withColumn("day", day_key), skewed_keys, "day", how).drop(
                "day"
            )
            for df in (purchases, bookings)
        ]

    non_skewed_matches = _match_bookings_by_day(*filter_by_skew("left_anti"), row_count)
    return union_by_name(
        [
            non_skewed_matches,
            _match_bookings_in_blocks(*filter_by_skew("left_semi"), block_size).drop(
                "place"
            ),
        ]
    )


def _match_bookings_by_day(
    purchases: DataFrame, bookings: DataFrame, row_count: int
) -> DataFrame:
    """Match bookings in one shuffle of at most ``row_count`` rows. Each product-day must fit in one task."""

    def day_window(*columns: str) -> WindowSpec:
        return Window.partitionBy(*_PRODUCT_DAY_KEY, *columns)

    def count_by_side(column: str) -> list[Column]:
        return [
            F.count(id_column).over(day_window(column))
            for id_column in ("cust_person_id", "emp_person_id")
        ]

    def rank_within_side(column: str, *order_by: Column | str) -> Column:
        """Number purchases and bookings separately. Bookings sort first, so one sort serves both sides."""
        row_number = F.row_number().over(
            day_window(column).orderBy("is_purchase", *order_by, "person")
        )
        return row_number - when(
            col("is_purchase"), count_by_side(column)[1]
        ).otherwise(0)

    is_quantity_match = col("matched")
    seller = col("seller")
    evidence = when(is_quantity_match, "same_quantity").otherwise("same_day")
    confidence = 1 / when(is_quantity_match, col("rivals")).otherwise(
        col("spare_rivals")
    )
    return materialize(
        _add_side_columns(
            repartition_by_row_count(
                union_by_name([purchases, bookings]), row_count, *_PRODUCT_DAY_KEY
            )
        )
        .withColumns(
            {
                "matched": rank_within_side("quantity")
                <= least(*count_by_side("quantity")),
                "rivals": greatest(*count_by_side("quantity")),
            }
        )
        .withColumns(
            {
                "place": rank_within_side("matched", "quantity"),
                "spare_rivals": greatest(*count_by_side("matched")),
            }
        )
        .withColumn(
            "seller", F.max("emp_person_id").over(day_window("matched", "place"))
        )
        .filter("is_purchase")
        .select(
            *purchases.columns,
            when(
                seller.isNotNull(), _attribution_struct(seller, evidence, confidence)
            ).alias("booked"),
        )
    )


def _add_side_columns(df: DataFrame) -> DataFrame:
    customer_id = col("cust_person_id")
    return df.withColumns(
        {
            "is_purchase": customer_id.isNotNull(),
            "person": coalesce(customer_id, "emp_person_id"),
        }
    )


def _match_bookings_in_blocks(
    purchases: DataFrame, bookings: DataFrame, block_size: int
) -> DataFrame:
    """Match bookings for product-days of any size by splitting them into blocks of person ids."""
    is_purchase = col("is_purchase")
    # Wrap the join key in a struct so the join on quantity is null-safe.
    combined = materialize(
        _add_side_columns(union_by_name([purchases, bookings])).withColumn(
            "alike", struct(*_PRODUCT_DAY_KEY, "quantity")
        )
    )
    block_id = floor(col("person") / block_size)
    numbered = running_totals(
        combined, ["alike", "is_purchase"], block_id, ["person"], {"number": lit(1)}
    )

    is_quantity_match = col("number") <= col("couples")
    unmatched_offset = when(is_purchase, col("spare_purchases_before")).otherwise(
        col("spare_bookings_before")
    )
    offset = when(is_quantity_match, col("couples_before")).otherwise(
        unmatched_offset - col("couples")
    )
    match_key = struct(
        "product_id",
        "buy_date",
        is_quantity_match.alias("matched"),
        (offset + col("number")).alias("number"),
    )
    evidence = when(is_quantity_match, "same_quantity").otherwise("same_day")
    confidence = 1 / when(is_quantity_match, col("rivals")).otherwise(
        col("spare_rivals")
    )
    keyed_rows = materialize(
        lookup_join(numbered, _compute_match_offsets(combined), "alike").select(
            *purchases.columns,
            is_purchase,
            match_key.alias("place"),
            _attribution_struct(col("emp_person_id"), evidence, confidence).alias(
                "booked"
            ),
        )
    )
    keyed_bookings = keyed_rows.filter(~is_purchase).select("place", "booked")
    matches = materialize(
        keyed_rows.filter(is_purchase)
        .select(*purchases.columns, "place")
        .join(keyed_bookings, "place", "left")
    )
    release(combined, keyed_rows)
    return matches


def _compute_match_offsets(df: DataFrame) -> DataFrame:
    """Compute the number of matched pairs (``couples``) and the rank offsets per product, day and quantity."""
    day_window = Window.partitionBy("alike.product_id", "alike.buy_date")
    purchase_count = col("bought")
    booking_count = col("booked")
    pair_count = least("bought", "booked")

    def sum_preceding(count: Column) -> Column:
        return F.sum(count).over(day_window.orderBy("alike.quantity")) - count

    side_counts = [
        F.count("cust_person_id").alias("bought"),
        F.count("emp_person_id").alias("booked"),
    ]
    return (
        df.groupBy("alike")
        .agg(*side_counts)
        .select(
            "alike",
            pair_count.alias("couples"),
            sum_preceding(pair_count).alias("couples_before"),
            sum_preceding(purchase_count - pair_count).alias("spare_purchases_before"),
            sum_preceding(booking_count - pair_count).alias("spare_bookings_before"),
            greatest(purchase_count, booking_count).alias("rivals"),
            greatest(
                F.sum(purchase_count - pair_count).over(day_window),
                F.sum(booking_count - pair_count).over(day_window),
            ).alias("spare_rivals"),
        )
    )


def _get_top_sellers(bookings: DataFrame) -> DataFrame:
    """Return each product's top seller among employees hired so far, as of each hire date (in ``buy_date``)."""
    seller_counts = bookings.groupBy("product_id", "emp_person_id", "hire_date").count()
    effective_date = coalesce("hire_date", expr("DATE '0001-01-01'")).alias("buy_date")
    rank_key = struct(
        "count", (-col("emp_person_id")).alias("tie_break"), "emp_person_id"
    )
    by_hire_date = seller_counts.groupBy("product_id", effective_date).agg(
        F.max(rank_key).alias("best"), F.sum("count").alias("bookings")
    )
    running_window = Window.partitionBy("product_id").orderBy("buy_date")
    top_sellers = by_hire_date.withColumns(
        {
            "best": F.max("best").over(running_window),
            "bookings": F.sum("bookings").over(running_window),
        }
    )
    attribution = _attribution_struct(
        col("best.emp_person_id"),
        lit("usual_seller"),
        safe_divide("best.count", "bookings"),
    )
    return top_sellers.select("product_id", "buy_date", attribution.alias("usual"))
