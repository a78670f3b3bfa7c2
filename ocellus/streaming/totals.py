"""Streaming jobs that maintain running totals: brand sales, payment methods, stock and daily takings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    lit,
    max_by,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ocellus.functions.amounts import list_value, sum_money, zero_if_null, total
from ocellus.functions.periods import month_label, truncate_to_month
from ocellus.model import TABLES
from ocellus.operators.joins import lookup_join
from ocellus.operators.ordered import with_position
from ocellus.operators.relational import first_per_group, union_by_name
from ocellus.sources.exports import Tables
from ocellus.sources.scratch import materialize, materialize_with_metric
from ocellus.sources.warehouse import Warehouse, Writes, append
from ocellus.streaming.runner import (
    COMPACTION_THRESHOLD,
    publish_batches,
    union_with_stored,
)
from ocellus.views import stock_movements

BRAND_SALES_CHANGES_TABLE = "brand_sales_changes"
COUNTED_QUANTITIES_TABLE = "counted_quantities"
PAYMENT_USAGE_TABLE = "payment_usage"
STOCK_UPDATES_TABLE = "stock_updates"
DAILY_TAKINGS_TABLE = "daily_takings"
LATE_PURCHASES_TABLE = "late_purchases"

_PURCHASE_KEY = TABLES["buys_details"].key


def track_brand_sales(
    purchases: DataFrame,
    store: Tables,
    warehouse: Warehouse,
    fold_after: int = COMPACTION_THRESHOLD,
) -> DataStreamWriter:
    """Aggregate purchases, units and list revenue by month and brand. Read the result with ``brand_month_sales``.

    Each batch looks up its keys in ``counted_quantities``. For a new key or a newer version, it appends
    the record and its delta to the totals, so a correction replaces the previous value.
    """

    def build_writes(batch_df: DataFrame) -> Writes:
        incoming_versions, months = materialize_with_metric(
            _latest_quantities(batch_df), collect_set(month_label("buy_date"))
        )
        stored_versions = union_with_stored(
            incoming_versions.limit(0), warehouse, COUNTED_QUANTITIES_TABLE, months
        )
        current_versions = _latest_quantities(
            lookup_join(stored_versions, incoming_versions, _PURCHASE_KEY, "left_semi")
        )
        upserts = materialize(
            incoming_versions.join(
                current_versions.toDF(*_PURCHASE_KEY, "counted", "counted_at"),
                _PURCHASE_KEY,
                "left",
            ).filter("counted_at IS NULL OR received_at > counted_at")
        )
        deltas = (
            upserts.groupBy("product_id", truncate_to_month("buy_date").alias("month"))
            .agg(
                count_if(col("counted_at").isNull()).alias("purchases"),
                F.sum(
                    zero_if_null("quantity").cast("bigint") - zero_if_null("counted")
                ).alias("units"),
            )
            .join(store["product"], "product_id")
            .withColumns(
                {"year_month": month_label("month"), "revenue": list_value("units")}
            )
        )
        return {
            COUNTED_QUANTITIES_TABLE: append(
                upserts.select(*incoming_versions.columns), month_label("buy_date")
            ),
            BRAND_SALES_CHANGES_TABLE: append(_sum_by_brand(deltas)),
        }

    compactors = {
        COUNTED_QUANTITIES_TABLE: _latest_quantities,
        BRAND_SALES_CHANGES_TABLE: _sum_by_brand,
    }
    return publish_batches(
        purchases, warehouse, "track_brand_sales", build_writes, fold_after, compactors
    )


def brand_month_sales(warehouse: Warehouse) -> DataFrame:
    """Return purchases, units and list revenue by month and brand, as of the last ``track_brand_sales`` batch."""
    return _sum_by_brand(warehouse[BRAND_SALES_CHANGES_TABLE])


def _latest_quantities(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*_PURCHASE_KEY).agg(
        max_by("quantity", "received_at").alias("quantity"),
        F.max("received_at").alias("received_at"),
    )


def _sum_by_brand(changes: DataFrame) -> DataFrame:
    return changes.groupBy("year_month", "brand").agg(
        total("purchases").alias("purchases"),
        total("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    )


def track_payment_usage(
    purchases: DataFrame, store: Tables, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain ``payment_usage``: payment methods ranked by customer purchases, with exact distinct customer counts.

    Spark's state store deduplicates (customer, payment method) pairs, so a returning customer is counted once.
    """
    payments = purchases.select("cust_person_id", "payment_method").join(
        store["customer"], "cust_person_id", "left_semi"
    )
    distinct_pairs = payments.dropDuplicates().withColumn("distinct_customers", lit(1))
    increments = union_by_name(
        [payments.withColumn("usage_count", lit(1)), distinct_pairs]
    )

    def build_writes(batch_df: DataFrame) -> Writes:
        usage = (
            union_with_stored(
                batch_df.drop("cust_person_id"), warehouse, PAYMENT_USAGE_TABLE
            )
            .groupBy("payment_method")
            .agg(
                total("usage_count").alias("usage_count"),
                total("distinct_customers").alias("distinct_customers"),
            )
        )
        ranked_usage = with_position(
            usage.orderBy(desc("usage_count"), asc_nulls_last("payment_method")),
            "usage_rank",
        )
        return {
            PAYMENT_USAGE_TABLE: ranked_usage.select(
                *usage.columns, col("usage_rank").cast("int")
            )
        }

    return publish_batches(
        increments, warehouse, "track_payment_usage", build_writes, COMPACTION_THRESHOLD
    )


def track_stock(
    deliveries: DataFrame,
    purchases: DataFrame,
    warehouse: Warehouse,
    fold_after: int = COMPACTION_THRESHOLD,
) -> DataStreamWriter:
    """Maintain stock levels for every product in either feed. Read the result with ``stock_levels``.

    Spark keeps one state row per product, and each batch appends only the updated rows.
    """
    stock_totals = (
        stock_movements(deliveries, purchases)
        .groupBy("product_id")
        .agg(
            total("units_in").alias("units_in"),
            total("units_out").alias("units_out"),
            (total("units_in") - total("units_out")).alias("on_hand"),
            F.max("stock_date").alias("last_movement"),
            count("*").alias("movements"),
        )
        .withColumn("sold_out", col("on_hand") <= 0)
    )

    def build_writes(batch_df: DataFrame) -> Writes:
        return {STOCK_UPDATES_TABLE: append(batch_df)}

    compactors = {STOCK_UPDATES_TABLE: _latest_stock}
    return publish_batches(
        stock_totals, warehouse, "track_stock", build_writes, fold_after, compactors
    ).outputMode("update")


def stock_levels(warehouse: Warehouse) -> DataFrame:
    """Return units in, units out and stock on hand per product, as of the last ``track_stock`` batch."""
    return _latest_stock(warehouse[STOCK_UPDATES_TABLE]).drop("movements")


def _latest_stock(updates: DataFrame) -> DataFrame:
    return first_per_group(updates, ["product_id"], desc("movements"))


def close_days(
    purchases: DataFrame,
    warehouse: Warehouse,
    grace_days: int = 7,
    fold_after: int = COMPACTION_THRESHOLD,
) -> DataStreamWriter:
    """Maintain ``daily_takings``, with separate totals for purchases received over ``grace_days`` after ``buy_date``.

    Late rows are also appended to ``late_purchases``. Lateness is derived from each row's ``received_at``,
    so the results do not depend on processing time.
    """
    is_late = col("delay_days") > grace_days
    sale_value = col("total_sale_value")

    def build_writes(batch_df: DataFrame) -> Writes:
        increments = batch_df.select(
            "buy_date",
            (~is_late).cast("bigint").alias("purchases"),
            when(~is_late, sale_value).alias("billed"),
            is_late.cast("bigint").alias("late_purchases"),
            when(is_late, sale_value).alias("late_billed"),
            col("delay_days").alias("max_delay_days"),
        )
        daily_totals = _sum_by_day(
            union_with_stored(_sum_by_day(increments), warehouse, DAILY_TAKINGS_TABLE)
        )
        return {
            DAILY_TAKINGS_TABLE: daily_totals,
            LATE_PURCHASES_TABLE: append(batch_df.filter(is_late)),
        }

    purchases_with_delay = purchases.withColumn(
        "delay_days", datediff(to_date("received_at"), "buy_date")
    )
    return publish_batches(
        purchases_with_delay, warehouse, "close_days", build_writes, fold_after
    )


def _sum_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy("buy_date").agg(
        total("purchases").alias("purchases"),
        sum_money("billed").alias("billed"),
        total("late_purchases").alias("late_purchases"),
        sum_money("late_billed").alias("late_billed"),
        F.max("max_delay_days").alias("max_delay_days"),
    )
