"""Streaming jobs for customer journeys: shopping episodes and purchases that follow a prescription."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, datediff
from pyspark.sql.streaming import DataStreamWriter

from ocellus.analytics.prescriptions import (
    FOLLOW_UP_DAYS,
    dated,
    join_follow_up_purchases,
)
from ocellus.functions.amounts import sum_money
from ocellus.functions.periods import month_label, months_around
from ocellus.model import TABLES
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import union_by_name
from ocellus.sources.scratch import materialize
from ocellus.sources.warehouse import Warehouse, Writes, append
from ocellus.streaming.runner import (
    COMPACTION_THRESHOLD,
    exclude_stored_keys,
    publish_batches,
    union_with_stored,
)

SHOPPING_SPANS_TABLE = "shopping_spans"
MATCHES_TABLE = "prescription_purchases"
SEEN_PRESCRIPTIONS_TABLE = "seen_prescriptions"
SEEN_PURCHASES_TABLE = "seen_purchases"

_GAP_DAYS_KEY = "track_episodes.gap_days"


def track_episodes(
    purchases: DataFrame,
    warehouse: Warehouse,
    gap_days: int = 14,
    fold_after: int = COMPACTION_THRESHOLD,
) -> DataStreamWriter:
    """Sessionize each customer's purchases into episodes with gaps of at most ``gap_days``.

    Date spans can be merged in any order, so each batch appends its spans without reading history. Read
    the result with ``read_episodes``, which extends or merges existing episodes to reflect late purchases.
    """
    if _GAP_DAYS_KEY not in warehouse.notes:
        warehouse.publish({}, {_GAP_DAYS_KEY: gap_days})
    if warehouse.notes[_GAP_DAYS_KEY] != gap_days:
        raise ValueError(
            f"The episodes in {warehouse.root} were begun with gap_days={warehouse.notes[_GAP_DAYS_KEY]}."
        )

    def build_writes(batch_df: DataFrame) -> Writes:
        daily_spans = batch_df.groupBy(
            "cust_person_id", col("buy_date").alias("first_date")
        ).agg(
            F.max("buy_date").alias("last_date"),
            count("*").alias("purchases"),
            sum_money("total_sale_value").alias("billed"),
        )
        return {SHOPPING_SPANS_TABLE: append(_merge_spans(daily_spans, gap_days))}

    compactors = {SHOPPING_SPANS_TABLE: lambda spans: _merge_spans(spans, gap_days)}
    return publish_batches(
        purchases, warehouse, "track_episodes", build_writes, fold_after, compactors
    )


def read_episodes(warehouse: Warehouse) -> DataFrame:
    """Return each customer's episodes, as of the last ``track_episodes`` batch."""
    return _merge_spans(warehouse[SHOPPING_SPANS_TABLE], warehouse.notes[_GAP_DAYS_KEY])


def _merge_spans(spans: DataFrame, gap_days: int) -> DataFrame:
    """Merge each customer's spans that overlap or are at most ``gap_days`` apart.

    A customer has at most one span per day in each stored segment.
    """
    customer_window = Window.partitionBy("cust_person_id").orderBy(
        "first_date", "last_date"
    )
    previous_max_date = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "starts_anew", datediff("first_date", previous_max_date) > gap_days
        )
        .withColumn("episode", count_if("starts_anew").over(customer_window))
        .groupBy("cust_person_id", "episode")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("purchases").alias("purchases"),
            sum_money("billed").alias("billed"),
        )
        .drop("episode")
    )


def match_prescriptions(
    prescriptions: DataFrame,
    purchases: DataFrame,
    warehouse: Warehouse,
    fold_after: int = COMPACTION_THRESHOLD,
) -> DataStreamWriter:
    """Append purchases made up to 30 days after a customer's prescription to ``prescription_purchases``.

    Either side of the join may arrive first; a match is written in the batch where the other side arrives.
    Duplicate or corrected purchases add no matches. Each batch reads only the monthly partitions within
    30 days of its dates and filters them to its own customers before the join.
    """
    prescription_columns = ["prescription_id", "cust_person_id", "issue_date"]
    purchase_key = TABLES["buys_details"].key
    combined_stream = union_by_name(
        [
            dated(prescriptions).select(*prescription_columns),
            purchases.select(*purchase_key),
        ]
    )

    def read_customer_history(
        table: str, template_df: DataFrame, months: list[str], lookup_df: DataFrame
    ) -> DataFrame:
        stored_df = union_with_stored(template_df.limit(0), warehouse, table, months)
        return lookup_join(
            stored_df,
            lookup_df.select("cust_person_id").distinct(),
            "cust_person_id",
            "left_semi",
        )

    def build_writes(batch_df: DataFrame) -> Writes:
        # Distinct dates have low cardinality, so they are safe to collect to the driver.
        issue_dates, buy_dates = batch_df.agg(
            collect_set("issue_date"), collect_set("buy_date")
        ).first()
        new_prescriptions = batch_df.filter("issue_date IS NOT NULL").select(
            *prescription_columns
        )
        batch_purchases = (
            batch_df.filter("buy_date IS NOT NULL").select(*purchase_key).distinct()
        )
        new_purchases = materialize(
            exclude_stored_keys(
                batch_purchases,
                warehouse,
                [SEEN_PURCHASES_TABLE],
                purchase_key,
                months_around(buy_dates),
            )
        )

        stored_prescriptions = read_customer_history(
            SEEN_PRESCRIPTIONS_TABLE,
            new_prescriptions,
            months_around(buy_dates, before=FOLLOW_UP_DAYS),
            new_purchases,
        )
        stored_purchases = read_customer_history(
            SEEN_PURCHASES_TABLE,
            new_purchases,
            months_around(issue_dates, after=FOLLOW_UP_DAYS),
            new_prescriptions,
        )
        matches = join_follow_up_purchases(
            union_by_name([new_prescriptions, stored_prescriptions]), new_purchases
        ).unionByName(join_follow_up_purchases(new_prescriptions, stored_purchases))
        days_after = datediff("buy_date", "issue_date").alias("days_after")
        return {
            MATCHES_TABLE: append(
                matches.select(
                    "prescription_id",
                    "product_id",
                    "buy_date",
                    "cust_person_id",
                    days_after,
                )
            ),
            SEEN_PRESCRIPTIONS_TABLE: append(
                new_prescriptions, month_label("issue_date")
            ),
            SEEN_PURCHASES_TABLE: append(new_purchases, month_label("buy_date")),
        }

    return publish_batches(
        combined_stream, warehouse, "match_prescriptions", build_writes, fold_after
    )
