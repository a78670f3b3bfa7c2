"""Streaming ingestion for the base tables: purchases and the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from ocellus.changes.merge import collect_distinct_months
from ocellus.changes.statements import read_statements
from ocellus.changes.updates import ASSIGNMENTS, get_latest_updates
from ocellus.functions.periods import month_label
from ocellus.model import TABLES
from ocellus.operators.joins import flag_unmatched, lookup_join
from ocellus.operators.relational import first_per_group
from ocellus.sources.exports import Tables
from ocellus.sources.scratch import materialize
from ocellus.sources.warehouse import Warehouse, Writes, append
from ocellus.streaming.runner import (
    COMPACTION_THRESHOLD,
    exclude_stored_keys,
    publish_batches,
)

ACCEPTED_TABLE = "accepted_purchases"
QUARANTINE_TABLE = "purchase_quarantine"
CATALOGUE_VERSIONS_TABLE = "catalogue_versions"

# Catalogue columns that track the last applied change ID for each update type.
CHANGE_ID_COLUMNS = {"set_size": "size_change_id", "set_price": "price_change_id"}


def ingest_purchases(
    purchases: DataFrame,
    store: Tables,
    warehouse: Warehouse,
    fold_after: int = COMPACTION_THRESHOLD,
) -> DataStreamWriter:
    """Append deduplicated purchases to ``accepted_purchases``, or to ``purchase_quarantine`` with a ``reason``.

    Duplicates share a key and ``received_at``, so detecting them only requires reading that month's
    partition, however late they arrive. Corrections are stored as separate rows.
    """
    dedup_key = [*TABLES["buys_details"].key, "received_at"]
    month = month_label("received_at")
    parent_tables = ("customer", "product", "warranty")
    reason = coalesce(
        *[
            when(col(f"unknown_{parent}"), f"unknown_{parent}")
            for parent in parent_tables
        ]
    )

    def build_writes(batch_df: DataFrame) -> Writes:
        months = collect_distinct_months(batch_df, "received_at")
        new_purchases = exclude_stored_keys(
            batch_df.repartition(*dedup_key).distinct(),
            warehouse,
            [ACCEPTED_TABLE, QUARANTINE_TABLE],
            dedup_key,
            months,
        )
        for parent in parent_tables:
            new_purchases = flag_unmatched(
                new_purchases,
                batch_df,
                store[parent].select(*TABLES[parent].key),
                f"unknown_{parent}",
            )
        validated_purchases = materialize(
            new_purchases.select(*batch_df.columns, reason.alias("reason"))
        )
        return {
            ACCEPTED_TABLE: append(
                validated_purchases.filter("reason IS NULL").drop("reason"), month
            ),
            QUARANTINE_TABLE: append(
                validated_purchases.filter("reason IS NOT NULL"), month
            ),
        }

    return publish_batches(
        purchases, warehouse, "ingest_purchases", build_writes, fold_after
    )


def maintain_catalogue(
    change_log: DataFrame,
    store: Tables,
    warehouse: Warehouse,
    fold_after: int = COMPACTION_THRESHOLD,
) -> DataStreamWriter:
    """Apply size and price updates to a copy of the product table. Read the result with ``read_catalogue``.

    Each batch appends a new version of the products it updates. An out-of-order update has no effect
    if a newer one has already been applied to the same column.
    """
    if CATALOGUE_VERSIONS_TABLE not in warehouse:
        initial_snapshot = store["product"].withColumns(
            dict.fromkeys(CHANGE_ID_COLUMNS.values(), lit(None).cast("bigint"))
        )
        warehouse.publish({CATALOGUE_VERSIONS_TABLE: initial_snapshot})

    assignments = {}
    for update_type, change_id_column in CHANGE_ID_COLUMNS.items():
        column, _ = ASSIGNMENTS[update_type]
        latest_change_id = greatest(change_id_column, f"{update_type}.change_id")
        is_latest = latest_change_id == col(f"{update_type}.change_id")
        assignments[column] = when(is_latest, col(f"{update_type}.value")).otherwise(
            col(column)
        )
        assignments[change_id_column] = latest_change_id

    def build_writes(batch_df: DataFrame) -> Writes:
        valid_statements = read_statements(batch_df, CHANGE_ID_COLUMNS).filter(
            "fault IS NULL"
        )
        updates = materialize(get_latest_updates(valid_statements, CHANGE_ID_COLUMNS))
        stored_products = _latest_versions(
            lookup_join(
                warehouse[CATALOGUE_VERSIONS_TABLE], updates, "product_id", "left_semi"
            )
        )
        updated_products = (
            stored_products.join(updates, "product_id")
            .withColumns(assignments)
            .select(*stored_products.columns)
        )
        # Write changes to a separate partition so compaction does not rewrite the initial snapshot.
        return {CATALOGUE_VERSIONS_TABLE: append(updated_products, lit("changed"))}

    compactors = {CATALOGUE_VERSIONS_TABLE: _latest_versions}
    return publish_batches(
        change_log,
        warehouse,
        "maintain_catalogue",
        build_writes,
        fold_after,
        compactors,
    )


def read_catalogue(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each product, as of the last ``maintain_catalogue`` batch."""
    return _latest_versions(warehouse[CATALOGUE_VERSIONS_TABLE])


def _latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_group(
        versions, ["product_id"], *map(desc, CHANGE_ID_COLUMNS.values())
    )
