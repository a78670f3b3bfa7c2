"""Test that streaming jobs match batch results despite out-of-order input and a mid-run crash."""

from datetime import date, datetime
from functools import partial
from random import Random
from shutil import copy

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ocellus.analytics.prescriptions import join_follow_up_purchases
from ocellus.sources.exports import open_store
from ocellus.sources.warehouse import Warehouse
from ocellus.sql import read_sql
from ocellus.streaming import ingest, journeys, totals
from ocellus.streaming.runner import run_available_now, read_feed
from tests.comparison import assert_matches_sql, assert_rows
from tests.datasets import (
    customer,
    make_change_log,
    product,
    make_purchase,
    read_exports,
)

BATCHES = 3


class CrashingWarehouse(Warehouse):
    """Warehouse that fails after publishing a micro-batch, before Spark commits it to the checkpoint."""

    def publish(self, tables, notes=None):
        super().publish(tables, notes)
        if any(
            key.endswith("last_batch") and value == 1
            for key, value in (notes or {}).items()
        ):
            raise InterruptedError


def with_eager_compaction(job):
    """Return the job configured to compact its tables as often as possible."""
    return partial(job, fold_after=2)


@pytest.fixture
def run(spark, messy, tmp_path):
    def run_job(job, feeds, *static_inputs) -> Warehouse:
        for feed in feeds:
            rows = pq.read_table(f"{messy}/{feed}.parquet")
            shuffled_indices = Random(feed).sample(range(len(rows)), len(rows))
            (tmp_path / feed).mkdir()
            for batch in range(BATCHES):
                pq.write_table(
                    rows.take(shuffled_indices[batch::BATCHES]),
                    tmp_path / feed / f"{batch}.parquet",
                )
        streams = [
            read_feed(spark, str(tmp_path / feed), feed, files_per_batch=1)
            for feed in feeds
        ]
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_available_now(
                job(
                    *streams, *static_inputs, CrashingWarehouse(spark, tmp_path / "out")
                )
            )
        run_available_now(
            job(*streams, *static_inputs, Warehouse(spark, tmp_path / "out"))
        )
        return Warehouse(spark, tmp_path / "out")

    return run_job


@pytest.fixture
def expect(messy):
    return lambda df, name: assert_matches_sql(
        df, messy, read_sql("ocellus.streaming", name)
    )


@pytest.fixture
def store(spark, messy):
    return open_store(spark, messy)


def test_ingest_routes_each_distinct_purchase_once(run, store, expect):
    warehouse = run(
        with_eager_compaction(ingest.ingest_purchases), ["buys_details"], store
    )

    accepted_df = warehouse[ingest.ACCEPTED_TABLE].selectExpr(
        "*", "'accepted' AS outcome"
    )
    expect(accepted_df.union(warehouse[ingest.QUARANTINE_TABLE]), "judged_purchases")


def test_older_changes_never_overwrite_newer_ones(run, store, messy):
    warehouse = run(
        with_eager_compaction(ingest.maintain_catalogue), ["change_log"], store
    )
    assert_matches_sql(
        ingest.read_catalogue(warehouse),
        messy,
        read_sql("ocellus.changes", "updated_products"),
    )


def test_corrections_replace_previously_counted_brand_sales(run, store, expect):
    warehouse = run(
        with_eager_compaction(totals.track_brand_sales), ["buys_details"], store
    )
    expect(totals.brand_month_sales(warehouse), "brand_month_sales")


def test_payment_usage_deduplicates_customers_across_batches(run, store, expect):
    expect(
        run(totals.track_payment_usage, ["buys_details"], store)[
            totals.PAYMENT_USAGE_TABLE
        ],
        "payment_usage",
    )


@pytest.mark.parametrize("fold_after", [2, 16])
def test_stock_levels_combine_both_feeds(run, expect, fold_after):
    warehouse = run(
        partial(totals.track_stock, fold_after=fold_after),
        ["supplies_details", "buys_details"],
    )

    expect(totals.stock_levels(warehouse), "stock_levels")
    assert len(warehouse.folders(totals.STOCK_UPDATES_TABLE)) <= fold_after


def test_late_purchases_are_counted_and_stored_separately(run, expect, messy):
    warehouse = run(totals.close_days, ["buys_details"])

    expect(warehouse[totals.DAILY_TAKINGS_TABLE], "daily_takings")
    purchases = read_exports(messy)["buys_details"]
    rows_with_delay = [
        (*row.values(), (row["received_at"].date() - row["buy_date"]).days)
        for row in purchases
    ]
    assert_rows(
        warehouse[totals.LATE_PURCHASES_TABLE],
        [row for row in rows_with_delay if row[-1] > 7],
    )


def test_matches_are_emitted_once_regardless_of_arrival_order(run, expect):
    warehouse = run(
        with_eager_compaction(journeys.match_prescriptions),
        ["prescriptions", "buys_details"],
    )
    expect(warehouse[journeys.MATCHES_TABLE], "prescription_purchases")


def test_late_purchases_extend_and_merge_episodes(run, expect):
    expect(
        journeys.read_episodes(
            run(with_eager_compaction(journeys.track_episodes), ["buys_details"])
        ),
        "shopping_episodes",
    )


MONTHS = [date(2024, month, 1) for month in range(1, 7)]
HISTORY_EXPORTS = {
    "persons": [customer(n) for n in range(9)],
    "products": [product(n, brand=f"B{n}", price=10) for n in range(9)],
    "buys_details": [
        make_purchase(n, n, day.isoformat(), payment_method="Cash")
        for n in range(9)
        for day in MONTHS
    ],
    "prescriptions": [
        {"prescription_id": n, "cust_person_id": n, "issue_date": MONTHS[0]}
        for n in range(9)
    ],
    "change_log": make_change_log(
        *(("set_price", {"product_id": n, "amount": 20}) for n in range(9))
    ),
}
LATE_EXPORTS = {
    "buys_details": [
        make_purchase(
            3, 3, "2024-01-10", payment_method="Cash", received_at=datetime(2030, 1, 1)
        )
    ],
    "change_log": [
        {"change_id": 99, "kind": "set_size", "product_id": 3, "size_mm": "52"}
    ],
}


@pytest.mark.parametrize(
    ("job", "feeds", "needs_store"),
    [
        (journeys.track_episodes, ["buys_details"], False),
        (journeys.match_prescriptions, ["prescriptions", "buys_details"], False),
        (totals.track_brand_sales, ["buys_details"], True),
        (totals.track_payment_usage, ["buys_details"], True),
        (ingest.maintain_catalogue, ["change_log"], True),
    ],
)
def test_single_late_row_writes_at_most_one_row_per_table(
    spark, exports, tmp_path, job, feeds, needs_store
):
    history_folder = exports(**HISTORY_EXPORTS)
    warehouse = Warehouse(spark, tmp_path / "out")

    def process_exports(folder: str, file_name: str) -> set[str]:
        for feed in feeds:
            (tmp_path / feed).mkdir(exist_ok=True)
            copy(f"{folder}/{feed}.parquet", tmp_path / feed / file_name)
        streams = [read_feed(spark, str(tmp_path / feed), feed) for feed in feeds]
        run_available_now(
            job(*streams, *[open_store(spark, history_folder)] * needs_store, warehouse)
        )
        return {folder for table in warehouse for folder in warehouse.folders(table)}

    existing_folders = process_exports(history_folder, "history.parquet")
    new_folders = (
        process_exports(exports(**LATE_EXPORTS), "late.parquet") - existing_folders
    )

    assert (
        max(spark.read.parquet(folder).count() for folder in new_folders)
        == 1
        <= len(new_folders)
        <= len(warehouse)
    )


def test_tiled_join_preserves_all_matches_for_skewed_key(spark):
    prescriptions = spark.range(40).selectExpr(
        "1 AS cust_person_id", "date_from_unix_date(int(id div 2)) AS issue_date"
    )
    purchases = spark.range(150).selectExpr(
        "1 AS cust_person_id", "date_from_unix_date(int(id div 3)) AS buy_date"
    )

    pairs = join_follow_up_purchases(prescriptions, purchases, tile_size=5).selectExpr(
        "unix_date(issue_date)", "unix_date(buy_date)"
    )

    assert_rows(
        pairs,
        [
            (i // 2, j // 3)
            for i in range(40)
            for j in range(150)
            if 0 <= j // 3 - i // 2 <= 30
        ],
    )
