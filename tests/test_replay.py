from datetime import date
from random import Random
from unittest.mock import Mock

from ocellus.changes import removals
from ocellus.changes.replay import replay_change_log
from ocellus.changes.statements import ALL_KINDS, QUARANTINE_TABLE
from ocellus.model import TABLES
from ocellus.sources.warehouse import Warehouse
from tests.comparison import assert_rows
from tests.datasets import (
    customer,
    link,
    make_change_log,
    generate_messy_exports,
    product,
    make_purchase,
    read_exports,
)
from tests.row_by_row import ReferenceDatabase


def assert_replayed(spark, result_df, output_dir, inputs) -> None:
    reference_db = ReferenceDatabase()
    reference_db.import_exports(inputs)
    expected = reference_db.run(inputs["change_log"], ALL_KINDS)
    assert_rows(result_df, expected)
    warehouse = Warehouse(spark, output_dir)
    assert_rows(
        warehouse[QUARANTINE_TABLE].select("change_id"),
        [row[:1] for row in expected if row[2] != "applied"],
    )
    for name in TABLES:
        assert_rows(warehouse[name], reference_db.rows(name))


def test_replay_matches_sequential_execution(spark, folder, tmp_path):
    assert_replayed(
        spark,
        replay_change_log(spark, folder, tmp_path),
        tmp_path,
        read_exports(folder),
    )


def test_incremental_replay_applies_each_change_exactly_once(
    spark, exports, tmp_path, many_tasks
):
    inputs = generate_messy_exports(seed=2)
    initial_changes = [row for row in inputs["change_log"] if row["change_id"] < 600]
    full_folder = exports(**inputs)

    replay_change_log(
        spark, exports(**{**inputs, "change_log": initial_changes}), tmp_path
    )
    replay_change_log(spark, full_folder, tmp_path)

    assert_replayed(
        spark,
        replay_change_log(spark, full_folder, tmp_path),
        tmp_path,
        read_exports(full_folder),
    )


def test_replay_resolves_chained_delete_and_insert_dependencies(spark, exports):
    def make_args(person_id, product_id, **extra):
        return {"person_id": person_id, "product_id": product_id, **extra}

    day = date(2024, 5, 5)
    steps = [
        ("delete_person", {"person_id": 1}, "blocked", 0),
        ("insert_purchase", make_args(1, 1, buy_date=day), "duplicate_key", 0),
        ("delete_buys", make_args(1, 1), "applied", 1),
        ("insert_purchase", make_args(1, 1, buy_date=day), "orphan", 0),
        ("insert_buys", make_args(1, 1), "applied", 1),
        ("insert_purchase", make_args(1, 1, buy_date=day), "applied", 1),
        ("delete_buys", make_args(1, 1), "applied", 1),
        ("delete_person", {"person_id": 1}, "applied", 1),
        ("insert_buys", make_args(1, 1), "orphan", 0),
        ("delete_product", {"product_id": 1}, "applied", 1),
        ("insert_buys", make_args(2, 1), "orphan", 0),
        ("delete_person", {"person_id": 2}, "applied", 1),
        ("insert_buys", make_args(2, 2), "orphan", 0),
        ("delete_product", {"product_id": 2}, "applied", 1),
        ("delete_product", {"product_id": 2}, "applied", 0),
    ]
    folder = exports(
        persons=[customer(1), customer(2)],
        products=[product(1), product(2)],
        product_links=[link("buys", 1, 1)],
        buys_details=[make_purchase(1, 1, day.isoformat())],
        change_log=make_change_log(*(step[:2] for step in steps)),
    )

    result_df = (
        replay_change_log(spark, folder)
        .orderBy("change_id")
        .select("outcome", "rows_affected")
    )

    assert_rows(result_df, [step[2:] for step in steps], ordered=True)


def test_long_dependency_chain_resolves_in_at_most_two_bulk_passes(
    spark, exports, monkeypatch
):
    # Each delete orphans the insert that would block the next delete. The initial insert blocks the delete
    # of person 200, and the blocking propagates along the chain until the link for person 260 is deleted.
    statements = [("insert_buys", {"person_id": 200, "product_id": 0})]
    for n in range(1, 301):
        statements += [
            ("delete_person", {"person_id": n}),
            ("insert_buys", {"person_id": n, "product_id": n}),
            *[("delete_buys", {"person_id": n, "product_id": n})] * (n == 260),
            ("delete_product", {"product_id": n}),
            ("insert_buys", {"person_id": n + 1, "product_id": n}),
        ]
    folder = exports(
        persons=[customer(n) for n in range(302)],
        products=[product(n) for n in range(302)],
        change_log=make_change_log(*statements),
    )
    bulk_pass_spy = Mock(wraps=removals._settle_plain_holds)
    monkeypatch.setattr(removals, "_settle_plain_holds", bulk_pass_spy)
    reference_db = ReferenceDatabase()
    inputs = read_exports(folder)
    reference_db.import_exports(inputs)
    expected = reference_db.run(inputs["change_log"], ALL_KINDS)

    assert_rows(replay_change_log(spark, folder), expected)
    assert sum(row[2] == "blocked" for row in expected) == 121
    assert bulk_pass_spy.call_count <= 2


def test_interleaved_deletes_and_inserts_match_sequential_execution(
    spark, exports, many_tasks
):
    rng = Random(3)
    kinds = rng.choices(
        ["insert_buys", "delete_buys", "delete_person", "delete_product"],
        [5, 6, 1, 1],
        k=3000,
    )
    person_ids = [rng.randrange(100) for _ in kinds]
    arguments = [
        {"person_id": n, "product_id": n + rng.randrange(2)} for n in person_ids
    ]
    folder = exports(
        persons=[customer(n) for n in range(101)],
        products=[product(n) for n in range(101)],
        product_links=[link("buys", n, n) for n in range(0, 100, 7)],
        change_log=make_change_log(*zip(kinds, arguments)),
    )
    reference_db = ReferenceDatabase()
    inputs = read_exports(folder)
    reference_db.import_exports(inputs)

    assert_rows(
        replay_change_log(spark, folder),
        reference_db.run(inputs["change_log"], ALL_KINDS),
    )
