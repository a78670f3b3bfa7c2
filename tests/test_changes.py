"""Tests for the tables that change jobs write and for constraint-checked insert, update and delete."""

from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ocellus.changes import deletes, housekeeping, merge, script, updates
from ocellus.changes.statements import QUARANTINE_TABLE
from ocellus.model import BLOCK, FOREIGN_KEYS, LINK_DETAIL_TABLES, TABLES
from ocellus.operators.constraints import find_orphans
from ocellus.operators.mutations import (
    ConstraintViolation,
    delete_where,
    insert_rows,
    update_where,
)
from ocellus.sources.exports import open_exports, open_store
from ocellus.sources.literals import literal_rows
from ocellus.sources.warehouse import Warehouse
from ocellus.sql import read_sql, sql_for
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.datasets import (
    customer,
    make_delivery,
    employee,
    link,
    make_change_log,
    product,
    make_purchase,
    make_staff_sale,
)

DAY = "2024-02-10"


@pytest.fixture
def shop(exports):
    """Persons 1 and 2 have transactions; 3 is a customer without purchases, 4 an optometrist who supervises 2."""
    return exports(
        persons=[
            customer(n, is_customer=n % 2 == 1, contacts=[{"phone": f"555-{n}"}])
            for n in range(1, 5)
        ],
        employees=[
            employee(2, supervisor_emp_person_id=4),
            employee(4, is_optometrist=True),
        ],
        products=[product(n, price=10, size_mm="50") for n in range(1, 5)],
        suppliers=[{"supplier_id": 1}],
        warranties=[{"warr_no": "W"}],
        prescriptions=[
            {
                "prescription_id": n,
                "opti_emp_person_id": 4,
                "cust_person_id": n,
                "opt_id": "R",
            }
            for n in (1, 3)
        ],
        product_links=[link("buys", 1, 1), link("sells", 2, 2), link("supplies", 1, 3)],
        buys_details=[make_purchase(1, 1, DAY, warr_no="W")],
        sells_details=[make_staff_sale(2, 2, DAY, None)],
        supplies_details=[make_delivery(1, 3, DAY), make_delivery(1, 3, "2024-03-01")],
        change_log=make_change_log(
            *(("delete_person", {"person_id": n}) for n in (1, 3, 4, 9))
        ),
    )


@pytest.fixture
def store(spark, shop):
    return open_store(spark, shop)


def test_insert_casts_values_and_fills_missing_columns(spark, store):
    schema = "quantity double, buy_date string, product_id int, cust_person_id int, warr_no string"
    updated_store = insert_rows(
        store,
        "buys_details",
        literal_rows(spark, schema, [(1.5, "2024-05-05", 1, 1, "")]),
    )

    inserted_row = (1, 1, date(2024, 5, 5), None, None, None, 2)
    assert_rows(
        updated_store["buys_details"],
        [*collect_rows(store["buys_details"]), inserted_row],
    )


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        ([(1, 1, DAY, 1)], "duplicate_key"),
        ([(1, 1, "2024-05-05", 1), (1, 1, "2024-05-05", 2)], "duplicate_key"),
        ([(1, 2, DAY, 1)], "orphan"),
        ([(1, None, DAY, 1)], "null_key"),
        ([(1, 1, "2024-05-05", 100000)], "bad_value"),
        ([(1, 1, "2024-02-30", 1)], "bad_value"),
    ],
)
def test_insert_rejects_constraint_violations(spark, store, rows, reason):
    insert_df = literal_rows(
        spark, "cust_person_id int, product_id int, buy_date string, quantity int", rows
    )
    with pytest.raises(ConstraintViolation, match=reason) as exc_info:
        insert_rows(store, "buys_details", insert_df)
    assert exc_info.value.rows.count() == 1


def test_update_by_partial_key_uses_pre_update_values(store):
    assignments = {"quantity": col("quantity") + 6, "unit_cost": col("quantity") / 8}
    updated_store = update_where(
        store, "supplies_details", col("product_id") == 3, assignments
    )

    assert_rows(
        updated_store["supplies_details"].select("quantity", "unit_cost"),
        [(7, Decimal("0.13"))] * 2,
    )


def test_update_rejects_key_changes_oversized_strings_and_orphans(store):
    match_all = lit(True)
    with pytest.raises(ValueError, match="product_id"):
        update_where(store, "product", match_all, {"product_id": lit(9)})
    with pytest.raises(ConstraintViolation, match="bad_value"):
        update_where(store, "person", match_all, {"gender": lit("x" * 11)})
    with pytest.raises(ConstraintViolation, match="orphan"):
        update_where(store, "buys_details", match_all, {"warr_no": lit("w")})


def test_delete_keeps_rows_when_predicate_is_null(store):
    assert (
        delete_where(store, "sells_details", col("quantity") != 1)[
            "sells_details"
        ].count()
        == 1
    )


@pytest.mark.parametrize(
    ("table", "condition", "losses"),
    [
        (
            "person",
            "person_id = 3",
            {"person": 1, "person_contact": 1, "customer": 1, "prescription": 1},
        ),
        (
            "person",
            "person_id = 4",
            {"person": 1, "person_contact": 1, "employee": 1, "optometrist": 1},
        ),
        ("warranty", "true", {"warranty": 1}),
        ("product", "product_id = 4", {"product": 1}),
        ("buys", "true", {"buys": 1, "buys_details": 1}),
        ("sells", "true", {"sells": 1, "sells_details": 1}),
        ("supplies", "true", {"supplies": 1, "supplies_details": 2}),
    ],
)
def test_delete_cascades_and_sets_null_without_leaving_orphans(
    store, table, condition, losses
):
    updated_store = delete_where(store, table, expr(condition))

    affected_tables = [
        name for name in TABLES if updated_store[name] is not store[name]
    ]
    deleted_counts = {
        name: store[name].count() - updated_store[name].count()
        for name in affected_tables
    }
    assert {name: count for name, count in deleted_counts.items() if count} == losses
    for fk in (fk for name in losses for fk in TABLES[name].dependants):
        assert find_orphans(
            updated_store[fk.child], updated_store[fk.parent], fk
        ).isEmpty()


@pytest.mark.parametrize(
    "key",
    [key for key in FOREIGN_KEYS if key.on_delete == BLOCK],
    ids=lambda key: f"{key.child}-{key.parent}",
)
def test_link_row_blocks_direct_or_cascading_delete_of_either_parent(store, key):
    table = "person" if key.parent in ("customer", "employee") else key.parent
    parent_id = store[key.child].first()[key.columns[0]]
    with pytest.raises(ConstraintViolation, match=f"blocked in {key.child}"):
        delete_where(store, table, col(TABLES[table].key[0]) == parent_id)


def test_deleting_persons_writes_the_three_affected_exports(spark, shop, tmp_path):
    result_df = deletes.delete_persons_cascade(spark, shop, tmp_path)

    zero_counts = (0, 0, 0, 0, 0)
    deleted = [(3, "deleted", 1, 1, 1, 0, 0), (4, "deleted", 1, 2, 0, 1, 1)]
    assert_rows(
        result_df,
        [(1, "blocked", *zero_counts), *deleted, (9, "unknown", *zero_counts)],
    )
    warehouse = Warehouse(spark, tmp_path)
    assert_rows(warehouse["persons"].select("person_id"), [(1,), (2,)])
    assert_rows(
        warehouse["employees"].select("emp_person_id", "supervisor_emp_person_id"),
        [(2, None)],
    )
    assert_rows(
        warehouse["prescriptions"].select(
            "prescription_id", "opti_emp_person_id", "opt_id"
        ),
        [(1, None, "R")],
    )


def test_deleting_links_removes_exactly_the_rows_it_reports(spark, messy, tmp_path):
    result_rows = deletes.delete_links_cascade(spark, messy, tmp_path).collect()

    before = open_exports(spark, messy)
    after = Warehouse(spark, tmp_path)
    reported_counts = {
        detail_table: sum(
            row.details_deleted for row in result_rows if row.link == link_table
        )
        for link_table, detail_table in LINK_DETAIL_TABLES.items()
    }
    reported_counts["product_links"] = sum(row.links_deleted for row in result_rows)
    for name, deleted_count in reported_counts.items():
        assert after[name].exceptAll(before[name]).isEmpty()
        assert before[name].count() - after[name].count() == deleted_count > 0


def test_apply_changes_writes_tables_and_is_idempotent(spark, messy, tmp_path):
    script.apply_changes(spark, messy, tmp_path)
    outcomes_df = script.apply_changes(spark, messy, tmp_path)

    assert_matches_sql(outcomes_df, messy, sql_for(script.apply_changes))
    warehouse = Warehouse(spark, tmp_path)
    for name, job in {
        "products": updates.update_products,
        "supplies_details": updates.update_delivery_quantities,
        "sells_details": deletes.delete_staff_sales,
        "buys_details": script.insert_purchases,
    }.items():
        assert_matches_sql(warehouse[name], messy, sql_for(job))
    expected_links_sql = f"""
        FROM product_links UNION ALL
        SELECT product_id, 'buys', person_id, NULL FROM ({read_sql("ocellus.changes", "judged_inserts")})
        WHERE kind = 'insert_buys' AND outcome = 'applied'
    """
    assert_matches_sql(warehouse["product_links"], messy, expected_links_sql)
    rejected_df = outcomes_df.filter("outcome != 'applied'").select(
        "change_id", "outcome"
    )
    assert_rows(
        warehouse[QUARANTINE_TABLE].select("change_id", "outcome"),
        collect_rows(rejected_df),
    )


def test_incremental_insert_appends_new_rows_without_rewriting_other_tables(
    spark, exports, tmp_path
):
    tables = {
        "persons": [customer(1)],
        "products": [product(1), product(2)],
        "product_links": [link("buys", 1, 1)],
    }
    first_batch = [("set_size", {"product_id": 1, "size_mm": "52"})]
    second_batch = [
        ("insert_buys", {"person_id": 1, "product_id": 2}),
        ("set_price", {"product_id": 9, "amount": 1}),
    ]
    script.apply_changes(
        spark, exports(**tables, change_log=make_change_log(*first_batch)), tmp_path
    )
    before = Warehouse(spark, tmp_path)

    script.apply_changes(
        spark,
        exports(**tables, change_log=make_change_log(*first_batch, *second_batch)),
        tmp_path,
    )

    after = Warehouse(spark, tmp_path)
    for name in ("products", *LINK_DETAIL_TABLES.values()):
        assert after.folders(name) == before.folders(name) != []
    *existing_paths, appended_path = after.folders("product_links")
    assert existing_paths == before.folders("product_links")
    assert_rows(spark.read.parquet(appended_path), [(2, "buys", 1, None)])


def test_register_missing_pairs_appends_only_new_pairs_on_rerun(
    spark, exports, tmp_path
):
    tables = {
        "persons": [customer(1)],
        "products": [product(1), product(2)],
        "product_links": [link("buys", 7, 7)],
    }
    housekeeping.register_missing_pairs(
        spark, exports(**tables, buys_details=[make_purchase(1, 1, DAY)]), tmp_path
    )

    purchases = [make_purchase(1, product_id, DAY) for product_id in (1, 2, 2, 3)]
    pairs_df = housekeeping.register_missing_pairs(
        spark, exports(**tables, buys_details=purchases), tmp_path
    )

    assert_rows(pairs_df, [(7, 7), (1, 1), (1, 2)])
    assert_rows(
        spark.read.parquet(Warehouse(spark, tmp_path).folders("buys")[-1]), [(1, 2)]
    )


def test_delete_removes_matching_rows_with_null_keys(spark, exports, tmp_path):
    source_dir = exports(
        suppliers=[{"supplier_id": 1}],
        product_links=[
            link("supplies", *pair)
            for pair in [(1, 1), (None, 1), (1, 2), (9, 2), (9, None)]
        ],
        supplies_details=[
            make_delivery(1, 1, DAY),
            make_delivery(9, 2, DAY),
            make_delivery(9, 3, DAY),
        ],
    )

    updated_store = delete_where(
        open_store(spark, source_dir), "supplies", col("product_id") == 1
    )
    assert_rows(updated_store["supplies"], [(1, 2), (9, 2), (9, None)])
    assert_rows(
        updated_store["supplies_details"].select("supplier_id", "product_id"),
        [(9, 2), (9, 3)],
    )

    deliveries_df = housekeeping.delete_supplies_of_unknown_suppliers(
        spark, source_dir, tmp_path
    )
    assert_rows(Warehouse(spark, tmp_path)["supplies"], [(1, 1), (1, 2)])
    assert_rows(deliveries_df.select("supplier_id", "product_id"), [(1, 1), (9, 3)])


def test_merge_purchases_is_independent_of_batch_order(spark, exports):
    versions = [
        make_purchase(1, 1, DAY, units, received_at=datetime(2024, 3, n))
        for n, units in enumerate([5, 7, None], 1)
    ]
    purchases_df = open_exports(spark, exports(buys_details=versions))["buys_details"]
    expected = (
        1,
        1,
        date.fromisoformat(DAY),
        None,
        None,
        None,
        None,
        datetime(2024, 3, 3),
        datetime(2024, 3, 1),
    )

    for batch_order in permutations((1, 2, 3)):
        warehouse = Warehouse(spark)
        for day in (*batch_order, 2):
            merge.merge_purchases(
                warehouse, purchases_df.filter(F.day("received_at") == day)
            )
        assert_rows(warehouse[merge.PURCHASES_TABLE], [expected])


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, exports, tmp_path
):
    def make_batch(*rows):
        return open_exports(spark, exports(buys_details=list(rows)))["buys_details"]

    warehouse = Warehouse(spark, tmp_path)
    initial_df = make_batch(
        make_purchase(1, 1, "2024-01-05"),
        make_purchase(1, 1, DAY),
        make_purchase(1, 2, DAY),
    )
    merge.refresh_monthly_sales(warehouse, initial_df, 1)
    january_paths = warehouse.folders(merge.MONTHLY_SALES_TABLE, ["2024-01"])
    correction_df = make_batch(
        make_purchase(
            1, 1, DAY, 4, total_sale_value=9, received_at=datetime(2025, 1, 1)
        )
    )
    merge.refresh_monthly_sales(warehouse, correction_df, 2)
    files_before_rerun = set(tmp_path.rglob("*"))
    merge.refresh_monthly_sales(Warehouse(spark, tmp_path), correction_df, 2)

    assert set(tmp_path.rglob("*")) == files_before_rerun
    assert warehouse.folders(merge.MONTHLY_SALES_TABLE, ["2024-01"]) == january_paths
    expected = [
        ("2024-01", 1, 1, 1, 0, 1),
        ("2024-02", 1, 1, 4, 9, 2),
        ("2024-02", 2, 1, 1, 0, 2),
    ]
    assert_rows(warehouse[merge.MONTHLY_SALES_TABLE], expected)
