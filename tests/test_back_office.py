"""Hand-computed test cases for consolidation, the data mart, billing, customer deduplication and sourcing."""

from datetime import date, datetime
from decimal import Decimal

from ocellus.analytics.attribution import billed_value_by_employee
from ocellus.analytics.sourcing import (
    leading_suppliers,
    rank_suppliers,
    supplier_cost_trends,
)
from ocellus.changes.duplicates import MERGED_CUSTOMERS_TABLE, merge_duplicate_customers
from ocellus.functions.periods import previous_quarter
from ocellus.model import TABLES
from ocellus.plans import consolidation, mart
from ocellus.plans.billing import INVOICES_TABLE, customer_invoices
from ocellus.sources.exports import open_exports, open_store
from ocellus.sources.warehouse import Warehouse
from tests.comparison import assert_rows
from tests.datasets import (
    customer,
    make_delivery,
    employee,
    link,
    make_change_log,
    product,
    make_purchase,
    read_exports,
    make_staff_sale,
)
from tests.row_by_row import ReferenceDatabase

DAY = "2024-02-10"
RECEIVED_LATER = {"received_at": datetime(2025, 1, 1)}


def test_branch_consolidation_is_idempotent_and_keeps_existing_rows_on_conflict(
    spark, messy, tmp_path
):
    inputs = read_exports(messy)
    chain_db = ReferenceDatabase()
    branch_db = ReferenceDatabase()
    counts_by_table = chain_db.import_exports(inputs)
    outcomes = branch_db.load(inputs["load_rows"])
    expected = []
    for name, branch_rows in branch_db.tables.items():
        export_count = len(chain_db.tables[name])
        conflict_count = len(branch_rows.keys() & chain_db.tables[name].keys())
        chain_db.tables[name] = branch_rows | chain_db.tables[name]
        expected.append(
            (
                name,
                export_count,
                len(branch_rows) - conflict_count,
                conflict_count,
                len(chain_db.tables[name]),
            )
        )

    for _ in ("first", "again"):
        result_df = consolidation.consolidate_branch(
            spark, messy, tmp_path, namespace="chain"
        )

    assert_rows(result_df.drop("total_quantity", "total_money"), expected)
    for name in TABLES:
        assert_rows(spark.sql(f"SELECT * FROM chain.{name}"), chain_db.rows(name))
    quarantine_df = Warehouse(spark, tmp_path)[consolidation.QUARANTINE_TABLE]
    assert_rows(
        quarantine_df.groupBy("source", quarantine_df.reason == "clash").count(),
        [
            (
                "exports",
                False,
                sum(
                    counts["null_key"] + counts["orphan"]
                    for counts in counts_by_table.values()
                ),
            ),
            (
                "branch",
                False,
                sum(outcome != "loaded" for outcome in outcomes.values()),
            ),
            ("branch", True, sum(row[3] for row in expected)),
        ],
    )


def test_mart_load_preserves_surrogate_keys_and_is_idempotent(spark, exports, tmp_path):
    persons = [
        customer(1, state="TX"),
        customer(5, state="CA"),
        customer(7, is_customer=False),
        customer(8),
    ]
    store = open_store(
        spark,
        exports(
            persons=persons, products=[product(2, brand="A"), product(6, brand="B")]
        ),
    )
    first_batch = [
        make_purchase(5, 6, "2024-02-29", 1, total_sale_value=9),
        make_purchase(7, 3, "2024-02-28"),
    ]
    second_batch = [
        make_purchase(1, 2, "2024-03-02", 4),
        make_purchase(5, 6, "2024-02-29", None, **RECEIVED_LATER),
    ]

    for batch in (first_batch, second_batch, second_batch, first_batch):
        batch_df = open_exports(spark, exports(buys_details=batch))["buys_details"]
        mart.extend_mart(Warehouse(spark, tmp_path), batch_df, store)

    warehouse = Warehouse(spark, tmp_path)
    assert_rows(
        mart.mart_sales(warehouse),
        [
            (7, 3, date(2024, 2, 28), 0, 0, 20240228, None, None, "Winter", 1, None),
            (5, 6, date(2024, 2, 29), 1, 1, 20240229, "CA", "B", "Winter", None, None),
            (1, 2, date(2024, 3, 2), 2, 2, 20240302, "TX", "A", "Spring", 4, None),
        ],
    )
    assert_rows(
        warehouse[mart.CUSTOMERS].select("customer_key", "cust_person_id"),
        [(0, None), (1, 5), (2, 1)],
    )
    assert_rows(
        warehouse[mart.CALENDAR].select("date_key"),
        zip([20240228, 20240229, 20240301, 20240302]),
    )


def test_invoices_and_credit_notes_are_numbered_separately_per_year(
    spark, exports, tmp_path, many_tasks
):
    folder = exports(
        persons=[
            customer(1, cust_id="C1", l_name="Ash"),
            customer(2, cust_id="C2", is_customer=False),
        ],
        products=[
            product(1, price=10, model="One"),
            product(2, price=3),
            product(3, price=5),
        ],
        buys_details=[
            make_purchase(1, 1, "2023-12-31", None, total_sale_value=4),
            make_purchase(2, 1, DAY, 1, total_sale_value=10),
            make_purchase(1, 2, DAY, -9, total_sale_value=-9),
            make_purchase(1, 2, DAY, 0, total_sale_value=1, **RECEIVED_LATER),
            *[make_purchase(1, 1, DAY, 2, total_sale_value=18)] * 2,
            make_purchase(1, 3, DAY, -1, total_sale_value=-5),
            make_purchase(1, 99, "2024-12-31", 1, total_sale_value=7),
        ],
    )

    assert_rows(
        customer_invoices(spark, folder, tmp_path),
        [
            ("invoice", 1, date(2023, 12, 31), 1, "C1", 1, 0, 4, False),
            ("invoice", 1, date(2024, 2, 10), 1, "C1", 2, 20, 19, True),
            ("invoice", 2, date(2024, 2, 10), 2, None, 1, 10, 10, False),
            ("invoice", 1, date(2024, 12, 31), 3, "C1", 1, 0, 7, False),
            ("credit_note", 1, date(2024, 2, 10), 1, "C1", 1, -5, -5, True),
        ],
    )
    invoice = (
        Warehouse(spark, tmp_path)[INVOICES_TABLE].filter("line_count = 2").first()
    )
    assert (invoice.buyer.l_name, invoice.lines) == (
        "Ash",
        [(1, "One", 2, 10, 18), (2, None, 0, 3, 1)],
    )


def test_fuzzy_duplicates_merge_transitively_into_lowest_id(spark, exports, tmp_path):
    # Synthetic persons and phones. Names 1 and 3 have edit distance 4, 5 is an employee and 6 has a different address.
    def make_person(person_id: int, first_name: str, phones=(), street="1 Elm") -> dict:
        contacts = [
            {"phone": phone, "email": f"{person_id}@example.org"} for phone in phones
        ]
        match_fields = {"dob": date(1990, 1, 1), "zip": "1", "street": street}
        return customer(
            person_id,
            f_name=first_name,
            l_name="Ash",
            contacts=contacts,
            **match_fields,
        )

    persons = [
        make_person(1, "Annabel", ["555-1"]),
        make_person(2, "annabelle", ["555-1", "555-2", None]),
    ]
    persons += [
        make_person(3, "Hannabellee"),
        make_person(4, "ANNABEL"),
        make_person(5, "Annabel"),
        make_person(6, "Annabel", street="2"),
    ]
    folder = exports(
        persons=persons,
        employees=[employee(5)],
        product_links=[
            link("buys", 1, 7),
            link("buys", 3, 7),
            link("buys", 3, 8),
            *[link("buys", 6, 7)] * 2,
        ],
        buys_details=[
            make_purchase(1, 7, DAY, 1, total_sale_value=10),
            make_purchase(3, 7, DAY, 9, total_sale_value=90),
            make_purchase(3, 7, DAY, 2, **RECEIVED_LATER),
            make_purchase(3, 8, DAY, -1, total_sale_value=-4),
            *[make_purchase(6, 7, DAY)] * 2,
        ],
        prescriptions=[
            {"prescription_id": n, "cust_person_id": person_id}
            for n, person_id in enumerate([4, 5, None])
        ],
    )

    assert_rows(
        merge_duplicate_customers(spark, folder, tmp_path),
        [(1, [2, 3, 4], 2, 2, 2, 1, 2, 6)],
    )
    warehouse = Warehouse(spark, tmp_path)
    assert_rows(
        warehouse["persons"].select("person_id", "contacts.phone"),
        [(1, ["555-1", "555-2", None]), (5, []), (6, [])],
    )
    assert_rows(
        warehouse["product_links"].select("person_id", "product_id"),
        [(1, 7), (1, 8), (6, 7), (6, 7)],
    )
    assert_rows(
        warehouse["buys_details"].select("cust_person_id", "quantity"),
        [(1, 3), (1, -1), (6, 1), (6, 1)],
    )
    assert_rows(
        warehouse["prescriptions"].select("prescription_id", "cust_person_id"),
        [(0, 1), (1, 5), (2, None)],
    )
    assert_rows(warehouse[MERGED_CUSTOMERS_TABLE], [(2, 1), (3, 1), (4, 1)])
    assert (
        warehouse["buys_details"].dtypes
        == open_exports(spark, folder)["buys_details"].dtypes
    )


def test_billed_value_is_fully_attributed_to_one_employee_or_unattributed(
    spark, exports
):
    folder = exports(
        employees=[employee(1, emp_id="E1")],
        products=[product(1, price=10)],
        sells_details=[
            *[make_staff_sale(1, 1, DAY, 2)] * 2,
            make_staff_sale(1, 5, "2024-04-01"),
            make_staff_sale(9, 2, DAY),
        ],
        buys_details=[
            make_purchase(1, 1, DAY, 2, total_sale_value=18),
            make_purchase(2, 1, "2024-03-31", total_sale_value=7),
            make_purchase(3, 2, DAY, total_sale_value=5),
        ],
    )
    unbilled_row = ("2024-Q2", 1, "E1", 0, 0, 1, 0, 0)

    assert_rows(
        billed_value_by_employee(spark, folder),
        [
            ("2024-Q1", 1, "E1", 2, 25, 1, 20, 5),
            ("2024-Q1", None, None, 1, 5, 0, 0, 5),
            unbilled_row,
        ],
    )
    assert_rows(
        billed_value_by_employee(spark, folder, guesses=False),
        [
            ("2024-Q1", 1, "E1", 1, 18, 1, 20, -2),
            ("2024-Q1", None, None, 2, 12, 0, 0, 12),
            unbilled_row,
        ],
    )


def test_cost_increase_is_flagged_only_when_it_exceeds_price_increase(spark, exports):
    costs = [30, 0, 40, Decimal("40.01"), 15]
    folder = exports(
        products=[product(1, price=3), product(2, price=5), product(3, price=5)],
        supplies_details=[
            *(
                make_delivery(1, 1, f"2024-01-0{day}", None, cost)
                for day, cost in enumerate(costs, start=1)
            ),
            *(make_delivery(1, product_id, DAY, 1, 2) for product_id in (1, 2, 3, 4)),
            make_delivery(1, 1, DAY, 1, None) | RECEIVED_LATER,
        ],
        change_log=make_change_log(
            *(
                ("set_price", {"product_id": product_id, "amount": amount})
                for product_id, amount in [(1, 9), (1, 4), (2, None)]
            )
        ),
    )

    assert_rows(
        supplier_cost_trends(spark, folder).drop("supplier_id", "supply_date"),
        [
            (1, 30, None, 1.0, False, 4, 4 / 3, False),
            (1, 40, 30, 4 / 3, False, 4, 4 / 3, False),
            (1, Decimal("40.01"), 40, 40.01 / 30, False, 4, 4 / 3, True),
            (1, 15, Decimal("40.01"), 0.5, True, 4, 4 / 3, False),
            (2, 2, None, 1.0, True, None, None, None),
            (3, 2, None, 1.0, True, 5, 1.0, False),
            (4, 2, None, 1.0, True, None, None, None),
        ],
    )


def test_suppliers_are_ranked_by_volume_product_range_or_lowest_competing_cost(
    spark, exports
):
    products = [product(n) for n in (1, 2, 3)]
    deliveries = [
        make_delivery(1, 3, "2024-01-01", 50, 1),
        make_delivery(2, 1, "2024-12-31", 1, 5),
        make_delivery(2, 2, DAY, 1, 5),
    ]
    deliveries += [
        make_delivery(3, 1, DAY, 1, 4),
        make_delivery(4, 1, DAY, 1, 4),
        make_delivery(5, 1, DAY, 99, 0),
    ]
    deliveries += [
        make_delivery(5, 1, "2025-01-01", 99, 1),
        make_delivery(5, 1, "2023-12-31", 99, 1),
        make_delivery(5, 9, DAY, 99, 1),
    ]
    folder = exports(products=products, supplies_details=deliveries)

    assert_rows(
        leading_suppliers(spark, folder, top_n=1).drop("category"),
        [
            (1, 50, 1, 0, True, False, False),
            (2, 2, 2, 0, False, True, False),
            (3, 1, 1, 1, False, False, True),
        ],
    )
    assert_rows(
        leading_suppliers(spark, folder, date(2020, 1, 1)),
        [("No data", 0, 0, 0, 0, False, False, False)],
    )
    assert leading_suppliers(
        spark, folder, date(2020, 1, 1), placeholder=False
    ).isEmpty()
    recent_deliveries = [
        make_delivery(6, 1, previous_quarter(date.today())[1].isoformat(), 1, 1)
    ]
    ranked_df = rank_suppliers(
        open_exports(
            spark, exports(products=products, supplies_details=recent_deliveries)
        )
    )
    assert_rows(ranked_df, [(None, 6, 1, 1, 0, True, True, True)])
