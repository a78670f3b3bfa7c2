"""Test listings, analytics and data quality checks on a small synthetic shop against hand-computed rows.

The dataset includes ties, nulls, a duplicate purchase, a return, orphaned foreign keys and boundary dates.
"""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from ocellus.analytics import (
    customers,
    estimates,
    inventory,
    prescriptions,
    sales,
    staff,
    warranties,
)
from ocellus.changes import housekeeping
from ocellus.listings import catalogue, deliveries, people, purchases
from ocellus.quality import keys, raw_rows
from ocellus.reports.products import underperformers_backfill
from tests.comparison import assert_rows
from tests.datasets import (
    customer,
    make_delivery,
    employee,
    link,
    product,
    make_purchase,
    make_staff_sale,
    write_exports,
)

OCT_16 = date(2024, 10, 16)
OCT_17 = date(2024, 10, 17)
DEC_31 = date(2024, 12, 31)
JAN_15 = date(2025, 1, 15)


def make_prescription(
    prescription_id: int,
    optometrist_id: int | None,
    patient_id: int,
    issue_date: date | None,
    **overrides
) -> dict:
    person_ids = {"opti_emp_person_id": optometrist_id, "cust_person_id": patient_id}
    return {
        "prescription_id": prescription_id,
        **person_ids,
        "issue_date": issue_date,
        "opt_emp_id": "O",
        **overrides,
    }


def make_raw_row(row_no: int, table_name: str, *fields: str | None) -> dict:
    return {"row_no": row_no, "table_name": table_name, "fields": list(fields)}


CONTACTS = [
    {"phone": "000-000", "email": "none"},
    {"phone": "555-1"},
    {"phone": "0", "email": "a@example.org"},
]
SHOP_EXPORTS = {
    "persons": [
        customer(1, dob=date(1994, 10, 17), state="TX", city="Paris"),
        customer(2, dob=date(1900, 1, 1), state="IL", city="Paris"),
        customer(3, dob=date(2025, 1, 16), contacts=CONTACTS),
        customer(4, dob=date(1990, 1, 1), is_customer=False),
    ],
    "employees": [
        employee(
            4,
            emp_id="E4",
            position="Sales",
            salary=10,
            sales_target=5,
            hire_date=date(2024, 1, 15),
        ),
        employee(
            5,
            position="Sales",
            salary=15,
            hire_date=date(2024, 1, 16),
            supervisor_emp_person_id=4,
        ),
        employee(
            6,
            sales_target=5,
            supervisor_emp_person_id=9,
            is_optometrist=True,
            opt_emp_id="O",
        ),
    ],
    "products": [
        product(
            1,
            model="Sun",
            brand="A",
            price=100,
            category="Sports SUNGLASSES",
            size_mm="0052 mm",
            material="Ti",
        ),
        product(
            2,
            model="Read",
            brand="A",
            price=300,
            category="Frames",
            size_mm="1000",
            color="Red",
        ),
        product(3, model="Free", brand=" a", price=0, size_mm="10 inches"),
        product(4, size_mm="99999999999"),
        product(5, model="Twin", brand="A", price=100),
    ],
    "warranties": [
        {"warr_no": "W1", "period": "2 years", "status": "Active", "refund_amt": 9},
        {"warr_no": "W2", "period": "lifetime", "status": " CLAIMED", "refund_amt": 40},
        {"warr_no": "W3", "period": "up to 018 months", "status": "expired "},
    ],
    "prescriptions": [
        make_prescription(1, 6, 1, date(2024, 9, 16)),
        make_prescription(2, 6, 2, date(2024, 2, 29), opt_emp_id="o", opt_id=""),
        make_prescription(3, 6, 3, date(2023, 1, 15)),
        make_prescription(4, None, 3, date(2023, 1, 15)),
        make_prescription(5, 4, 1, None, opt_emp_id="X"),
    ],
    "product_links": [
        link("buys", 1, 1),
        link("buys", 1, 1),
        link("sells", None, 1),
        link("sells", None, 1),
    ],
    "buys_details": [
        *[
            make_purchase(
                1,
                1,
                "2024-10-16",
                2,
                total_sale_value=150,
                payment_method="Cash",
                warr_no="W1",
            )
        ]
        * 2,
        make_purchase(
            1,
            2,
            "2024-10-17",
            8,
            total_sale_value=1,
            payment_method=" cash",
            warr_no="W2",
        ),
        make_purchase(2, 1, "2024-12-31", -1, total_sale_value=99, warr_no="W1"),
        make_purchase(4, 9, "2025-01-15", None, payment_method="", warr_no="W3"),
    ],
    "sells_details": [
        make_staff_sale(4, 1, "2024-10-16", 2),
        make_staff_sale(5, 2, "2024-10-17", 3),
        make_staff_sale(5, 2, "2024-09-30", None),
    ],
    "supplies_details": [
        make_delivery(1, 1, "2024-10-01", 4, 120),
        make_delivery(1, 2, "2023-12-31", 1, 0),
        make_delivery(1, 2, "2024-10-17", 5, 50),
        make_delivery(2, 2, "2024-10-18", 2, 50),
        make_delivery(2, 2, "2025-01-15", None, None),
    ],
}

# Each case is (job, columns to select, expected rows).
CATALOGUE_CASES = [
    (
        catalogue.product_catalogue,
        "product_id price",
        [(1, 100), (2, 300), (3, 0), (4, None), (5, 100)],
    ),
    (
        catalogue.price_tags,
        "title",
        zip(["A Sun", "A Read Red", " a Free", "", "A Twin"]),
    ),
    (catalogue.category_range, "product_id", [(1,)]),
    (
        catalogue.price_tiers,
        "product_id tier",
        enumerate(["mid", "top", "unpriced", "unpriced", "mid"], start=1),
    ),
    (catalogue.products_above_mean_price, "*", [(2, "Read", 300)]),
    (
        partial(catalogue.price_extremes_per_brand, top_n=1),
        "product_id dearest",
        [(2, True), (1, False)],
    ),
    (catalogue.brand_spellings, "*", [("a", 4, 2), (None, 1, 0)]),
    (
        catalogue.frame_sizes,
        "product_id millimetres",
        [(1, 52), (2, 1000), (3, None), (4, None), (5, None)],
    ),
    (catalogue.buyers_per_product, "*", [(1, 2), (2, 1), (9, 1)]),
    (catalogue.often_returned_products, "*", [(1, 3, 1)]),
    (
        catalogue.category_revenue_shares,
        "revenue pct_of_total",
        [(300, Decimal("11.11")), (2400, Decimal("88.89"))],
    ),
]
DELIVERY_CASES = [
    (deliveries.stock_movement_log, "units_out", zip([2, 2, 8, -1, *[None] * 6])),
    (
        deliveries.product_costs,
        "deliveries mean_cost",
        [(1, 120), (4, Decimal("33.33")), *[(0, None)] * 3],
    ),
    (
        deliveries.delivery_markups,
        "product_id markup",
        [(1, 100 / 120), (2, None), (2, 6.0), (2, 6.0), (2, None)],
    ),
    (deliveries.products_priced_below_cost, "*", [(1, "Sun", 100, 120)]),
    (deliveries.oversold_months, "*", [(2, date(2024, 10, 1), 8, 7)]),
    (
        deliveries.deliveries_by_calendar,
        "*",
        [(2023, 4, 12, 1), (2024, 4, 10, 11), (2025, 1, 1, 0)],
    ),
    (
        deliveries.deliveries_rollup,
        "level units",
        [(0, 1), (0, 9), (0, 2), (0, 0), (1, 10), (1, 2), (2, 12)],
    ),
]
PEOPLE_CASES = [
    (people.customers_in_age_range, "cust_person_id age", [(1, 30)]),
    (people.contact_coverage, "*", [(1, 0, 0), (2, 0, 0), (3, 3, 2), (4, 0, 0)]),
    (
        people.visit_numbers,
        "*",
        [(1, OCT_16, 1), (1, OCT_17, 2), (2, DEC_31, 1), (4, JAN_15, 1)],
    ),
    (
        people.incoming_birth_dates,
        "*",
        [(5, "2024-02-29", date(2024, 2, 29)), (6, "2023-02-29", None)],
    ),
    (
        people.staff_with_supervisors,
        "*",
        [(4, "E4", None), (5, None, "E4"), (6, None, None)],
    ),
    (people.pay_sheet, "*", [(4, 10, 5), (5, 15, 0), (6, 0, 5)]),
    (people.mean_salary_by_position, "*", [("Sales", 12.5), (None, None)]),
    (
        people.salaries_beside_mean,
        "salary mean_salary",
        [(salary, Decimal("12.5")) for salary in (10, 15, None)],
    ),
    (
        people.staff_tenure,
        "emp_person_id months",
        [(4, 12.0), (5, 12 - 1 / 31), (6, None)],
    ),
    (people.staff_by_years_of_service, "*", [(1, 1), (0, 1), (None, 1)]),
    (people.units_by_seller, "*", [(4, 2), (5, 3)]),
    (
        people.active_sellers_by_quarter,
        "*",
        [(date(2024, 7, 1), 1), (date(2024, 10, 1), 2)],
    ),
    (
        people.prescription_expiry,
        "expires_on",
        zip([date(2026, 9, 16), date(2026, 2, 28), JAN_15, JAN_15, None]),
    ),
    (people.valid_prescriptions, "prescription_id days_left", [(1, 609), (2, 409)]),
]
PURCHASE_CASES = [
    (purchases.returned_purchases, "buy_date", [(DEC_31,)]),
    (purchases.misbilled_purchases, "quantity total_sale_value", [(-1, 99)]),
    (purchases.peak_season_purchases, "buy_date", [(DEC_31,)]),
    (
        purchases.receipt_lines,
        "model quantity",
        [("Sun", 2), ("Sun", 2), ("Read", 8), ("Sun", -1)],
    ),
    (
        purchases.purchase_discounts,
        "list_value discount",
        [(200, 50), (200, 50), (2400, 2399), (-100, -199)],
    ),
    (
        purchases.unit_prices_paid,
        "unit_price",
        zip([75, 75, Decimal("0.13"), -99, None]),
    ),
    (purchases.brand_units_by_state, "*", [("TX", "A", 12), ("IL", "A", -1)]),
    (
        purchases.takings_by_day,
        "*",
        [(OCT_16, 2, 300), (OCT_17, 1, 1), (DEC_31, 1, 99), (JAN_15, 1, 0)],
    ),
    (
        purchases.takings_by_month,
        "*",
        [("2024-10", 3, 301), ("2024-12", 1, 99), ("2025-01", 1, 0)],
    ),
    (purchases.takings_by_quarter, "*", [("2024-Q4", 4, 400), ("2025-Q1", 1, 0)]),
    (purchases.takings_by_season, "*", [("Fall", 3, 301), ("Winter", 2, 99)]),
    (
        purchases.takings_by_weekday,
        "day_number purchases",
        enumerate([0, 1, 3, 1, 0, 0, 0], start=1),
    ),
    (purchases.latest_quarter_takings, "buy_date", [(JAN_15,)]),
    (
        partial(purchases.latest_quarter_takings, as_of=date(2025, 1, 14)),
        "buy_date",
        zip([OCT_16, OCT_17, DEC_31]),
    ),
    (
        purchases.payments_cube,
        "level purchases",
        [(level, count) for level in (0, 2) for count in (2, 1, 1, 1)]
        + [(1, 4), (1, 1), (3, 5)],
    ),
    (purchases.average_basket, "*", [(4, Decimal("2.75"), 100)]),
    (
        purchases.warranty_lengths,
        "warr_no months",
        [("W1", 2), ("W2", None), ("W3", 18)],
    ),
]
REPAIR_CASES = [
    (
        housekeeping.clear_impossible_birth_dates,
        "dob",
        zip([date(1994, 10, 17), None, None, date(1990, 1, 1)]),
    ),
    (housekeeping.delete_filler_contacts, "phone", zip(["555-1", "0"])),
    (
        housekeeping.delete_expired_warranties,
        "warr_no",
        zip(["W1", "W1", "W2", "W1", None]),
    ),
]
ANALYTICS_CASES = [
    (
        partial(
            underperformers_backfill, first=date(2024, 9, 30), last=date(2025, 1, 1)
        ),
        "*",
        [
            ("2024-Q3", 1, 0, "No data", 0),
            ("2024-Q4", 1, 1, "Sun", 3),
            ("2025-Q1", 1, 0, "No data", 0),
        ],
    ),
    (
        sales.sales_cube_full,
        "level units discount",
        [
            (level, *sums)
            for level in (0, 2)
            for sums in [(4, 100), (8, 2399), (-1, -199)]
        ]
        + [(level, *sums) for level in (1, 3) for sums in [(12, 2499), (-1, -199)]]
        + [(level, *sums) for level in (4, 6) for sums in [(3, -99), (8, 2399)]]
        + [(level, 11, 2300) for level in (5, 7)],
    ),
    (
        sales.regional_sales_rollup,
        "*",
        [
            (0, "TX", "Paris", 1, 3, 301, 1.0),
            (0, "IL", "Paris", 1, 1, 99, 1.0),
            (1, "TX", None, 1, 3, 301, 0.7525),
            (1, "IL", None, 1, 1, 99, 0.2475),
            (2, None, None, 2, 4, 400, None),
        ],
    ),
    (
        sales.top_models_per_age_band,
        "*",
        [(20, 1, "Sun", 4, 1), (30, 1, "Read", 8, 1), (120, 1, "Sun", -1, 1)],
    ),
    (
        sales.payment_mix_by_month,
        "*",
        [
            ("2024-10", "cash", 3, 1.0, 301, 150.0),
            ("2024-12", "unknown", 1, 1.0, 99, 99.0),
            ("2025-01", "unknown", 1, 1.0, 0, None),
        ],
    ),
    (
        sales.brand_growth_by_month,
        "revenue change_on_month growth_on_year mean_3_months",
        [
            (2800, None, None, 2800.0),
            (0, -2800, None, 1400.0),
            (-100, -100, None, 900.0),
        ],
    ),
    (
        sales.supplier_revenue_allocated,
        "*",
        [(1, None, 2, 300 + 1800.0, 300), (2, None, 1, 600.0, 0)],
    ),
    (
        inventory.stock_ledger,
        "product_id closing_stock",
        [(1, 4), (1, 0), (1, 1), (2, 1), (2, -2), (2, 0), (2, 0), (9, 0)],
    ),
    (inventory.restock_list, "*", [(2, 0, 8, 3, 1, 50)]),
    (
        inventory.unsold_products,
        "*",
        [(3, "Free", None, 0, 0), (4, None, None, 0, None), (5, "Twin", None, 0, 0)],
    ),
    (
        partial(inventory.unsold_products, as_of=date(2025, 4, 1)),
        "last_sold on_hand list_value",
        [(OCT_16, 1, 100), (OCT_17, 0, 0), (None, 0, 0), (None, 0, None), (None, 0, 0)],
    ),
    (
        customers.customer_summary,
        "*",
        [
            (1, 3, 301, OCT_16, OCT_17, "A", 1, 2, date(2024, 9, 16)),
            (2, 1, 99, DEC_31, DEC_31, "A", 1, 1, date(2024, 2, 29)),
            (3, 0, 0, None, None, None, 0, 2, date(2023, 1, 15)),
        ],
    ),
    (
        customers.cohort_retention,
        "*",
        [
            ("2024-10", 0, 1, 1, 1.0, 301),
            ("2024-12", 0, 1, 1, 1.0, 99),
            ("2025-01", 0, 1, 1, 1.0, 0),
        ],
    ),
    (
        prescriptions.prescription_conversion,
        "*",
        [(6, 3, 1, 1 / 3, 30.0, 300), (None, 1, 0, 0.0, None, 0)],
    ),
    (
        prescriptions.prescription_recall_list,
        "*",
        [(3, 4, None, date(2023, 1, 15), 731, "555-1", "a@example.org")],
    ),
    (
        warranties.warranty_claim_rates,
        "*",
        [("A", "Ti", 1, 0, 0.0, 0.0, 0), ("A", None, 1, 1, 1.0, 2.0, 40)],
    ),
    (
        staff.staff_sales_reconciliation,
        "*",
        [
            (2, date(2024, 9, 30), 0, None, 0, "staff_only"),
            (2, OCT_17, 3, 8, -5, "units_differ"),
            (1, DEC_31, None, -1, 1, "customer_only"),
            (9, JAN_15, None, 0, 0, "customer_only"),
        ],
    ),
    (estimates.approx_best_sellers, "*", [("A", 1, 4, 3), ("A", 2, 4, 1)]),
]
QUALITY_CHECK_CASES = [
    (
        keys.duplicate_keys,
        "*",
        [("buys", "1|1", 2, 1), ("buys_details", "1|1|2024-10-16", 2, 1)],
    ),
    (
        keys.prescription_copy_drift,
        "*",
        [(2, "opt_emp_id", 6, "o", "O"), (2, "opt_id", 6, "", None)],
    ),
    (
        raw_rows.null_keys,
        "*",
        [(1, "buys", "cust_person_id"), (1, "buys", "product_id")],
    ),
    (
        raw_rows.load_column_profile,
        "row_count missing_count distinct_count max_length top_value top_count",
        [
            (3, 1, 2, 2, " ", 1),
            (3, 1, 1, 1, "é", 2),
            (2, 0, 1, 1, "7", 2),
            (2, 0, 2, 10, "2023-02-29", 1),
        ]
        + [(2, 2, 0, None, None, 0)] * 7,
    ),
]
RAW_ROWS = [
    make_raw_row(1, "BUYS", "", None),
    make_raw_row(2, "buys", " ", "é"),
    make_raw_row(3, "buys", "xx", "é"),
    make_raw_row(4, "buys", ""),
]
RAW_ROWS += [
    make_raw_row(n, "person", "7", "", "", day, *[""] * 5)
    for n, day in [(5, "2024-02-29"), (6, "2023-02-29")]
]

CASES = [
    pytest.param(
        job, columns.split(), list(rows), id=getattr(job, "func", job).__name__
    )
    for job, columns, rows in CATALOGUE_CASES
    + DELIVERY_CASES
    + PEOPLE_CASES
    + PURCHASE_CASES
    + REPAIR_CASES
    + ANALYTICS_CASES
    + QUALITY_CHECK_CASES
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("shop"), {**SHOP_EXPORTS, "load_rows": RAW_ROWS}
    )


@pytest.mark.parametrize(("job", "columns", "rows"), CASES)
def test_job_returns_expected_rows(spark, shop, job, columns, rows):
    assert_rows(job(spark, shop).select(*columns), rows)


def test_sort_order_handles_ties_and_nulls(spark, shop):
    assert_rows(
        catalogue.price_list(spark, shop).select("product_id"),
        zip([3, 2, 1, 5, 4]),
        ordered=True,
    )
    assert_rows(
        people.staff_by_target(spark, shop).select("emp_person_id"),
        zip([5, 4, 6]),
        ordered=True,
    )
    assert_rows(
        catalogue.best_selling_products(spark, shop, top_n=2),
        [(2, 8), (1, 3)],
        ordered=True,
    )


@pytest.mark.parametrize(("top", "is_listed"), [("10.01", True), ("9.99", False)])
def test_big_spenders_threshold_is_not_rounded(spark, exports, top, is_listed):
    amounts = [Decimal(top), Decimal("3.33"), 0, None]
    folder = exports(
        buys_details=[
            make_purchase(n, 1, "2024-01-01", total_sale_value=v)
            for n, v in enumerate(amounts)
        ]
    )

    assert_rows(people.big_spenders(spark, folder), [(0, amounts[0])] * is_listed)
