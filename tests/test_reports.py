"""Report tests with hand-computed results, to catch logic errors shared by a job and its reference SQL."""

from datetime import date
from decimal import Decimal

from ocellus.functions.periods import previous_quarter
from ocellus.listings.people import valid_prescriptions
from ocellus.plans.reporting import REPORTS, report_suite, reports_after_changes
from ocellus.reports import customers, products, staff, suppliers
from ocellus.sources.literals import literal_rows
from ocellus.sources.warehouse import Warehouse
from tests.comparison import assert_rows, collect_rows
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


def test_cost_is_the_unweighted_mean_of_deliveries(spark, exports):
    folder = exports(
        products=[product(1, brand="A", price=100)],
        buys_details=[make_purchase(1, 1, DAY, 2)],
        supplies_details=[
            make_delivery(1, 1, DAY, 1, 40),
            make_delivery(2, 1, DAY, 99, 60),
        ],
    )
    assert_rows(
        products.brand_profitability(spark, folder), [("A", 200, 100.0, 100.0, 0.5)]
    )


def test_profitability_excludes_brands_at_margin_threshold_or_without_revenue(
    spark, exports
):
    prices = {
        "limit": 100,
        "undelivered": 100,
        "free": 0,
        "thirds": Decimal("0.05"),
        "thirds ": Decimal("0.20"),
    }
    costs = {0: ["80"], 3: ["0.10", "0.10", "0.11"], 4: ["0.10", "0.10", "0.09"]}
    folder = exports(
        products=[
            product(n, brand=brand.strip(), price=price)
            for n, (brand, price) in enumerate(prices.items())
        ],
        buys_details=[make_purchase(1, n, DAY, 7) for n in range(5)],
        supplies_details=[
            make_delivery(s, n, DAY, 1, Decimal(c))
            for n in costs
            for s, c in enumerate(costs[n])
        ],
    )
    assert_rows(
        products.brand_profitability(spark, folder),
        [("undelivered", 700, 0.0, 700.0, 1.0)],
    )


def test_age_band_includes_30th_birthday_and_excludes_41st(spark, exports):
    birth_dates = [
        date(1995, 1, 15),
        date(1995, 1, 16),
        date(1984, 1, 16),
        date(1984, 1, 15),
        None,
    ]
    folder = exports(
        persons=[customer(n, dob=dob) for n, dob in enumerate(birth_dates)],
        products=[product(n, model="Same") for n in range(5)],
        buys_details=[make_purchase(n, n, DAY, 10**n) for n in range(5)],
    )
    assert_rows(customers.top_models_by_age(spark, folder), [("Same", 101)])
    assert_rows(
        customers.top_models_by_age(spark, folder, as_of=date(2025, 1, 16)),
        [("Same", 11)],
    )


def test_top_staff_are_flagged_separately_by_quantity_and_value(spark, exports):
    units_and_prices = [(9, 10), (8, 100), (7, 100), (1, 900), (2, 10)]
    folder = exports(
        employees=[employee(n, emp_id=code) for n, code in enumerate("ABCDE")],
        products=[
            product(n, price=price) for n, (_, price) in enumerate(units_and_prices)
        ],
        sells_details=[
            make_staff_sale(n, n, DAY, units)
            for n, (units, _) in enumerate(units_and_prices)
        ],
    )
    expected = [
        ("2024-Q1", 0, "A", 9, 90, "Top-3-by-qty", None),
        ("2024-Q1", 1, "B", 8, 800, "Top-3-by-qty", "Top-3-by-value"),
        ("2024-Q1", 2, "C", 7, 700, "Top-3-by-qty", "Top-3-by-value"),
        ("2024-Q1", 3, "D", 1, 900, None, "Top-3-by-value"),
    ]
    assert_rows(staff.top_staff_by_quarter(spark, folder), expected, ordered=True)


def test_underperformer_mean_uses_only_products_sold_in_previous_quarter(
    spark, exports
):
    sales = [
        (1, "2024-10-01", 1),
        (2, "2024-11-11", 3),
        (3, "2024-12-31", 5),
        (1, "2025-01-01", 50),
    ]
    folder = exports(
        products=[product(n) for n in range(1, 5)],
        buys_details=[make_purchase(1, *sale) for sale in sales],
    )

    assert_rows(products.underperforming_products(spark, folder), [(1, None, 1)])
    assert_rows(
        products.underperforming_products(spark, folder, as_of=date(2025, 4, 1)),
        [(0, "No data", 0)],
    )


def test_cube_sorts_by_month_and_peak_months_sort_by_units_descending(spark, exports):
    folder = exports(
        products=[
            product(1, brand="A", category="Trail SUNGLASSES"),
            product(2, brand="B", category="Sunglasses"),
        ],
        buys_details=[
            make_purchase(1, 1, "2024-01-05", 2),
            make_purchase(1, 2, "2024-01-05"),
            make_purchase(1, 1, DAY, 9),
        ],
    )
    cube = [
        ("2024-01", None, 3),
        ("2024-01", "A", 2),
        ("2024-01", "B", 1),
        ("2024-02", "A", 9),
        ("2024-02", None, 9),
    ]
    totals = [(None, None, 12), (None, "A", 11), (None, "B", 1)]

    assert_rows(products.category_sales_cube(spark, folder), cube, ordered=True)
    assert_rows(
        products.category_sales_cube(spark, folder, top_n=None),
        cube + totals,
        ordered=True,
    )
    assert_rows(
        products.peak_category_months(spark, folder),
        [("2024-02", 9), ("2024-01", 3)],
        ordered=True,
    )


def test_seasonal_sellouts_aggregate_across_years_and_require_a_delivery(
    spark, exports
):
    folder = exports(
        products=[product(1, model="M")],
        supplies_details=[make_delivery(1, 1, "2022-12-01", 5)],
        buys_details=[
            make_purchase(1, 1, DAY, 5),
            make_purchase(1, 1, "2024-07-01", 9),
        ],
    )
    assert_rows(products.seasonal_sellouts(spark, folder), [(1, "M", "Winter", 5, 5)])


def test_top_payment_method_breaks_ties_alphabetically(spark, exports):
    payments = [
        (1, "Card"),
        (1, "Card"),
        (1, "Cash"),
        (2, "Cash"),
        (1, None),
        (2, None),
        (3, "Cash"),
    ]
    folder = exports(
        persons=[customer(1), customer(2), customer(3, is_customer=False)],
        buys_details=[
            make_purchase(buyer, n, DAY, payment_method=method)
            for n, (buyer, method) in enumerate(payments)
        ],
    )
    assert_rows(customers.top_payment_method(spark, folder), [("Card", 2, 1)])


def test_mean_workload_includes_optometrists_without_prescriptions(spark, exports):
    folder = exports(
        employees=[employee(n, is_optometrist=True) for n in range(8)],
        prescriptions=[
            {"prescription_id": n, "opti_emp_person_id": 7 if n else None}
            for n in range(10)
        ],
    )
    expected = [(7, None, 9, Decimal("1.13"))] + [
        (n, None, 0, Decimal("1.13")) for n in range(7)
    ]
    assert_rows(staff.prescription_workload(spark, folder), expected, ordered=True)


def test_each_supplier_gets_full_revenue_and_relational_division_requires_all_products(
    spark, exports
):
    folder = exports(
        suppliers=[
            {"supplier_id": n, "name": name} for n, name in enumerate("ABC", start=1)
        ],
        products=[product(1, price=100), product(2, price=100)],
        product_links=[
            link("supplies", *pair) for pair in [(1, 1), (2, 1), (2, 1), (1, 2)]
        ],
        buys_details=[make_purchase(1, 1, DAY), make_purchase(1, 2, DAY)],
    )
    expected_shares = [(1, "A", 200, Decimal("66.67")), (2, "B", 100, Decimal("33.33"))]
    required_df = literal_rows(spark, "product_id bigint", [(1,), (2,), (2,)])

    assert_rows(
        suppliers.supplier_revenue_share(spark, folder), expected_shares, ordered=True
    )
    assert_rows(
        suppliers.suppliers_covering_all(spark, folder, required_df), [(1, "A")]
    )
    assert_rows(
        suppliers.suppliers_covering_all(spark, folder, required_df.limit(0)),
        [(1, "A"), (2, "B"), (3, "C")],
    )


def test_warranty_length_ignores_the_unit_and_periods_without_digits(spark, exports):
    periods = ["6 months", "2 years", "lifetime"]
    folder = exports(
        warranties=[
            {"warr_no": period, "period": period, "status": "Active"}
            for period in periods
        ],
        buys_details=[
            make_purchase(1, n, DAY, warr_no=warr_no)
            for n, warr_no in enumerate([*periods, None])
        ],
    )
    expected = [
        (None, None, 3, 4),
        ("2024 Q1", "Active", 3, 4),
        ("2024 Q1", None, 3, 4),
    ]
    assert_rows(customers.warranty_rollup(spark, folder), expected, ordered=True)


def test_report_suite_writes_all_rows_in_order_and_overwrites_on_rerun(
    spark, empty, messy, tmp_path, many_tasks
):
    report_suite(spark, empty, tmp_path)
    report_suite(spark, messy, tmp_path)

    warehouse = Warehouse(spark, tmp_path)
    for report in REPORTS:
        expected = [
            (position, *row)
            for position, row in enumerate(
                collect_rows(report.build(spark, messy)), start=1
            )
        ]
        assert_rows(warehouse[f"reports/{report.name}"], expected)


def test_price_update_revalues_past_purchases_only_in_post_change_reports(
    spark, exports, tmp_path
):
    folder = exports(
        products=[product(1, brand="A", price=100)],
        buys_details=[make_purchase(1, 1, DAY, 2)],
        change_log=make_change_log(("set_price", {"product_id": 1, "amount": 150})),
    )
    reports_after_changes(spark, folder, tmp_path)

    warehouse = Warehouse(spark, tmp_path)
    assert warehouse["before/brand_profitability"].first().total_revenue == 200
    assert warehouse["after/brand_profitability"].first().total_revenue == 300


def test_placeholder_row_can_be_disabled(spark, empty, small):
    for report in REPORTS:
        assert report.build(spark, empty, placeholder=False).isEmpty()
    for build in (products.brand_profitability, customers.top_payment_method):
        assert_rows(
            build(spark, small, placeholder=False),
            collect_rows(build(spark, small)),
            ordered=True,
        )


def test_as_of_none_uses_current_date(spark, exports):
    today = date.today()
    last_quarter = previous_quarter(today)[0].isoformat()
    folder = exports(
        persons=[customer(1, dob=date(today.year - 35, 1, 1))],
        products=[product(1, model="Weak"), product(2, model="Strong")],
        buys_details=[
            make_purchase(1, 1, last_quarter, 1),
            make_purchase(1, 2, last_quarter, 5),
        ],
        prescriptions=[
            {"prescription_id": 1, "cust_person_id": 1, "issue_date": today}
        ],
    )

    assert_rows(
        products.underperforming_products(spark, folder, as_of=None), [(1, "Weak", 1)]
    )
    assert_rows(
        customers.top_models_by_age(spark, folder, as_of=None),
        [("Strong", 5), ("Weak", 1)],
    )
    assert valid_prescriptions(spark, folder, as_of=None).count() == 1
