"""Hand-computed test cases for the analytics jobs and data quality checks with the most complex rules."""

from datetime import date, datetime
from decimal import Decimal

from ocellus.analytics import (
    customers,
    identity,
    inventory,
    prescriptions,
    sales,
    staff,
    warranties,
)
from ocellus.changes.updates import product_price_history
from ocellus.quality.raw_rows import domain_violations
from tests.comparison import assert_rows
from tests.datasets import (
    customer,
    make_delivery,
    employee,
    make_change_log,
    product,
    make_purchase,
    make_staff_sale,
)


def test_fifo_consumes_lots_in_order_including_future_deliveries(spark, exports):
    lots = [("2024-01-01", 3, 10), ("2024-06-01", 2000, 1), ("2024-07-01", 1, None)]
    daily_sales = [
        ("2024-01-09", 2),
        ("2024-02-09", 1500),
        ("2024-02-10", -5),
        ("2024-03-09", 600),
        ("2024-04-09", 1),
    ]
    folder = exports(
        supplies_details=[make_delivery(1, 1, *lot) for lot in lots],
        buys_details=[make_purchase(1, 1, *sale) for sale in daily_sales],
    )
    expected = [
        ("2024-01", 2, 2, 20),
        ("2024-02", 1500, 1500, 1509),
        ("2024-03", 600, 502, 501),
        ("2024-04", 1, 0, 0),
    ]
    assert_rows(
        inventory.fifo_cost_of_goods(spark, folder).drop("product_id"), expected
    )


def test_stockout_ends_the_day_before_stock_turns_positive(spark, exports):
    folder = exports(
        supplies_details=[
            make_delivery(1, 1, "2025-01-03", 2),
            make_delivery(1, 1, "2025-01-06", 1),
        ],
        buys_details=[
            make_purchase(1, 1, "2025-01-01", 2),
            make_purchase(1, 1, "2025-01-10"),
            make_purchase(1, 1, "2025-01-16"),
        ],
    )
    expected = [
        (1, date(2025, 1, 1), date(2025, 1, 5), 5, -2, 2, False),
        (1, date(2025, 1, 10), date(2025, 1, 15), 6, 0, 1, True),
    ]
    assert_rows(inventory.stockout_periods(spark, folder), expected)


def test_as_of_join_uses_latest_known_cost_regardless_of_age(spark, exports):
    folder = exports(
        supplies_details=[
            make_delivery(2, 1, "1969-05-05", unit_cost=7),
            make_delivery(1, 1, "1969-05-05", unit_cost=8),
            make_delivery(1, 1, "2024-01-01"),
            make_delivery(1, 1, "2024-01-03", unit_cost=5),
            {
                **make_delivery(2, 1, "2024-01-03", unit_cost=6),
                "received_at": datetime(2025, 1, 1),
            },
        ],
        buys_details=[
            make_purchase(n, 1, day)
            for n, day in enumerate(["1969-05-04", "2024-01-02", "2024-01-03"])
        ],
    )
    costs_df = inventory.purchase_cost_as_of(spark, folder).select(
        "cust_person_id", "unit_cost"
    )
    assert_rows(costs_df, [(0, None), (1, 8), (2, 6)])


def test_abc_class_uses_cumulative_share_of_preceding_products(
    spark, exports, many_tasks
):
    prices = [80, 15, 3, 1, 1, 0]
    folder = exports(
        products=[product(n, price=price) for n, price in enumerate(prices)],
        buys_details=[make_purchase(1, n, "2024-01-01") for n in range(6)],
    )
    classes_df = sales.product_abc_classes(spark, folder).select(
        "product_id", "revenue_rank", "abc_class"
    )
    assert_rows(
        classes_df, [(n, n + 1, abc_class) for n, abc_class in enumerate("ABCCC")]
    )


def test_equal_spending_gets_equal_rfm_scores(spark, exports):
    amounts = [-5, 0, 0, 0, 0, 0, 7, 900, 5000, 5000]
    folder = exports(
        persons=[customer(n) for n in range(10)],
        buys_details=[
            make_purchase(n, 1, "2025-01-14", total_sale_value=amount)
            for n, amount in enumerate(amounts)
        ],
    )
    scores_df = customers.customer_rfm_scores(spark, folder).select(
        "billed", "r_score", "m_score"
    )
    assert_rows(
        scores_df,
        [
            (amount, 1, score)
            for amount, score in zip(amounts, [1, 1, 1, 1, 1, 1, 4, 4, 5, 5])
        ],
    )


def test_returns_do_not_reset_target_reached_date(spark, exports):
    folder = exports(
        employees=[employee(n, sales_target=20) for n in (1, 2, 3)],
        products=[product(1, price=10)],
        sells_details=[
            make_staff_sale(1, 1, "2024-03-01", 2),
            make_staff_sale(1, 1, "2024-04-01", -1),
        ],
    )
    result_df = staff.staff_target_attainment(spark, folder).select(
        "attainment", "reached_on", "team_rank"
    )
    assert_rows(result_df, [(0.5, date(2024, 3, 1), 1), (0.0, None, 2), (0.0, None, 2)])


def test_warranty_period_includes_start_date_and_excludes_end_date(spark, exports):
    start_dates = {"A": "2024-01-01", "B": "2024-01-31"}
    folder = exports(
        warranties=[
            {"warr_no": warr_no, "period": "2 months", "refund_amt": 10}
            for warr_no in start_dates
        ],
        buys_details=[
            make_purchase(1, 1, day, warr_no=warr_no)
            for warr_no, day in start_dates.items()
        ],
    )
    expected = [
        (date(2024, month, 1), None, count, 10 * count)
        for month, count in ((1, 1), (2, 2), (3, 1))
    ]
    assert_rows(warranties.warranty_exposure_by_month(spark, folder), expected)


def test_progression_skips_unparseable_prescriptions(spark, exports):
    readings = ["SPH -1.00 CYL -0.25", "SPH -1,50", "sph-2.009"]
    folder = exports(
        prescriptions=[
            {
                "prescription_id": n,
                "cust_person_id": 1,
                "issue_date": date(2024, 1, 1 + 10 * n),
                "left_details": text,
            }
            for n, text in enumerate(readings)
        ]
    )
    result_df = prescriptions.prescription_progression(spark, folder)
    expected = [(Decimal("-1.125"), None, None), (-2, 20, Decimal("-0.875"))]
    assert_rows(
        result_df.select("equivalent", "days_since", "equivalent_change"), expected
    )


def test_households_link_by_phone_and_email_ignoring_placeholders(spark, exports):
    # Synthetic contact details.
    contacts = [
        ("555-01", None),
        ("(555) 01", "A@x.test "),
        ("0-00", "a@x.test"),
        ("0-00", "none"),
        (None, "none"),
    ]
    folder = exports(
        persons=[
            customer(n, contacts=[{"phone": phone, "email": email}])
            for n, (phone, email) in enumerate(contacts)
        ]
    )
    assert_rows(
        identity.contact_households(spark, folder),
        [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1)],
    )


def test_price_history_skips_unchanged_prices_and_records_reverts(
    spark, exports, many_tasks
):
    folder = exports(
        products=[product(1, price=10)],
        change_log=make_change_log(
            *(
                ("set_price", {"product_id": 1, "amount": amount})
                for amount in (10, None, None, 10)
            )
        ),
    )
    history_df = product_price_history(spark, folder).drop(
        "product_id", "valid_from", "valid_to"
    )
    assert_rows(
        history_df,
        [(1, 10, None, 2, False), (2, None, 2, 4, False), (3, 10, 4, None, True)],
    )


def test_validates_numbers_after_rounding_and_text_by_character_count(spark, exports):
    # Synthetic rows with deliberately invalid fields.
    rows = [
        ("sells_details", ["00000000001", "1e3", "2024-02-30", "99999.5"]),
        ("SELLS_DETAILS", ["", None, "2024-02-29", "99999.4"]),
        ("person_contact", ["1", "é" * 20, "x" * 256]),
    ]
    folder = exports(
        load_rows=[
            {"row_no": n, "table_name": table, "fields": fields}
            for n, (table, fields) in enumerate(rows)
        ]
    )
    assert_rows(
        domain_violations(spark, folder).select("row_no", "column_name", "problem"),
        [
            (0, "product_id", "not_a_number"),
            (0, "date_sold", "not_a_date"),
            (0, "quantity", "out_of_range"),
            (2, "email", "too_long"),
        ],
    )
