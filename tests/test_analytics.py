"""Tests for analytics jobs that have no exact SQL equivalent."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from ocellus.analytics.affinity import product_purchase_rank
from ocellus.analytics.attribution import attribute_purchases_to_staff
from ocellus.analytics.estimates import (
    approx_customer_reach,
    approx_purchase_quantiles,
    merge_reach_summaries,
)
from ocellus.sources.warehouse import Warehouse
from ocellus.sql import read_sql
from tests.brute_force import ranks_by_power_iteration
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.datasets import employee, make_purchase, read_exports, make_staff_sale

EXACT_REACH_SQL = read_sql("ocellus.analytics", "exact_customer_reach")


def test_purchase_rank_matches_reference_power_iteration(spark, folder):
    baskets = defaultdict(set)
    for row in read_exports(folder)["buys_details"]:
        if (row["quantity"] or 0) > 0:
            baskets[row["cust_person_id"], row["buy_date"]].add(row["product_id"])
    visits = sorted(baskets)
    transitions = [
        (baskets[visit], baskets[next_visit])
        for visit, next_visit in zip(visits, visits[1:])
        if visit[0] == next_visit[0]
    ]

    expected = ranks_by_power_iteration(set().union(*baskets.values()), transitions, 20)

    assert_rows(product_purchase_rank(spark, folder), expected.items())


def test_reach_estimates_are_within_five_percent_at_every_level(spark, folder):
    _, exact_rows = run_sql(folder, EXACT_REACH_SQL)
    buyer_counts = {row[:-1]: row[-1] for row in exact_rows}

    estimates = collect_rows(approx_customer_reach(spark, folder))

    assert_rows([row[:-1] for row in estimates], buyer_counts)
    assert all(
        abs(row[-1] - buyer_counts[row[:-1]]) <= max(2, 0.05 * buyer_counts[row[:-1]])
        for row in estimates
    )


def test_merging_duplicate_summaries_does_not_double_count_buyers(
    spark, large, tmp_path
):
    _, [(buyer_count,)] = run_sql(
        large, f"SELECT buyers FROM ({EXACT_REACH_SQL}) WHERE level = 3"
    )
    approx_customer_reach(spark, large, tmp_path)
    summaries_df = Warehouse(spark, tmp_path)["reach_summaries"]

    estimate = (
        merge_reach_summaries(summaries_df.union(summaries_df))
        .filter("level = 3")
        .first()
        .buyers_estimate
    )

    assert abs(estimate - buyer_count) <= 0.05 * buyer_count


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    _, exact_rows = run_sql(
        folder, read_sql("ocellus.analytics", "sorted_purchase_values")
    )
    values_by_group = {row[:3]: row[3] for row in exact_rows}

    estimates = collect_rows(approx_purchase_quantiles(spark, folder))

    assert_rows([row[:3] for row in estimates], values_by_group)
    for row in estimates:
        values, count = values_by_group[row[:3]], row[2]
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_attribution_prefers_the_strongest_evidence(spark, exports):
    day, later_day = "2024-03-01", "2024-06-01"
    folder = exports(
        employees=[employee(1), employee(2), employee(3, hire_date=date(2024, 5, 1))],
        sells_details=[
            make_staff_sale(1, 10, day, 2),
            make_staff_sale(2, 10, day, 5),
            make_staff_sale(99, 20, day),
            make_staff_sale(3, 10, "2024-05-02"),
            make_staff_sale(3, 10, "2024-05-03"),
        ],
        buys_details=[
            make_purchase(1, 10, day, 5, received_at=datetime(2024, 3, 2)),
            make_purchase(1, 10, day, 2),
            make_purchase(2, 10, day, 4),
            make_purchase(3, 10, "2024-03-02"),
            make_purchase(4, 10, later_day),
            make_purchase(5, 20, day),
        ],
    )

    columns = ["cust_person_id", "emp_person_id", "evidence", "confidence"]
    result_df = attribute_purchases_to_staff(spark, folder).select(*columns)

    assert_rows(
        result_df,
        [
            (1, 1, "same_quantity", 1.0),
            (2, 2, "same_day", 1.0),
            (3, 1, "usual_seller", 0.5),
            (4, 3, "usual_seller", 0.5),
            (5, None, "none", None),
        ],
    )


@pytest.mark.parametrize("block_size", [3, 10**12])
def test_attribution_of_high_volume_day_is_independent_of_block_size(
    spark, exports, many_tasks, block_size
):
    purchase_quantities = [1] * 30 + [2] * 10 + [None] * 5 + [7] * 15
    sale_quantities = [1] * 20 + [2] * 25 + [None] * 5
    folder = exports(
        employees=[employee(100 + n) for n in range(50)],
        buys_details=[
            make_purchase(n, 1, "2024-03-01", quantity)
            for n, quantity in enumerate(purchase_quantities)
        ],
        sells_details=[
            make_staff_sale(100 + n, 1, "2024-03-01", quantity)
            for n, quantity in enumerate(sale_quantities)
        ],
    )

    result_df = attribute_purchases_to_staff(spark, folder, block_size)

    assert_rows(
        result_df.select("cust_person_id", "emp_person_id", "evidence", "confidence"),
        [(n, 100 + n, "same_quantity", 1 / 30) for n in range(20)]
        + [(30 + n, 120 + n, "same_quantity", 1 / 25) for n in range(10)]
        + [(40 + n, 145 + n, "same_quantity", 1 / 5) for n in range(5)]
        + [
            (buyer_id, 130 + n, "same_day", 1 / 25)
            for n, buyer_id in enumerate([*range(20, 30), *range(45, 50)])
        ]
        + [(n, 100, "usual_seller", 1 / 50) for n in range(50, 60)],
    )


def test_attribution_matches_each_purchase_and_staff_sale_at_most_once(spark, folder):
    columns = ["cust_person_id", "product_id", "buy_date", "total_sale_value"]
    current_purchases_sql = read_sql("ocellus.changes", "current_purchases")
    _, purchases = run_sql(
        folder, f"SELECT {', '.join(columns)} FROM ({current_purchases_sql})"
    )
    _, staff_sales = run_sql(
        folder,
        "SELECT DISTINCT emp_person_id, product_id, date_sold FROM sells_details",
    )

    result_df = attribute_purchases_to_staff(spark, folder)

    assert_rows(result_df.select(*columns), purchases)
    matched_sales = collect_rows(
        result_df.filter("evidence LIKE 'same%'").select(
            "emp_person_id", "product_id", "buy_date"
        )
    )
    assert not Counter(matched_sales) - Counter(staff_sales)
