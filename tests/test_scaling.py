"""Tests for the broadcasts, shuffles and sorts in the jobs' physical plans, including table writes."""

import re
from datetime import date

import pytest

from ocellus.analytics.attribution import (
    attribute_purchases_to_staff,
    billed_value_by_employee,
)
from ocellus.analytics.sales import top_models_per_age_band
from ocellus.changes.replay import (
    evaluate_change_log,
    apply_log_changes,
    replay_change_log,
)
from ocellus.changes.statements import ALL_KINDS, read_statements
from ocellus.operators import pagerank
from ocellus.operators.joins import (
    flag_unmatched,
    repartition_by_row_count,
    prefilter_keys,
    sparse_lookup_join,
)
from ocellus.plans.billing import customer_invoices
from ocellus.plans.importing import import_exports
from ocellus.plans.lifecycle import store_lifecycle
from ocellus.plans.mart import extend_mart
from ocellus.quality.keys import orphan_rows
from ocellus.sources.exports import open_exports, open_store
from ocellus.sources.literals import literal_rows
from ocellus.sources.warehouse import Warehouse
from ocellus.streaming import ingest
from ocellus.streaming.runner import run_available_now, read_feed
from tests.brute_force import ranks_by_power_iteration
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


@pytest.fixture
def plans(spark, monkeypatch, configure):
    """Capture the physical plan of every DataFrame written or collected via Arrow during a test."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    captured_plans = []
    df_class = type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "toArrow", capture_plan(df_class.toArrow))
    return captured_plans


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Capture the row count of each shuffle stage for every DataFrame written during a test."""
    row_counts, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_shuffle_counts(df):
        df.collect()
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        row_counts.extend(
            float(count)
            for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
        )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_shuffle_counts))
    return row_counts


def find_plan_steps(plans: list[str], pattern: str) -> list[str]:
    return re.findall(pattern, re.sub(r"#\d+L?", "", "\n".join(plans)))


def test_orphan_check_does_not_broadcast_parent_tables(spark, exports, plans):
    folder = exports(buys_details=[make_purchase(1, 2, "2024-01-01", warr_no="W")])

    orphans_df = orphan_rows(spark, folder)

    assert_rows(
        orphans_df,
        [("buys_details", "buys", "1|2", 1), ("buys_details", "warranty", "W", 1)],
    )
    assert not find_plan_steps(plans, "BroadcastExchange")


def test_streaming_purchase_validation_does_not_broadcast_parent_tables(
    spark, exports, plans
):
    folder = exports(
        persons=[{"person_id": 1, "is_customer": True}],
        products=[{"product_id": 2}],
        buys_details=[
            make_purchase(1, 2, "2024-01-01"),
            make_purchase(1, 2, "2024-01-02", warr_no="W"),
        ],
    )
    warehouse = Warehouse(spark)
    stream_df = read_feed(spark, f"{folder}/buys_details*", "buys_details")

    run_available_now(
        ingest.ingest_purchases(stream_df, open_store(spark, folder), warehouse)
    )

    assert_rows(warehouse[ingest.ACCEPTED_TABLE].select("warr_no"), [(None,)])
    assert_rows(
        warehouse[ingest.QUARANTINE_TABLE].select("warr_no", "reason"),
        [("W", "unknown_warranty")],
    )
    validation_plans = [
        plan
        for plan in plans
        if re.search(r"(persons|products|warranties)\.parquet", plan)
    ]
    assert validation_plans and not find_plan_steps(
        validation_plans, "BroadcastExchange"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_unmatched_keys_are_broadcast_only_within_size_limit(
    spark, plans, broadcast_bytes
):
    df = literal_rows(spark, "key string", [("a",), ("b",), ("b",), (None,)])
    keys_df = literal_rows(spark, "key string", [("a",), ("a",), (None,)])

    flagged_df = flag_unmatched(df, df, keys_df, "unknown", broadcast_bytes)

    assert_rows(flagged_df, [("a", False), ("b", True), ("b", True), (None, False)])
    assert bool(find_plan_steps(plans, "BroadcastExchange")) == bool(broadcast_bytes)


def test_import_shuffles_purchases_once(spark, messy, plans, configure, monkeypatch):
    monkeypatch.setattr("ocellus.operators.joins._ROWS_PER_TASK", 100)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    import_exports(spark, messy)

    (cleaning_plan,) = [plan for plan in plans if "max_by(payment_method" in plan]
    # One shuffle for the purchases and one for the customer-product pairs they reference.
    assert (
        find_plan_steps([cleaning_plan], r"Exchange hashpartitioning\((.*), \d+\)")
        == ["cust_person_id, product_id"] * 2
    )


def test_prefilter_prunes_stored_keys_without_dropping_matches(spark):
    stored_df = spark.range(20_000).selectExpr("id DIV 2 AS party", "id % 2 AS product")
    incoming_df = spark.range(0, 10_000, 100).selectExpr(
        "int(id) AS party", "0 AS product"
    )

    filtered_df = prefilter_keys(stored_df, incoming_df, ["party", "product"])

    assert incoming_df.join(filtered_df, ["party", "product"]).count() == 100
    assert filtered_df.count() < 300


def test_attribution_skips_join_on_low_volume_days_and_is_independent_of_block_size(
    spark, exports, plans
):
    purchase_units = [1, 2, None, 1, 3, 1, 2]
    sale_units = [1, 5, None, 2, 4]
    folder = exports(
        employees=[{"emp_person_id": n} for n in range(40)],
        buys_details=[
            make_purchase(n, n % 3, f"2024-01-0{1 + n // 45}", purchase_units[n % 7])
            for n in range(55)
        ],
        sells_details=[
            make_staff_sale(n, n % 4, f"2024-01-0{1 + n // 25}", sale_units[n % 5])
            for n in range(40)
        ],
    )

    baseline_rows = collect_rows(attribute_purchases_to_staff(spark, folder))

    assert not find_plan_steps(plans, r"Join \[.*(?:alike|place)")
    assert {row[-2] for row in baseline_rows} == {
        "same_quantity",
        "same_day",
        "usual_seller",
    }
    for block_size in (1, 12):
        assert_rows(
            attribute_purchases_to_staff(spark, folder, block_size), baseline_rows
        )


def test_invoice_numbering_avoids_single_partition_per_year(
    spark, exports, plans, many_tasks
):
    folder = exports(
        buys_details=[make_purchase(n, 1, f"{2023 + n // 3}-01-01") for n in range(6)]
    )

    invoice_numbers_df = customer_invoices(spark, folder).select(
        "cust_person_id", "doc_no"
    )

    assert_rows(invoice_numbers_df, [(n, n % 3 + 1) for n in range(6)])
    assert set(find_plan_steps(plans, r"(\w+Join) \[(?:series|block)")) == {
        "BroadcastHashJoin"
    }


def test_buyers_per_model_are_counted_in_bounded_partitions(
    spark, messy, plans, monkeypatch
):
    monkeypatch.setattr("ocellus.operators.joins._ROWS_PER_TASK", 100)

    assert collect_rows(top_models_per_age_band(spark, messy))

    assert not find_plan_steps(plans, "BroadcastExchange")
    assert find_plan_steps(
        plans, r"Exchange hashpartitioning\(.*model, cust_person_id, \d+\), (\w+)"
    ) == ["REPARTITION_BY_NUM"]


def test_partition_count_scales_with_row_count_regardless_of_session_config(
    spark, plans
):
    collect_rows(repartition_by_row_count(spark.range(3), 10**8, "id"))

    assert find_plan_steps(plans, r"hashpartitioning\(id, (\d+)") == ["201"]


def test_billed_value_repartitions_feeds_before_aggregating(
    spark, messy, plans, monkeypatch
):
    monkeypatch.setattr("ocellus.operators.joins._ROWS_PER_TASK", 100)

    assert collect_rows(billed_value_by_employee(spark, messy))

    shuffle_origins = find_plan_steps(
        plans,
        r"Exchange hashpartitioning\(\w+_person_id, product_id, \w+, \d+\), (\w+)",
    )
    assert set(shuffle_origins) == {"REPARTITION_BY_NUM"}


def test_replay_cleans_each_input_table_in_one_shuffle(
    spark, exports, plans, monkeypatch
):
    monkeypatch.setattr("ocellus.operators.joins._ROWS_PER_TASK", 1)

    replay_change_log(
        spark, exports(sells_details=[make_staff_sale(1, 2, "2024-01-01")])
    )

    (cleaning_plan,) = [plan for plan in plans if "sells_details.parquet" in plan]
    assert (
        find_plan_steps([cleaning_plan], r"Exchange hashpartitioning\((.*), \d+\)")
        == ["emp_person_id, product_id"] * 2
    )


def test_grid_partitioned_pagerank_matches_reference_without_broadcasting_scores(
    spark, plans, monkeypatch
):
    monkeypatch.setattr(pagerank, "_MAX_CELL_EDGES", 5)
    monkeypatch.setattr(pagerank, "_BAND_NODES", 6)
    transitions = [([n % 11], [n * n % 7, 7 + n % 9]) for n in range(30)] + [
        ([], list(range(17)))
    ]
    sources = [
        (n, node, 1, 2)
        for n, (source_nodes, _) in enumerate(transitions)
        for node in source_nodes
    ]
    targets = [
        (n, node)
        for n, (_, target_nodes) in enumerate(transitions)
        for node in target_nodes
    ]

    scores_df = pagerank.pagerank(
        literal_rows(
            spark,
            "step int, node bigint, source_count bigint, target_count bigint",
            sources,
        ),
        literal_rows(spark, "step int, node bigint", targets),
        ["step"],
        iterations=3,
    )

    assert not find_plan_steps(plans[-3:], "BroadcastExchange")
    assert_rows(scores_df, ranks_by_power_iteration(range(17), transitions, 3).items())


def test_lifecycle_does_not_broadcast_customers_or_warranties(spark, messy, plans):
    assert len(collect_rows(store_lifecycle(spark, messy))) == 50

    # Exclude the load's duplicate-key check, which runs on a table whose size Spark measures first.
    other_plans = [plan for plan in plans if "first_row" not in plan]
    assert not find_plan_steps(
        other_plans, r"BroadcastHashJoin \[(?:cust_person_id|person_id|warr_no)"
    )
    assert not find_plan_steps(plans, r"BroadcastHashJoin \[.*_lot")


def test_facts_are_sorted_only_in_bounded_partitions(spark, messy, plans):
    extend_mart(
        Warehouse(spark),
        open_exports(spark, messy)["buys_details"],
        open_store(spark, messy),
    )

    (ranking_plan,) = [plan for plan in plans if "row_number()" in plan]
    _, repartition_marker, upstream_plan = ranking_plan.partition("REPARTITION_BY_NUM")
    assert repartition_marker and not find_plan_steps(
        [upstream_plan], r"Sort \[.*received_at"
    )


def test_replay_does_not_shuffle_unaffected_rows_when_keys_exceed_broadcast_threshold(
    spark, exports, configure, shuffled_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids, day = range(500), date(2024, 1, 1)
    arguments = [
        {
            "person_id": n,
            "supplier_id": n,
            "product_id": n,
            "warr_no": f"W{n}",
            "buy_date": day,
        }
        for n in ids
    ]
    folder = exports(
        persons=[customer(n) for n in ids],
        employees=[employee(n, is_optometrist=True) for n in ids],
        products=[product(n) for n in ids],
        suppliers=[{"supplier_id": n} for n in ids],
        warranties=[{"warr_no": f"W{n}"} for n in ids],
        prescriptions=[{"prescription_id": n, "cust_person_id": n} for n in ids],
        product_links=[
            link(kind, n, n) for kind in ("buys", "sells", "supplies") for n in ids[:-1]
        ],
        buys_details=[
            make_purchase(n, n, day.isoformat(), warr_no=f"W{n}" if n < 100 else None)
            for n in ids[:-1]
        ],
        sells_details=[make_staff_sale(n, n, day.isoformat()) for n in ids[:-1]],
        supplies_details=[make_delivery(n, n, day.isoformat()) for n in ids[:-1]],
        change_log=make_change_log(
            *zip(ALL_KINDS, arguments), ("delete_person", arguments[-1])
        ),
    )
    store = open_store(spark, folder)
    warehouse = Warehouse(spark)

    outcomes = evaluate_change_log(
        read_statements(store.exports["change_log"], ALL_KINDS), store
    )
    warehouse.publish(apply_log_changes(outcomes, store))

    assert 0 < max(shuffled_rows) < 50
    assert [
        warehouse[name].count()
        for name in ("prescription", "buys_details", "sells_details")
    ] == [499, 498, 497]
    assert warehouse["buys_details"].filter("warr_no IS NOT NULL").count() == 98


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
@pytest.mark.parametrize("sieve_rows", [1, 1024])
def test_sparse_lookup_matches_regular_join_regardless_of_prefilter_saturation(
    spark, monkeypatch, how, sieve_rows
):
    monkeypatch.setattr("ocellus.operators.joins._SIEVE_ROWS", sieve_rows)
    df = spark.range(400).selectExpr(
        "id % 200 AS value", "nullif(id % 100, 3) AS party", "string(id % 2) AS code"
    )
    lookup_df = spark.range(60).selectExpr(
        "int(nullif(id % 30, 6)) AS party", "string(id % 3) AS code", "id AS found"
    )

    assert_rows(
        sparse_lookup_join(df, lookup_df, ["party", "code"], how),
        collect_rows(df.join(lookup_df, ["party", "code"], how)),
    )
