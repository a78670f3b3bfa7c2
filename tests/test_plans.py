"""Tests for the physical plan properties that determine whether the jobs scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocellus.operators.joins import lookup_join
from ocellus.plans.reporting import REPORTS
from ocellus.reports.customers import top_models_by_age, warranty_rollup
from ocellus.reports.products import brand_profitability, underperforming_products
from ocellus.reports.staff import prescription_workload, top_staff_by_quarter


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, omitting the initial plans that AQE replaced."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        if initial_plan_depth is not None and depth < initial_plan_depth:
            initial_plan_depth = None
        if initial_plan_depth is None and "== Initial Plan ==" in line:
            initial_plan_depth = depth
        if initial_plan_depth is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_reports_avoid_python_udfs_and_scan_each_detail_table_once(
    spark, small, report, many_tasks
):
    plan = executed_plan(report.build(spark, small))

    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoop|BroadcastExchange", plan
    )
    scanned_tables = re.findall(r"(\w+_details)\.parquet", plan)
    assert len(scanned_tables) == len(set(scanned_tables))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small):
    assert "GreaterThanOrEqual(buy_date,2024-10-01)" in executed_plan(
        underperforming_products(spark, small)
    )
    assert "ReadSchema: struct<product_id:bigint,quantity:int>" in executed_plan(
        brand_profitability(spark, small)
    )


def test_persons_are_scanned_once_and_purchases_shuffled_once(spark, small, many_tasks):
    assert executed_plan(top_models_by_age(spark, small)).count("persons.parquet") == 1
    # One shuffle of the purchases and one of the warranties.
    assert (
        executed_plan(warranty_rollup(spark, small, placeholder=False)).count(
            "hashpartitioning(warr_no"
        )
        == 2
    )


def test_rankings_apply_limit_before_shuffle_and_averages_avoid_windows(spark, small):
    assert re.search(
        "WindowGroupLimit.*Partial", executed_plan(top_staff_by_quarter(spark, small))
    )
    assert "Window" not in executed_plan(prescription_workload(spark, small))


def test_lookup_join_splits_skewed_partition_when_joining_own_aggregate(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    key_counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df: DataFrame) -> bool:
        return "skew=true" in executed_plan(
            joined_df.agg(F.max("payload"), F.max("count"))
        )

    assert uses_skew_join(lookup_join(skewed_df, key_counts_df, "key"))
    assert not uses_skew_join(skewed_df.join(key_counts_df, "key"))
