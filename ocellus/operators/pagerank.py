"""Weighted PageRank over a graph that is given as steps from one set of nodes to another."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ocellus.functions.amounts import total
from ocellus.operators.joins import disable_broadcast, lookup_join
from ocellus.operators.relational import union_by_name
from ocellus.sources.scratch import materialize, materialize_with_metric, release

# The edges form a grid of cells: bands of the nodes that they leave, by lanes of the nodes that they reach.
_MIN_CELL_EDGES = 200_000
_MAX_CELL_EDGES = 4_000_000
_BAND_NODES = 500_000
_SALT_BUCKETS = 8


def pagerank(
    sources: DataFrame,
    targets: DataFrame,
    step: Sequence[str],
    iterations: int,
    damping: float = 0.85,
    wide_step: int = 16,
) -> DataFrame:
    """``node``, ``score`` after a fixed number of iterations from equal scores.

    Every ``node`` among the ``sources`` of a step gives weight 1 to an edge towards every other node
    among its ``targets``. ``sources`` also tells the step's ``source_count`` and ``target_count``, and
    every node of the graph occurs in ``targets``. A node without edges spreads its score over all.

    Steps with more than ``wide_step`` nodes on both sides are never turned into edges. Score flows
    into such a step and out again, which costs the sum of its sides instead of their product.
    """
    wide = least("source_count", "target_count") > wide_step
    inlets, has_wide_steps = materialize_with_metric(
        sources.filter(wide), count("*") > 0
    )
    direct = (
        sources.filter(~wide)
        .join(targets.withColumnRenamed("node", "to"), step)
        .filter("node != to")
    )
    # A node on both sides of a wide step would feed itself; a negative edge takes that back.
    refunds = inlets.join(targets, [*step, "node"], "left_semi").selectExpr(
        "node", "node AS to", "-1 AS weight"
    )
    links = union_by_name([direct.selectExpr("node", "to", "1 AS weight"), refunds])
    edges, edge_count = materialize_with_metric(
        links.groupBy("node", "to").agg(F.sum("weight").alias("weight")), count("*")
    )
    outlets = (
        materialize(lookup_join(targets, inlets.select(*step).distinct(), step))
        if has_wide_steps
        else None
    )

    weights = union_by_name(
        [
            targets.select("node"),
            edges,
            inlets.selectExpr("node", "target_count AS weight"),
        ]
    )
    nodes, (node_count, linked) = materialize_with_metric(
        weights.groupBy("node").agg(total("weight").alias("out_weight")),
        array(count("*"), count_if(col("out_weight") > 0)),
    )
    scores = nodes.withColumn("score", lit(1 / max(node_count, 1)))
    if node_count == 0:
        return scores.select("node", "score")

    # The edges stay in place. A round sends a node's score once to each lane, and its inflow once from each band.
    cores = edges.sparkSession.sparkContext.defaultParallelism
    cells = (
        max(
            edge_count // _MAX_CELL_EDGES, min(edge_count // _MIN_CELL_EDGES, cores - 1)
        )
        + 1
    )
    lanes = min(cells, _SALT_BUCKETS)
    bands = max(ceil(cells / lanes), ceil(node_count / _BAND_NODES))
    banded = scores.withColumn("band", pmod(xxhash64("node"), lit(bands)))
    scores = materialize(
        banded.withColumn(
            "slot", row_number().over(Window.partitionBy("band").orderBy("node")) - 1
        )
    )
    cell = col("band") * lanes + pmod(xxhash64("to"), lit(lanes))
    gridded = lookup_join(edges, disable_broadcast(scores), "node").select(
        cell.alias("cell"), "slot", "to", "weight"
    )
    # With spare partitions, few cells have to share one.
    placed = gridded.repartition(3 * bands * lanes - 2, "cell").persist()
    first = scores
    try:
        passed_on = linked / node_count
        for _ in range(iterations):
            spread_evenly = (1 - damping * passed_on) / node_count
            previous = scores
            received = _compute_inflow(previous, placed, lanes, inlets, outlets, step)
            scores, passed_on = materialize_with_metric(
                received.withColumn(
                    "score", spread_evenly + damping * col("flow")
                ).drop("flow"),
                expr("sum(if(out_weight > 0, score, 0))"),
            )
            # A lost partition of the edges is rebuilt from the first scores.
            if previous is not first:
                release(previous)
    finally:
        placed.unpersist()
    return scores.select("node", "score")


def _compute_inflow(
    scores: DataFrame,
    edges: DataFrame,
    lanes: int,
    inlets: DataFrame,
    outlets: DataFrame | None,
    step: Sequence[str],
) -> DataFrame:
    """Every node with the ``flow`` that reaches it along edges and through wide steps."""
    rates = scores.selectExpr(
        "node", "band", "slot", "if(out_weight > 0, score / out_weight, 0) AS rate"
    )
    vectors = (
        rates.groupBy("band")
        .agg(expr("sort_array(collect_list(struct(slot, rate))) AS members"))
        .selectExpr(
            f"explode(sequence(band * {lanes}, (band + 1) * {lanes} - 1)) AS cell",
            "members.rate AS rates",
        )
    )
    flows = [
        edges.join(vectors.hint("shuffle_hash"), "cell").selectExpr(
            "to AS node", "weight * rates[slot] AS flow"
        )
    ]
    if outlets is not None:
        pooled = (
            lookup_join(inlets, rates, "node")
            .groupBy(*step)
            .agg(F.sum("rate").alias("flow"))
        )
        flows.append(lookup_join(outlets, pooled, step).select("node", "flow"))
    kept = [F.max(column).alias(column) for column in ("out_weight", "band", "slot")]
    return (
        union_by_name([scores, *flows])
        .groupBy("node")
        .agg(*kept, expr("coalesce(sum(flow), 0) AS flow"))
    )
