"""Traverse parent-child hierarchies of any depth, including those with missing parents or cycles.

Both operators take a DataFrame with a unique ``node`` and a nullable ``parent``. They use pointer
jumping: each node stores one ancestor pointer and advances it to that ancestor's pointer, so the
number of iterations is logarithmic in the depth and full ancestor lists are never built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from ocellus.operators.joins import flag_matches, lookup_join
from ocellus.sources.scratch import materialize_with_metric, release

TOP = "top"
BROKEN = "broken"
LOOP = "loop"

# Pointer jumps between materializations. With three, each iteration quadruples the distance covered.
_JUMPS_PER_PASS = 3


def resolve_parent_chains(nodes: DataFrame) -> DataFrame:
    """Resolve each node's parent chain to its terminal node.

    ``ending`` is ``top`` if the chain ends at a root, ``broken`` if it ends at a node whose parent does
    not exist, and ``loop`` if it enters a cycle. ``last`` is the terminal node and ``depth`` the distance
    to it, both null for ``loop``. ``loop_id`` is set only on cycle members, to the cycle's minimum node.
    """
    parent_keys = nodes.select(col("node").alias("parent"))
    parent_exists = col("continues")
    initial_state = flag_matches(
        nodes.select("node", "parent"), parent_keys, "continues"
    ).select(
        "node",
        when(parent_exists, col("parent")).otherwise(col("node")).alias("target"),
        parent_exists.cast("bigint").alias("depth"),
        when(col("parent").isNull(), TOP).when(~parent_exists, BROKEN).alias("ending"),
        col("node").alias("lowest"),
    )
    state, num_unresolved = materialize_with_metric(
        initial_state, count_if(col("ending").isNull())
    )
    while num_unresolved:
        prev_state = state
        metrics = array(count_if(col("ending").isNull()), count_if("changed"))
        state, (num_unresolved, num_changed) = materialize_with_metric(
            _jump_pointers(prev_state), metrics
        )
        # Once the set of distinct targets stops shrinking, every unresolved chain has entered its cycle.
        if (
            num_unresolved
            and not num_changed
            and _get_unresolved_targets(state).count()
            == _get_unresolved_targets(prev_state).count()
        ):
            num_unresolved = 0
        release(prev_state)

    is_resolved = col("ending").isNotNull()
    return flag_matches(state, _get_unresolved_targets(state), "in_loop").select(
        "node",
        coalesce("ending", lit(LOOP)).alias("ending"),
        when(is_resolved, col("target")).alias("last"),
        when(is_resolved, col("depth")).alias("depth"),
        when(col("in_loop"), col("lowest")).alias("loop_id"),
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance unresolved chains, marking as ``changed`` those that resolve or reach a new ``lowest`` node."""
    columns = ["node", "target", "depth", "ending", "lowest"]
    ancestor_lookup = state.select(
        col("node").alias("target"), struct(*columns[1:]).alias("ahead")
    )
    unresolved = state.filter(col("ending").isNull()).select(
        *columns, col("lowest").alias("lowest_before")
    )
    for _ in range(_JUMPS_PER_PASS):
        unresolved = lookup_join(unresolved, ancestor_lookup, "target").selectExpr(
            "node",
            "ahead.target",
            "depth + ahead.depth AS depth",
            "ahead.ending",
            "least(lowest, ahead.lowest) AS lowest",
            "lowest_before",
        )
    updated = unresolved.selectExpr(
        *columns, "ending IS NOT NULL OR lowest < lowest_before AS changed"
    )
    return updated.union(
        state.filter(col("ending").isNotNull()).select(*columns, lit(False))
    )


def _get_unresolved_targets(state: DataFrame) -> DataFrame:
    return (
        state.filter(col("ending").isNull())
        .select(col("target").alias("node"))
        .distinct()
    )


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum every measure over each node and all of its descendants.

    Members of a cycle are all descendants of each other, so they share the same totals.
    """
    # Convert each cycle to a tree by reparenting its other members to its minimum node.
    cycle_members = (
        resolve_parent_chains(nodes)
        .filter(col("loop_id").isNotNull())
        .select("node", "loop_id")
    )
    labelled_nodes = nodes.join(cycle_members, "node", "left")
    parent = when(col("loop_id").isNull(), col("parent")).otherwise(
        nullif("loop_id", "node")
    )
    state, num_unresolved = materialize_with_metric(
        labelled_nodes.select("node", parent.alias("up"), *measures), count("up")
    )
    while num_unresolved:
        prev_state = state
        state, num_unresolved = materialize_with_metric(
            _propagate_totals_up(prev_state, measures), count("up")
        )
        release(prev_state)

    representatives = labelled_nodes.select(
        "node", coalesce("loop_id", "node").alias("head")
    )
    return lookup_join(
        representatives, state.select(col("node").alias("head"), *measures), "head"
    ).drop("head")


def _propagate_totals_up(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Extend each node's subtree totals and ``up`` pointer from d levels to d * (``_JUMPS_PER_PASS`` + 1)."""
    contributions = state.withColumn("receivers", array("node"))
    ancestor_lookup = state.select(col("node").alias("up"), col("up").alias("next_up"))
    for _ in range(_JUMPS_PER_PASS):
        contributions = lookup_join(
            contributions, ancestor_lookup, "up", "left"
        ).select(
            array_append("receivers", col("up")).alias("receivers"),
            col("next_up").alias("up"),
            *measures,
        )
    is_self = col("distance") == 0
    return (
        contributions.select(
            posexplode(array_compact("receivers")).alias("distance", "node"),
            "up",
            *measures,
        )
        .groupBy("node")
        .agg(
            F.max(when(is_self, col("up"))).alias("up"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )
