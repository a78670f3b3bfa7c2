"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ocellus.operators.joins import lookup_join
from ocellus.sources.scratch import materialize, materialize_with_metric, release

_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the undirected edge list (``a``, ``b``).

    Each component is labelled with an arbitrary member. Each iteration merges every node into its
    neighbour with the lowest hash. This shrinks any graph, including long chains, by a constant
    factor, so the number of iterations is logarithmic and the first one dominates the cost.
    """
    mappings = []
    edges, num_edges = materialize_with_metric(edges.select("a", "b"), count("*"))
    while num_edges or not mappings:
        # Coalesce partitions as the graph shrinks, or later iterations would cost as much as the first.
        graph = edges.coalesce(num_edges // _EDGES_PER_TASK + 1)
        node_mapping = materialize(_choose_neighbours(graph, seed=len(mappings)))
        mappings.append(node_mapping)
        contracted_edges, num_edges = materialize_with_metric(
            _contract_edges(graph, node_mapping), count("*")
        )
        release(edges)
        edges = contracted_edges

    components = mappings.pop()
    while mappings:
        components = _compose_mappings(mappings.pop(), components)
    return components


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_endpoint = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    node_mapping = candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )
    # Compose the mapping with itself to merge more nodes per iteration.
    return _compose_mappings(node_mapping, node_mapping)


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Apply the node mapping ``first``, then ``second``. Nodes missing from ``second`` are not remapped."""
    lookup = second.select(
        col("node").alias("component"), col("component").alias("onward")
    )
    joined = lookup_join(first, lookup, "component", "left")
    return joined.select("node", coalesce("onward", "component").alias("component"))


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, node_mapping.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
