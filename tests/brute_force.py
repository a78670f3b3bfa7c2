"""Naive reference implementations of the algorithms, for small test inputs."""

from collections import Counter
from collections.abc import Collection, Iterable

import pandas as pd


def edit_distance(first: str, second: str) -> int:
    costs = list(range(len(second) + 1))
    for i, first_char in enumerate(first, start=1):
        previous_costs, costs = costs, [i]
        for j, second_char in enumerate(second):
            costs.append(
                min(
                    previous_costs[j] + (first_char != second_char),
                    previous_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def ranks_by_power_iteration(
    nodes: Collection, transitions: Iterable[tuple], iterations: int
) -> dict:
    """Compute PageRank with an edge from every source to every target of each transition, excluding self-loops."""
    edges = Counter(
        (src, dst)
        for sources, targets in transitions
        for src in sources
        for dst in targets
        if src != dst
    )
    out_weights = Counter(src for src, _ in edges.elements())
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (src, dst), weight in edges.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
