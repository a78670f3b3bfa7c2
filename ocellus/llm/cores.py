"""Match verification for large near-duplicate groups without pairwise comparisons.

A group's *pivot* P is the set of shingles present in a majority of its texts. A text with m missing and
e extra shingles has *distance* (m + t e) / ((1 - t) |P|) from the pivot, where t is the Jaccard threshold.
Two texts have an intersection of at least |P| - m - m' shingles and a union of at most |P| + e + e', so
they are guaranteed to match if their distances sum to less than 1. The bound holds for any set P: a poor
pivot confirms fewer matches but never produces false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from ocellus.llm import arrays
from ocellus.llm.corpus import store
from ocellus.llm.minhash import ShingleSets, SimilarityConfig
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import top_per_group

_CONSENSUS_SAMPLE_SIZE = 31
# Prevents floating-point error from accepting a pair just below the similarity threshold.
_EPSILON = 1e-9


def find_cores(
    members: DataFrame, similarity: SimilarityConfig, require_clique: bool
) -> DataFrame:
    """Return ``node`` and ``core`` for the members of each cell that are guaranteed to share a cluster.

    ``members`` has columns ``node``, ``cell`` and ``text``. With ``require_clique``, every pair of nodes in a
    core matches. Otherwise each only needs to match the node nearest the pivot, which gives larger cores.
    """

    def compute_pivot(sample: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets(
            sample["text"].combine_chunks(), similarity.shingle_words
        )
        shingles, counts = np.unique(shingle_sets.shingles, return_counts=True)
        return pa.table(
            {
                "cell": sample["cell"][:1],
                "pivot": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    samples = top_per_group(
        members, ["cell"], [xxhash64("node")], _CONSENSUS_SAMPLE_SIZE
    )
    pivots = samples.groupBy("cell").applyInArrow(
        compute_pivot, "cell long, pivot binary"
    )
    distance_fn = partial(_compute_distances, similarity=similarity)
    candidates = store(
        lookup_join(members, pivots, "cell").mapInArrow(
            distance_fn, "node long, core long, distance double"
        )
    )
    distance_limit = lit(0.5) if require_clique else 1 - F.min("distance")
    with_limits = lookup_join(
        candidates,
        candidates.groupBy("core").agg(distance_limit.alias("limit")),
        "core",
    )
    return with_limits.filter(col("distance") < col("limit") - _EPSILON).select(
        "node", "core"
    )


def _compute_distances(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each node's distance to its pivot and yield the nodes with a distance below 1."""
    for batch in arrays.split_batches(batches, "text"):
        cells = batch["cell"].to_numpy()
        for cell in np.unique(cells):
            cell_rows = batch.filter(cells == cell)
            pivot = np.frombuffer(cell_rows["pivot"][0].as_py(), np.uint64)
            shingle_sets = ShingleSets(cell_rows["text"], similarity.shingle_words)
            overlap = np.bincount(
                shingle_sets.text, np.isin(shingle_sets.shingles, pivot)
            )
            deviation = (
                len(pivot)
                - overlap
                + similarity.threshold * (shingle_sets.sizes - overlap)
            )
            max_deviation = (1 - similarity.threshold) * len(pivot)
            candidates = cell_rows.filter(deviation < max_deviation)
            distance = deviation[deviation < max_deviation] / max_deviation
            yield pa.record_batch(
                {
                    "node": candidates["node"],
                    "core": candidates["cell"],
                    "distance": distance,
                }
            )
