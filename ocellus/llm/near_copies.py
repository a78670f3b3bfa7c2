"""A Jaccard self-join on word shingles with Bayesian candidate pruning (Satuluri and Parthasarathy, VLDB 2012).

1. Collapse documents with identical shingle sets into one *node*.
2. Group nodes that share a MinHash band into an LSH bucket.
3. Compare signatures incrementally within each bucket, pruning pairs unlikely to reach the threshold.
4. Join the remaining candidates with their texts and compute the exact similarity.
5. Cluster the linked nodes using connected components.

Pairs are never materialized as rows. Steps 3 and 4 process *tiles* of at most two bounded blocks of nodes
and return a few rows per node: first the blocks containing its candidates, then its link count and a node
it is connected to. This spreads a large bucket across many tasks. Two exact optimizations first remove the
most common causes of skew: ``cores`` proves links in bulk, and ``rare_shingles`` rules them out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from ocellus.llm import arrays
from ocellus.llm.cores import find_cores
from ocellus.llm.corpus import (
    DOC_KEY_TYPE,
    nest_original_columns,
    document_key,
    extract_doc_id,
    store,
    materialize_with_cleanup,
    deterministic_uniform,
    text_or_empty,
)
from ocellus.llm.minhash import Pairs, ShingleSets, Signatures, SimilarityConfig
from ocellus.llm.rare_shingles import rare_buckets
from ocellus.operators.components import connected_components
from ocellus.operators.joins import lookup_join, get_shuffle_partitions
from ocellus.operators.relational import first_per_group

# A text with more shingles than this occupies more than one slot in a block.
_SHINGLES_PER_SLOT = 512
_PAIR_BATCH_SIZE = 2**16
_TILE_COLUMNS = ["tile", "side", "node", "core"]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` per document.

    Two documents are linked when the Jaccard similarity of their word shingles reaches the threshold.
    Words are split on ASCII whitespace, with A-Z lowercased. ``n_links`` counts the other documents that a
    document is linked to, including exact copies and duplicate rows. Each cluster is a connected component
    identified by its smallest ID, which is null only if all its IDs are null. A text shorter than a shingle
    counts as one shingle; null or blank text has no links. Text is never truncated, and empty input returns
    no rows. ``block_size`` limits the work per task, not the links found.
    """
    clusters = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _build_clusters(docs, similarity, block_size, count_links=True),
    )
    return clusters.select(
        extract_doc_id("doc").alias("doc_id"),
        extract_doc_id("head").alias("class_id"),
        "class_size",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest ID in each ``cluster_near_duplicates`` cluster, breaking ties arbitrarily."""
    clusters = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _build_clusters(docs, similarity, block_size, count_links=False),
    )
    duplicate_keys = clusters.filter(col("doc") != col("head")).select("doc").distinct()
    distinct_rows = first_per_group(
        nest_original_columns(docs, document_key()), ["doc"], "doc"
    )
    return distinct_rows.join(duplicate_keys, "doc", "left_anti").select("row.*")


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int, count_links: bool
) -> DataFrame:
    """Return each ``doc`` with its cluster representative (``head``), ``class_size`` and, if requested, ``n_links``."""
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    schema = f"doc {DOC_KEY_TYPE}, digest binary, shingles long, signature binary"
    signatures = store(
        texts.mapInArrow(partial(_compute_signatures, similarity=similarity), schema)
    )
    nodes = store(
        signatures.filter(col("shingles") > 0)
        .groupBy("digest", "shingles", "signature")
        .agg(F.min("doc").alias("doc"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates, texts = _find_candidates(
        nodes, texts, similarity, block_size, count_links
    )
    verified = _verify_candidates(
        candidates,
        _screen_candidates(candidates, similarity, block_size),
        texts,
        similarity,
    )
    links = store(verified.unionByName(_count_core_links(candidates)))

    edges = links.filter(col("node") != col("leader")).select(
        col("node").alias("a"), col("leader").alias("b")
    )
    node_components = store(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            "doc",
            "copies",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    clusters = node_components.groupBy("component").agg(
        F.min("doc").alias("head"), F.sum("copies").alias("class_size")
    )
    return lookup_join(
        signatures,
        lookup_join(node_components.drop("doc"), clusters, "component"),
        "digest",
        "left",
    ).select(
        "doc",
        coalesce("head", "doc").alias("head"),
        coalesce("class_size", lit(1)).alias("class_size"),
        when(lit(count_links), coalesce("n_links", lit(0))).alias("n_links"),
    )


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each node that shares a bucket, return its shared ``buckets`` and their smallest node ID (``cell``).

    Near-duplicates almost always have the same ``cell``, so it is used to colocate them in one block.
    """
    band_bytes = 2 * similarity.band_width
    band_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    members = nodes.select(
        "node", posexplode(array(*band_keys)).alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("least")
    )
    return (
        lookup_join(members, buckets.filter(col("size") > 1), "bucket")
        .groupBy("node")
        .agg(
            F.min("least").alias("cell"),
            collect_list(struct("bucket", "band", "size")).alias("buckets"),
        )
    )


def _find_candidates(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    count_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes that share an LSH bucket, and their texts.

    Each node is assigned a ``block`` (its cell, salted if the cell is large) and may belong to a ``core``.
    """
    members = store(
        nodes.drop("digest").join(_assign_lsh_buckets(nodes, similarity), "node")
    )
    in_skewed_bucket = (array_max("buckets.size") > block_size).alias("crowded")
    candidate_keys = members.select("doc", "node", "cell", in_skewed_bucket)
    texts = store(
        first_per_group(texts, ["doc"], "doc").join(candidate_keys, "doc").drop("doc")
    )
    rebucketed = _rebucket_by_rare_shingles(
        members, texts.filter("crowded").select("node", "text"), similarity, block_size
    )

    slots = least(
        greatest(col("shingles") / _SHINGLES_PER_SLOT, lit(1)), lit(block_size)
    )
    cells = store(
        rebucketed.groupBy("cell").agg(ceil(F.sum(slots) / block_size).alias("blocks"))
    )
    cores = find_cores(
        lookup_join(texts, cells.filter(col("blocks") > 1), "cell", "left_semi"),
        similarity,
        count_links,
    )

    block = xxhash64("cell", _assign_salt(col("blocks"))).alias("block")
    candidates = lookup_join(rebucketed.join(cores, "node", "left"), cells, "cell")
    return (
        store(
            candidates.select("node", "copies", "signature", "buckets", block, "core")
        ),
        texts,
    )


def _rebucket_by_rare_shingles(
    members: DataFrame,
    skewed_texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Move distinctive texts from skewed buckets to buckets and cells keyed by their rare shingles."""
    small_buckets = F.filter("buckets", lambda bucket: bucket["size"] <= block_size)
    retained_buckets = when(col("distinctive"), small_buckets).otherwise(col("buckets"))
    return members.join(
        rare_buckets(skewed_texts, similarity, block_size), "node", "left"
    ).withColumns(
        {
            "buckets": concat(retained_buckets, coalesce("rare_buckets", array())),
            "cell": coalesce("rare_cell", "cell"),
        }
    )


def _count_core_links(candidates: DataFrame) -> DataFrame:
    members = candidates.filter(col("core").isNotNull())
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("documents"), F.min("node").alias("leader")
    )
    return lookup_join(members, cores, "core").selectExpr(
        "node", "documents - copies AS links", "leader"
    )


def _screen_candidates(
    candidates: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return each ``node`` with the ``partner_blocks`` that contain its candidates after pruning.

    Buckets that are still skewed are salted into splits, which are compared pairwise. The splits of a
    bucket's largest core are numbered last and are not compared with each other.
    """
    members = candidates.select("node", "block", "core", "signature", inline("buckets"))
    core_counts = (
        members.filter(col("size") > block_size).groupBy("bucket", "core").count()
    )
    largest_core = F.max(when(col("core").isNotNull(), struct("count", "core")))
    skewed_buckets = store(
        core_counts.groupBy("bucket").agg(
            F.sum("count").alias("remaining"), largest_core.alias("main")
        )
    )

    core_size = coalesce("main.count", lit(0))
    in_largest_core = col("core") == col("main.core")
    outer_splits = ceil((coalesce("remaining", "size") - core_size) / block_size)
    core_splits = ceil(core_size / block_size)
    partner_splits = when(in_largest_core, outer_splits).otherwise(
        outer_splits + core_splits
    )
    replicated = lookup_join(members, skewed_buckets, "bucket", "left").withColumns(
        {
            "own": when(
                in_largest_core, outer_splits + _assign_salt(core_splits)
            ).otherwise(_assign_salt(outer_splits)),
            "other": explode(
                when(partner_splits > 0, sequence(lit(0), partner_splits - 1))
            ),
        }
    )
    tiles = _partition_by_tile(replicated, "own", "other", "bucket").select(
        *_TILE_COLUMNS, "block", "band", "signature"
    )
    screened = tiles.mapInArrow(
        partial(_screen_batches, similarity=similarity), "node long, partner_block long"
    )
    return screened.groupBy("node").agg(
        collect_set("partner_block").alias("partner_blocks")
    )


def _verify_candidates(
    candidates: DataFrame,
    partner_blocks: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the linked document count (``links``) and a component representative (``leader``) per node and tile."""
    candidate_texts = (
        candidates.drop("buckets").join(partner_blocks, "node").join(texts, "node")
    )
    replicated = candidate_texts.withColumn("other", explode("partner_blocks"))
    tiles = _partition_by_tile(replicated, "block", "other").select(
        *_TILE_COLUMNS, "copies", "signature", "text"
    )
    return tiles.mapInArrow(
        partial(_verify_batches, similarity=similarity),
        "node long, links long, leader long",
    )


def _assign_salt(num_salts: Column) -> Column:
    return floor(deterministic_uniform("node") * num_salts)


def _partition_by_tile(
    df: DataFrame, block_col: str, partner_col: str, *group_cols: str
) -> DataFrame:
    """Partition by ``tile`` and sort by ``tile`` and ``side``: 0 for a block paired with itself, otherwise 1 or 2."""
    tile = xxhash64(
        *group_cols, least(block_col, partner_col), greatest(block_col, partner_col)
    )
    side = (
        when(col(block_col) == col(partner_col), 0)
        .when(col(block_col) < col(partner_col), 1)
        .otherwise(2)
    )
    # An explicit partition count stops AQE from coalescing partitions because their input is small.
    partitioned = df.withColumns({"tile": tile, "side": side}).repartition(
        get_shuffle_partitions(df), "tile"
    )
    return partitioned.sortWithinPartitions("tile", "side")


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def as_binary(matrix: np.ndarray) -> pa.Array:
        return arrays.binary_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    for batch in arrays.split_batches(batches, "text"):
        shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
        digest = as_binary(shingle_sets.digests())
        signature = as_binary(shingle_sets.signatures(similarity))
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "digest": digest,
                "shingles": shingle_sets.sizes,
                "signature": signature,
            }
        )


def _screen_batches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    required_matches = similarity.required_matches()
    for tiles in _rebatch_by_tile(batches):
        signatures = Signatures(tiles["signature"], similarity)
        band = tiles["band"].to_numpy()
        blocks, block_idx = np.unique(tiles["block"].to_numpy(), return_inverse=True)
        encoded_pairs = []
        for pairs in _generate_pairs(tiles):
            left, right = signatures.plausible(
                required_matches, *signatures.first_met_in(band, *pairs)
            )
            encoded_pairs += [
                np.unique(left * len(blocks) + block_idx[right]),
                np.unique(right * len(blocks) + block_idx[left]),
            ]
        row_idx, partner_idx = np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(blocks)
        )
        yield pa.record_batch(
            {"node": tiles["node"].take(row_idx), "partner_block": blocks[partner_idx]}
        )


def _verify_batches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    required_matches = similarity.required_matches()
    for tiles in _rebatch_by_tile(batches):
        tile_starts = np.flatnonzero(arrays.changes(tiles["tile"].to_numpy())).tolist()
        tile_slices = map(slice, tile_starts, [*tile_starts[1:], len(tiles)])
        yield pa.concat_batches(
            [
                _find_tile_links(tiles[rows], similarity, required_matches)
                for rows in tile_slices
            ]
        )


def _find_tile_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig, required_matches: list[int]
) -> pa.RecordBatch:
    signatures = Signatures(tile["signature"], similarity)
    left, right = np.hstack(
        [
            signatures.plausible(required_matches, *pairs)
            for pairs in _generate_pairs(tile)
        ]
    )
    is_similar = (
        ShingleSets(tile["text"], similarity.shingle_words).jaccard(left, right)
        >= similarity.threshold
    )
    src = np.append(left[is_similar], right[is_similar])
    dst = np.append(right[is_similar], left[is_similar])

    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    labels = np.arange(len(tile))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    result = pa.record_batch(
        {
            "node": tile["node"],
            "links": link_counts,
            "leader": tile["node"].take(labels),
        }
    )
    return result.filter(link_counts > 0)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_ids = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _generate_pairs(tiles: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield bounded batches of row index pairs within each tile, skipping pairs in the same core."""
    tile_ids = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    row_idx = np.arange(len(tiles))
    core_ids = tiles["core"].fill_null(-1).to_numpy()
    run_ids = np.cumsum(arrays.changes(tile_ids) | arrays.changes(side))
    first_partner = np.where(
        side == 0, row_idx + 1, np.searchsorted(run_ids, run_ids, "right")
    )
    partner_counts = np.searchsorted(tile_ids, tile_ids, "right") - first_partner
    for chunk in arrays.slice_by_weight(partner_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_idx[chunk], partner_counts[chunk])
        right = arrays.concat_ranges(first_partner[chunk], partner_counts[chunk])
        needs_comparison = (core_ids[left] != core_ids[right]) | (core_ids[left] < 0)
        yield left[needs_comparison], right[needs_comparison]
