"""Size-balanced sharding using histogram sort (Kalé and Krishnan, ICPP 1993).

Splitters are computed on a narrow table of keys and sizes. Each pass counts the exact bytes below a set
of probe keys, and the next pass refines the probes wherever a splitter is still too far from its target.
The full documents are then shuffled once.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    element_at,
    explode,
    from_json,
    get,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ocellus.llm.corpus import (
    nest_original_columns,
    number_duplicates,
    store,
    materialize_with_metrics,
    stored_size,
    text_or_empty,
)
from ocellus.operators.joins import get_shuffle_partitions
from ocellus.sources.scratch import release

# A sort key is a hash of the text followed by _COPY_BITS bits of a hash of the id.
_KEY_BITS = 62
_COPY_BITS = 20
_MIN_PROBES = 4096
# Splitters within a shard only balance load, so they may be off by this fraction of a task's bytes.
_TASK_TOLERANCE = 0.1


class _KeyBoundary(NamedTuple):
    """A sort key with the exact byte and row counts of all documents with smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


class _SplitTarget(NamedTuple):
    """A splitter's target byte offset, its tolerance, and the tolerance allowed to keep duplicates together."""

    bytes_below: float
    tolerance: float
    tolerance_for_copies: float = 0.0


def shard_documents(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and consecutive zero-based ``slot`` within the shard.

    Size is the text's UTF-8 byte length (0 if null) plus 1. Each shard boundary is off by at most
    ``tolerance`` times the shard size or half the largest document, whichever is greater, so a very long
    text or too few texts may leave shards empty. The order is pseudo-random. Identical texts are adjacent
    and share a shard unless that would violate the bound. This also applies to duplicate rows and to
    duplicates with a null id. Empty input returns no rows.

    Each shard is further split into key ranges, one per task, so no task sorts a whole shard.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_docs = nest_original_columns(
        docs,
        _sort_key(seed).alias("key"),
        stored_size().alias("size"),
        without=("size", "shard", "slot"),
    )
    keys, size_metrics = materialize_with_metrics(
        keyed_docs.drop("row"), total=F.sum("size"), largest=F.max("size")
    )

    tasks_per_shard = ceil(get_shuffle_partitions(docs) / shards)
    bytes_per_task = size_metrics["total"] / (shards * tasks_per_shard)
    shard_targets = [
        _SplitTarget(
            bytes_per_task * tasks_per_shard * shard,
            tolerance * bytes_per_task * tasks_per_shard,
            size_metrics["largest"] / 2,
        )
        for shard in range(1, shards)
    ]
    task_targets = [
        _SplitTarget(bytes_per_task * task, _TASK_TOLERANCE * bytes_per_task)
        for task in range(shards * tasks_per_shard)
        if task % tasks_per_shard
    ]
    targets = shard_targets + task_targets if size_metrics["total"] else []
    splitters = _find_splitters(keys, targets)
    if skewed_hashes := _find_skewed_text_hashes(splitters, size_metrics["largest"]):
        release(keys)
        keyed_docs = _salt_skewed_keys(keyed_docs, skewed_hashes)
        keys = store(keyed_docs.drop("row"))
        splitters = _find_splitters(keys, targets)
    release(keys)

    origin = _KeyBoundary(0, 0, 0)
    shard_starts = sorted(
        [origin, *(splitters.get(target, origin) for target in shard_targets)]
    )
    return _repartition_by_key_range(
        keyed_docs, sorted({origin, *splitters.values()}), shard_starts
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` to a new directory as Parquet, partitioned by shard in slot order."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _sort_key(seed: int) -> Column:
    text_hash = shiftrightunsigned(
        xxhash64(lit(seed), text_or_empty()), 64 - _KEY_BITS + _COPY_BITS
    )
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _COPY_BITS)
    return shiftleft(text_hash, _COPY_BITS).bitwiseOR(id_hash)


def _find_skewed_text_hashes(
    splitters: Mapping[_SplitTarget, _KeyBoundary], max_doc_size: int
) -> set[int]:
    """Return the text hashes of skewed keys that made a splitter miss its target, at most one per target."""
    return {
        (
            boundary.key
            if boundary.bytes_below <= target.bytes_below
            else boundary.key - 1
        )
        >> _COPY_BITS
        for target, boundary in splitters.items()
        if abs(boundary.bytes_below - target.bytes_below)
        > max(target.tolerance, max_doc_size / 2)
    }


def _salt_skewed_keys(keyed_docs: DataFrame, skewed_hashes: set[int]) -> DataFrame:
    """Salt the keys of skewed texts to spread their rows over each text's key range, even if they share an id."""
    text_hash = shiftright("key", _COPY_BITS)
    salt = shiftrightunsigned(xxhash64("key", "repeat"), 64 - _COPY_BITS)
    salted_docs = number_duplicates(
        keyed_docs.filter(text_hash.isin(skewed_hashes)), "key"
    ).select(
        "row", shiftleft(text_hash, _COPY_BITS).bitwiseOR(salt).alias("key"), "size"
    )
    return keyed_docs.filter(~text_hash.isin(skewed_hashes)).union(salted_docs)


def _find_splitters(
    keys: DataFrame, targets: Sequence[_SplitTarget]
) -> dict[_SplitTarget, _KeyBoundary]:
    """Find a splitter for each target by refining bins of ``2 ** bits`` keys until a bin boundary is acceptable."""
    n_probes = max(_MIN_PROBES, 8 * len(targets))
    pending = dict.fromkeys(targets, _KeyBoundary(0, 0, 0))
    splitters = {}
    bits = _KEY_BITS
    while pending:
        range_starts = set(pending.values())
        bin_bits = max(
            bits - (n_probes // len(range_starts)).bit_length() + 1,
            _COPY_BITS if bits > _COPY_BITS else 0,
        )
        bins = _histogram(keys, range_starts, bits, bin_bits)
        bits = bin_bits
        for target in list(pending):
            low, high = bins[
                bisect_right(
                    bins, target.bytes_below, key=lambda bounds: bounds[0].bytes_below
                )
                - 1
            ]
            nearest = min(
                low,
                high,
                key=lambda boundary: abs(boundary.bytes_below - target.bytes_below),
            )
            max_error = max(
                target.tolerance,
                target.tolerance_for_copies if bits == _COPY_BITS else 0,
            )
            is_indivisible = bits == 0 or high.rows_below - low.rows_below == 1
            if (
                is_indivisible
                or abs(nearest.bytes_below - target.bytes_below) <= max_error
            ):
                splitters[target] = nearest
                del pending[target]
            else:
                pending[target] = low
    return splitters


def _histogram(
    keys: DataFrame,
    range_starts: Iterable[_KeyBoundary],
    range_bits: int,
    bin_bits: int,
) -> list[tuple[_KeyBoundary, _KeyBoundary]]:
    """Return the lower and upper boundaries of each non-empty bin in the given key ranges, in key order.

    Each range spans ``2 ** range_bits`` keys and each bin spans ``2 ** bin_bits``. The amount of data
    broadcast and collected is bounded by the number of probes, regardless of corpus size.
    """
    start_by_range = {boundary.key >> range_bits: boundary for boundary in range_starts}
    probe_ranges = keys.sparkSession.range(1, numPartitions=1).select(
        explode(_array_literal(list(start_by_range))).alias("bracket")
    )
    bin_totals = (
        keys.join(
            broadcast(probe_ranges),
            shiftright("key", range_bits) == col("bracket"),
            "left_semi",
        )
        .groupBy(shiftright("key", bin_bits).alias("cell"))
        .agg(F.sum("size"), F.count("*"))
    )
    bins = []
    for range_id, rows in groupby(
        sorted(bin_totals.collect()),
        key=lambda row: row.cell >> (range_bits - bin_bits),
    ):
        high = start_by_range[range_id]
        for bin_id, size, count in rows:
            low = high._replace(key=bin_id << bin_bits)
            high = _KeyBoundary(
                (bin_id + 1) << bin_bits, low.bytes_below + size, low.rows_below + count
            )
            bins.append((low, high))
    return bins


def _repartition_by_key_range(
    keyed_docs: DataFrame,
    range_starts: Sequence[_KeyBoundary],
    shard_starts: Sequence[_KeyBoundary],
) -> DataFrame:
    """Shuffle each key range to its own partition, deriving its first slot from the splitters' cumulative row counts."""
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    first_slots = [
        start.rows_below - shard_starts[shard].rows_below
        for start, shard in zip(range_starts, shard_ids)
    ]
    range_window = Window.partitionBy("range").orderBy("key", "row.doc_id", "row.text")
    return (
        keyed_docs.withColumn(
            "range",
            _count_keys_up_to([start.key for start in range_starts[1:]], col("key")),
        )
        .repartitionById(len(range_starts), "range")
        .select(
            "row.*",
            "size",
            get(_array_literal(shard_ids), "range").cast("int").alias("shard"),
            (
                get(_array_literal(first_slots), "range")
                + row_number().over(range_window)
                - 1
            ).alias("slot"),
        )
    )


def _count_keys_up_to(sorted_keys: Sequence[int], key: Column) -> Column:
    """Count the ``sorted_keys`` less than or equal to ``key`` using binary search."""
    depth = len(sorted_keys).bit_length()
    padded_keys = _array_literal(
        [*sorted_keys, *[2**_KEY_BITS] * (2**depth - len(sorted_keys))]
    )
    steps = _array_literal([2**level for level in reversed(range(depth))]).cast(
        "array<int>"
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(element_at(padded_keys, acc + step) <= key, step).otherwise(0),
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(values)), "array<bigint>")
