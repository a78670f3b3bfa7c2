"""Sequence packing for tokenized documents, minimizing padding and balancing training cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    monotonically_increasing_id,
    substring,
    xxhash64,
)

from ocellus.llm import arrays
from ocellus.llm.corpus import text_or_empty
from ocellus.llm.tokens import Encoder, load_vocabulary

_ID_BYTES = 4
_PIECE_TYPE = "struct<doc_id: long, row_id: long, start: long, length: long, doc_tokens: long, offset: long>"


class PackingConfig(NamedTuple):
    """Sequence layout and cost model parameters for packing.

    ``end_id`` is both the end-of-document and the padding token. A document that does not fit in any sequence
    is split to fill the largest gap, unless that gap is under ``min_gap`` tokens. A higher ``min_gap`` means
    fewer splits but more padding.
    """

    capacity: int = 1024
    end_id: int = 0
    model_width: int = 1024
    min_gap: int = 8

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the compute cost of a piece, in units of one token's non-attention cost.

        A transformer layer of width d takes about 24 d^2 operations per token, plus 2 d n^2 for causal
        attention within a piece of n tokens.
        """
        return length + length**2 / (12 * self.model_width)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    layout: PackingConfig = PackingConfig(),
    pool_bytes: int = 2**23,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``ids``, unpadded ``length``, ``cost`` and ``pieces``.

    ``ids`` holds little-endian uint32 token IDs, padded to capacity unless the token count is a power of two.
    Each piece records its ``doc_id``, its ``start`` within that document's ``doc_tokens`` tokens, its
    ``length`` and its ``offset`` in the sequence. Every document token belongs to exactly one piece.

    Documents are packed within their input partition, in pools of about ``pool_bytes`` of text, so there is
    no shuffle or key skew. Which documents share a sequence therefore depends on the input partitioning but
    not on row order within a partition, and task retries produce the same result.

    Null or empty text yields only the end token. Long text is split into full sequences and a remainder. Rows
    with null or duplicate IDs are all packed and can be distinguished by the piece's ``row_id``. Ties go to
    the earlier document and sequence. Empty input returns no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in arrays.split_batches(batches, "text", pool_bytes):
            yield _pack_sequences(pool, Encoder(*vocabulary.value), layout)

    return (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .sortWithinPartitions(xxhash64("doc_id", "text"))
        .withColumn("row_id", monotonically_increasing_id())
        .mapInArrow(
            pack_partition,
            f"ids binary, length long, cost double, pieces array<{_PIECE_TYPE}>",
        )
        .select(monotonically_increasing_id().alias("sequence_id"), "*")
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    start_byte = col("offset") * _ID_BYTES + 1
    num_bytes = col("length") * _ID_BYTES
    pieces = sequences.select(inline("pieces"), "sequence_id", "ids")
    return pieces.withColumn(
        "ids", substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
    )


def place(
    lengths: Iterable[int], layout: PackingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack documents by length, returning sorted (sequence, offset, document, start, length) tuples.

    Starts with the minimum number of sequences needed for the tokens, then greedily assigns the longest
    remaining document to the lowest-cost sequence with enough free space.
    """
    capacity = layout.capacity
    placements, pending = [], []
    for doc_idx, length in enumerate(lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            placements.append((len(placements), 0, doc_idx, start, capacity))
        if remainder:
            heapq.heappush(pending, (-remainder, doc_idx, length - remainder))

    num_full = len(placements)
    free_space = np.full(ceil(-sum(piece[0] for piece in pending) / capacity), capacity)
    costs = np.zeros(len(free_space))
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        length = -neg_length
        largest_gap = int(free_space.max())
        if length > largest_gap >= max(layout.min_gap, 1):
            heapq.heappush(
                pending, (largest_gap - length, doc_idx, start + largest_gap)
            )
            length = largest_gap
        elif length > largest_gap:
            free_space = np.append(free_space, capacity)
            costs = np.append(costs, 0)
        seq_idx = int(np.where(free_space >= length, costs, np.inf).argmin())
        placements.append(
            (
                num_full + seq_idx,
                capacity - int(free_space[seq_idx]),
                doc_idx,
                start,
                length,
            )
        )
        free_space[seq_idx] -= length
        costs[seq_idx] += layout.cost(length)
    return sorted(placements)


def _pack_sequences(
    pool: pa.RecordBatch, encoder: Encoder, layout: PackingConfig
) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(pool["text"])
    token_ids = np.insert(token_ids, doc_offsets[1:], layout.end_id)
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    doc_tokens = np.diff(doc_offsets)
    seq_idx, offset, doc_idx, start, length = np.array(
        place(doc_tokens.tolist(), layout)
    ).T

    seq_lengths = np.bincount(seq_idx, length).astype(np.int64)
    seq_offsets = arrays.lengths_to_offsets(
        np.where(np.bitwise_count(seq_lengths) == 1, seq_lengths, layout.capacity)
    )
    packed = np.full(seq_offsets[-1], layout.end_id, token_ids.dtype)
    for dst, src, count in zip(
        seq_offsets[seq_idx] + offset, doc_offsets[doc_idx] + start, length
    ):
        packed[dst : dst + count] = token_ids[src : src + count]

    pieces = arrays.struct_array(
        doc_id=pool["doc_id"].take(doc_idx),
        row_id=pool["row_id"].take(doc_idx),
        start=start,
        length=length,
        doc_tokens=doc_tokens[doc_idx],
        offset=offset,
    )
    return pa.record_batch(
        {
            "ids": arrays.binary_array(packed, seq_offsets),
            "length": seq_lengths,
            "cost": np.bincount(seq_idx, layout.cost(length)),
            "pieces": arrays.list_array(
                pieces, arrays.lengths_to_offsets(np.bincount(seq_idx))
            ),
        }
    )
