"""License text detection by diagonal voting, as in sequence search (Pearson and Lipman, PNAS 1988).

Document word n-grams are joined with the template n-grams. Each hit votes for its *diagonal*: its
position in the document minus its position in the template. A verbatim copy puts all its votes on one
diagonal, and each inserted or deleted word shifts the remaining hits to an adjacent one. Nearby
diagonals are therefore merged into bands, and bands with enough votes are verified by alignment.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    greatest,
    inline,
    lag,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from ocellus.llm import arrays
from ocellus.llm.corpus import (
    DOC_KEY_TYPE,
    document_key,
    extract_doc_id,
    store,
    text_or_empty,
)
from ocellus.llm.license_templates import TEMPLATES, Template
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import first_per_group

NGRAM_SIZE = 3
# Limits the broadcast size and keeps n-gram hashes within 63 bits.
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Sentinel prepended to each document's n-grams so that documents with no hits still produce a row.
_HEADING = -1


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, max_drift: int = 6
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and license ``matches`` sorted by start.

    Each match has a zero-based ``start`` and a ``length`` in words, a ``template`` index, a ``label`` and a
    ``score``: the number of aligned words divided by the length of the template or the matched span,
    whichever is longer. Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z
    lowercased. At most ``max_drift`` words may be inserted or deleted at any one position.

    Null or empty text has no words and no matches. IDs may be null or duplicated, and duplicate rows each
    get the same result. Text is never truncated, and empty input returns no rows. Only n-gram hits are
    shuffled, never the text.
    """
    vocabulary, template_ngrams = _build_template_ngrams(templates)
    ngrams = (
        docs.select(document_key(), text_or_empty().alias("text"))
        .mapInArrow(
            partial(_generate_ngram_rows, vocabulary=vocabulary),
            f"doc {DOC_KEY_TYPE}, n_words long, grams array<long>",
        )
        .select("doc", "n_words", posexplode("grams").alias("number", "gram"))
    )
    is_sentinel = col("gram") == _HEADING
    joined = ngrams.join(
        broadcast(docs.sparkSession.createDataFrame(template_ngrams)), "gram", "left"
    )
    rows = store(joined.filter(is_sentinel | col("template").isNotNull()))

    hits = rows.filter(~is_sentinel).withColumn(
        "diagonal", col("number") - 1 - col("place")
    )
    match = struct(
        "start",
        "length",
        col("template.number").alias("template"),
        "template.label",
        "score",
    )
    matches = _resolve_overlaps(_verify_candidates(_find_candidates(hits, max_drift)))
    matches_by_doc = matches.groupBy("doc").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return lookup_join(rows.filter(is_sentinel), matches_by_doc, "doc", "left").select(
        extract_doc_id("doc").alias("doc_id"),
        "n_words",
        coalesce("matches", array()).alias("matches"),
    )


def _find_candidates(hits: DataFrame, max_drift: int) -> DataFrame:
    """Group nearby ``diagonals`` into bands and keep those that could reach the template's minimum score."""
    votes = hits.groupBy("doc", "template", "diagonal").agg(
        collect_set("place").alias("places")
    )
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    allowed_drift = when(col("template.min_score") < 1, max_drift).otherwise(0)
    bands = (
        votes.withColumn(
            "band",
            _assign_run_ids(
                col("diagonal") - lag("diagonal").over(window) > allowed_drift, window
            ),
        )
        .groupBy("doc", "template", "band")
        .agg(collect_list(struct("diagonal", "places")).alias("diagonals"))
    )
    max_covered_words = size(array_distinct(flatten("diagonals.places"))) * NGRAM_SIZE
    return bands.filter(
        max_covered_words / col("template.words") >= col("template.min_score")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    @arrow_udf("struct<start: long, length: long, agreeing: long>")
    def align(bands: pa.Array) -> pa.Array:
        start, length, matched_words = (
            np.array([_align(band) for band in bands.to_pylist()], np.int64)
            .reshape(-1, 3)
            .T
        )
        return arrays.struct_array(start=start, length=length, agreeing=matched_words)

    return (
        candidates.select("doc", "template", inline(array(align("diagonals"))))
        .withColumn("score", col("agreeing") / greatest("length", "template.words"))
        .filter(col("score") >= col("template.min_score"))
    )


def _align(diagonals: list[dict]) -> tuple[int, int, int]:
    """Return the start, span length and word count of the longest increasing subsequence of word hits."""
    word_hits = {
        (template_pos + offset + votes["diagonal"], template_pos + offset)
        for votes in diagonals
        for template_pos in votes["places"]
        for offset in range(NGRAM_SIZE)
    }
    tails, spans = [], []
    for doc_pos, template_pos in sorted(word_hits, key=lambda hit: (hit[0], -hit[1])):
        idx = bisect_left(tails, template_pos)
        tails[idx : idx + 1] = [template_pos]
        spans[idx : idx + 1] = [(spans[idx - 1][0] if idx else doc_pos, doc_pos)]
    first, last = spans[-1]
    return first, last - first + 1, len(spans)


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    with_family = matches.withColumn("family", col("template.family"))
    window = Window.partitionBy("doc", "family").orderBy("start", "template.number")
    max_prev_end = F.max(col("start") + col("length")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_groups = with_family.withColumn(
        "clash",
        _assign_run_ids(
            col("family").isNull() | (col("start") >= max_prev_end), window
        ),
    )
    similarity = col("agreeing") / (col("length") + col("template.words"))
    return first_per_group(
        overlap_groups, ["doc", "family", "clash"], similarity.desc(), "template.number"
    )


def _assign_run_ids(is_run_start: Column, window: Window) -> Column:
    return count_if(is_run_start).over(window)


def _build_template_ngrams(templates: Sequence[Template]) -> tuple[pa.Array, pa.Table]:
    """Return the template vocabulary and a table of each ``gram``, its ``template`` and its position (``place``)."""
    words = arrays.WordTokens(
        pa.array([template.text for template in templates], pa.string()),
        _WORD_BYTES,
        lower=True,
    )
    lengths = np.diff(words.bounds)
    if (
        not templates
        or lengths.min() < NGRAM_SIZE
        or lengths.sum() > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Templates need {NGRAM_SIZE} or more words each, and at most {MAX_TEMPLATE_WORDS} in all."
        )
    vocabulary = words.as_array().unique()
    starts, template_idx = arrays.window_starts(words.bounds, NGRAM_SIZE)
    metadata = arrays.struct_array(
        number=np.arange(len(templates), dtype=np.int32),
        label=pa.array([template.label for template in templates], pa.string()),
        family=pa.array([template.family for template in templates], pa.string()),
        min_score=pa.array(
            [template.min_score for template in templates], pa.float64()
        ),
        words=lengths,
    )
    ngrams = _hash_ngrams(words, starts, vocabulary)
    positions = starts - words.bounds[template_idx]
    return vocabulary, pa.table(
        {"gram": ngrams, "template": metadata.take(template_idx), "place": positions}
    )


def _generate_ngram_rows(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        words = arrays.WordTokens(batch["text"], _WORD_BYTES, lower=True)
        starts, text_idx = arrays.window_starts(words.bounds, NGRAM_SIZE)
        row_idx = np.arange(len(words.bounds))
        offsets = np.searchsorted(text_idx, row_idx)
        ngrams = np.insert(
            _hash_ngrams(words, starts, vocabulary), offsets[:-1], _HEADING
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_words": np.diff(words.bounds),
                "grams": arrays.list_array(ngrams, offsets + row_idx),
            }
        )


def _hash_ngrams(
    words: arrays.WordTokens, starts: np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    """Compute a polynomial rolling hash over word IDs, with one extra ID for all out-of-vocabulary words.

    The hash is collision-free for template n-grams, so hits do not need to be rechecked against the text.
    """
    word_ids = (
        pc.index_in(words.as_array(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    hashes = np.zeros(len(starts), np.int64)
    for offset in range(NGRAM_SIZE):
        hashes = hashes * (len(vocabulary) + 1) + word_ids[starts + offset]
    return hashes
