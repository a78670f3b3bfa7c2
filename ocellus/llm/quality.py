"""Quality filtering that drops documents whose statistics are outliers for their language and source."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from ocellus.llm import arrays
from ocellus.llm.corpus import (
    DOC_KEY_TYPE,
    shuffle_join,
    nest_original_columns,
    document_key,
    extract_doc_id,
    store,
    materialize_with_cleanup,
    text_or_empty,
)
from ocellus.llm.robust import fit_mcd, squared_distance
from ocellus.operators.joins import lookup_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_distinct_words",
)

# Maps each feature expression to its resolution: the smallest difference that is meaningful for quality.
# The log and arcsine square root transforms stabilize the variance.
FEATURES = {
    "ln(word_chars / n_words)": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.025,
    "asin(sqrt(n_letters / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.125,
    "asin(sqrt(n_repeat_words / n_words))": 0.125,
    "ln(n_distinct_words) / ln(n_words)": 0.015,
}
# Ratios are noisier in short texts; the variance is assumed to be doubled at this word count.
_NOISY_WORDS = 25

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Bytes >= 0xC0 are UTF-8 lead bytes, so every non-ASCII character counts as one letter.
_LETTERS = np.array([byte >= 0xC0 or bytes([byte]).isalpha() for byte in range(256)])
_GROUP_TYPE = "struct<lang: string, source: string, pooled: boolean>"


def assess_quality(
    docs: DataFrame, max_distance: float = 8.0, min_group: int = 30
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` for each document.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    in ``#*$%&|<>``, ``n_lines`` the non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by 5-grams that repeat within the text. A text fails the base rule if
    it has fewer than ten words (including null and empty texts) or over 20% of them are in repeated 5-grams.

    The remaining documents are kept unless the Mahalanobis ``distance`` of their ``FEATURES`` exceeds
    ``max_distance``, under the minimum covariance determinant model for their ``lang`` and ``source``.
    Feature vectors are deduplicated before fitting, so duplicate texts and rows cannot bias the model. A
    group with fewer than ``min_group`` vectors falls back to a language-level model; if the language also
    has too few, the distance is null and the document is kept. A null language or source is grouped like
    any other value, ids may be null or non-unique, texts are never truncated, and empty input returns no rows.
    """
    scored = _evaluate_documents(docs, max_distance, min_group)
    return scored.select(
        extract_doc_id("doc").alias("doc_id"),
        *STATISTICS,
        "base_failed",
        "kept",
        "distance",
    )


def drop_low_quality(
    docs: DataFrame, max_distance: float = 8.0, min_group: int = 30
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with all their original columns."""
    rejected = (
        _evaluate_documents(docs, max_distance, min_group)
        .filter(~col("kept"))
        .select("doc", "group")
        .distinct()
    )
    return shuffle_join(
        nest_original_columns(docs, document_key(), _group_key()),
        rejected,
        ["doc", "group"],
        "left_anti",
    ).select("row.*")


def _evaluate_documents(
    docs: DataFrame, max_distance: float, min_group: int
) -> DataFrame:
    schema = ", ".join(
        [
            f"doc {DOC_KEY_TYPE}, group {_GROUP_TYPE}",
            *(f"{name} long" for name in STATISTICS),
        ]
    )
    word_count = col("n_words")
    doc_stats = store(
        docs.select(
            document_key(), _group_key(), text_or_empty().cast("binary").alias("text")
        )
        .mapInArrow(_compute_statistics, schema)
        .withColumn(
            "base_failed",
            (word_count < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count),
        )
        .withColumn("vector", when(~col("base_failed"), array(*map(expr, FEATURES))))
    )
    models = materialize_with_cleanup(
        docs.sparkSession, lambda: _fit_group_models(doc_stats, min_group)
    )
    distance = sqrt(
        squared_distance("vector", "model", len(FEATURES))
        * word_count
        / (word_count + _NOISY_WORDS)
    )
    return (
        lookup_join(doc_stats, models, "group", "left")
        .withColumn("distance", distance)
        .withColumn(
            "kept",
            ~col("base_failed") & coalesce(col("distance") <= max_distance, lit(True)),
        )
    )


def _fit_group_models(doc_stats: DataFrame, min_group: int) -> DataFrame:
    """Fit a ``model`` per group, falling back to the language-level model for small groups."""
    points = store(
        doc_stats.filter(~col("base_failed")).select("group", "vector").distinct()
    )
    language_key = (
        col("group")
        .withField("source", lit(None).cast("string"))
        .withField("pooled", lit(True))
    )
    model_key = (
        when(col("count") >= min_group, col("group"))
        .otherwise(language_key)
        .alias("basis")
    )
    groups = store(points.groupBy("group").count().select("group", "count", model_key))

    candidate_key = explode(array("group", language_key)).alias("basis")
    candidate_sizes = (
        groups.select(candidate_key, "count")
        .groupBy("basis")
        .agg(F.sum("count").alias("size"))
    )
    keys_to_fit = candidate_sizes.filter(col("size") >= min_group).join(
        groups.select("basis").distinct(), "basis"
    )
    training_points = store(
        lookup_join(
            points.select(candidate_key, "vector"), keys_to_fit, "basis", "left_semi"
        ).toDF("group", "vector")
    )
    models = fit_mcd(training_points, list(FEATURES.values())).withColumnRenamed(
        "group", "basis"
    )
    return lookup_join(groups, models, "basis").select("group", "model")


def _group_key() -> Column:
    return struct("lang", "source", lit(False)).cast(_GROUP_TYPE).alias("group")


def _compute_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        words = arrays.WordTokens(batch["text"])
        # Salt each word hash with its text index so that words only match within the same text.
        text_indices = arrays.parent_indices(words.bounds)
        hashes = words.symbols() ^ arrays.mix_bits(text_indices.astype(np.uint64))
        lines_per_text = [
            [line for line in text.split(b"\n") if line.strip()]
            for text in batch["text"].to_pylist()
        ]
        is_word_char_start = words.in_word & (words.data & 0xC0 != 0x80)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "group": batch["group"],
                "n_words": np.diff(words.bounds),
                "word_chars": _count_per_text(is_word_char_start, words.byte_bounds),
                "n_symbols": _count_per_text(_SYMBOLS[words.data], words.byte_bounds),
                "n_dup_lines": [
                    len(lines) - len(set(lines)) for lines in lines_per_text
                ],
                "n_repeat_words": _count_per_text(
                    _flag_repeated_windows(hashes, words.bounds), words.bounds
                ),
                "n_lines": [len(lines) for lines in lines_per_text],
                "n_letters": _count_per_text(_LETTERS[words.data], words.byte_bounds),
                "n_distinct_words": _count_per_text(
                    _select_distinct(hashes), words.bounds
                ),
            }
        )


def _count_per_text(mask: np.ndarray, bounds: np.ndarray) -> list[int]:
    return [
        np.count_nonzero(mask[start:end])
        for start, end in zip(bounds.tolist(), bounds[1:].tolist())
    ]


def _select_distinct(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    distinct_mask = np.zeros(len(values), bool)
    distinct_mask[order] = arrays.changes(values[order])
    return distinct_mask


def _flag_repeated_windows(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts, _ = arrays.window_starts(bounds, REPEAT_WINDOW)
    window_hashes = arrays.window_hashes(hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    is_run_start = arrays.changes(window_hashes[order])
    repeated_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    repeated_mask = np.zeros(len(hashes), bool)
    repeated_mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return repeated_mask
