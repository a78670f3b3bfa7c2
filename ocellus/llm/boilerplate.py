"""Removal of boilerplate lines shared across many sites, such as navigation, notices and footers."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    crc32,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from ocellus.llm.corpus import (
    shuffle_join,
    nest_original_columns,
    document_key,
    store,
    materialize_with_cleanup,
)
from ocellus.operators.joins import lookup_join
from ocellus.sources.scratch import release

_WHITESPACE = " \t\x0b\x0c\r"
# Two independent hashes (96 bits in total) make line collisions unlikely in a web-scale corpus.
_LINE_KEY = ["line_hash", "line_crc"]
# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    precision: int = 12,
    keep_first: bool = False,
) -> DataFrame:
    """Return all documents, removing lines that occur in at least ``min_sites`` distinct sites (``site_col``).

    Text is split on line feeds, and lines are compared after trimming whitespace. Blank lines are kept,
    and repeats within a single site count only once. ``removed_lines`` holds the zero-based indices of
    the removed lines, and ``n_lines`` is the original line count.

    An article syndicated across many sites also looks like boilerplate. With ``keep_first``, each such line
    is kept in the lowest-id document that contains it, so the corpus retains one copy of the article. Null
    ids sort last, and ties on id are broken by text hash.

    Null sites do not count towards ``min_sites``, but their documents are still cleaned. A null text stays
    null and has zero lines, a text containing only boilerplate becomes empty, duplicate rows get the same
    result, and empty input returns no rows. ``precision`` is log2 of the number of HyperLogLog registers.
    Lowering it triggers more exact counts but does not change the result.
    """
    lines = store(_hash_lines(docs, site_col))
    frequent_lines = _find_frequent_lines(lines, min_sites, precision)
    matches = lookup_join(lines, frequent_lines, _LINE_KEY, "left_semi")
    removals = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _group_by_document(
            _exclude_first_document(matches) if keep_first else matches
        ),
    )
    release(lines, frequent_lines)

    keyed_docs = nest_original_columns(
        docs, document_key(), without=("n_lines", "removed_lines")
    )
    with_lines = shuffle_join(keyed_docs, removals).withColumn(
        "lines", _split_lines("row.text")
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "numbers"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return with_lines.select(
        col("row").withField("text", coalesce(cleaned_text, "row.text")).alias("row"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce("numbers", array()).alias("removed_lines"),
    ).select("row.*", "n_lines", "removed_lines")


def _split_lines(text_col: str) -> Column:
    return split(col(text_col).cast("string"), "\n")


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    site_name = col(site_col).cast("string")
    site_hash = when(site_name.isNotNull(), xxhash64(site_name)).alias("site")
    return (
        docs.select(document_key(), site_hash, "text")
        .select("doc", "site", posexplode(_split_lines("text")).alias("number", "line"))
        .withColumn("line", btrim("line", lit(_WHITESPACE)))
        .filter(col("line") != "")
        .select(
            "doc",
            "site",
            "number",
            xxhash64("line").alias("line_hash"),
            crc32("line").alias("line_crc"),
        )
    )


def _find_frequent_lines(lines: DataFrame, min_sites: int, precision: int) -> DataFrame:
    """Find lines that occur in at least ``min_sites`` sites. Sketches merge map-side, so hot keys are cheap."""
    margin = ceil(min_sites * _STANDARD_ERRORS * 1.04 / sqrt(2**precision))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("sites")
    candidates = store(
        lines.groupBy(*_LINE_KEY)
        .agg(estimate)
        .filter(col("sites") >= min_sites - margin)
    )

    exceeds_margin = col("sites") > min_sites + margin
    borderline_lines = lookup_join(
        lines, candidates.filter(~exceeds_margin), _LINE_KEY, "left_semi"
    )
    exact_counts = borderline_lines.groupBy(*_LINE_KEY).agg(
        count_distinct("site").alias("sites")
    )
    frequent_lines = store(
        candidates.filter(exceeds_margin).unionByName(
            exact_counts.filter(col("sites") >= min_sites)
        )
    )
    release(candidates)
    return frequent_lines


def _exclude_first_document(lines: DataFrame) -> DataFrame:
    """Return each line's occurrences, excluding those in the first document that contains it."""
    occurrences = store(lines.drop("site"))
    first_docs = occurrences.groupBy(*_LINE_KEY).agg(F.min("doc").alias("first_doc"))
    return lookup_join(occurrences, first_docs, _LINE_KEY).filter(
        col("doc") != col("first_doc")
    )


def _group_by_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy("doc").agg(sort_array(collect_set("number")).alias("numbers"))
