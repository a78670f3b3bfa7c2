"""From raw documents to training sequences: filter, clean, deduplicate, mix and pack.

python corpus_pipeline.py <folder with documents.parquet> <new folder for the sequences>
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ocellus.llm.boilerplate import remove_boilerplate
from ocellus.llm.corpus import read_documents, materialize_with_cleanup
from ocellus.llm.mixing import mix_sources
from ocellus.llm.near_copies import drop_near_duplicates
from ocellus.llm.packing import pack_documents, explode_pieces
from ocellus.llm.quality import drop_low_quality
from ocellus.session import build_session
from ocellus.sources.scratch import release

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules. Null or empty text always fails."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contained only such lines.

    The first document containing a shared line keeps it, so widely reprinted text is not lost entirely.
    ``n_chars`` is recomputed for modified documents. Other rows pass unchanged, including null or empty text.
    """
    has_removed_lines = size("removed_lines") > 0
    return (
        remove_boilerplate(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .filter(~has_removed_lines | col("text").rlike(r"\S"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates or repeated rows. Texts without words never match."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    A document that is sampled several times has the same id in each of its rows.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, treating null text as empty, and return each piece with its ids and position."""
    return explode_pieces(pack_documents(docs))


# Each stage ignores columns other than DOCUMENT_COLUMNS, and returns an empty DataFrame for empty input.
STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_per_class),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        result = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
