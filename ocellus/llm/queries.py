"""Queries that run each operator on a directory's ``documents`` table, replacing long outputs with checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    crc32,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from ocellus.llm.boilerplate import remove_boilerplate
from ocellus.llm.copies import find_duplicate_groups
from ocellus.llm.corpus import read_documents, text_or_empty
from ocellus.llm.license_templates import BASE_PHRASES
from ocellus.llm.licenses import find_licenses
from ocellus.llm.mixing import mix_sources
from ocellus.llm.near_copies import cluster_near_duplicates
from ocellus.llm.packing import pack_documents, explode_pieces
from ocellus.llm.passages import remove_repeated_passages
from ocellus.llm.quality import assess_quality
from ocellus.llm.sharding import shard_documents
from ocellus.llm.substrings import remove_repeated_bytes


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards of roughly equal byte size."""
    return shard_documents(read_documents(spark, source), shards=16).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def passage_removals(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and remaining text digest."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s\s+|[\t-\r]", " "))
    cleaned = remove_repeated_passages(read_documents(spark, source), window=20)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text without the lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(read_documents(spark, source))
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
    )


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and which document is kept."""
    groups = find_duplicate_groups(read_documents(spark, source))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copy_links(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return cluster_near_duplicates(read_documents(spark, source)).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def byte_removals(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 400-byte substrings and return each document's removed byte count and remaining bytes digest."""
    return remove_repeated_bytes(read_documents(spark, source), length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packing_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1024-token sequences."""
    return explode_pieces(pack_documents(read_documents(spark, source))).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(read_documents(spark, source))


def license_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license labels, best score, and match positions for the three base phrases."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return (
        find_licenses(read_documents(spark, source))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
        )
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics, Mahalanobis distance within its language and source, and ``kept`` flag."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = assess_quality(read_documents(spark, source))
    return scored.select("doc_id", *stat_columns, "base_failed", "kept", "distance")
