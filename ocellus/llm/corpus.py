"""Shared corpus helpers for reading documents, building row keys and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from ocellus.operators.joins import lookup_join
from ocellus.operators.ordered import running_totals
from ocellus.sources.scratch import materialize, scratch_scope

DOC_KEY_TYPE = "struct<id: long, text_hash: long>"
# Replaces a null doc_id in the document key so that those documents sort last.
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read ``documents.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def stored_size() -> Column:
    """Return the text's UTF-8 byte length plus one for a separator, so that no document has size zero."""
    return octet_length(text_or_empty()).cast("long") + 1


def document_key() -> Column:
    """Build ``doc``, a non-null join key that sorts by id and distinguishes texts with the same id.

    The key depends only on the row's values, so it is deterministic across task retries.
    """
    non_null_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    # Match the type read back from Parquet. Otherwise a join would add a cast and reshuffle the texts.
    return (
        struct(non_null_id, xxhash64(text_or_empty())).cast(DOC_KEY_TYPE).alias("doc")
    )


def extract_doc_id(key_col: str) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return nullif(col(f"{key_col}.id"), lit(NULL_ID_SENTINEL))


def nest_original_columns(
    docs: DataFrame, *columns: Column | str, without: tuple[str, ...] = ()
) -> DataFrame:
    """Nest the input columns in a ``row`` struct and select ``columns`` alongside it, avoiding name collisions."""
    return docs.drop(*without).select(struct("*").alias("row"), *columns)


def shuffle_join(
    docs: DataFrame,
    annotations: DataFrame,
    on: str | list[str] = "doc",
    how: str = "left",
) -> DataFrame:
    """Sort-merge join documents with their annotations, which grow with the corpus and so are never broadcast."""
    return lookup_join(docs, annotations.hint("merge"), on, how)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def store(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table on shared storage and clean up its upstream shuffle files."""
    with _enable_shuffle_cleanup(frame.sparkSession):
        return materialize(frame, compression="zstd")


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the result of ``store`` and the metrics observed during the write, with null metrics as 0."""
    observation = Observation()
    materialized = store(
        frame.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized, {name: observation.get.get(name) or 0 for name in metrics}


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` with ``store``, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, build())


def number_duplicates(frame: DataFrame, key_col: str) -> DataFrame:
    """Add ``repeat``, a 1-based row number that distinguishes rows with the same ``key_col`` value.

    No task sorts more than one partition's rows for a key. The result is materialized to keep the numbering stable.
    """

    def add_row_numbers() -> DataFrame:
        blocks = store(frame.withColumn("block", spark_partition_id()))
        return running_totals(
            blocks, [key_col], col("block"), [key_col], {"repeat": lit(1)}
        ).drop("block")

    return materialize_with_cleanup(frame.sparkSession, add_row_numbers)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
