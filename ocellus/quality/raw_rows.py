"""Field-level data quality checks for raw rows, run before loading.

Rows with an unknown table name or the wrong number of fields are skipped because their fields cannot
be mapped to columns. The load itself rejects them as ``bad_shape``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lower,
    posexplode,
    size,
    struct,
    when,
)

from ocellus.functions.amounts import zero_if_null, total
from ocellus.functions.fields import problem
from ocellus.functions.text import null_if_empty
from ocellus.model import TABLES, Field
from ocellus.sources.exports import Source, open_exports
from ocellus.sources.literals import literal_rows


def _get_domain(field: Field) -> Field:
    return replace(field, name="")


# The small set of distinct type and limit combinations used by the model's columns.
_DOMAINS = list(
    dict.fromkeys(
        _get_domain(field) for table in TABLES.values() for field in table.fields
    )
)


def _explode_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per field: ``row_no``, ``table_name``, ``column_name``, ``in_key``, ``domain``, ``raw_value``."""
    column_metadata_df = literal_rows(
        spark,
        "table_name string, width int, place int, column_name string, in_key boolean, domain int",
        [
            (
                name,
                len(table.fields),
                index,
                field.name,
                field.name in table.key,
                _DOMAINS.index(_get_domain(field)),
            )
            for name, table in TABLES.items()
            for index, field in enumerate(table.fields)
        ],
    )
    raw_df = open_exports(spark, source)["load_rows"].withColumns(
        {"table_name": lower("table_name"), "width": size("fields")}
    )
    exploded_df = raw_df.select(
        "row_no",
        "table_name",
        "width",
        posexplode("fields").alias("place", "raw_value"),
    )
    # The metadata is small enough to broadcast: one row per model column.
    return exploded_df.join(
        broadcast(column_metadata_df), ["table_name", "width", "place"]
    )


def null_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or empty primary key fields in the raw rows."""
    null_keys_df = _explode_fields(spark, source).filter(
        col("in_key") & null_if_empty("raw_value").isNull()
    )
    return null_keys_df.select("row_no", "table_name", "column_name")


def domain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw fields that are ``too_long``, ``not_a_number``, ``out_of_range`` or ``not_a_date``."""
    checks = [
        when(col("domain") == index, problem(col("raw_value"), domain))
        for index, domain in enumerate(_DOMAINS)
    ]
    return (
        _explode_fields(spark, source)
        .select(
            "row_no",
            "table_name",
            "column_name",
            coalesce(*checks).alias("problem"),
            "raw_value",
        )
        .filter(col("problem").isNotNull())
    )


def load_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column of a raw load: missing and distinct counts, maximum length and most frequent value."""
    has_value = col("value").isNotNull()
    most_frequent = F.min(
        when(has_value, struct((-col("count")).alias("fewest"), "value"))
    )
    return (
        _explode_fields(spark, source)
        .groupBy("table_name", "column_name", null_if_empty("raw_value").alias("value"))
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            total(when(~has_value, col("count"))).alias("missing_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(-most_frequent["fewest"]).alias("top_count"),
        )
    )
