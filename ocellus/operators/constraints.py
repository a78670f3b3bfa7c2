"""Primary key and foreign key checks that return violations as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ocellus.functions.fields import any_null
from ocellus.model import TABLES, ForeignKey
from ocellus.operators.joins import flag_large_matches, disable_broadcast, lookup_join


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with no null columns, with its ``row_count`` and distinct row count (``variants``)."""
    duplicate_keys = (
        df.filter(~any_null(key_columns))
        .groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    if len(key_columns) == len(df.columns):
        return duplicate_keys.withColumn("variants", lit(1).cast("bigint"))
    # Shuffle the full table by key alone, then compare all columns only for the few duplicate keys.
    variant_counts = (
        lookup_join(df, duplicate_keys, key_columns, "left_semi")
        .groupBy(*df.columns)
        .count()
    )
    return variant_counts.groupBy(*key_columns).agg(
        F.sum("count").alias("row_count"), count("*").alias("variants")
    )


def find_null_key_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any key column."""
    return df.filter(any_null(key_columns))


def select_parent_keys(parent_df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Select the parent's primary key columns, renamed to match the foreign key columns."""
    return parent_df.select(*TABLES[foreign_key.parent].key).toDF(*foreign_key.columns)


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return the rows whose foreign key has no null columns and no matching parent row."""
    parent_keys = select_parent_keys(parent_df, foreign_key)
    if len(foreign_key.columns) > 1:
        # Only composite keys have duplicates in the exports. Deduplicate them to avoid a skewed join.
        parent_keys = parent_keys.distinct()
    non_null_df = child_df.filter(~any_null(foreign_key.columns))
    return lookup_join(
        non_null_df, disable_broadcast(parent_keys), foreign_key.columns, "left_anti"
    ).select(*child_df.columns)


def flag_orphans(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: ForeignKey, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true for orphan rows. Parent keys must be unique."""
    flagged_df = flag_large_matches(
        child_df, select_parent_keys(parent_df, foreign_key), flag_column
    )
    return flagged_df.withColumn(
        flag_column, ~(col(flag_column) | any_null(foreign_key.columns))
    )
