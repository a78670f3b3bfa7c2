"""Data quality checks for key constraints and denormalized values in the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from ocellus.functions.text import key_text
from ocellus.model import FOREIGN_KEYS, TABLES
from ocellus.operators.constraints import find_orphans, find_duplicate_keys
from ocellus.operators.joins import lookup_join
from ocellus.operators.relational import union_by_name
from ocellus.sources.exports import Source, open_store
from ocellus.sources.warehouse import Warehouse

# Optometrist columns that are denormalized onto prescriptions.
COPIED_COLUMNS = ("opt_emp_id", "opt_id")


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate composite primary keys. Single-column keys are already unique in the exports.

    ``variants`` is 1 for exact duplicates and higher when the rows have conflicting values.
    """
    store = open_store(spark, source)
    return union_by_name(
        find_duplicate_keys(store[name], table.key).select(
            lit(name).alias("table_name"),
            key_text(*table.key).alias("key_text"),
            "row_count",
            "variants",
        )
        for name, table in TABLES.items()
        if table.key_size > 1
    )


def orphan_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return every foreign key value that has no parent, with its row count.

    The orphan rows themselves are saved as ``orphans_<child>_<parent>``.
    """
    store = open_store(spark, source)
    table_names = {fk: f"orphans_{fk.child}_{fk.parent}" for fk in FOREIGN_KEYS}
    warehouse = Warehouse(spark, output)
    warehouse.publish(
        {
            name: find_orphans(store[fk.child], store[fk.parent], fk)
            for fk, name in table_names.items()
        }
    )
    orphans_df = union_by_name(
        warehouse[name].select(
            lit(fk.child).alias("child_table"),
            lit(fk.parent).alias("parent_table"),
            key_text(*fk.columns).alias("key_text"),
        )
        for fk, name in table_names.items()
    )
    return orphans_df.groupBy(*orphans_df.columns).agg(count("*").alias("row_count"))


def prescription_copy_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find optometrist codes on prescriptions that differ from the optometrist's master record."""
    store = open_store(spark, source)
    master_df = store["optometrist"].select(
        "opti_emp_person_id", struct(*COPIED_COLUMNS).alias("master")
    )
    comparisons = [
        struct(
            lit(column).alias("column_name"),
            "opti_emp_person_id",
            col(column).alias("copied_value"),
            col(f"master.{column}").alias("master_value"),
        )
        for column in COPIED_COLUMNS
    ]
    return (
        lookup_join(store["prescription"], master_df, "opti_emp_person_id")
        .select("prescription_id", inline(array(*comparisons)))
        .filter("copied_value IS DISTINCT FROM master_value")
    )
