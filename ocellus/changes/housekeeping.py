"""Data cleanup jobs for the model tables. Each job publishes the tables it changes and returns the primary one."""

from __future__ import annotations

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ocellus.functions.periods import REPORTING_DATE, resolve_as_of
from ocellus.functions.text import normalize_text, is_usable_email, is_usable_phone
from ocellus.model import TABLES
from ocellus.operators.joins import lookup_join
from ocellus.operators.mutations import (
    delete_keys,
    delete_where,
    prepare_insert,
    update_where,
)
from ocellus.sources.exports import Source, Tables, open_store
from ocellus.sources.warehouse import Warehouse, append

# Sentinel value entered when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def _publish_and_read(
    spark: SparkSession,
    output: str | None,
    changed_tables: Tables,
    primary_table: str,
    *other_tables: str,
) -> DataFrame:
    warehouse = Warehouse(spark, output)
    warehouse.publish(
        {name: changed_tables[name] for name in (primary_table, *other_tables)}
    )
    return warehouse[primary_table]


def register_missing_pairs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill missing ``buys`` pairs for purchases whose customer and product both exist.

    If ``output`` already contains the ``buys`` table, only the missing pairs are appended.
    """
    warehouse = Warehouse(spark, output)
    store = ChainMap(warehouse, open_store(spark, source))
    key_columns = TABLES["buys"].key
    missing_pairs = (
        store["buys_details"]
        .select(*key_columns)
        .distinct()
        .join(store["buys"].distinct(), key_columns, "left_anti")
    )
    for foreign_key in TABLES["buys"].foreign_keys:
        missing_pairs = lookup_join(
            missing_pairs, store[foreign_key.parent], foreign_key.columns, "left_semi"
        )
    new_pairs = prepare_insert(store, "buys", missing_pairs)
    warehouse.publish(
        {
            "buys": (
                append(new_pairs)
                if "buys" in warehouse
                else store["buys"].union(new_pairs)
            )
        }
    )
    return warehouse["buys"]


def clear_impossible_birth_dates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """Set birth dates to null if they equal the placeholder or are later than ``as_of``."""
    as_of = resolve_as_of(as_of)
    is_invalid = (col("dob") == PLACEHOLDER_BIRTH_DATE) | (col("dob") > as_of)
    changed_tables = update_where(
        open_store(spark, source), "person", is_invalid, {"dob": lit(None)}
    )
    return _publish_and_read(spark, output, changed_tables, "person")


def delete_filler_contacts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete contacts that have a placeholder phone number and no usable email."""
    is_unusable = ~is_usable_phone(col("phone")) & (
        col("email").isNull() | ~is_usable_email(col("email"))
    )
    changed_tables = delete_where(
        open_store(spark, source), "person_contact", is_unusable
    )
    return _publish_and_read(spark, output, changed_tables, "person_contact")


def delete_supplies_of_unknown_suppliers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete ``supplies`` pairs with a null or unknown supplier, cascading to their deliveries."""
    store = open_store(spark, source)
    valid_pairs, orphaned_pairs = (
        lookup_join(store["supplies"], store["supplier"], "supplier_id", how)
        for how in ("semi", "anti")
    )
    changed_tables = ChainMap(
        {"supplies": valid_pairs}, delete_keys(store, "supplies", orphaned_pairs)
    )
    return _publish_and_read(
        spark, output, changed_tables, "supplies_details", "supplies"
    )


def delete_expired_warranties(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete expired warranties and set ``warr_no`` to null on the purchases that reference them."""
    changed_tables = delete_where(
        open_store(spark, source), "warranty", normalize_text("status") == "expired"
    )
    return _publish_and_read(spark, output, changed_tables, "buys_details", "warranty")
