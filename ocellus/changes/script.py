"""Evaluate and apply the change script: pair and purchase inserts, updates, and staff sales deletes."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ocellus.changes.deletes import apply_staff_sales_deletes
from ocellus.changes.statements import (
    INSERT_KEYS,
    JOURNAL_TABLE,
    PAIR_KEY_COLUMNS,
    PURCHASE_KEY_COLUMNS,
    SCRIPT_KINDS,
    add_outcome,
    filter_applied,
    apply_once,
    collect_effective_kinds,
    flag_existing,
    ran_earlier,
    evaluate_inserts,
    filter_by_kind,
    materialize_outcomes,
)
from ocellus.changes.updates import DELIVERY_KINDS, PRODUCT_KINDS, apply_updates
from ocellus.operators.joins import disable_broadcast, lookup_join
from ocellus.sources.exports import (
    EXPORT_BY_TABLE,
    ModelView,
    Source,
    Tables,
    open_exports,
)
from ocellus.sources.scratch import materialize_all
from ocellus.sources.warehouse import Warehouse, Writes, append

# Model tables changed by the script, mapped to the statement kinds that change them.
KINDS_BY_TABLE = {
    "buys": ("insert_buys",),
    "buys_details": ("insert_purchase",),
    "product": PRODUCT_KINDS,
    "supplies_details": DELIVERY_KINDS,
    "sells_details": ("delete_staff_sales",),
}

_KINDS_BY_EXPORT = {
    EXPORT_BY_TABLE.get(name, "product_links"): kinds
    for name, kinds in KINDS_BY_TABLE.items()
}


def prepare_pair_inserts(statements: DataFrame, store: Tables) -> DataFrame:
    """Return the ``insert_buys`` statements with ``stored`` (pair exists) and ``orphaned`` (parent missing) flags."""
    flagged = flag_existing(
        filter_by_kind(statements, "insert_buys"),
        store,
        stored=("buys", PAIR_KEY_COLUMNS),
        has_customer=("customer", ["person_id"]),
        has_product=("product", ["product_id"]),
    )
    return flagged.withColumn("orphaned", ~(col("has_customer") & col("has_product")))


def prepare_purchase_inserts(statements: DataFrame, store: Tables) -> DataFrame:
    """Return the ``insert_purchase`` statements with existence flags for their key, pair and warranty."""
    return flag_existing(
        filter_by_kind(statements, "insert_purchase"),
        store,
        stored=("buys_details", PURCHASE_KEY_COLUMNS),
        has_pair=("buys", PAIR_KEY_COLUMNS),
        has_warranty=("warranty", ["warr_no"]),
    )


def _evaluate_script_inserts(statements: DataFrame, store: Tables) -> list[DataFrame]:
    pair_outcomes, purchase_inserts = materialize_all(
        evaluate_inserts(prepare_pair_inserts(statements, store), PAIR_KEY_COLUMNS),
        prepare_purchase_inserts(statements, store),
    )
    inserted_pairs = filter_applied(pair_outcomes).select(
        *PAIR_KEY_COLUMNS, col("change_id").alias("pair_added")
    )
    has_parents = (col("has_pair") | ran_earlier("pair_added")) & (
        col("has_warranty") | col("warr_no").isNull()
    )
    flagged_purchases = lookup_join(
        purchase_inserts, disable_broadcast(inserted_pairs), PAIR_KEY_COLUMNS, "left"
    ).withColumn("orphaned", ~has_parents)
    return [pair_outcomes, evaluate_inserts(flagged_purchases, PURCHASE_KEY_COLUMNS)]


def _evaluate_updates_and_deletes(
    statements: DataFrame, store: Tables
) -> list[DataFrame]:
    def add_match_count(
        kinds: Collection[str], join_key: str, table: str, column: str
    ) -> DataFrame:
        match_counts = (
            store[table]
            .groupBy(col(column).alias(join_key))
            .agg(count("*").alias("matches"))
        )
        return lookup_join(
            filter_by_kind(statements, *kinds),
            disable_broadcast(match_counts),
            join_key,
            "left",
        )

    first_deletes = (
        filter_by_kind(statements, "delete_staff_sales")
        .groupBy("person_id")
        .agg(F.min("change_id").alias("first"))
    )
    deletes = add_match_count(
        ["delete_staff_sales"], "person_id", "sells_details", "emp_person_id"
    )
    return [
        add_outcome(
            add_match_count(PRODUCT_KINDS, "product_id", "product", "product_id"),
            col("matches"),
        ),
        add_outcome(
            add_match_count(
                DELIVERY_KINDS, "product_id", "supplies_details", "product_id"
            ),
            col("matches"),
        ),
        add_outcome(
            lookup_join(deletes, disable_broadcast(first_deletes), "person_id", "left"),
            when(~ran_earlier("first"), col("matches")),
        ),
    ]


def _get_inserted_rows(
    applied_statements: DataFrame, kinds: Collection[str], columns: list[str]
) -> DataFrame:
    """Project the applied inserts onto the columns of a model table or export."""
    inserted_rows = filter_by_kind(applied_statements, *kinds).withColumns(
        {
            "link": lit("buys"),
            "supplier_id": lit(None).cast("bigint"),
            "cust_person_id": col("person_id"),
            "total_sale_value": col("amount"),
            "received_at": col("changed_at"),
        }
    )
    return inserted_rows.select(*columns)


def _apply_statements(
    df: DataFrame, applied_statements: DataFrame, kinds: Collection[str]
) -> DataFrame:
    """Return the full table after applying the statements of the given kinds."""
    if INSERT_KEYS.keys() & kinds:
        return df.union(_get_inserted_rows(applied_statements, kinds, df.columns))
    if "delete_staff_sales" in kinds:
        return apply_staff_sales_deletes(df, applied_statements)
    return apply_updates(df, applied_statements, kinds)


def apply_script_changes(
    store: Tables, applied_statements: DataFrame, kinds: Collection[str] = SCRIPT_KINDS
) -> dict[str, DataFrame]:
    """Apply the statements to the model tables targeted by ``kinds`` and return those tables."""
    return {
        name: _apply_statements(store[name], applied_statements, table_kinds)
        for name, table_kinds in KINDS_BY_TABLE.items()
        if set(table_kinds) & set(kinds)
    }


def _plan_export_writes(
    warehouse: Warehouse, exports: Tables, outcomes: DataFrame, kinds: Collection[str]
) -> Writes:
    """Plan a full write on an export's first load. Afterwards, append inserts and rewrite only on updates or deletes."""
    applied_statements = filter_applied(outcomes)
    effective_kinds = collect_effective_kinds(outcomes)
    writes = {}
    for name, table_kinds in _KINDS_BY_EXPORT.items():
        if name not in warehouse and set(table_kinds) <= set(kinds):
            writes[name] = _apply_statements(
                exports[name], applied_statements, table_kinds
            )
        elif effective_kinds & INSERT_KEYS.keys() & set(table_kinds):
            writes[name] = append(
                _get_inserted_rows(
                    applied_statements, table_kinds, warehouse[name].columns
                )
            )
        elif effective_kinds & set(table_kinds):
            writes[name] = _apply_statements(
                warehouse[name], applied_statements, table_kinds
            )
    return writes


def evaluate_script(statements: DataFrame, store: Tables) -> DataFrame:
    """Compute ``outcome`` and ``rows_affected`` for each statement as if run in ``change_id`` order."""
    return materialize_outcomes(
        statements,
        _evaluate_script_inserts(statements, store)
        + _evaluate_updates_and_deletes(statements, store),
    )


def change_model_tables(warehouse: Warehouse, change_log: DataFrame) -> None:
    """Apply the script to the model tables of a warehouse."""

    def process_batch(statements: DataFrame) -> tuple[DataFrame, Writes]:
        outcomes = evaluate_script(statements, warehouse)
        return outcomes, apply_script_changes(warehouse, filter_applied(outcomes))

    apply_once(change_log, SCRIPT_KINDS, warehouse, process_batch)


def apply_script_to_exports(warehouse: Warehouse, exports: Tables) -> Tables:
    """Apply the script to the exports, using the warehouse version of each one where it exists."""
    current_tables = ChainMap(warehouse, exports)

    def process_batch(statements: DataFrame) -> tuple[DataFrame, Writes]:
        outcomes = evaluate_script(statements, ModelView(current_tables))
        return outcomes, _plan_export_writes(
            warehouse, current_tables, outcomes, SCRIPT_KINDS
        )

    apply_once(exports["change_log"], SCRIPT_KINDS, warehouse, process_batch)
    return current_tables


def apply_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the change script against the exports and return the outcome of each statement.

    All statements are evaluated before anything is written. The changed tables are then published
    atomically with the journal and quarantine tables, so a rerun applies only new statements.
    """
    warehouse = Warehouse(spark, output)
    apply_script_to_exports(warehouse, open_exports(spark, source))
    return warehouse[JOURNAL_TABLE]


def insert_purchases(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply only the pair and purchase inserts, and return the full purchases table.

    Duplicates, orphans and values that exceed column limits are quarantined without blocking other inserts.
    """
    warehouse = Warehouse(spark, output)
    current_tables = ChainMap(warehouse, open_exports(spark, source))

    def process_batch(statements: DataFrame) -> tuple[DataFrame, Writes]:
        outcomes = materialize_outcomes(
            statements, _evaluate_script_inserts(statements, ModelView(current_tables))
        )
        return outcomes, _plan_export_writes(
            warehouse, current_tables, outcomes, INSERT_KEYS
        )

    apply_once(current_tables["change_log"], INSERT_KEYS, warehouse, process_batch)
    return warehouse["buys_details"]
