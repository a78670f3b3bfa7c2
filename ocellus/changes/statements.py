"""Read and evaluate change log statements, and record processed statements in the journal."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, lit, when

from ocellus.functions.amounts import zero_if_null
from ocellus.functions.fields import any_null, any_of, exceeds_limit
from ocellus.functions.text import null_if_empty
from ocellus.model import TABLES
from ocellus.operators.joins import (
    flag_large_matches,
    disable_broadcast,
    lookup_join,
    bloom_filter_rows,
)
from ocellus.operators.relational import union_by_name
from ocellus.outcomes import APPLIED, BAD_VALUE, DUPLICATE_KEY, NULL_KEY, ORPHAN
from ocellus.sources.exports import Tables
from ocellus.sources.scratch import materialize, materialize_with_metric, scratch_scope
from ocellus.sources.warehouse import Warehouse, Writes, append

JOURNAL_TABLE = "change_journal"
QUARANTINE_TABLE = "change_quarantine"

PAIR_KEY_COLUMNS = ["person_id", "product_id"]
PURCHASE_KEY_COLUMNS = [*PAIR_KEY_COLUMNS, "buy_date"]

# Arguments that form the primary key of the inserted row, by statement kind.
INSERT_KEYS = {"insert_buys": PAIR_KEY_COLUMNS, "insert_purchase": PURCHASE_KEY_COLUMNS}

# Arguments that identify the target row of a delete_<table> statement, by table.
DELETE_KEYS = {
    "person": ["person_id"],
    "product": ["product_id"],
    "supplier": ["supplier_id"],
    "warranty": ["warr_no"],
    "buys": PAIR_KEY_COLUMNS,
    "sells": PAIR_KEY_COLUMNS,
    "supplies": ["supplier_id", "product_id"],
}

# Statement kinds that never delete a parent row.
SCRIPT_KINDS = (
    *INSERT_KEYS,
    "set_size",
    "set_price",
    "set_delivery_quantity",
    "delete_staff_sales",
)
ALL_KINDS = (*SCRIPT_KINDS, *(f"delete_{table}" for table in DELETE_KEYS))

# Arguments that can exceed the limit of the target column of the same name, as (kind, table, column).
_LIMITED_ARGUMENTS = (
    ("set_size", "product", "size_mm"),
    ("insert_purchase", "buys_details", "payment_method"),
    ("insert_purchase", "buys_details", "quantity"),
    ("set_delivery_quantity", "supplies_details", "quantity"),
)


def filter_by_kind(statements: DataFrame, *kinds: str) -> DataFrame:
    """Return the statements matching any of the given kinds."""
    return statements.filter(col("kind").isin(*kinds))


def get_delete_targets(statements: DataFrame, table: str) -> DataFrame:
    """Return the keys targeted by the delete statements for ``table``."""
    return filter_by_kind(statements, f"delete_{table}").select(*DELETE_KEYS[table])


def read_statements(change_log: DataFrame, kinds: Collection[str]) -> DataFrame:
    """Return the deduplicated statements of the given kinds, with empty values converted to null.

    ``fault`` is set on statements that are invalid regardless of table contents.
    """
    kind = col("kind")
    has_bad_value = any_of(
        (kind == limited_kind) & exceeds_limit(col(column), TABLES[table].field(column))
        for limited_kind, table, column in _LIMITED_ARGUMENTS
    )
    has_null_key = any_of(
        (kind == insert_kind) & any_null(key_columns)
        for insert_kind, key_columns in INSERT_KEYS.items()
    )
    return (
        filter_by_kind(change_log, *kinds)
        .distinct()
        .withColumns(
            {
                "warr_no": when(
                    kind == "insert_purchase", null_if_empty("warr_no")
                ).otherwise(col("warr_no")),
                "payment_method": null_if_empty("payment_method"),
                "size_mm": null_if_empty("size_mm"),
                "fault": when(has_bad_value, BAD_VALUE).when(has_null_key, NULL_KEY),
            }
        )
    )


def evaluate_inserts(inserts: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``outcome`` and ``rows_affected`` to inserts that have ``stored`` and ``orphaned`` flags.

    The first valid insert of a new key is applied; rejected inserts do not reserve the key.
    """
    valid_inserts = inserts.filter("fault IS NULL AND NOT stored AND NOT orphaned")
    first_inserts = valid_inserts.groupBy(*key_columns).agg(
        F.min("change_id").alias("winner")
    )
    is_duplicate = col("stored") | (col("winner") < col("change_id"))
    outcome = coalesce(
        "fault",
        when(is_duplicate, DUPLICATE_KEY)
        .when(col("orphaned"), ORPHAN)
        .otherwise(APPLIED),
    )
    evaluated_inserts = lookup_join(
        inserts, disable_broadcast(first_inserts), key_columns, "left"
    ).select(*inserts.columns, outcome.alias("outcome"))
    return evaluated_inserts.withColumn(
        "rows_affected", (col("outcome") == APPLIED).cast("bigint")
    )


def ran_earlier(change_id_column: str) -> Column:
    """Check whether the ID in ``change_id_column`` precedes the row's ``change_id``. False if it is null."""
    return expr(f"coalesce({change_id_column} < change_id, false)")


def flag_existing(
    statements: DataFrame, store: Tables, **flags: tuple[str, list[str]]
) -> DataFrame:
    """For each ``flag=(table, key_columns)``, add a boolean column indicating whether the key exists in the table."""
    flagged = statements
    for flag, (table, key_columns) in flags.items():
        stored_keys = store[table].select(*TABLES[table].key).toDF(*key_columns)
        flagged = flag_large_matches(
            flagged,
            bloom_filter_rows(stored_keys, statements, key_columns).distinct(),
            flag,
        )
    return flagged


def add_outcome(statements: DataFrame, row_count: Column) -> DataFrame:
    """Add ``outcome`` and ``rows_affected``. Statements with no ``fault`` are applied and affect ``row_count`` rows."""
    rows_affected = zero_if_null(when(col("fault").isNull(), row_count.cast("bigint")))
    return statements.withColumns(
        {"outcome": coalesce("fault", lit(APPLIED)), "rows_affected": rows_affected}
    )


def materialize_outcomes(
    statements: DataFrame, outcome_dfs: Collection[DataFrame]
) -> DataFrame:
    """Union and materialize the outcomes, keeping the statement arguments, ``outcome`` and ``rows_affected``."""
    columns = [*statements.drop("fault").columns, "outcome", "rows_affected"]
    return materialize(union_by_name(df.selectExpr(*columns) for df in outcome_dfs))


def filter_applied(outcomes: DataFrame) -> DataFrame:
    """Return the evaluated statements that were neither rejected nor blocked."""
    return outcomes.filter(col("outcome") == APPLIED)


def collect_effective_kinds(outcomes: DataFrame) -> set[str]:
    """Return the statement kinds that affected at least one row, so writes to unchanged tables can be skipped."""
    return set(outcomes.filter("rows_affected > 0").agg(collect_set("kind")).first()[0])


def apply_once(
    change_log: DataFrame,
    kinds: Collection[str],
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame], tuple[DataFrame, Writes]],
) -> None:
    """Call ``process_batch`` on the statements not yet in the journal and publish the results.

    ``process_batch`` returns the outcomes and the changed tables. Journal and quarantine rows are appended
    in the same commit as the table changes, so a failure cannot cause a statement to be applied twice.
    """
    statements = read_statements(change_log, kinds)
    if JOURNAL_TABLE in warehouse:
        statements = statements.join(warehouse[JOURNAL_TABLE], "change_id", "left_anti")
    with scratch_scope(warehouse.spark):
        statements, pending_count = materialize_with_metric(statements, count("*"))
        if pending_count or JOURNAL_TABLE not in warehouse:
            outcomes, changed_tables = process_batch(statements)
            journal_entries = outcomes.select(
                "change_id", "kind", "outcome", "rows_affected"
            )
            rejected = outcomes.filter(col("outcome") != APPLIED).drop("rows_affected")
            warehouse.publish(
                {
                    **changed_tables,
                    JOURNAL_TABLE: append(journal_entries),
                    QUARANTINE_TABLE: append(rejected),
                }
            )
