"""Replay a change log that mixes inserts and updates with CASCADE, SET NULL and RESTRICT deletes.

Three properties allow the statements to be evaluated in bulk rather than sequentially:

* Only buys pairs and purchases can be inserted. Any other row is deleted at most once.
* Deletes split the history of a buys pair into *generations* (the ``life`` column). Within a
  generation, the first valid insert wins.
* Whether a delete is blocked, and how many rows a statement matches, follows from a running total
  of the rows inserted and deleted before it.

One circular dependency remains: an inserted pair blocks the delete of its customer and product, while
deleting either orphans the insert. Each statement depends only on earlier ones, so there is exactly one
consistent result, which ``removals`` computes without rereading the stored tables.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    split,
    struct,
    when,
)

from ocellus.changes.removals import resolve_deletes
from ocellus.changes.script import (
    prepare_pair_inserts,
    prepare_purchase_inserts,
    apply_script_changes,
)
from ocellus.changes.statements import (
    ALL_KINDS,
    DELETE_KEYS,
    INSERT_KEYS,
    JOURNAL_TABLE,
    PAIR_KEY_COLUMNS,
    PURCHASE_KEY_COLUMNS,
    add_outcome,
    filter_applied,
    apply_once,
    get_delete_targets,
    collect_effective_kinds,
    flag_existing,
    ran_earlier,
    evaluate_inserts,
    filter_by_kind,
    materialize_outcomes,
)
from ocellus.changes.updates import PRODUCT_KINDS
from ocellus.model import LINK_DETAIL_TABLES, TABLES
from ocellus.operators.deletion import CascadeDelete
from ocellus.operators.joins import lookup_join, bloom_filter_rows, sparse_lookup_join
from ocellus.operators.ordered import materialize_with_block_index, running_totals
from ocellus.operators.relational import union_by_name
from ocellus.outcomes import APPLIED, BLOCKED
from ocellus.plans.importing import clean_exports
from ocellus.session import run_concurrently
from ocellus.sources.exports import Source, Tables, open_exports
from ocellus.sources.scratch import materialize, materialize_all
from ocellus.sources.warehouse import Warehouse

PAIR_GENERATION_KEY = [*PAIR_KEY_COLUMNS, "life"]

# Tables whose rows cannot be deleted while a pair references them.
BLOCKABLE_TABLES = ("person", "product", "supplier")

# Statement kinds whose outcome depends on a row count, mapped to the argument that identifies their target.
COUNTING_KINDS = {
    "delete_person": "person_id",
    "delete_product": "product_id",
    "delete_supplier": "supplier_id",
    "set_delivery_quantity": "product_id",
    "delete_staff_sales": "person_id",
}

# Counted table -> (link table whose deletes remove its rows, {statement kind: column to count by}).
COUNTED_TABLES = {
    "buys": (
        "buys",
        {"delete_person": "cust_person_id", "delete_product": "product_id"},
    ),
    "sells": (
        "sells",
        {"delete_person": "emp_person_id", "delete_product": "product_id"},
    ),
    "supplies": (
        "supplies",
        {"delete_supplier": "supplier_id", "delete_product": "product_id"},
    ),
    "sells_details": ("sells", {"delete_staff_sales": "emp_person_id"}),
    "supplies_details": ("supplies", {"set_delivery_quantity": "product_id"}),
}

# Row counts are tracked incrementally: each entry adds its ``delta`` to one counter at one log position.
_COUNTER_KEY = ["kind", "target"]
_LOG_POSITION_COLUMNS = ["change_id", "block"]


def replay_change_log(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the full change log on the cleaned exports and return the outcome of each statement.

    The fifteen final tables satisfy all key constraints and are published together with the journal and
    quarantine tables. Later runs resume from them and process only new statements.
    """
    exports = open_exports(spark, source)
    warehouse = Warehouse(spark, output)

    def process_batch(statements: DataFrame) -> tuple[DataFrame, Tables]:
        initial_tables = (
            {}
            if all(name in warehouse for name in TABLES)
            else clean_exports(spark, exports)
        )
        store = ChainMap(initial_tables, warehouse)
        outcomes = evaluate_change_log(statements, store)
        return outcomes, initial_tables | apply_log_changes(outcomes, store)

    apply_once(exports["change_log"], ALL_KINDS, warehouse, process_batch)
    return warehouse[JOURNAL_TABLE]


def evaluate_change_log(statements: DataFrame, store: Tables) -> DataFrame:
    """Compute ``outcome`` and ``rows_affected`` in log order. ``store`` must satisfy all key constraints."""
    log = materialize_with_block_index(statements.orderBy("change_id"))
    target = coalesce(
        *[when(col("kind") == kind, col(name)) for kind, name in COUNTING_KINDS.items()]
    )
    counting_statements = filter_by_kind(log, *COUNTING_KINDS).withColumn(
        "target", target
    )
    deletes = union_by_name(
        flag_existing(
            filter_by_kind(counting_statements, f"delete_{table}"),
            store,
            stored=(table, ["target"]),
        )
        for table in BLOCKABLE_TABLES
    )
    pair_statements, count_deltas, deletes = materialize_all(
        _add_pair_generation(log),
        _build_stored_row_entries(log, counting_statements, store),
        deletes,
    )
    pair_inserts, purchase_inserts, pair_deletes = materialize_all(
        _clear_flags_after_delete(
            prepare_pair_inserts(pair_statements, store), "stored"
        ),
        _clear_flags_after_delete(
            prepare_purchase_inserts(pair_statements, store), "stored", "has_pair"
        ),
        _clear_flags_after_delete(
            flag_existing(
                filter_by_kind(pair_statements, "delete_buys"),
                store,
                has_pair=("buys", PAIR_KEY_COLUMNS),
            ),
            "has_pair",
        ),
    )

    resolved_deletes = _resolve_blockable_deletes(
        deletes, count_deltas, pair_inserts, pair_deletes
    )
    pair_outcomes = materialize(
        evaluate_inserts(
            _flag_orphaned_inserts(resolved_deletes, pair_inserts), PAIR_GENERATION_KEY
        )
    )
    outcome_dfs = [
        pair_outcomes,
        _evaluate_purchase_inserts(
            _flag_inserted_pairs(purchase_inserts, pair_outcomes), log
        ),
        add_outcome(_flag_inserted_pairs(pair_deletes, pair_outcomes), col("has_pair")),
        _evaluate_blockable_deletes(deletes, resolved_deletes),
        _evaluate_product_updates(log, store, resolved_deletes),
        _evaluate_bulk_statements(counting_statements, count_deltas),
        *[
            _evaluate_simple_deletes(log, store, table)
            for table in ("sells", "supplies", "warranty")
        ],
    ]
    return materialize_outcomes(statements, outcome_dfs)


def _clear_flags_after_delete(statements: DataFrame, *flags: str) -> DataFrame:
    """Clear the existence flags after a pair's first delete, which removes its originally stored rows."""
    return statements.withColumns(
        {flag: col(flag) & (col("life") == 0) for flag in flags}
    )


def _flag_inserted_pairs(statements: DataFrame, pair_outcomes: DataFrame) -> DataFrame:
    """Also set ``has_pair`` where an earlier statement inserted the pair in the same generation."""
    inserted_pairs = filter_applied(pair_outcomes).select(
        *PAIR_GENERATION_KEY, col("change_id").alias("added")
    )
    return lookup_join(
        statements, inserted_pairs, PAIR_GENERATION_KEY, "left"
    ).withColumn("has_pair", col("has_pair") | ran_earlier("added"))


def _evaluate_purchase_inserts(
    purchase_inserts: DataFrame, log: DataFrame
) -> DataFrame:
    joined = lookup_join(
        purchase_inserts, _get_first_deletes(log, "warranty"), "warr_no", "left"
    )
    has_warranty = col("warr_no").isNull() | (
        col("has_warranty") & ~ran_earlier("removed")
    )
    return evaluate_inserts(
        joined.withColumn("orphaned", ~(col("has_pair") & has_warranty)),
        [*PURCHASE_KEY_COLUMNS, "life"],
    )


def _add_pair_generation(log: DataFrame) -> DataFrame:
    """Return the statements on buys pairs with ``life``, the number of earlier deletes of the same pair."""
    delete_flag = (col("kind") == "delete_buys").cast("int")
    pair_statements = filter_by_kind(log, *INSERT_KEYS, "delete_buys")
    with_delete_count = running_totals(
        pair_statements,
        PAIR_KEY_COLUMNS,
        col("block"),
        ["change_id"],
        {"life": delete_flag},
    )
    return with_delete_count.withColumn("life", col("life") - delete_flag)


def _get_first_deletes(log: DataFrame, table: str) -> DataFrame:
    """Return the log position (``removed``, ``removed_block``) of the first delete of each key in ``table``."""
    agg_exprs = [
        F.min("change_id").alias("removed"),
        F.min("block").alias("removed_block"),
    ]
    return (
        filter_by_kind(log, f"delete_{table}")
        .groupBy(*DELETE_KEYS[table])
        .agg(*agg_exprs)
    )


def _explode_counter_keys(column_by_kind: dict[str, str]) -> Column:
    """Explode a row into the ``kind`` and ``target`` of each counter it contributes to."""
    counter_keys = [
        struct(lit(kind).alias("kind"), col(column).alias("target"))
        for kind, column in column_by_kind.items()
    ]
    return inline(array(*counter_keys))


def _build_stored_row_entries(
    log: DataFrame, counting_statements: DataFrame, store: Tables
) -> DataFrame:
    """Build the deltas for each counter a statement needs: its initial count and decrements for deleted pairs."""
    counter_dfs = []
    for table, (link_table, column_by_kind) in COUNTED_TABLES.items():
        join_key = TABLES[link_table].key
        first_deletes = _get_first_deletes(log, link_table).toDF(
            *join_key, *_LOG_POSITION_COLUMNS
        )
        counter_dfs.append(
            sparse_lookup_join(store[table], first_deletes, join_key, "left").select(
                _explode_counter_keys(column_by_kind), *_LOG_POSITION_COLUMNS
            )
        )
    counts = (
        bloom_filter_rows(union_by_name(counter_dfs), counting_statements, _COUNTER_KEY)
        .groupBy(*_COUNTER_KEY, *_LOG_POSITION_COLUMNS)
        .count()
    )
    required_counts = lookup_join(
        counts, counting_statements.select(*_COUNTER_KEY).distinct(), _COUNTER_KEY
    )
    initial_delta = expr("struct(NULL AS change_id, -1 AS block, count AS delta)")
    delete_delta = expr("struct(change_id, block, -count AS delta)")
    deltas = when(col("change_id").isNull(), array(initial_delta)).otherwise(
        array(initial_delta, delete_delta)
    )
    return required_counts.select(*_COUNTER_KEY, inline(deltas))


def _add_running_balance(statements: DataFrame, count_deltas: DataFrame) -> DataFrame:
    """Add ``balance``, the running total of each statement's counter at its log position."""
    timeline = union_by_name([statements, count_deltas])
    totals = running_totals(
        timeline, _COUNTER_KEY, col("block"), ["change_id"], {"balance": col("delta")}
    )
    return totals.filter(col("delta").isNull())


def _add_delete_change_id(
    df: DataFrame, resolved_deletes: DataFrame, table: str
) -> DataFrame:
    """Add ``<table>_removed``, the ``change_id`` that deletes the row's person or product, if any."""
    (join_key,) = DELETE_KEYS[table]
    table_deletes = (
        filter_by_kind(resolved_deletes, f"delete_{table}")
        .select("target", "removed")
        .toDF(join_key, f"{table}_removed")
    )
    return lookup_join(df, table_deletes, join_key, "left")


def _flag_orphaned_inserts(
    resolved_deletes: DataFrame, pair_inserts: DataFrame
) -> DataFrame:
    """Flag inserts as ``orphaned`` if their customer or product was deleted earlier."""
    joined = _add_delete_change_id(
        _add_delete_change_id(pair_inserts, resolved_deletes, "person"),
        resolved_deletes,
        "product",
    )
    return joined.withColumn(
        "orphaned",
        col("orphaned")
        | ran_earlier("person_removed")
        | ran_earlier("product_removed"),
    )


def _resolve_blockable_deletes(
    deletes: DataFrame,
    count_deltas: DataFrame,
    pair_inserts: DataFrame,
    pair_deletes: DataFrame,
) -> DataFrame:
    """Return ``kind``, ``target`` and ``removed`` (change ID) for each successful person, product or supplier delete."""
    requests = _add_running_balance(
        deletes.filter("stored").select(*_COUNTER_KEY, *_LOG_POSITION_COLUMNS),
        count_deltas,
    ).filter("balance = 0")
    valid_inserts = pair_inserts.filter("fault IS NULL AND NOT stored AND NOT orphaned")
    # If a delete orphans the first valid insert of a generation, it orphans all later ones too.
    first_inserts = valid_inserts.groupBy(*PAIR_GENERATION_KEY).agg(
        *[F.min(column).alias(column) for column in _LOG_POSITION_COLUMNS]
    )
    generation_ends = pair_deletes.select(
        *PAIR_GENERATION_KEY, *_LOG_POSITION_COLUMNS
    ).toDF(*PAIR_GENERATION_KEY, "ended", "ended_block")
    person_key, product_key = (
        concat_ws(" ", lit(f"delete_{table}"), f"{table}_id")
        for table in ("person", "product")
    )
    holds = (
        first_inserts.join(generation_ends, PAIR_GENERATION_KEY, "left")
        .withColumns({"row": person_key, "partner": product_key})
        .drop(*PAIR_GENERATION_KEY)
    )

    resolved_deletes = resolve_deletes(
        requests.select(
            concat_ws(" ", *_COUNTER_KEY).alias("row"), *_LOG_POSITION_COLUMNS
        ),
        holds,
    )
    key_parts = split("row", " ")
    return resolved_deletes.select(
        key_parts[0].alias("kind"),
        key_parts[1].cast("bigint").alias("target"),
        "removed",
    )


def _evaluate_blockable_deletes(
    deletes: DataFrame, resolved_deletes: DataFrame
) -> DataFrame:
    """Evaluate blockable deletes: those before the successful one are blocked, and later ones match no rows."""
    is_successful = col("change_id").eqNullSafe(col("removed"))
    is_blocked = col("stored") & ~is_successful & ~ran_earlier("removed")
    outcomes = add_outcome(
        lookup_join(deletes, resolved_deletes, _COUNTER_KEY, "left"), is_successful
    )
    return outcomes.withColumn("outcome", when(is_blocked, BLOCKED).otherwise(APPLIED))


def _evaluate_simple_deletes(log: DataFrame, store: Tables, table: str) -> DataFrame:
    """Evaluate deletes that cannot be blocked or undone by an insert. Only the first per key has an effect."""
    key_columns = DELETE_KEYS[table]
    deletes = flag_existing(
        filter_by_kind(log, f"delete_{table}"), store, stored=(table, key_columns)
    )
    joined = lookup_join(deletes, _get_first_deletes(log, table), key_columns, "left")
    return add_outcome(joined, col("stored") & ~ran_earlier("removed"))


def _evaluate_product_updates(
    log: DataFrame, store: Tables, resolved_deletes: DataFrame
) -> DataFrame:
    updates = flag_existing(
        filter_by_kind(log, *PRODUCT_KINDS), store, stored=("product", ["product_id"])
    )
    joined = _add_delete_change_id(updates, resolved_deletes, "product")
    return add_outcome(joined, col("stored") & ~ran_earlier("product_removed"))


def _evaluate_bulk_statements(
    counting_statements: DataFrame, count_deltas: DataFrame
) -> DataFrame:
    """Evaluate statements that affect all remaining deliveries of a product or sales of an employee."""
    kinds = ("set_delivery_quantity", "delete_staff_sales")
    first_deletes = (
        filter_by_kind(counting_statements, "delete_staff_sales")
        .groupBy(*_COUNTER_KEY)
        .agg(F.min("change_id").alias("emptied"))
    )
    running_counts = _add_running_balance(
        filter_by_kind(counting_statements, *kinds),
        filter_by_kind(count_deltas, *kinds),
    )
    return add_outcome(
        lookup_join(running_counts, first_deletes, _COUNTER_KEY, "left"),
        when(~ran_earlier("emptied"), col("balance")),
    )


def apply_log_changes(outcomes: DataFrame, store: Tables) -> dict[str, DataFrame]:
    """Apply the evaluated statements and return the final state of each changed table."""
    effective_statements = outcomes.filter("rows_affected > 0")
    kinds = collect_effective_kinds(outcomes)

    def apply_deletes(
        tables: Tables, candidate_tables: tuple[str, ...]
    ) -> dict[str, DataFrame]:
        table_names = [name for name in candidate_tables if f"delete_{name}" in kinds]
        deletions = run_concurrently(
            outcomes.sparkSession,
            lambda name: CascadeDelete(
                tables, name, get_delete_targets(effective_statements, name)
            ),
            table_names,
        )
        return {
            name: df
            for deletion in deletions
            for name, df in deletion.changed_tables().items()
        }

    last_deletes = (
        filter_by_kind(effective_statements, "delete_buys")
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(F.max("change_id").alias("undone"))
    )
    is_deleted_later = (
        col("kind").isin(*INSERT_KEYS)
        & col("undone").isNotNull()
        & ~ran_earlier("undone")
    )
    net_changes = materialize(
        lookup_join(
            effective_statements, last_deletes, PAIR_KEY_COLUMNS, "left"
        ).filter(~is_deleted_later)
    )

    changed_tables = apply_deletes(store, tuple(LINK_DETAIL_TABLES))
    changed_tables = changed_tables | apply_script_changes(
        ChainMap(changed_tables, store), net_changes, kinds
    )
    return changed_tables | apply_deletes(
        ChainMap(changed_tables, store), (*BLOCKABLE_TABLES, "warranty")
    )
