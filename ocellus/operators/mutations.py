"""Set-based insert, update and delete on the model tables, with constraints enforced.

Parquet cannot be modified in place, so each function returns a new set of tables and leaves its
input unchanged. A change that would violate a constraint is rejected in full.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ocellus.functions.fields import any_of, coerce, is_valid_for_field
from ocellus.model import TABLES, Table
from ocellus.operators.constraints import (
    find_orphans,
    find_duplicate_keys,
    find_null_key_rows,
)
from ocellus.operators.deletion import CascadeDelete
from ocellus.operators.joins import find_existing_keys
from ocellus.outcomes import BAD_VALUE, BLOCKED, DUPLICATE_KEY, NULL_KEY, ORPHAN
from ocellus.sources.exports import Tables
from ocellus.sources.scratch import materialize


class ConstraintViolation(Exception):
    """Raised when a change violates a constraint. ``rows`` is a DataFrame of the violations."""

    def __init__(self, reason: str, table: str, rows: DataFrame) -> None:
        super().__init__(f"{reason} in {table}")
        self.reason = reason
        self.table = table
        self.rows = rows


def require_no_violations(reason: str, table_name: str, violations: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if ``violations`` has any rows."""
    if not violations.isEmpty():
        raise ConstraintViolation(reason, table_name, violations)


def insert_rows(tables: Tables, table_name: str, rows: DataFrame) -> Tables:
    """Append rows by column name. Missing columns and empty strings become null."""
    return ChainMap(
        {
            table_name: tables[table_name].unionByName(
                prepare_insert(tables, table_name, rows)
            )
        },
        tables,
    )


def prepare_insert(tables: Tables, table_name: str, rows: DataFrame) -> DataFrame:
    """Return the cast and validated rows that ``insert_rows`` would add, ready to append to a stored table."""
    table = TABLES[table_name]
    _require_columns(table.columns, rows.columns)
    assignments = {
        column: col(column) if column in rows.columns else lit(None)
        for column in table.columns
    }
    new_rows = _apply_assignments(materialize(rows), table, assignments).select(
        *table.columns
    )
    require_no_violations(NULL_KEY, table_name, find_null_key_rows(new_rows, table.key))
    new_keys = new_rows.select(*table.key)
    require_no_violations(
        DUPLICATE_KEY,
        table_name,
        find_duplicate_keys(
            new_keys.union(find_existing_keys(new_keys, tables[table_name])), table.key
        ),
    )
    _require_parents(
        ChainMap({table_name: tables[table_name].unionByName(new_rows)}, tables),
        table,
        new_rows,
        table.columns,
    )
    return new_rows


def update_where(
    tables: Tables,
    table_name: str,
    condition: Column,
    assignments: Mapping[str, Column],
) -> Tables:
    """Update rows where the condition is true. All expressions read the original row; keys cannot be updated."""
    table = TABLES[table_name]
    _require_columns(table.columns[table.key_size :], assignments)
    _require_parents(
        tables,
        table,
        _apply_assignments(tables[table_name].filter(condition), table, assignments),
        assignments,
    )
    new_values = {
        column: when(condition, coerce(value, table.field(column))).otherwise(
            col(column)
        )
        for column, value in assignments.items()
    }
    return ChainMap({table_name: tables[table_name].withColumns(new_values)}, tables)


def delete_where(tables: Tables, table_name: str, condition: Column) -> Tables:
    """Delete rows where the condition is true, cascading to dependent tables.

    Rows with a null in their key are deleted too, but do not cascade because nothing can reference them.
    """
    remaining = exclude_where(tables[table_name], condition)
    if not TABLES[table_name].dependants:
        return ChainMap({table_name: remaining}, tables)
    deletion = _validate_deletion(
        tables,
        table_name,
        tables[table_name].filter(condition).select(*TABLES[table_name].key),
    )
    return ChainMap(
        {table_name: deletion.with_references_cleared(table_name, remaining)},
        deletion.changed_tables(),
        tables,
    )


def delete_keys(tables: Tables, table_name: str, keys_df: DataFrame) -> Tables:
    """Delete rows by primary key, cascading to child rows and clearing references to them.

    A key containing a null matches no row.
    """
    return ChainMap(
        _validate_deletion(tables, table_name, keys_df).changed_tables(), tables
    )


def exclude_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Return the rows that remain after a delete: those where the condition is false or null."""
    return rows.filter(~condition.eqNullSafe(True))


def _validate_deletion(
    tables: Tables, table_name: str, keys_df: DataFrame
) -> CascadeDelete:
    deletion = CascadeDelete(tables, table_name, keys_df)
    for foreign_key, blocking_rows in deletion.blockers().items():
        require_no_violations(BLOCKED, foreign_key.child, blocking_rows)
    return deletion


def _apply_assignments(
    rows: DataFrame, table: Table, assignments: Mapping[str, Column]
) -> DataFrame:
    require_no_violations(
        BAD_VALUE,
        table.name,
        rows.filter(
            any_of(
                ~is_valid_for_field(assignments[name], table.field(name))
                for name in assignments
            )
        ),
    )
    return rows.withColumns(
        {name: coerce(assignments[name], table.field(name)) for name in assignments}
    )


def _require_parents(
    tables: Tables, table: Table, rows: DataFrame, columns: Collection[str]
) -> None:
    for foreign_key in table.foreign_keys:
        if any(column in columns for column in foreign_key.columns):
            require_no_violations(
                ORPHAN,
                table.name,
                find_orphans(rows, tables[foreign_key.parent], foreign_key),
            )


def _require_columns(allowed: Collection[str], provided: Collection[str]) -> None:
    if disallowed := sorted(set(provided) - set(allowed)):
        raise ValueError(f"These columns cannot be set: {', '.join(disallowed)}")
