"""Propagate deletes to dependent tables according to their ON DELETE rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from ocellus.model import BLOCK, CASCADE, SET_NULL, TABLES, ForeignKey
from ocellus.operators.joins import find_existing_keys, sparse_lookup_join
from ocellus.sources.exports import Tables
from ocellus.sources.scratch import materialize


class CascadeDelete:
    """A cascading delete of the rows in ``table`` whose primary key is in ``keys``.

    Keys are never collected to the driver. The model's cascade relationships form a forest, so
    traversal takes one join per foreign key and no iteration. Affected rows are returned with a
    ``target`` column holding the requested key they trace back to.
    """

    def __init__(self, tables: Tables, table: str, keys: DataFrame) -> None:
        self._store = tables
        self._root = table
        # For each table in the cascade, the join key values of the rows to delete, with their target.
        self._doomed: dict[str, DataFrame] = {}
        # For each of those tables that others reference, the deleted primary keys, with their target.
        self._gone: dict[str, DataFrame] = {}
        key_columns = TABLES[table].key
        existing_keys = materialize(
            find_existing_keys(keys.toDF(*key_columns), tables[table])
        )
        self._cascade(table, existing_keys.withColumn("target", struct(*key_columns)))

    def _cascade(self, table: str, delete_keys: DataFrame) -> None:
        self._doomed[table] = delete_keys
        if table == self._root:
            self._gone[table] = delete_keys
        elif TABLES[table].dependants:
            self._gone[table] = materialize(
                self.removed(table).select(*TABLES[table].key, "target")
            )
        for foreign_key in TABLES[table].dependants:
            if foreign_key.on_delete == CASCADE:
                self._cascade(foreign_key.child, self._vanishing(foreign_key))

    def _vanishing(self, foreign_key: ForeignKey) -> DataFrame:
        """Return the deleted parent keys, renamed to the foreign key columns, with their ``target``."""
        return self._gone[foreign_key.parent].toDF(*foreign_key.columns, "target")

    def _reached(self, on_delete: str) -> list[ForeignKey]:
        return [
            key
            for table in self._doomed
            for key in TABLES[table].dependants
            if key.on_delete == on_delete
        ]

    def removed(self, table: str) -> DataFrame:
        """Return the rows to delete from a table in the cascade."""
        delete_keys = self._doomed[table]
        return sparse_lookup_join(
            self._store[table], delete_keys, delete_keys.columns[:-1]
        )

    def blockers(self) -> dict[ForeignKey, DataFrame]:
        """Return, per foreign key, the rows that block the delete directly or through a cascade."""
        return {
            key: sparse_lookup_join(
                self._store[key.child], self._vanishing(key), key.columns
            )
            for key in self._reached(BLOCK)
        }

    def cleared(self) -> dict[ForeignKey, DataFrame]:
        """Return the remaining rows whose foreign key will be set to null, with their original values."""
        return {
            key: sparse_lookup_join(
                self._survivors(key.child, self._store[key.child]),
                self._vanishing(key),
                key.columns,
            )
            for key in self._reached(SET_NULL)
        }

    def _survivors(self, table: str, df: DataFrame) -> DataFrame:
        if table not in self._doomed:
            return df
        delete_keys = self._doomed[table]
        return sparse_lookup_join(
            df, delete_keys, delete_keys.columns[:-1], "left_anti"
        )

    def apply_to(self, table: str, df: DataFrame) -> DataFrame:
        """Apply the delete to the given rows of ``table``. ``df`` may include columns not declared in the model."""
        return self.with_references_cleared(table, self._survivors(table, df)).select(
            *df.columns
        )

    def with_references_cleared(self, table: str, df: DataFrame) -> DataFrame:
        """Apply ON DELETE SET NULL to the foreign keys in ``df`` that reference deleted rows."""
        result = df
        for foreign_key in self._reached(SET_NULL):
            if foreign_key.child == table:
                deleted_parent_keys = self._vanishing(foreign_key).select(
                    *foreign_key.columns, lit(True).alias("_cleared")
                )
                flagged_df = sparse_lookup_join(
                    result, deleted_parent_keys, foreign_key.columns, "left"
                )
                updates = {
                    column: when(col("_cleared").isNull(), col(column))
                    for column in foreign_key.columns
                }
                result = flagged_df.withColumns(updates).drop("_cleared")
        return result.select(*df.columns)

    def changed_tables(self) -> dict[str, DataFrame]:
        """Return the updated version of every table the delete can affect. Does not check for blocking rows."""
        table_names = dict.fromkeys(
            [*self._doomed, *(key.child for key in self._reached(SET_NULL))]
        )
        return {name: self.apply_to(name, self._store[name]) for name in table_names}
