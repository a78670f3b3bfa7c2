"""Store the model as managed tables in a Spark catalog namespace for SQL access."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict
from hashlib import sha256
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from ocellus.model import TABLES, Table, dependency_levels
from ocellus.operators.joins import disable_broadcast, prefilter_keys
from ocellus.operators.relational import union_by_name
from ocellus.session import run_concurrently
from ocellus.sources.exports import LazyTables, Tables
from ocellus.sources.files import Folder
from ocellus.sources.literals import literal_rows
from ocellus.sources.warehouse import UNPARTITIONED, Warehouse, Write

# Child tables are dropped before their parents.
DROP_ORDER = (
    "supplies_details",
    "supplies",
    "buys_details",
    "buys",
    "sells_details",
    "sells",
    "warranty",
    "prescription",
    "product",
    "optometrist",
    "customer",
    "supplier",
    "employee",
    "person_contact",
    "person",
)

CONSTRAINTS_PROPERTY = "ocellus.constraints"

# Namespace subfolder with an empty marker file for each table folder created by create_tables.
_CREATED_MARKER = "_created"

_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, ordinal int, data_type string, max_length int, "
    "in_key boolean, parent_table string, on_delete string"
)


class IncompleteDropError(RuntimeError):
    """Raised when a drop leaves orphaned data. ``folders`` lists the remaining model table folders."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            f"The catalog no longer manages these folders. Remove them and run again: {folders}"
        )
        self.folders = folders


class Namespace:
    """A catalog namespace. ``location`` is ignored if the namespace already exists."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"Not a valid namespace name: {name!r}")
        self.spark = spark
        self.name = name
        self._location = location

    def qualified(self, table: str) -> str:
        return f"{self.name}.{table}"

    def create_tables(self, names: Collection[str] = TABLES) -> None:
        """Create any missing model tables, parents first, without modifying existing rows.

        Keys and maximum string lengths are stored in a table property, which ``constraints`` reads.
        """
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} {_location_clause(self._location)}"
        )
        root = self._home()
        for table in (
            table
            for level in dependency_levels()
            for table in level
            if table.name in names
        ):
            # Without a metastore, table metadata is lost between sessions. Register existing files as external tables.
            existing_path = (
                root.absolute(table.name) if root.exists(table.name) else None
            )
            if not (
                existing_path
                or self.has_table(table.name)
                or root.exists(f"{_CREATED_MARKER}/{table.name}")
            ):
                root.create_text(f"{_CREATED_MARKER}/{table.name}", "")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(table.name)} ({table.schema}) USING parquet "
                f"{_location_clause(existing_path)} "
                f"TBLPROPERTIES ('{CONSTRAINTS_PROPERTY}' = {_quote_literal(json.dumps(_serialize_constraints(table)))})"
            )

    def tables(self) -> Tables:
        """Return the model tables, loaded lazily from the catalog."""
        return LazyTables(TABLES, lambda name: self.spark.table(self.qualified(name)))

    def fill(self, store: Tables) -> None:
        """Load ``store`` into the catalog tables, creating them if needed.

        Safe to retry after an interruption. Never deletes rows: raises ``ValueError`` if any are not in ``store``.
        """
        self.create_tables()
        existing = self.tables()
        if not all(
            run_concurrently(
                self.spark,
                lambda name: existing[name].subtract(store[name]).isEmpty(),
                TABLES,
            )
        ):
            raise ValueError(
                f"The namespace {self.name} holds other rows. Drop its tables or use another one."
            )
        self.add_missing(store)

    def add_missing(self, store: Tables) -> None:
        """Insert rows from ``store`` whose keys are not in the target tables, parents first."""

        def insert_missing_rows(table: Table) -> None:
            source_df = store[table.name]
            existing_keys = prefilter_keys(
                self.tables()[table.name], source_df, table.key
            )
            missing_df = source_df.join(
                disable_broadcast(existing_keys), table.key, "left_anti"
            )
            missing_df.select(*table.columns).write.insertInto(
                self.qualified(table.name)
            )

        for level in dependency_levels():
            run_concurrently(self.spark, insert_missing_rows, level)

    def drop_tables(self) -> list[str]:
        """Drop and purge the model tables, children first, and return the names of the dropped tables.

        Tables with matching names that were not created by ``create_tables`` are skipped.
        The catalog deletes the data files. Without a metastore, it has no record of tables from earlier
        applications; their folders are left in place and reported in an ``IncompleteDropError``.
        """
        dropped = []
        for name in DROP_ORDER:
            if self.has_table(name) and self.constraints(name):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)} PURGE")
                dropped.append(name)
        if orphaned_folders := self.unmanaged_folders():
            raise IncompleteDropError(orphaned_folders)
        return dropped

    def unmanaged_folders(self) -> list[str]:
        """Return folders created by ``create_tables``, in any application, whose tables are not in the catalog."""
        root = self._home()
        return [
            root.absolute(name)
            for name in root.names(_CREATED_MARKER)
            if root.exists(name) and not self.has_table(name)
        ]

    def _home(self) -> Folder:
        if self.spark.catalog.databaseExists(self.name):
            return Folder(
                self.spark,
                unquote(self.spark.catalog.getDatabase(self.name).locationUri),
            )
        default_location = (
            f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{self.name.lower()}.db"
        )
        return Folder(self.spark, self._location or default_location)

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def location_of(self, table: str) -> str:
        return self._metadata(table)["location"]

    def constraints(self, table: str) -> dict[str, Any]:
        """Return the primary key, foreign keys and maximum string lengths stored for a table."""
        return json.loads(
            self._metadata(table)
            .get("table_properties", {})
            .get(CONSTRAINTS_PROPERTY, "{}")
        )

    def describe(self) -> DataFrame:
        """Return one row of catalog metadata per model table column, including the table's row count."""
        columns_df = literal_rows(
            self.spark,
            _DESCRIPTION_SCHEMA,
            [row for name in TABLES for row in self._columns(name)],
        )
        rows_df = union_by_name(
            self.spark.table(self.qualified(name)).select(lit(name).alias("table_name"))
            for name in TABLES
        )
        joined_df = columns_df.join(
            rows_df.groupBy("table_name").count(), "table_name", "left"
        )
        return joined_df.select(
            *columns_df.columns, coalesce("count", lit(0)).alias("table_rows")
        )

    def _metadata(self, table: str) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified(table)} AS JSON"
            ).first()[0]
        )

    def _columns(self, table: str) -> list[tuple]:
        constraints = self.constraints(table)
        references_by_column = {
            column: (foreign_key["parent"], foreign_key["on_delete"])
            for foreign_key in constraints["foreign_keys"]
            for column in foreign_key["columns"]
        }
        return [
            (
                table,
                column,
                ordinal,
                data_type,
                constraints["max_lengths"].get(column),
                column in constraints["primary_key"],
                *references_by_column.get(column, (None, None)),
            )
            for ordinal, (column, data_type) in enumerate(
                self.spark.table(self.qualified(table)).dtypes, start=1
            )
        ]


class CatalogWarehouse(Warehouse):
    """A warehouse that writes model tables as managed tables in a namespace under its root.

    A managed table has a single storage location, so each namespace holds one version of the model.
    The default namespace name is derived from the root.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.use(namespace or f"store_{sha256(self.root.encode()).hexdigest()[:12]}")

    def use(self, namespace: str) -> None:
        """Set the target namespace for subsequent writes. It must be new or located under the root."""
        if self.spark.catalog.databaseExists(namespace):
            location = Folder(
                self.spark, self.spark.catalog.getDatabase(namespace).locationUri
            )
            if location.absolute() != self._folder.absolute(namespace):
                raise ValueError(
                    f"The namespace {namespace} already exists outside {self.root}."
                )
        self.namespace = Namespace(
            self.spark, namespace, self._folder.absolute(namespace)
        )

    def _write(self, name: str, write: Write) -> dict[str, str]:
        if name not in TABLES:
            return super()._write(name, write)
        folder = f"{self.namespace.name}/{name}"
        if f"{self.root}/{folder}" in self.folders(name):
            raise ValueError(
                f"{self.namespace.qualified(name)} is already published; use another namespace."
            )
        self.namespace.create_tables([name])
        df = write.rows
        if self._folder.names(folder):
            # Skip rows already written by an earlier attempt that stopped before publishing.
            df = df.join(
                self.spark.table(self.namespace.qualified(name)),
                TABLES[name].key,
                "left_anti",
            )
        df.select(*TABLES[name].columns).write.insertInto(
            self.namespace.qualified(name)
        )
        return {UNPARTITIONED: folder}


def _serialize_constraints(table: Table) -> dict[str, Any]:
    return {
        "primary_key": table.key,
        "foreign_keys": [asdict(key) for key in table.foreign_keys],
        "max_lengths": {
            field.name: field.max_length for field in table.fields if field.max_length
        },
    }


def _location_clause(location: str | None) -> str:
    return f"LOCATION {_quote_literal(location)}" if location else ""


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
