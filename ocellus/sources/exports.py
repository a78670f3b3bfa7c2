"""Read the retail chain's exports and raw inputs, and expose the model tables as views over them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from ocellus.model import LINK_DETAIL_TABLES, TABLES

Tables = Mapping[str, DataFrame]

# Job input: the path to the exports folder, or already loaded tables.
Source = str | Tables

SCHEMAS = {
    "persons": (
        f"{TABLES['person'].schema}, is_customer boolean, cust_id string, "
        "contacts array<struct<phone: string, email: string>>"
    ),
    "employees": (
        f"{TABLES['employee'].schema}, is_optometrist boolean, opt_emp_id string, opt_id string, license_no string"
    ),
    "products": TABLES["product"].schema,
    "suppliers": TABLES["supplier"].schema,
    "warranties": TABLES["warranty"].schema,
    "prescriptions": TABLES["prescription"].schema,
    "product_links": "product_id bigint, link string, person_id bigint, supplier_id bigint",
    **{
        name: f"{TABLES[name].schema}, received_at timestamp_ntz"
        for name in LINK_DETAIL_TABLES.values()
    },
    "load_rows": "row_no bigint, table_name string, fields array<string>",
    "change_log": (
        "change_id bigint, changed_at timestamp_ntz, kind string, person_id bigint, supplier_id bigint, "
        "product_id bigint, buy_date date, warr_no string, payment_method string, amount decimal(10,2), "
        "quantity int, size_mm string"
    ),
}

# The party ID column in product_links and change_log for each link type.
LINK_PARTY_COLUMNS = {
    "sells": "person_id",
    "buys": "person_id",
    "supplies": "supplier_id",
}

# Model tables whose rows map one-to-one to an export's rows.
EXPORT_BY_TABLE = {
    "person": "persons",
    "employee": "employees",
    "product": "products",
    "supplier": "suppliers",
    "warranty": "warranties",
    "prescription": "prescriptions",
    **{name: name for name in LINK_DETAIL_TABLES.values()},
}


class LazyTables(Tables):
    """Tables loaded on first access, so that a job lists only the files it reads."""

    def __init__(
        self, names: Collection[str], open_table: Callable[[str], DataFrame]
    ) -> None:
        self._names = names
        self._open = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class ModelView(LazyTables):
    """Raw ``exports`` projected onto the model schema. May contain duplicate keys and orphaned rows."""

    def __init__(self, exports: Tables) -> None:
        super().__init__(
            TABLES,
            lambda name: exported_rows(exports, name).select(*TABLES[name].columns),
        )
        self.exports = exports


def open_exports(spark: SparkSession, source: Source) -> Tables:
    """Lazily read each ``<source>/<name>.parquet`` with its declared schema. Loaded tables are returned as is."""
    if isinstance(source, Mapping):
        return source
    return LazyTables(
        SCHEMAS,
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            f"{source}/{name}.parquet"
        ),
    )


def open_store(spark: SparkSession, source: Source) -> Tables:
    """Return the model tables as views over the exports in ``source``. Loaded tables are returned as is."""
    return (
        source
        if isinstance(source, Mapping)
        else ModelView(open_exports(spark, source))
    )


def exported_rows(exports: Tables, name: str) -> DataFrame:
    """Return the source rows for a model table, including any extra export columns."""
    if name in EXPORT_BY_TABLE:
        return exports[EXPORT_BY_TABLE[name]]
    key = TABLES[name].key[0]
    if name in LINK_PARTY_COLUMNS:
        return (
            exports["product_links"]
            .filter(col("link") == name)
            .withColumnRenamed(LINK_PARTY_COLUMNS[name], key)
        )
    if name == "customer":
        return (
            exports["persons"].filter("is_customer").withColumnRenamed("person_id", key)
        )
    if name == "optometrist":
        return (
            exports["employees"]
            .filter("is_optometrist")
            .withColumnRenamed("emp_person_id", key)
        )
    contacts = exports["persons"].select(
        "person_id", posexplode("contacts").alias("entry_no", "contact")
    )
    return contacts.select("person_id", "entry_no", "contact.*")
