"""Schemas for the store's fifteen tables: columns, size limits, primary keys and foreign keys.

Spark does not enforce these constraints on Parquet, so they are declared as metadata from which
the load, validation and update jobs derive their joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from graphlib import TopologicalSorter

CASCADE = "cascade"
SET_NULL = "set_null"
BLOCK = "block"


@dataclass(frozen=True)
class Field:
    """A column definition. Strings may have a ``max_length``; numbers have a precision (``digits``) and ``scale``."""

    name: str
    data_type: str
    max_length: int | None = None
    digits: int | None = None
    scale: int = 0


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``columns`` of ``child`` to the primary key of ``parent``. Null values are always valid."""

    child: str
    columns: tuple[str, ...]
    parent: str
    on_delete: str


@dataclass(frozen=True)
class Table:
    """A table whose first ``key_size`` fields form its primary key."""

    name: str
    fields: tuple[Field, ...]
    key_size: int

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [key for key in FOREIGN_KEYS if key.child == self.name]

    @property
    def dependants(self) -> list[ForeignKey]:
        """The foreign keys that reference this table."""
        return [key for key in FOREIGN_KEYS if key.parent == self.name]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _id(name: str) -> Field:
    return Field(name, "bigint", digits=10)


def _quantity_field(name: str) -> Field:
    return Field(name, "int", digits=5)


def _money_field(name: str) -> Field:
    return Field(name, "decimal(10,2)", digits=10, scale=2)


def _date_field(name: str) -> Field:
    return Field(name, "date")


def _text_field(name: str, max_length: int | None = None) -> Field:
    return Field(name, "string", max_length=max_length)


def _table(name: str, *fields: Field, key_size: int = 1) -> Table:
    return Table(name, fields, key_size)


# The declared column order is also the field order of raw input rows.
_TABLE_DEFINITIONS = (
    _table(
        "person",
        _id("person_id"),
        _text_field("f_name", 100),
        _text_field("l_name", 100),
        _date_field("dob"),
        _text_field("gender", 10),
        _text_field("street", 255),
        _text_field("city", 100),
        _text_field("state", 100),
        _text_field("zip", 20),
    ),
    _table(
        "supplier",
        _id("supplier_id"),
        _text_field("name", 255),
        _text_field("email", 255),
        _text_field("phone", 20),
    ),
    _table(
        "product",
        _id("product_id"),
        _text_field("model", 100),
        _text_field("brand", 100),
        _text_field("size_mm", 50),
        _money_field("price"),
        _text_field("category", 100),
        _text_field("color", 50),
        _text_field("material", 100),
        _text_field("lenstype", 100),
    ),
    _table(
        "warranty",
        _text_field("warr_no", 100),
        _text_field("period", 100),
        _text_field("status", 50),
        _text_field("coverage_details"),
        _money_field("refund_amt"),
    ),
    _table(
        "person_contact",
        _id("person_id"),
        _text_field("phone", 20),
        _text_field("email", 255),
        key_size=2,
    ),
    _table(
        "employee",
        _id("emp_person_id"),
        _text_field("emp_id", 50),
        _text_field("position", 100),
        _money_field("salary"),
        _date_field("hire_date"),
        _money_field("sales_target"),
        _id("supervisor_emp_person_id"),
    ),
    _table("customer", _id("cust_person_id"), _text_field("cust_id", 50)),
    _table(
        "optometrist",
        _id("opti_emp_person_id"),
        _text_field("opt_emp_id", 50),
        _text_field("opt_id", 50),
        _text_field("license_no", 100),
    ),
    _table("sells", _id("emp_person_id"), _id("product_id"), key_size=2),
    _table("buys", _id("cust_person_id"), _id("product_id"), key_size=2),
    _table("supplies", _id("supplier_id"), _id("product_id"), key_size=2),
    _table(
        "sells_details",
        _id("emp_person_id"),
        _id("product_id"),
        _date_field("date_sold"),
        _quantity_field("quantity"),
        key_size=3,
    ),
    _table(
        "buys_details",
        _id("cust_person_id"),
        _id("product_id"),
        _date_field("buy_date"),
        _text_field("warr_no", 100),
        _text_field("payment_method", 50),
        _money_field("total_sale_value"),
        _quantity_field("quantity"),
        key_size=3,
    ),
    _table(
        "supplies_details",
        _id("supplier_id"),
        _id("product_id"),
        _date_field("supply_date"),
        _quantity_field("quantity"),
        _money_field("unit_cost"),
        key_size=3,
    ),
    _table(
        "prescription",
        _id("prescription_id"),
        _id("opti_emp_person_id"),
        _id("cust_person_id"),
        _date_field("issue_date"),
        _text_field("lens_type", 100),
        _text_field("left_details", 100),
        _text_field("right_details", 100),
        _text_field("opt_emp_id", 50),
        _text_field("opt_id", 50),
    ),
)

TABLES = {table.name: table for table in _TABLE_DEFINITIONS}

FOREIGN_KEYS = (
    ForeignKey("person_contact", ("person_id",), "person", CASCADE),
    ForeignKey("employee", ("emp_person_id",), "person", CASCADE),
    ForeignKey("employee", ("supervisor_emp_person_id",), "employee", SET_NULL),
    ForeignKey("customer", ("cust_person_id",), "person", CASCADE),
    ForeignKey("optometrist", ("opti_emp_person_id",), "employee", CASCADE),
    ForeignKey("sells", ("emp_person_id",), "employee", BLOCK),
    ForeignKey("sells", ("product_id",), "product", BLOCK),
    ForeignKey("buys", ("cust_person_id",), "customer", BLOCK),
    ForeignKey("buys", ("product_id",), "product", BLOCK),
    ForeignKey("supplies", ("supplier_id",), "supplier", BLOCK),
    ForeignKey("supplies", ("product_id",), "product", BLOCK),
    ForeignKey("sells_details", ("emp_person_id", "product_id"), "sells", CASCADE),
    ForeignKey("buys_details", ("cust_person_id", "product_id"), "buys", CASCADE),
    ForeignKey("buys_details", ("warr_no",), "warranty", SET_NULL),
    ForeignKey("supplies_details", ("supplier_id", "product_id"), "supplies", CASCADE),
    ForeignKey("prescription", ("opti_emp_person_id",), "optometrist", SET_NULL),
    ForeignKey("prescription", ("cust_person_id",), "customer", CASCADE),
)

# Maps each party-product link table to its detail table of dated transactions.
LINK_DETAIL_TABLES = {
    "sells": "sells_details",
    "buys": "buys_details",
    "supplies": "supplies_details",
}


def dependency_levels() -> list[list[Table]]:
    """Group the tables by dependency level, parents first. Tables in the same level are independent."""
    sorter = TopologicalSorter(
        {
            name: {key.parent for key in table.foreign_keys} - {name}
            for name, table in TABLES.items()
        }
    )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([table for name, table in TABLES.items() if name in ready])
        sorter.done(*ready)
    return levels
