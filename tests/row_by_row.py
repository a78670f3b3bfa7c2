"""Row-by-row reference implementation of the load, import and change rules, used to verify the set-based jobs."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction

from ocellus.changes.statements import DELETE_KEYS
from ocellus.model import BLOCK, CASCADE, SET_NULL, TABLES, Field, ForeignKey
from tests.datasets import Rows


class ReferenceDatabase:
    """In-memory database that stores each of the fifteen tables as a dict of rows by primary key."""

    def __init__(self) -> None:
        self.tables: dict[str, dict[tuple, dict]] = {
            table_name: {} for table_name in TABLES
        }

    def rows(self, table_name: str) -> list[tuple]:
        return [
            tuple(row.get(column) for column in TABLES[table_name].columns)
            for row in self.tables[table_name].values()
        ]

    def _dangles(self, row: dict, foreign_key: ForeignKey) -> bool:
        parent_key = _values(row, foreign_key.columns)
        return (
            None not in parent_key and parent_key not in self.tables[foreign_key.parent]
        )

    def load(self, raw_rows: list[dict]) -> dict[int, str]:
        """Load raw rows and return their outcomes, keyed by row number."""
        outcomes = {}
        for raw_row in sorted(raw_rows, key=lambda raw_row: raw_row["row_no"]):
            outcomes[raw_row["row_no"]] = self._admit(raw_row)
        while orphans := [
            (table_name, key)
            for table_name, rows in self.tables.items()
            for key, row in rows.items()
            if any(
                self._dangles(row, foreign_key)
                for foreign_key in TABLES[table_name].foreign_keys
            )
        ]:
            for table_name, key in orphans:
                outcomes[self.tables[table_name].pop(key)["row_no"]] = "orphan"
        return outcomes

    def _admit(self, raw_row: dict) -> str:
        table = TABLES.get(raw_row["table_name"].lower())
        if table is None or len(raw_row["fields"]) != len(table.fields):
            return "bad_shape"
        try:
            row = {
                field.name: _convert(text, field)
                for text, field in zip(raw_row["fields"], table.fields)
            }
        except ValueError:
            return "bad_value"
        key = _values(row, table.key)
        if None in key:
            return "null_key"
        if key in self.tables[table.name]:
            return "duplicate_key"
        self.tables[table.name][key] = {**row, "row_no": raw_row["row_no"]}
        return "loaded"

    def import_exports(self, exports: Rows) -> dict[str, Counter]:
        """Import the exports and return row counts by outcome for each table."""
        counts_by_table = {}
        for table_name, table in TABLES.items():
            counts = counts_by_table[table_name] = Counter()
            seen_keys = set()
            for row in _get_export_rows(exports, table_name):
                key = _values(row, table.key)
                counts["source"] += 1
                if None in key:
                    counts["null_key"] += 1
                elif key in seen_keys:
                    counts["repeat"] += 1
                elif any(
                    self._dangles(row, fk)
                    for fk in table.foreign_keys
                    if fk.on_delete != SET_NULL
                ):
                    counts["orphan"] += 1
                else:
                    counts["stored"] += 1
                    self.tables[table_name][key] = dict(row)
                seen_keys.add(key)
            for row in self.tables[table_name].values():
                for foreign_key in table.foreign_keys:
                    if self._dangles(row, foreign_key):
                        row.update(dict.fromkeys(foreign_key.columns))
                        counts["cleared"] += 1
        return counts_by_table

    def run(self, change_log: list[dict], kinds: tuple[str, ...]) -> list[tuple]:
        """Run the deduplicated statements of the given kinds in change_id order and return their outcomes."""
        statements = {
            row["change_id"]: row for row in change_log if row["kind"] in kinds
        }
        return [
            (change_id, row["kind"], *self._execute(row))
            for change_id, row in sorted(statements.items())
        ]

    def _execute(self, statement: dict) -> tuple[str, int]:
        kind = statement["kind"]
        quantity_out_of_range = abs(statement["quantity"] or 0) > 99999
        buys_key = {
            "cust_person_id": statement["person_id"],
            "product_id": statement["product_id"],
        }
        if kind == "insert_buys":
            return self._insert("buys", buys_key)
        if kind == "insert_purchase":
            if quantity_out_of_range or len(statement["payment_method"] or "") > 50:
                return "bad_value", 0
            string_values = {
                column: statement[column] or None
                for column in ("warr_no", "payment_method")
            }
            return self._insert(
                "buys_details",
                {
                    **statement,
                    **buys_key,
                    **string_values,
                    "total_sale_value": statement["amount"],
                },
            )
        if kind == "set_size":
            too_long = len(statement["size_mm"] or "") > 50
            return (
                ("bad_value", 0)
                if too_long
                else self._update(
                    "product", statement, size_mm=statement["size_mm"] or None
                )
            )
        if kind == "set_price":
            return self._update("product", statement, price=statement["amount"])
        if kind == "set_delivery_quantity":
            return (
                ("bad_value", 0)
                if quantity_out_of_range
                else self._update(
                    "supplies_details", statement, quantity=statement["quantity"]
                )
            )
        if kind == "delete_staff_sales":
            keys = [
                key
                for key in self.tables["sells_details"]
                if key[0] == statement["person_id"]
            ]
            return "applied", sum(self._delete("sells_details", key)[1] for key in keys)
        table_name = kind.removeprefix("delete_")
        return self._delete(table_name, _values(statement, DELETE_KEYS[table_name]))

    def _insert(self, table_name: str, row: dict) -> tuple[str, int]:
        key = _values(row, TABLES[table_name].key)
        if None in key:
            return "null_key", 0
        if key in self.tables[table_name]:
            return "duplicate_key", 0
        if any(
            self._dangles(row, foreign_key)
            for foreign_key in TABLES[table_name].foreign_keys
        ):
            return "orphan", 0
        self.tables[table_name][key] = row
        return "applied", 1

    def _update(self, table_name: str, statement: dict, **values) -> tuple[str, int]:
        matched_rows = [
            row
            for row in self.tables[table_name].values()
            if row["product_id"] == statement["product_id"]
        ]
        for row in matched_rows:
            row.update(values)
        return "applied", len(matched_rows)

    def _delete(self, table_name: str, key: tuple) -> tuple[str, int]:
        if key not in self.tables[table_name]:
            return "applied", 0
        to_delete, to_set_null = [(table_name, key)], []
        for parent, parent_key in to_delete:
            for foreign_key in TABLES[parent].dependants:
                for child_key, row in self.tables[foreign_key.child].items():
                    if _values(row, foreign_key.columns) != parent_key:
                        continue
                    if foreign_key.on_delete == BLOCK:
                        return "blocked", 0
                    if foreign_key.on_delete == CASCADE:
                        to_delete.append((foreign_key.child, child_key))
                    else:
                        to_set_null.append((row, foreign_key))
        for target_table, target_key in to_delete:
            del self.tables[target_table][target_key]
        for row, foreign_key in to_set_null:
            row.update(dict.fromkeys(foreign_key.columns))
        return "applied", 1


def _values(row: dict, columns) -> tuple:
    return tuple(row.get(column) for column in columns)


def _convert(text: str | None, field: Field):
    if not text:
        return None
    if field.data_type == "string":
        if len(text) > (field.max_length or len(text)):
            raise ValueError(text)
        return text
    if field.data_type == "date":
        if not re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
            raise ValueError(text)
        return date.fromisoformat(text)
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII):
        raise ValueError(text)
    magnitude = int(abs(Fraction(text)) * 10**field.scale + Fraction(1, 2))
    if magnitude >= 10**field.digits:
        raise ValueError(text)
    unscaled_value = -magnitude if text.startswith("-") else magnitude
    return (
        Decimal(unscaled_value).scaleb(-field.scale) if field.scale else unscaled_value
    )


def _get_export_rows(exports: Rows, table_name: str) -> list[dict]:
    """Return a model table's exported rows, ordered so that the row to keep comes first among duplicate keys."""
    key_column = TABLES[table_name].key[0]
    if table_name.endswith("_details"):
        return sorted(
            exports[table_name], key=lambda row: row["received_at"], reverse=True
        )
    if table_name in ("sells", "buys", "supplies"):
        source_column = "supplier_id" if table_name == "supplies" else "person_id"
        return [
            {**row, key_column: row[source_column]}
            for row in exports["product_links"]
            if row["link"] == table_name
        ]
    if table_name == "person_contact":
        return [
            {**row, **(contact or {})}
            for row in exports["persons"]
            for contact in row["contacts"] or []
        ]
    if table_name == "customer":
        return [
            {**row, key_column: row["person_id"]}
            for row in exports["persons"]
            if row["is_customer"]
        ]
    if table_name == "optometrist":
        return [
            {**row, key_column: row["emp_person_id"]}
            for row in exports["employees"]
            if row["is_optometrist"]
        ]
    return exports["warranties" if table_name == "warranty" else f"{table_name}s"]
