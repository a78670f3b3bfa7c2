"""Test export datasets. All names, contacts and invalid values are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ocellus.changes.statements import ALL_KINDS
from ocellus.model import TABLES, Field
from ocellus.sources.exports import SCHEMAS

Rows = dict[str, list[dict]]

RECEIVED_AT = datetime(2024, 6, 1)


def write_exports(export_dir: Path, tables: Rows) -> str:
    for name, schema_ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema_ddl))
        )
        pq.write_table(table, export_dir / f"{name}.parquet")
    return str(export_dir)


def read_exports(export_dir: str) -> Rows:
    return {
        name: pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def make_purchase(
    customer: int, product: int, day: str, quantity: int | None = 1, **overrides
) -> dict:
    key = {
        "cust_person_id": customer,
        "product_id": product,
        "buy_date": date.fromisoformat(day),
    }
    return {**key, "quantity": quantity, "received_at": RECEIVED_AT, **overrides}


def make_staff_sale(
    employee: int, product: int, day: str, quantity: int | None = 1
) -> dict:
    key = {
        "emp_person_id": employee,
        "product_id": product,
        "date_sold": date.fromisoformat(day),
    }
    return {**key, "quantity": quantity, "received_at": RECEIVED_AT}


def make_delivery(
    supplier: int, product: int, day: str, quantity: int | None = 1, unit_cost=None
) -> dict:
    key = {
        "supplier_id": supplier,
        "product_id": product,
        "supply_date": date.fromisoformat(day),
    }
    return {
        **key,
        "quantity": quantity,
        "unit_cost": unit_cost,
        "received_at": RECEIVED_AT,
    }


def product(product_id: int, **overrides) -> dict:
    return {"product_id": product_id, **overrides}


def customer(person_id: int, **overrides) -> dict:
    return {"person_id": person_id, "is_customer": True, **overrides}


def employee(person_id: int, **overrides) -> dict:
    return {"emp_person_id": person_id, "is_optometrist": False, **overrides}


def link(link_type: str, party_id: int, product_id: int) -> dict:
    return {
        "link": link_type,
        "supplier_id" if link_type == "supplies" else "person_id": party_id,
        "product_id": product_id,
    }


def make_change_log(*statements: tuple[str, dict]) -> list[dict]:
    """Build a change log from ``(kind, arguments)`` pairs in execution order, with IDs starting at 1."""
    return [
        {
            "change_id": change_id,
            "changed_at": datetime(2025, 4, 1),
            "kind": kind,
            **arguments,
        }
        for change_id, (kind, arguments) in enumerate(statements, start=1)
    ]


def generate_messy_exports(seed: int) -> Rows:
    """Generate small exports that meet only the source guarantees, with many nulls, ties, duplicates and hot keys."""
    return _MessyDataGenerator(seed).exports()


class _MessyDataGenerator(Random):
    PERSONS, EMPLOYEES, PRODUCTS, SUPPLIERS, WARRANTIES = 70, 30, 24, 8, 25

    DAYS = [
        date.fromisoformat(day) + timedelta(days=offset)
        for day in (
            "2021-12-31",
            "2023-01-15",
            "2024-01-30",
            "2024-02-29",
            "2024-09-30",
            "2024-12-31",
        )
        for offset in (0, 1, 14, 15, 16, 17, 30, 31)
    ]
    BIRTHS = "1984-01-15 1984-01-16 1995-01-15 1995-01-16 1984-02-29 1900-01-01 2030-01-01".split()
    NAMES = ["Ana", "ANA", "Anna", "Åna", "An", "Hanna", "", " "]
    READINGS = [
        "SPH -4.25 CYL -0.25 AXIS 70",
        "sph+1.50cyl 0.75",
        "SPH 1,25 SPH  02.005",
        "CYL -1.00",
        "SPH 123.00",
        "SPH\t1.00",
        "ſph 1.00",
    ]
    PERIODS = [
        "12 months",
        "2 years",
        "lifetime",
        " 06 months",
        "0",
        "1 or 2",
        "12345 days",
        "1234567890",
        "٣ months",
    ]
    TERMS = [
        "",
        " padded ",
        'say "no"',
        '""',
        "a,b",
        "one\r\ntwo\rthree\n",
        "back\\slash\\",
        "\\N",
        "null",
        "#é😀\t",
    ]
    NUMBERS = "1.5 -0.5 +3 99999.4 99999.5 99999999.994 99999999.995 9999999999.5 1e3 1. .5 ١".split()
    DATES = [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "2024-1-1",
        "2024-01-01\n",
    ]

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def one_of(self, *values):
        return self.maybe(self.choice(values))

    def some_id(self, max_known_id: int) -> int:
        """Return a skewed random ID: 1 about a third of the time, and occasionally an unknown ID."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_known_id + 2)

    def money(self) -> Decimal | None:
        return self.one_of(
            *map(Decimal, ["0", "10", "10", "19.99", "250", "1999.5", "-5.25"])
        )

    def warranty_no(self) -> str | None:
        return self.maybe(
            self.choice("WWWWWw") + str(self.some_id(self.WARRANTIES)), 0.4
        )

    def exports(self) -> Rows:
        details = {
            "buys_details": self.feed("buys_details", 700, self.PERSONS - 15),
            "sells_details": self.feed("sells_details", 300, self.EMPLOYEES - 8),
            "supplies_details": self.feed("supplies_details", 200, self.SUPPLIERS - 3),
        }
        links = [
            link(
                name.removesuffix("_details"),
                self.maybe(row[TABLES[name].key[0]], 0.03),
                row["product_id"],
            )
            for name, rows in details.items()
            for row in self.sample(rows, len(rows) // 3)
        ]
        return {
            **details,
            "persons": [
                self.person(person_id)
                for person_id in range(1, self.PERSONS + 1)
                if person_id != 7
            ],
            "employees": [
                self.employee(person_id)
                for person_id in range(1, self.EMPLOYEES + 1)
                if person_id != 5
            ],
            "products": [
                self.product(product_id)
                for product_id in range(1, self.PRODUCTS + 1)
                if product_id != 6
            ],
            "suppliers": [
                {"supplier_id": n, "name": self.one_of(*"AB")}
                for n in range(1, self.SUPPLIERS)
                if n != 3
            ],
            "warranties": [
                self.warranty(warranty_id)
                for warranty_id in range(1, self.WARRANTIES + 1)
            ],
            "prescriptions": [
                self.prescription(prescription_id) for prescription_id in range(1, 200)
            ],
            "product_links": [*links, link("rents", 1, 1)],
            "load_rows": [self.load_row(row_no) for row_no in range(1, 1200)],
            "change_log": self.change_log(links, details["buys_details"]),
        }

    def feed(self, table_name: str, num_rows: int, num_parties: int) -> list[dict]:
        rows = {}
        for _ in range(num_rows):
            key = (
                self.some_id(num_parties),
                self.some_id(self.PRODUCTS - 8),
                self.choice(self.DAYS),
            )
            delay = timedelta(hours=self.choice([-3, 26, 191, 192, 900]))
            received_at = datetime.combine(key[2], datetime.min.time()) + delay
            rows[key, received_at] = {
                **dict(zip(TABLES[table_name].key, key)),
                "received_at": received_at,
                "quantity": self.one_of(1, 1, 1, 2, 3, 0, -1, 1500),
                "warr_no": self.warranty_no(),
                "payment_method": self.one_of(
                    "Cash", "cash", " Cash ", "Card", "", "  ", "\tCard"
                ),
                "total_sale_value": self.money(),
                "unit_cost": self.one_of(*map(Decimal, ["0", "1", "8", "7.77"])),
            }
        return self.with_repeats(list(rows.values()))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def person(self, person_id: int) -> dict:
        def make_contact() -> dict | None:
            contact_id = self.randint(1, 120)
            phone = self.one_of(
                f"555-{contact_id}", f"(555) {contact_id}", "000-000-0000", ""
            )
            return self.maybe(
                {
                    "phone": phone,
                    "email": self.one_of(
                        f"a{contact_id}@x.test", f" A{contact_id}@X.test", "none"
                    ),
                }
            )

        return {
            "person_id": person_id,
            "f_name": self.one_of(*self.NAMES),
            "l_name": self.one_of("Lee", "Lea", "Leigh"),
            "dob": self.one_of(*map(date.fromisoformat, self.BIRTHS)),
            "street": self.one_of("1 Elm", "2 Oak"),
            "city": self.one_of("Ash", "Birch"),
            "state": self.one_of("North", "South"),
            "zip": self.one_of("001", "002"),
            "is_customer": person_id == 1 or self.random() < 0.85,
            "contacts": self.maybe([make_contact() for _ in range(self.randint(0, 4))]),
        }

    def employee(self, person_id: int) -> dict:
        return {
            "emp_person_id": person_id,
            "emp_id": self.maybe(f"E{person_id}"),
            "salary": self.money(),
            "hire_date": self.one_of(
                date(2020, 1, 1), date(2020, 1, 1), date(2024, 3, 1)
            ),
            "sales_target": self.money(),
            "supervisor_emp_person_id": self.maybe(
                self.randint(max(person_id - 3, 1), person_id + 1)
            ),
            "is_optometrist": self.random() < 0.5,
            "opt_emp_id": self.one_of("O1", "o1"),
            "opt_id": self.one_of("R1", "R1 "),
        }

    def product(self, product_id: int) -> dict:
        return {
            "product_id": product_id,
            "model": self.one_of("Round", "round", "Square", "Éclair", "Pilot"),
            "brand": (
                "Quorvane"
                if product_id < 3
                else self.one_of("Alpha", "alpha", "Beta", "Quorvane ", "Ørn", "")
            ),
            "size_mm": self.one_of("48", "M"),
            "price": self.money(),
            "category": self.one_of(
                "Sunglasses", "Kids SUNGLASSES", "Sun Glasses", "Frames"
            ),
            "material": self.one_of("Steel", "Wood"),
        }

    def warranty(self, warranty_id: int) -> dict:
        return {
            "warr_no": f"W{warranty_id}",
            "period": self.one_of(*self.PERIODS),
            "status": self.one_of(
                "Active", "active", "Claimed", " CLAIMED ", "\tclaimed", ""
            ),
            "coverage_details": self.maybe(self.TERMS[warranty_id % len(self.TERMS)]),
            "refund_amt": self.money(),
        }

    def prescription(self, prescription_id: int) -> dict:
        return {
            "prescription_id": prescription_id,
            "opti_emp_person_id": self.maybe(self.some_id(self.EMPLOYEES)),
            "cust_person_id": self.maybe(self.some_id(self.PERSONS)),
            "issue_date": self.one_of(*self.DAYS),
            "left_details": self.one_of(*self.READINGS),
            "right_details": self.one_of(*self.READINGS),
            "opt_emp_id": self.one_of("O1", "o1"),
            "opt_id": self.one_of("R1", "R1 "),
        }

    def load_row(self, row_no: int) -> dict:
        table = self.choice(list(TABLES.values()))
        fields = [
            self.raw_field(field, 60 if table.key_size == 1 else 6)
            for field in table.fields
        ]
        row_fields = self.choices(
            [fields, fields[1:], [*fields, "extra"], []], [40, 1, 1, 1]
        )[0]
        table_name = self.choices(
            [table.name, table.name.upper(), f"{table.name} "], [30, 10, 1]
        )[0]
        return {"row_no": row_no, "table_name": table_name, "fields": row_fields}

    def raw_field(self, field: Field, max_id: int) -> str | None:
        if self.random() < (0.5 if field.name.startswith("supervisor") else 0.04):
            return self.choice([None, ""])
        use_edge_case = self.random() < 0.06
        if field.data_type == "date":
            return self.choice(
                self.DATES if use_edge_case else ["1990-05-05", "2024-11-11"]
            )
        if field.digits:
            edge_cases = [*self.NUMBERS, " 1", "1\n", "0" * 50 + "2", "9" * 50]
            return (
                self.choice(edge_cases)
                if use_edge_case
                else str(self.randint(1, self.choice([6, max_id])))
            )
        limit = field.max_length or 500
        return self.choice(
            ["😀" * limit, "x" * (limit + 1), *self.TERMS]
            if use_edge_case
            else ["W1", "W2", "Sunglasses"]
        )

    def change_log(self, links: list[dict], purchases: list[dict]) -> list[dict]:
        """Generate statements that repeatedly target a few rows, so that execution order matters."""
        kinds = [
            *ALL_KINDS,
            *["insert_buys", "delete_buys", "insert_purchase"] * 3,
            "rename",
        ]
        targets = [
            {**row, "person_id": row["cust_person_id"]}
            for row in self.sample(purchases, 6)
        ]
        targets += self.sample(links, 15)
        for _ in range(20):
            targets.append(
                link(
                    "buys",
                    self.PERSONS - self.randrange(6),
                    self.PRODUCTS - self.randrange(6),
                )
            )
        targets += [
            link("buys", self.EMPLOYEES - self.randrange(5), self.randint(1, 6))
            for _ in range(5)
        ]
        rows = []
        for index in range(900):
            target = self.choice(targets)
            rows.append(
                {
                    "change_id": index * 3 - 100,
                    "changed_at": datetime(2025, 4, self.randint(1, 30)),
                    "kind": self.choice(kinds),
                    "person_id": self.maybe(target.get("person_id"), 0.03),
                    "supplier_id": self.maybe(
                        target.get("supplier_id", self.randint(1, self.SUPPLIERS))
                    ),
                    "product_id": self.maybe(target["product_id"], 0.03),
                    "buy_date": self.maybe(
                        target.get("buy_date", self.choice(self.DAYS[:2])), 0.03
                    ),
                    "warr_no": self.choice(
                        [self.warranty_no(), self.warranty_no(), ""]
                    ),
                    "payment_method": self.one_of(
                        "Cash", "Cash", "Card", "", "é" * 50, "x" * 51
                    ),
                    "amount": self.money(),
                    "quantity": self.one_of(1, 2, 3, 99999, -99999, -100000),
                    "size_mm": self.one_of("50", "", " 52 ", "é" * 50, "x" * 51),
                }
            )
        return self.with_repeats(rows)
