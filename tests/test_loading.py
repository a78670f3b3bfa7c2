from collections import Counter

import pytest

from ocellus.changes.statements import JOURNAL_TABLE, SCRIPT_KINDS
from ocellus.model import TABLES
from ocellus.plans import importing, lifecycle, loading
from ocellus.plans.reporting import REPORTS
from ocellus.sources.catalog import Namespace
from ocellus.sources.exports import open_exports
from ocellus.sources.warehouse import Warehouse
from tests.comparison import assert_rows, collect_rows
from tests.datasets import read_exports
from tests.row_by_row import ReferenceDatabase


def assert_warehouse_matches(warehouse: Warehouse, database: ReferenceDatabase) -> None:
    for name, table in TABLES.items():
        assert warehouse[name].dtypes == [
            (field.name, field.data_type) for field in table.fields
        ]
        assert_rows(warehouse[name], database.rows(name))


def units(database: ReferenceDatabase, table_name: str) -> int:
    return sum(row.get("quantity") or 0 for row in database.tables[table_name].values())


def test_bulk_load_matches_row_by_row_reference(spark, folder, tmp_path):
    rows = read_exports(folder)["load_rows"]
    database = ReferenceDatabase()
    outcomes = database.load(rows)

    result_df = loading.bulk_load(spark, folder, tmp_path)

    expected = [
        (
            row["row_no"],
            row["table_name"].lower(),
            row["fields"],
            outcomes[row["row_no"]],
        )
        for row in rows
    ]
    assert_rows(
        result_df, [(row_no, name, outcome) for row_no, name, _, outcome in expected]
    )
    warehouse = Warehouse(spark, tmp_path)
    assert_warehouse_matches(warehouse, database)
    assert_rows(
        warehouse[loading.QUARANTINE], [row for row in expected if row[-1] != "loaded"]
    )


def test_rejections_propagate_through_supervisor_chains_but_valid_cycles_load(
    spark, exports
):
    supervisors = {
        "1": "002",
        "2": "1",
        "3": "2",
        "4": "5",
        "5": "6",
        "6": "",
        "7": "7",
    }
    rows = [
        ("EMPLOYEE", [emp_id, "", "", "", "", "", supervisor_id])
        for emp_id, supervisor_id in supervisors.items()
    ]
    rows += [("person", [emp_id, *[""] * 8]) for emp_id in supervisors if emp_id != "6"]
    source_dir = exports(
        load_rows=[
            {"row_no": n, "table_name": t, "fields": f}
            for n, (t, f) in enumerate(rows, start=1)
        ]
    )

    outcomes_df = (
        loading.bulk_load(spark, source_dir)
        .filter("table_name = 'employee'")
        .orderBy("row_no")
    )

    assert [row.outcome for row in outcomes_df.collect()] == ["loaded"] * 3 + [
        "orphan"
    ] * 3 + ["loaded"]


def test_interrupted_load_resumes_without_rewrites_or_duplicates(
    spark, messy, tmp_path, monkeypatch
):
    raw_df = open_exports(spark, messy)["load_rows"]
    original_commit = Warehouse._commit

    def fail_on_buys_commit(self, tables, metadata):
        if "load.buys" in metadata:
            raise InterruptedError
        original_commit(self, tables, metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_commit", fail_on_buys_commit)
        loading.load_tables(raw_df, Warehouse(spark, tmp_path))
    interrupted = Warehouse(spark, tmp_path)
    assert interrupted["buys"].isEmpty() and not interrupted["customer"].isEmpty()

    loading.load_tables(raw_df, Warehouse(spark, tmp_path))
    files_before_rerun = set(tmp_path.rglob("*"))
    loading.load_tables(raw_df, Warehouse(spark, tmp_path))

    completed = Warehouse(spark, tmp_path)
    assert set(tmp_path.rglob("*")) == files_before_rerun
    assert completed.folders("customer") == interrupted.folders("customer")
    database = ReferenceDatabase()
    rows = read_exports(messy)["load_rows"]
    database.load(rows)
    input_counts = Counter(row["table_name"].lower() for row in rows)
    expected = [
        (
            name,
            len(loaded_rows),
            input_counts[name] - len(loaded_rows),
            units(database, name),
            sum(
                row[field.name] or 0
                for row in loaded_rows.values()
                for field in TABLES[name].fields
                if field.scale
            ),
        )
        for name, loaded_rows in database.tables.items()
    ]
    assert_rows(loading.control_totals(completed), expected)


def test_namespace_load_is_idempotent_and_rejects_different_input(
    spark, exports, tmp_path
):
    def write_supplier_export(name: str) -> str:
        return exports(
            load_rows=[
                {"row_no": 1, "table_name": "supplier", "fields": ["7", name, "", ""]}
            ]
        )

    Namespace(spark, "loaded").create_tables()
    for _ in ("first", "again"):
        loading.bulk_load(
            spark, write_supplier_export("A"), tmp_path, namespace="loaded"
        )

    with pytest.raises(ValueError, match="another input"):
        loading.bulk_load(spark, write_supplier_export("B"), tmp_path)
    with pytest.raises(ValueError, match="holds other rows"):
        importing.import_exports(
            spark,
            exports(suppliers=[{"supplier_id": 7, "name": "B"}]),
            namespace="loaded",
        )
    assert_rows(spark.sql("SELECT * FROM loaded.supplier"), [(7, "A", None, None)])


def test_import_matches_row_by_row_reference(spark, folder, tmp_path):
    database = ReferenceDatabase()
    stats = database.import_exports(read_exports(folder))

    result_df = importing.import_exports(spark, folder, tmp_path)

    metrics = ("source", "null_key", "repeat", "orphan", "stored", "cleared")
    assert_rows(
        result_df,
        [
            (name, *(counts[metric] for metric in metrics))
            for name, counts in stats.items()
        ],
    )
    warehouse = Warehouse(spark, tmp_path)
    assert_warehouse_matches(warehouse, database)
    assert_rows(
        warehouse[importing.QUARANTINE].groupBy("table_name", "reason").count(),
        [
            (name, reason, counts[reason])
            for name, counts in stats.items()
            for reason in ("null_key", "orphan")
            if counts[reason]
        ],
    )


def test_reimport_overwrites_existing_tables(spark, messy, empty, tmp_path):
    importing.import_exports(spark, messy, tmp_path, namespace="imported")
    assert_rows(
        spark.table("imported.buys_details"),
        collect_rows(Warehouse(spark, tmp_path)["buys_details"]),
    )

    importing.import_exports(spark, empty, tmp_path)

    assert all(df.isEmpty() for df in Warehouse(spark, tmp_path).values())


def test_lifecycle_resumes_after_failure_and_retains_only_reports(
    spark, small, tmp_path, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lifecycle, "change_model_tables", fail)
        lifecycle.store_lifecycle(spark, small, tmp_path, namespace="branch")
    inputs = read_exports(small)
    database = ReferenceDatabase()
    database.load(inputs["load_rows"])
    assert_rows(
        spark.sql("SELECT * FROM branch.buys_details"), database.rows("buys_details")
    )
    expected = [
        ("before", name, len(rows), units(database, name))
        for name, rows in database.tables.items()
    ]
    outcomes = database.run(inputs["change_log"], SCRIPT_KINDS)
    expected += [
        ("after", name, len(rows), units(database, name))
        for name, rows in database.tables.items()
    ]

    monkeypatch.setattr(lifecycle, "load_tables", fail)
    result_rows = collect_rows(
        lifecycle.store_lifecycle(spark, small, tmp_path, namespace="branch")
    )

    warehouse = Warehouse(spark, tmp_path)
    for stage in ("before", "after"):
        for report in REPORTS:
            measures = [
                value or 0
                for (value,) in collect_rows(
                    warehouse[f"{stage}/{report.name}"].select(report.measure)
                )
            ]
            expected.append((stage, report.name, len(measures), sum(measures)))
    assert_rows(result_rows, expected)
    assert_rows(warehouse[JOURNAL_TABLE], outcomes)
    assert not spark.catalog.listTables("branch") and not spark.catalog.listTables(
        "branch_changed"
    )
    # Each namespace retains only its _created metadata, which records the directories it had.
    assert [path.name for path in tmp_path.glob("branch*/*")] == [
        "_created",
        "_created",
    ]
    assert not set(TABLES) & set(warehouse)
