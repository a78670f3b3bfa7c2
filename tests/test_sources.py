from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, floor, lit

from ocellus.model import FOREIGN_KEYS, TABLES
from ocellus.quality.keys import orphan_rows
from ocellus.sources.catalog import (
    DROP_ORDER,
    CatalogWarehouse,
    IncompleteDropError,
    Namespace,
)
from ocellus.sources.files import Folder
from ocellus.sources.literals import literal_rows
from ocellus.sources.scratch import (
    materialize,
    materialize_all,
    release,
    scratch_scope,
    get_checkpoint_folder,
)
from ocellus.sources.text_files import (
    TEXT_FORMATS,
    load_purchase_files,
    warranty_file_round_trip,
)
from ocellus.sources.warehouse import Warehouse, Write, append
from tests.comparison import assert_rows
from tests.datasets import make_purchase


def test_failed_publish_leaves_all_tables_unchanged(spark, tmp_path):
    Warehouse(spark, tmp_path).publish(
        {"a": spark.range(1), "b": spark.range(1)}, {"step": 1}
    )

    with pytest.raises(PySparkException):
        failing_df = spark.range(2).filter(assert_true(col("id") < 1).isNull())
        Warehouse(spark, tmp_path).publish(
            {"a": spark.range(5), "b": failing_df}, {"step": 2}
        )

    reopened = Warehouse(spark, tmp_path)
    assert (reopened["a"].count(), reopened["b"].count(), reopened.notes) == (
        1,
        1,
        {"step": 1},
    )
    assert len(reopened.superseded_folders("a")) == 1


def test_stale_writer_cannot_overwrite_newer_commit(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    stale_writer = Warehouse(spark, tmp_path)
    writer.publish({"a": spark.range(1)})

    with pytest.raises(FileExistsError):
        stale_writer.publish({"a": spark.range(2)})
    assert Warehouse(spark, tmp_path)["a"].count() == 1


def test_partitions_support_append_overwrite_and_delete(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "with space")
    partition_key = floor(col("id") / 10).cast("string")
    warehouse.publish({"t": Write(spark.range(0, 30, 10), partition_key)})
    warehouse.publish({"t": append(spark.range(1, 2), partition_key)})
    warehouse.publish(
        {"t": Write(spark.range(15, 16), partition_key, replaces=["1", "2"])}
    )

    assert_rows(warehouse["t"], [(0,), (1,), (15,)])
    assert_rows(warehouse.read("t", ["1", "7"]), [(15,)])
    assert warehouse.partitions("t") == ["0", "1"]

    warehouse.compact("t")
    assert len(warehouse.folders("t")) == 2
    assert_rows(warehouse["t"], [(0,), (1,), (15,)])


def test_compaction_limits_folder_count_and_write_amplification(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    folder_history = []
    for batch_id in range(20):
        warehouse.publish(
            {
                "t": append(
                    spark.range(batch_id, batch_id + 1, numPartitions=1), lit("am")
                )
            }
        )
        warehouse.compact(
            "t", fan_in=3, fold=lambda df: df.agg(F.sum("id").alias("id"))
        )
        folder_history.append(warehouse.folders("t"))

    assert [len(folders) for folders in folder_history] == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
        4,
        1,
        2,
        3,
        2,
        3,
        4,
        3,
        4,
        5,
        2,
        3,
        4,
    ]
    assert len({folders[0] for folders in folder_history}) == 3
    assert_rows(warehouse["t"], [(sum(range(9)),), (sum(range(9, 18)),), (18,), (19,)])


def test_release_removes_only_scratch_tables(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    materialized_df = materialize(input_df)
    files = materialized_df.inputFiles()

    release(input_df, materialized_df, materialized_df)

    assert input_df.count() == 2 and not any(
        Folder(spark, file).exists() for file in files
    )


def test_scratch_tables_are_written_to_checkpoint_folder(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:").strip("/") in file


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        files = [
            file
            for df in materialize_all(outer_df, outer_df)
            for file in df.inputFiles()
        ]

    assert files and not any(Folder(spark, file).exists() for file in files)
    assert outer_df.count() == 2


def test_cluster_requires_shared_checkpoint_folder():
    def make_session(master: str, conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_folder(
            make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_checkpoint_folder(make_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_session("yarn", {}))


def test_create_is_idempotent_and_drop_skips_unowned_tables(spark, tmp_path):
    namespace = Namespace(spark, "shop", str(tmp_path))
    namespace.create_tables()
    spark.sql("INSERT INTO shop.supplier VALUES (1, 'A', NULL, NULL)")
    namespace.create_tables()

    metadata_df = namespace.describe()
    assert metadata_df.count() == 74
    assert_rows(
        metadata_df.filter(
            "table_name IN ('supplier', 'buys_details') AND ordinal IN (2, 4)"
        ),
        [
            ("supplier", "name", 2, "string", 255, False, None, None, 1),
            ("supplier", "phone", 4, "string", 20, False, None, None, 1),
            (
                "buys_details",
                "product_id",
                2,
                "bigint",
                None,
                True,
                "buys",
                "cascade",
                0,
            ),
            (
                "buys_details",
                "warr_no",
                4,
                "string",
                100,
                False,
                "warranty",
                "set_null",
                0,
            ),
        ],
    )

    spark.sql("DROP TABLE shop.sells")
    spark.range(3).write.saveAsTable("shop.sells")
    spark.range(3).write.saveAsTable("shop.notes")
    assert namespace.drop_tables() == [name for name in DROP_ORDER if name != "sells"]
    assert namespace.drop_tables() == []
    assert {path.name for path in tmp_path.iterdir()} == {"sells", "notes", "_created"}


def test_drop_reports_orphaned_folders_after_catalog_restart(spark, tmp_path):
    Namespace(spark, "first_run", str(tmp_path / "a b")).create_tables(
        ["supplier", "product"]
    )
    (tmp_path / "a b" / "person").mkdir()
    # Use a different namespace to simulate the catalog losing its table metadata on restart.
    restarted = Namespace(spark, "second_run", str(tmp_path / "a b"))
    restarted.create_tables(["supplier", "person", "warranty"])

    with pytest.raises(IncompleteDropError) as exc_info:
        restarted.drop_tables()

    assert exc_info.value.folders == [
        f"file:{tmp_path}/a b/{name}" for name in ("product", "supplier")
    ]
    assert Folder(spark, tmp_path / "a b").names() == ["person", "product", "supplier"]
    Namespace(spark, "first_run").drop_tables()
    assert restarted.drop_tables() == []


def test_child_tables_are_dropped_before_parent_tables():
    assert sorted(DROP_ORDER) == sorted(TABLES)
    assert all(
        DROP_ORDER.index(key.child) <= DROP_ORDER.index(key.parent)
        for key in FOREIGN_KEYS
    )


def test_catalog_publish_recovers_partial_write_without_duplicates(spark, tmp_path):
    warehouse = CatalogWarehouse(spark, tmp_path, "half")
    warehouse.namespace.create_tables(["buys"])
    spark.sql("INSERT INTO half.buys VALUES (1, 1)")

    warehouse.publish(
        {"buys": literal_rows(spark, TABLES["buys"].schema, [(1, 1), (1, 2)])}
    )

    assert_rows(warehouse["buys"], [(1, 1), (1, 2)])
    with pytest.raises(ValueError, match="already published"):
        warehouse.publish({"buys": warehouse["buys"]})
    with pytest.raises(ValueError, match="already exists outside"):
        warehouse.use("default")


@pytest.mark.parametrize("file_format", TEXT_FORMATS)
def test_round_trip_preserves_arbitrary_text(spark, file_format):
    tokens = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "'",
        "é😀",
        "\0",
        "\ufeff",
        "\u2028",
        "\\N",
    ]
    combinations = [
        first + second + third
        for first in tokens
        for second in tokens
        for third in ("", '"', "a")
    ]
    texts = [None, "x" * 100_000, *combinations]
    rows = [(text, n, text) for n, text in enumerate(texts)]
    warehouse = Warehouse(spark)

    warehouse.publish(
        {
            "t": TEXT_FORMATS[file_format](
                literal_rows(spark, "first string, n int, last string", rows)
            )
        }
    )

    assert_rows(warehouse["t"], rows)


def test_purchase_records_are_either_parsed_or_quarantined(spark, tmp_path):
    # Synthetic records, most of them deliberately malformed.
    invalid_records = {
        3: ("bad_shape", "3,1,2,2024-01-01,,,1"),
        4: ("bad_shape", "4,1,2,2024-01-01,,,1,1,"),
        5: ("bad_value", "5,1,2,2024-02-30,,,1,1"),
        6: ("bad_value", "6,1,2,2024-01-01,,, 1,1"),
        7: ("bad_value", "7,1,2,2024-01-01,,,1,99999.5"),
        8: ("bad_value", '8,"1",2,2024-02-30,"","Ca\nsh",1,1'),
        9: ("bad_shape", "9"),
        None: ("bad_shape", '""'),
    }
    valid_records = ['1,007,2,2024-02-29,"W,""1""\r\n", Cash ,-0.005,1.5', '2,,,,"",,,']
    (tmp_path / "in.csv").write_bytes(
        "\n".join(
            [*valid_records, *(text for _, text in invalid_records.values())]
        ).encode()
    )

    purchases = load_purchase_files(spark, str(tmp_path / "in.csv"), tmp_path / "out")

    assert_rows(
        purchases,
        [
            (1, 7, 2, date(2024, 2, 29), 'W,"1"\r\n', " Cash ", Decimal("-0.01"), 2),
            (2, *[None] * 7),
        ],
    )
    assert_rows(
        Warehouse(spark, tmp_path / "out")["file_quarantine"],
        [(n, *error) for n, error in invalid_records.items()],
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_quarantine_preserves_raw_text_from_large_file(
    spark, tmp_path, configure, multiline
):
    configure({"spark.sql.files.maxPartitionBytes": "500k"})
    # Synthetic records; every other one has an invalid date.
    records = [
        f'{n},"1",2,2024-02-{29 + n % 2},"é""{"w" * (n % 90)}","Cash",1,1'
        for n in range(30_000)
    ]
    (tmp_path / "in.csv").write_bytes("\n".join([*records, "", ""]).encode())

    purchases = load_purchase_files(
        spark, str(tmp_path / "in.csv"), tmp_path / "out", multiline
    )

    assert_rows(
        purchases.select("row_no", "warr_no"),
        [(n, f'é"{"w" * (n % 90)}') for n in range(0, 30_000, 2)],
    )
    assert_rows(
        Warehouse(spark, tmp_path / "out")["file_quarantine"].select("raw_text"),
        zip(records[1::2]),
    )
    assert (len(purchases.inputFiles()) == 1) == multiline


def test_rerun_does_not_duplicate_exported_rows(spark, exports, tmp_path):
    warranty_file_round_trip(spark, exports(warranties=[{"warr_no": "old"}]), tmp_path)
    rerun_df = warranty_file_round_trip(
        spark, exports(warranties=[{"warr_no": "new"}]), tmp_path
    )

    assert_rows(
        rerun_df.select("file_format", "warr_no"), [("csv", "new"), ("json", "new")]
    )
    assert [
        spark.read.text(str(folder)).count() for folder in tmp_path.glob("*/json")
    ] == [1, 1]


def test_orphans_are_saved_for_each_foreign_key(spark, exports, tmp_path):
    orphan_rows(
        spark, exports(buys_details=[make_purchase(1, 2, "2024-01-01")]), tmp_path
    )

    warehouse = Warehouse(spark, tmp_path)
    assert len(warehouse) == 17
    assert_rows(
        warehouse["orphans_buys_details_buys"],
        [(1, 2, date(2024, 1, 1), None, None, None, 1)],
    )
    assert warehouse["orphans_buys_details_warranty"].isEmpty()
