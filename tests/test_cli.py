import shutil

import pytest

from ocellus import cli
from ocellus.sources.warehouse import Warehouse
from ocellus.sql import read_sql
from tests.comparison import assert_matches_sql, assert_rows


def test_passes_options_to_job_and_saves_result(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    options = ["--as-of", "2030-01-01", "--top-n", "all", "--save", f"{tmp_path}/out"]
    cli.main(["underperforming_products", small, *options])

    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [(0, "No data", 0)])


def test_streaming_job_processes_available_files_and_stops(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "buys_details").mkdir()
    shutil.copy(f"{small}/buys_details.parquet", tmp_path / "buys_details")

    cli.main(
        [
            "track_payment_usage",
            str(tmp_path),
            "--source",
            small,
            "--output",
            f"{tmp_path}/out",
        ]
    )

    usage_df = Warehouse(spark, f"{tmp_path}/out")["payment_usage"]
    assert_matches_sql(usage_df, small, read_sql("ocellus.streaming", "payment_usage"))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
    assert {"bulk_load", "report_suite", "store_lifecycle"} <= set(cli.discover_jobs())
