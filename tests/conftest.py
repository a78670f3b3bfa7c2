from __future__ import annotations

import os
from pathlib import Path

import pytest

from ocellus.session import build_session
from tests.datasets import generate_messy_exports, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("messy"), generate_messy_exports(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "messy", "empty"])
def folder(request) -> str:
    """Parametrize a test over the export datasets that every job must handle correctly."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def exports(spark, tmp_path_factory):
    """Return a factory that writes exports from row dicts. Omitted columns are null and omitted tables are empty."""
    return lambda **tables: write_exports(tmp_path_factory.mktemp("exports"), tables)
