"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ocellus.session import run_concurrently
from ocellus.sources.files import Folder

# Skip Hadoop's _SUCCESS marker, since nothing here uses it to detect completed writes.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_run_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch folder.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    return f"{_get_current_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. DataFrames that read them must not be used afterwards."""
    with Folder(spark, _get_run_folder(spark)).temporary_subfolder() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_current_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_run_folder(spark)


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    if checkpoint_dir not in _run_folders:
        _run_folders[checkpoint_dir] = Folder(
            spark, checkpoint_dir
        ).subfolder_until_exit("ocellus")
    return _run_folders[checkpoint_dir]


def materialize(
    frame: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage.

    Unlike an RDD checkpoint, this preserves column pruning and accurate size statistics for join planning.
    ``options`` are passed to Spark's Parquet writer.
    """
    spark = frame.sparkSession
    path, cleanup = Folder(spark, _get_current_folder(spark)).removable_subfolder()
    frame.write.options(**NO_SUCCESS_MARKER, **options).parquet(
        path, partitionBy=partition_by
    )
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames not returned by ``materialize`` are ignored."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(frame.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(frames[0].sparkSession, materialize, frames)
