"""Helpers for reading feeds as streams and committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ocellus.operators.joins import disable_broadcast, prefilter_keys
from ocellus.operators.relational import union_by_name
from ocellus.sources.exports import SCHEMAS
from ocellus.sources.scratch import scratch_scope
from ocellus.sources.warehouse import Compactor, Warehouse, Writes

COMPACTION_THRESHOLD = 8


def read_feed(
    spark: SparkSession,
    folder: str,
    export_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using an export's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[export_name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    build_writes: Callable[[DataFrame], Writes],
    fold_after: int,
    compactors: Mapping[str, Compactor] | None = None,
) -> DataStreamWriter:
    """Return a stream writer that commits the output of ``build_writes`` for each micro-batch.

    The caller sets the trigger and starts the query. Checkpoints are stored under the warehouse root,
    so restarting the same job resumes it. Appended tables are compacted ``fold_after`` segments at a
    time, using their entry in ``compactors`` if they have one.
    """
    last_batch_key = f"{job_name}.last_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.notes.get(last_batch_key, -1):
            with scratch_scope(warehouse.spark):
                writes = build_writes(batch_df)
                warehouse.publish(writes, {last_batch_key: batch_id})
            for table in writes:
                warehouse.compact(table, fold_after, (compactors or {}).get(table))
        else:
            # Already committed before a failure. Consume the replayed batch so stateful operators save their state.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/_progress/{job_name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def union_with_stored(
    df: DataFrame, warehouse: Warehouse, table: str, partitions: list[str] | None = None
) -> DataFrame:
    """Union ``df`` with the same columns of a stored table, or return ``df`` if the table does not exist."""
    return (
        df.union(warehouse.read(table, partitions).select(*df.columns))
        if table in warehouse
        else df
    )


def exclude_stored_keys(
    df: DataFrame,
    warehouse: Warehouse,
    tables: list[str],
    key_columns: list[str],
    partitions: list[str] | None = None,
) -> DataFrame:
    """Return the rows whose key is not in any of the tables, reading only the given partitions."""
    stored_dfs = [
        warehouse.read(table, partitions)
        for table in tables
        if warehouse.folders(table, partitions)
    ]
    if not stored_dfs:
        return df
    return df.join(
        disable_broadcast(prefilter_keys(union_by_name(stored_dfs), df, key_columns)),
        key_columns,
        "left_anti",
    ).select(*df.columns)
