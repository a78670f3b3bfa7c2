"""A directory of tables with atomic multi-table commits.

Spark writes each new segment of a table to its own folder, ``<root>/<table>/<id>``. Segments become
visible only when a commit file lists them, so a failed job leaves the previous snapshot readable,
and a rerun overwrites a table without modifying files that readers may be using.
A warehouse supports one writing application at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import takewhile
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from ocellus.session import run_concurrently
from ocellus.sources.exports import Tables
from ocellus.sources.files import Folder
from ocellus.sources.scratch import new_scratch_folder

UNPARTITIONED = ""

_COMMITS_FOLDER = "_commits"
_PARTITION_COLUMN = "part"
# Repeated at the end of a segment's folder name, once per compaction level.
_COMPACTION_SUFFIX = "m"

Compactor = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class Write:
    """A pending table write: the new rows and the existing data they overwrite.

    ``partition`` gives each row's partition value, which must be a simple, non-null label such as a month.
    ``replaces`` lists the partitions to overwrite; by default the whole table is overwritten.
    ``folder`` is a new output folder under the root, used instead of ``<table>/<id>``.
    """

    rows: DataFrame
    partition: Column | None = None
    replaces: Collection[str] | None = None
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    folder: str | None = None


Writes = Mapping[str, DataFrame | Write]


def append(df: DataFrame, partition: Column | None = None) -> Write:
    """Return a write that appends to a table, preserving its existing rows."""
    return Write(df, partition, replaces=())


class Warehouse(Tables):
    """The committed tables under ``root``, by name. Without a root, they last only for the application's lifetime."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_folder(spark))
        self._lock = Lock()
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "notes": {}}
        if commits := self._folder.names(_COMMITS_FOLDER):
            self._state = json.loads(
                self._folder.read_text(f"{_COMMITS_FOLDER}/{commits[-1]}")
            )

    @property
    def root(self) -> str:
        return self._folder.uri

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed with the tables, such as a job's progress."""
        return self._state["notes"]

    def __contains__(self, name: object) -> bool:
        return name in self._state["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._state["tables"])

    def __len__(self) -> int:
        return len(self._state["tables"])

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or selected partitions, using the schema and options recorded at write time."""
        table = self._state["tables"][name]
        reader = (
            self.spark.read.schema(table["schema"])
            .format(table["format"])
            .options(**table["options"])
        )
        return reader.load(self.folders(name, partitions))

    def partitions(self, name: str) -> list[str]:
        """Return a table's partition values, or an empty list if the table does not exist."""
        return sorted(self._pieces(name))

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's data folders in the current snapshot."""
        return [
            f"{self.root}/{folder}"
            for partition, folders in self._pieces(name).items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def superseded_folders(self, name: str) -> list[str]:
        """Return a table's folders that the current snapshot does not reference. Cleanup is left to the operator."""
        active_segments = {
            folder.split("/")[1]
            for folders in self._pieces(name).values()
            for folder in folders
        }
        return [
            f"{self.root}/{name}/{segment}"
            for segment in self._folder.names(name)
            if segment not in active_segments
        ]

    def declare(self, schemas: Mapping[str, str]) -> None:
        """Create empty tables with the given schemas if they do not already exist."""
        with self._lock:
            missing_tables = {
                name: {
                    "schema": schema,
                    "format": "parquet",
                    "options": {},
                    "pieces": {},
                }
                for name, schema in schemas.items()
                if name not in self
            }
            if missing_tables:
                self._commit(missing_tables, {})

    def publish(
        self,
        tables: Mapping[str, DataFrame | Write],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Write all tables, then commit them atomically with the metadata in ``notes``."""
        writes = {
            name: data if isinstance(data, Write) else Write(data)
            for name, data in tables.items()
        }
        written_segments = run_concurrently(
            self.spark, lambda name: self._write(name, writes[name]), writes
        )
        with self._lock:
            entries = {
                name: self._entry(name, writes[name], segments)
                for name, segments in zip(writes, written_segments)
            }
            self._commit(entries, notes or {})

    def compact(
        self, name: str, fan_in: int | None = None, fold: Compactor | None = None
    ) -> None:
        """Compact the appended segments in each partition of a Parquet table into one.

        With ``fan_in``, compaction is tiered: only the newest segments are merged, once that many of a similar
        level accumulate. After n appends, each row has been rewritten O(log n) times and O(log n) segments remain.
        ``fold`` optionally deduplicates or aggregates the merged rows into an equivalent, smaller set.
        """

        def compact_partition(partition: str) -> list[str]:
            retained = segments[partition][: -merge_counts[partition]]
            to_merge = segments[partition][-merge_counts[partition] :]
            df = self.spark.read.schema(table["schema"]).parquet(
                *[f"{self.root}/{folder}" for folder in to_merge]
            )
            folder = f"{name}/{uuid4().hex}{_COMPACTION_SUFFIX * (_get_compaction_level(to_merge[0]) + 1)}"
            self._write(
                name, Write((fold(df) if fold else df).hint("rebalance"), folder=folder)
            )
            return [*retained, folder]

        with self._lock:
            while True:
                table, segments = self._state["tables"][name], self._pieces(name)
                merge_counts = {
                    partition: count
                    for partition, folders in segments.items()
                    if (count := _count_folders_to_compact(folders, fan_in)) > 1
                }
                if not merge_counts:
                    return
                compacted_segments = dict(
                    zip(
                        merge_counts,
                        run_concurrently(self.spark, compact_partition, merge_counts),
                    )
                )
                self._commit(
                    {name: {**table, "pieces": segments | compacted_segments}}, {}
                )

    def withdraw(self, names: Collection[str]) -> None:
        """Drop the named tables from the warehouse without deleting their files."""
        with self._lock:
            self._commit(dict.fromkeys(names), {})

    def _pieces(self, name: str) -> dict[str, list[str]]:
        return self._state["tables"][name]["pieces"] if name in self else {}

    def _write(self, name: str, write: Write) -> dict[str, str]:
        """Write a new segment and return each partition's folder, relative to the root."""
        folder = write.folder or f"{name}/{uuid4().hex}"
        writer = write.rows.write
        if write.partition is not None:
            partitioned_df = write.rows.withColumn(_PARTITION_COLUMN, write.partition)
            writer = partitioned_df.hint(
                "rebalance", _PARTITION_COLUMN
            ).write.partitionBy(_PARTITION_COLUMN)
        writer.format(write.file_format).options(**write.write_options).save(
            f"{self.root}/{folder}"
        )
        if write.partition is None:
            return {UNPARTITIONED: folder}
        return {
            child.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{child}"
            for child in self._folder.names(folder)
        }

    def _entry(
        self, name: str, write: Write, new_segments: Mapping[str, str]
    ) -> dict[str, Any]:
        segments = {}
        if write.replaces is not None:
            segments = {
                partition: folders
                for partition, folders in self._pieces(name).items()
                if partition not in write.replaces
            }
        for partition, folder in new_segments.items():
            segments[partition] = [*segments.get(partition, []), folder]
        schema = write.rows.schema.toDDL()
        return {
            "schema": schema,
            "format": write.file_format,
            "options": dict(write.read_options),
            "pieces": segments,
        }

    def _commit(self, tables: Mapping[str, Any], notes: Mapping[str, Any]) -> None:
        """Write the next commit. Raise ``FileExistsError`` if another writer committed after this instance was opened."""
        state = {
            "version": self._state["version"] + 1,
            "tables": {
                name: entry
                for name, entry in {**self._state["tables"], **tables}.items()
                if entry
            },
            "notes": {**self.notes, **notes},
        }
        self._folder.create_text(
            f"{_COMMITS_FOLDER}/{state['version']:012d}.json", json.dumps(state)
        )
        self._state = state


def _get_compaction_level(folder: str) -> int:
    segment = folder.partition(f"/{_PARTITION_COLUMN}=")[0]
    return len(segment) - len(segment.rstrip(_COMPACTION_SUFFIX))


def _count_folders_to_compact(folders: list[str], fan_in: int | None) -> int:
    """Return how many of a partition's newest segments should be compacted."""
    if fan_in is None:
        return len(folders)
    candidate_count = len(
        list(
            takewhile(
                lambda folder: _get_compaction_level(folder)
                <= _get_compaction_level(folders[-1]),
                reversed(folders),
            )
        )
    )
    return candidate_count if candidate_count >= fan_in else 0
