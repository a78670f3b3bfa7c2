from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import spark_partition_id

from ocellus.llm.queries import shard_manifest
from ocellus.llm.sharding import shard_documents, write_shards
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    Doc,
    assert_columns_preserved,
    create_docs_df,
    generate_text,
    read_docs,
)


def assert_balanced(rows, num_shards: int, tolerance: float = 0.001) -> None:
    """Assert that shard boundaries are within the error bound and each shard's slots are consecutive from 0."""
    total_size = sum(row.size for row in rows)
    max_size = max(row.size for row in rows)
    for shard in range(num_shards):
        cumulative_size = sum(row.size for row in rows if row.shard <= shard)
        assert abs(cumulative_size - total_size * (shard + 1) / num_shards) <= max(
            tolerance * total_size / num_shards, max_size / 2
        )
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_manifest_lists_all_documents_in_balanced_shards(spark, medium):
    rows = shard_manifest(spark, medium).collect()

    expected = [
        (doc.doc_id, len(doc.text.encode()) + 1, crc32(doc.text.encode()))
        for doc in read_docs(medium)
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_balanced(rows, 16)


def test_skewed_text_is_distributed_across_shards_and_tasks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "12"})
    docs = [
        Doc(doc_id, generate_text(10, doc_id % 2 and doc_id)) for doc_id in range(3000)
    ]

    rows = (
        shard_documents(create_docs_df(spark, docs), shards=4)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert_balanced(rows, 4)
    assert max(Counter(row.task for row in rows).values()) < 1.5 * len(docs) / 12


def test_identical_rows_are_distributed_regardless_of_partitioning(spark, configure):
    configure({"spark.sql.shuffle.partitions": "12"})
    docs = [Doc(doc_id, generate_text(10, doc_id)) for doc_id in range(1000)]
    docs += [Doc(7, generate_text(10, 7)), Doc(None, generate_text(10, 8))] * 1000

    rows, single_partition_rows = [
        shard_documents(create_docs_df(spark, docs, num_partitions), shards=4)
        .withColumn("task", spark_partition_id())
        .collect()
        for num_partitions in (5, 1)
    ]

    assert_rows([row[:4] for row in rows], docs)
    assert_balanced(rows, 4)
    assert max(Counter(row.task for row in rows).values()) < 1.5 * len(docs) / 12
    assert Counter(rows) == Counter(single_partition_rows)


def test_small_duplicate_groups_share_a_shard_regardless_of_partitioning(spark):
    docs = [
        Doc(0, generate_text(200, 0)),
        *(Doc(doc_id, generate_text(10, doc_id % 100)) for doc_id in range(1, 500)),
    ]

    first_run, second_run = [
        collect_rows(
            shard_documents(create_docs_df(spark, docs, num_partitions), 8, tolerance=0)
        )
        for num_partitions in (1, 5)
    ]

    assert sorted(first_run) == sorted(second_run)
    shards_by_text = defaultdict(set)
    for _, text, *_, shard, _ in first_run:
        shards_by_text[text].add(shard)
    assert {len(shard_ids) for shard_ids in shards_by_text.values()} == {1}


@pytest.mark.parametrize("shards", [1, 50])
def test_edge_case_documents_are_all_assigned_to_shards(odd, odd_frame, shards):
    sharded_df = shard_documents(odd_frame, shards)

    expected = [
        (doc.doc_id, doc.text, len((doc.text or "").encode()) + 1) for doc in odd
    ]
    assert_rows(sharded_df.select("doc_id", "text", "size"), expected)
    assert_balanced(sharded_df.collect(), shards)
    assert_columns_preserved(sharded_df, replaced=["size", "shard", "slot"])


def test_documents_are_shuffled_once_and_written_in_slot_order(spark, tmp_path):
    path = str(tmp_path / "documents")
    create_docs_df(
        spark, [Doc(doc_id, generate_text(5, doc_id)) for doc_id in range(60)]
    ).write.parquet(path)
    sharded_df = shard_documents(spark.read.parquet(path), shards=3)

    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_by_shard = [
        [
            row.slot
            for row in spark.read.parquet(f"{tmp_path}/shards/shard={n}").collect()
        ]
        for n in range(3)
    ]
    assert (
        all(slots == list(range(len(slots))) for slots in slots_by_shard)
        and sum(map(len, slots_by_shard)) == 60
    )


def test_empty_input_returns_no_rows(no_docs):
    assert shard_documents(no_docs).collect() == []
