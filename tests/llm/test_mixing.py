from collections import Counter
from math import exp, factorial

import pytest
from pyspark.sql.functions import spark_partition_id

from ocellus.llm.mixing import mix_sources
from tests.comparison import collect_rows
from tests.llm.corpora import Doc, assert_columns_preserved, create_docs_df

# Each document counts as ten bytes toward the size of its source.
DOCS = [
    Doc(doc_id, f"{doc_id:09}", source=source)
    for doc_id, source in enumerate(
        ["web"] * 6400 + ["books"] * 1600 + [None] * 400 + ["spam"] * 1600
    )
]


def test_poisson_sampling_matches_source_weights(spark, many_tasks):
    rows = mix_sources(
        create_docs_df(spark, DOCS), {"web": 5, "books": 4, None: 1, "absent": 7}
    ).collect()

    assert {row.source: row.rate for row in rows} == pytest.approx(
        {"web": 5000 / 6400, "books": 2.5, None: 2.5}
    )
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 5000, "books": 4000, None: 1000}, rel=0.1
    )
    copy_counts = Counter(row.doc_id for row in rows)
    assert sorted((row.doc_id, row.copy) for row in rows) == [
        (i, n) for i in sorted(copy_counts) for n in range(copy_counts[i])
    ]
    books_histogram = Counter(
        copy_counts[doc.doc_id] for doc in DOCS if doc.source == "books"
    )
    for count in range(8):
        assert books_histogram[count] / 1600 == pytest.approx(
            exp(-2.5) * 2.5**count / factorial(count), abs=0.035
        )


def test_default_weights_are_square_roots_of_source_sizes(spark):
    rates = dict(
        mix_sources(create_docs_df(spark, DOCS), epochs=1.8)
        .select("source", "rate")
        .distinct()
        .collect()
    )

    assert rates == pytest.approx({"web": 1.25, "books": 2.5, "spam": 2.5, None: 5})


def test_shuffle_order_is_global_and_depends_only_on_seed(spark):
    def collect_mixed_rows(partitions: int, seed: int) -> list[tuple]:
        return collect_rows(
            mix_sources(create_docs_df(spark, DOCS, partitions), seed=seed).select(
                "shuffle_key", "doc_id", "source"
            )
        )

    rows = collect_mixed_rows(1, seed=0)

    assert (
        rows
        == sorted(rows)
        == collect_mixed_rows(7, seed=0)
        != collect_mixed_rows(1, seed=1)
    )
    assert sum(source == "web" for *_, source in rows[:900]) == pytest.approx(
        400, rel=0.15
    )


def test_source_of_identical_rows_matches_weight_without_partition_skew(
    spark, many_tasks
):
    docs = DOCS[:3000] + [Doc(None, "same text", source="echo")] * 3000
    weights = {"web": 3, "echo": 1}

    rows, rerun_rows = [
        mix_sources(create_docs_df(spark, docs, partitions), weights)
        .withColumn("task", spark_partition_id())
        .collect()
        for partitions in (5, 1)
    ]

    duplicates_per_partition = Counter(row.task for row in rows if row.source == "echo")
    assert duplicates_per_partition == pytest.approx({0: 500, 1: 500, 2: 500}, rel=0.15)
    assert rows == rerun_rows


def test_high_sampling_rate_does_not_underflow(spark):
    assert mix_sources(
        create_docs_df(spark, DOCS[:2]), epochs=5000
    ).count() == pytest.approx(10_000, rel=0.05)


def test_edge_case_documents(odd, odd_frame):
    mixed_df = mix_sources(odd_frame, exponent=1, epochs=12)

    assert set(collect_rows(mixed_df.select(*Doc._fields))) == set(odd)
    assert_columns_preserved(mixed_df, replaced=["rate", "copy"])


def test_handles_empty_input_or_weights_and_rejects_negative_weight(spark, no_docs):
    assert (
        mix_sources(no_docs).collect()
        == mix_sources(create_docs_df(spark, DOCS[:5]), {}).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(no_docs, {"web": -1})
