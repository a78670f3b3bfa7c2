from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from ocellus.llm.copies import find_duplicate_groups, drop_exact_duplicates, misra_gries
from tests.comparison import assert_rows
from tests.llm.brute_force import ascii_lowercase
from tests.llm.corpora import (
    Doc,
    assert_columns_preserved,
    create_docs_df,
    with_conflicting_columns,
)


def expected_groups(docs):
    groups = defaultdict(list)
    for doc in sorted(
        docs, key=lambda doc: (doc.doc_id is not None, doc.doc_id or 0), reverse=True
    ):
        groups[ascii_lowercase(doc.text)].append(doc.doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).digest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_lowercases_only_ascii_and_keeps_largest_id(spark):
    docs = [
        Doc(1, "Café"),
        Doc(2, "CAFé"),
        Doc(3, "CAFÉ"),
        Doc(4, None),
        Doc(5, ""),
        Doc(6, "cafe"),
        Doc(0, "CAFE"),
    ]

    assert_rows(
        find_duplicate_groups(create_docs_df(spark, docs)).drop("digest"),
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 5, 2, False),
            (5, 5, 2, True),
        ]
        + [(6, 6, 2, True), (0, 6, 2, False)],
    )


@pytest.mark.parametrize("counters", [1, 3, 1024])
def test_result_is_independent_of_broadcast_digest_count(spark, odd, counters):
    docs = [*odd, *(Doc(min(n, 110), "the same page") for n in range(100, 115))]
    input_df = with_conflicting_columns(create_docs_df(spark, docs))
    expected = expected_groups(docs)

    assert_rows(find_duplicate_groups(input_df, counters), expected)
    deduplicated_df = drop_exact_duplicates(input_df, counters)
    assert_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )
    assert_columns_preserved(deduplicated_df)


def test_merged_misra_gries_summary_is_bounded_and_contains_all_heavy_hitters(spark):
    rng = Random(1)
    rows = [(rng.randrange(600), int(rng.paretovariate(0.5))) for _ in range(20_000)]

    candidates = {
        row.item
        for row in misra_gries(
            spark.createDataFrame(rows, "block long, item long"), 600, 20
        ).collect()
    }

    heavy_hitters = {
        item
        for item, count in Counter(item for _, item in rows).items()
        if count > len(rows) / 21
    }
    assert (
        len(heavy_hitters) > 2 and heavy_hitters <= candidates and len(candidates) <= 20
    )


def test_empty_input(no_docs):
    assert (
        find_duplicate_groups(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
