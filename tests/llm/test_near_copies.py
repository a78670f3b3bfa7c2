import numpy as np
import pyarrow as pa
import pytest

from ocellus.llm.minhash import STEP, ShingleSets, Signatures, SimilarityConfig
from ocellus.llm.near_copies import drop_near_duplicates, cluster_near_duplicates
from ocellus.llm.queries import near_copy_links
from ocellus.llm.rare_shingles import rare_buckets
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    Doc,
    assert_columns_preserved,
    replace_random_words,
    create_docs_df,
    generate_text,
    read_docs,
)


def make_numbered_words(first: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(first, end))


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = [
        make_numbered_words(0, 13),
        make_numbered_words(1, 14),
        make_numbered_words(2, 15),
        make_numbered_words(50, 62),
        make_numbered_words(51, 63),
        "A b",
        "a  B",
        "a",
    ]

    assert_rows(
        cluster_near_duplicates(create_docs_df(spark, map(Doc, range(8), texts))),
        [(0, 0, 3, 1), (1, 0, 3, 2), (2, 0, 3, 1), (3, 3, 1, 0), (4, 4, 1, 0)]
        + [(5, 5, 2, 1), (6, 5, 2, 1), (7, 7, 1, 0)],
    )


def test_sample_corpus_matches_brute_force(spark, medium):
    clusters_df = near_copy_links(spark, medium).select(
        "doc_id", "class_id", "class_size", "n_links"
    )

    assert_rows(clusters_df, brute_force.near_copy_classes(read_docs(medium)))


@pytest.mark.parametrize("block_size", [7, 1024])
def test_tiling_large_groups_preserves_all_links(spark, configure, block_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    page = generate_text(120, 0)
    passage = generate_text(60, 1)
    docs = [Doc(n, replace_random_words(page, n % 4, n)) for n in range(120)]
    docs += [
        Doc(200 + n, f"{passage} {generate_text(n % 25, n + 10)}") for n in range(80)
    ]
    docs += [Doc(300 + n, make_numbered_words(4 * n, 4 * n + 60)) for n in range(40)]

    expected = brute_force.near_copy_classes(docs)
    assert_rows(
        cluster_near_duplicates(create_docs_df(spark, docs), block_size=block_size),
        expected,
    )
    deduplicated_df = drop_near_duplicates(
        create_docs_df(spark, docs), block_size=block_size
    )
    assert_rows(
        deduplicated_df.select("doc_id"),
        {(cluster_id,) for _, cluster_id, *_ in expected},
    )


def test_clusters_large_near_duplicate_group_without_enumerating_800_million_pairs(
    spark,
):
    page, num_docs = generate_text(200, 0), 40_000
    docs = [Doc(n, f"{replace_random_words(page, 1, n)} {n}") for n in range(num_docs)]

    clusters_df = (
        cluster_near_duplicates(create_docs_df(spark, docs))
        .groupBy("class_id", "class_size", "n_links")
        .count()
    )

    assert_rows(clusters_df, [(0, num_docs, num_docs - 1, num_docs)])


def test_links_only_near_duplicates_among_templated_pages(spark):
    template, num_pages = generate_text(70, 0), 30_000
    docs = [
        Doc(n, f"{template} {make_numbered_words(25 * n, 25 * n + 25)}")
        for n in range(num_pages)
    ]
    docs += [Doc(num_pages + doc.doc_id, f"{doc.text} more") for doc in docs[:50]]

    linked_df = cluster_near_duplicates(create_docs_df(spark, docs)).filter(
        "n_links > 0 OR class_id != doc_id"
    )

    assert_rows(
        linked_df,
        [(id_offset + n, n, 2, 1) for id_offset in (0, num_pages) for n in range(50)],
    )


def test_templated_pages_share_rare_buckets_only_with_their_own_variants(spark):
    template = generate_text(70, 0)
    pages = [
        f"{template} {make_numbered_words(25 * n, 25 * n + 25)}" for n in range(300)
    ]
    texts = [*pages, *(f"{page} more" for page in pages), f"{template} bare"]
    nodes_df = spark.createDataFrame(list(enumerate(texts)), "node long, text string")

    buckets_df = rare_buckets(nodes_df, SimilarityConfig(), 1024).select(
        "node", "distinctive", "rare_buckets.size", "rare_cell"
    )

    assert_rows(
        buckets_df,
        [(n, True, [2], n % 300) for n in range(600)] + [(600, False, [], None)],
    )


def test_preserves_links_between_distinctive_and_non_distinctive_pages(spark):
    template = generate_text(84, 0)
    # With an 80-shingle template, a page needs at least 21 unique words to be distinctive.
    texts = [
        f"{template} {make_numbered_words(50 * n, 50 * n + num_unique)}"
        for n in range(25)
        for num_unique in (3, 9, 19, 21, 30, 45)
    ]
    docs = list(map(Doc, range(len(texts)), texts))

    assert_rows(
        cluster_near_duplicates(create_docs_df(spark, docs), block_size=7),
        brute_force.near_copy_classes(docs),
    )


def test_required_matches_agree_with_posterior_probability():
    config = SimilarityConfig(tolerance=1e-4)
    grid = (np.arange(100_000) + 0.5) / 100_000

    def compute_posterior(num_matches: int, num_hashes: int) -> float:
        likelihood = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return likelihood[grid >= 0.8].sum() / likelihood.sum()

    for step, required in enumerate(config.required_matches(), start=1):
        assert (
            compute_posterior(required - 1, step * STEP)
            < 1e-4
            <= compute_posterior(required, step * STEP)
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config = SimilarityConfig()
    texts = [
        make_numbered_words(1000 * n + shift, 1000 * n + shift + 94)
        for shift in (0, 10, 50)
        for n in range(2000)
    ]
    minhashes = ShingleSets(pa.array(texts), 5).signatures(config)
    signatures = Signatures(pa.array([row.tobytes() for row in minhashes]), config)
    indices = np.arange(2000)

    agreement = (minhashes[indices] == minhashes[indices + 2000]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.003)
    assert agreement.std() == pytest.approx(
        (0.8 * 0.2 / config.values) ** 0.5, abs=0.003
    )
    assert (
        len(signatures.plausible(config.required_matches(), indices, indices + 2000)[0])
        == 2000
    )
    assert (
        len(signatures.plausible(config.required_matches(), indices, indices + 4000)[0])
        == 0
    )


def test_edge_case_documents(odd, odd_frame):
    assert_rows(cluster_near_duplicates(odd_frame), brute_force.near_copy_classes(odd))

    deduplicated_df = drop_near_duplicates(odd_frame)
    assert_rows(
        deduplicated_df.select("doc_id"),
        zip([1, 3, 6, 7, 8, 9, 10, 10, None, None, -11, 12, 13, 14, 2**62]),
    )
    assert_columns_preserved(deduplicated_df)


def test_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []
