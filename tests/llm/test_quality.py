import numpy as np
import pyarrow.parquet as pq
import pytest

from ocellus.llm.quality import assess_quality, drop_low_quality
from ocellus.llm.queries import quality_verdicts
from ocellus.llm.robust import fit_mcd
from tests.comparison import assert_rows
from tests.llm.brute_force import compute_text_statistics
from tests.llm.corpora import (
    Doc,
    assert_columns_preserved,
    create_docs_df,
    generate_text,
    read_docs,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_mcd_tolerates_one_third_outliers_and_matches_exact_c_step(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.8], [0.8, 1]], 2000)
    outliers = rng.normal([9, -6], 1, (1000, 2))
    groups = {
        "clean": inliers,
        "spoilt": np.vstack([inliers, outliers]),
        "flat": np.ones((9, 2)),
    }
    rows = [
        (name, vector)
        for name, vectors in groups.items()
        for vector in vectors.tolist()
    ]

    models = dict(
        fit_mcd(
            spark.createDataFrame(rows, "group string, vector array<double>"),
            [0.001, 0.001],
        ).collect()
    )

    def compute_distances(name: str) -> np.ndarray:
        whitening = np.reshape(models[name].whitening, (2, 2))
        return np.linalg.norm(
            (groups[name] - models[name].centre) @ whitening.T, axis=1
        )

    for name in ("clean", "spoilt"):
        closest_half = groups[name][
            compute_distances(name) <= np.median(compute_distances(name))
        ]
        assert models[name].centre == pytest.approx(closest_half.mean(axis=0), abs=0.03)
        assert models[name].centre == pytest.approx([1, 2], abs=0.15)
    assert (compute_distances("clean") ** 2).mean() == pytest.approx(2, rel=0.15)
    assert (
        compute_distances("spoilt")[:2000].max()
        < 5
        < compute_distances("spoilt")[2000:].min()
    )
    assert models["flat"].centre == pytest.approx([1, 1])


def test_quality_verdicts_match_reference_statistics_and_labels(spark, medium):
    rows = quality_verdicts(spark, medium).collect()

    assert_rows(
        [row[:7] for row in rows],
        [(doc.doc_id, *compute_text_statistics(doc.text)) for doc in read_docs(medium)],
    )
    assert not any(row.kept for row in rows if row.base_failed)
    labels = {
        label["doc_id"]: label["quality"]
        for label in pq.read_table(f"{medium}/labels.parquet").to_pylist()
    }
    bad_kept, good_kept = [
        [
            row.kept
            for row in rows
            if not row.base_failed and labels.get(row.doc_id) == n
        ]
        for n in (0, 1)
    ]
    assert np.mean(good_kept) > 0.99 and np.mean(bad_kept) < 0.05


def test_quality_baseline_is_per_source_and_unaffected_by_duplicates(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(150, seed).replace(" ", " | ")

    inliers = [Doc(n, generate_text(150, n)) for n in range(120)] + [
        Doc(200 + n, generate_table_text(n), source="tables") for n in range(40)
    ]
    inliers += [
        Doc(300, generate_text(150, 300), source="rare"),
        Doc(301, generate_table_text(301), lang="rare"),
    ]
    outliers = [
        Doc(400, generate_text(150, 400), source="tables"),
        Doc(401, generate_table_text(401), source="rare"),
    ]
    outliers += [Doc(500 + n, generate_table_text(500)) for n in range(200)]

    filtered_df = drop_low_quality(
        with_conflicting_columns(create_docs_df(spark, inliers + outliers))
    )

    assert_rows(filtered_df.select(*Doc._fields), inliers)
    assert_columns_preserved(filtered_df)


def test_edge_case_documents_and_base_rule_thresholds(spark, odd):
    duplicate_lines = "a b c d e\na b c d e\n"
    docs = [
        *odd,
        *map(
            Doc,
            range(100, 104),
            [
                generate_text(9, 0),
                generate_text(10, 0),
                duplicate_lines + generate_text(40, 0),
                duplicate_lines + generate_text(39, 0),
            ],
        ),
    ]

    quality_df = assess_quality(
        with_conflicting_columns(create_docs_df(spark, docs)), min_group=3
    )

    rows = quality_df.select(*BASE_COLUMNS, "kept").collect()
    assert_rows(
        [row[:-1] for row in rows],
        [(doc.doc_id, *compute_text_statistics(doc.text)) for doc in docs],
    )
    assert [compute_text_statistics(doc.text)[-1] for doc in docs[-4:]] == [
        True,
        False,
        False,
        True,
    ]
    assert {(row.base_failed, row.kept) for row in rows} <= {
        (True, False),
        (False, False),
        (False, True),
    }


def test_empty_input_returns_no_rows(no_docs):
    assert assess_quality(no_docs).collect() == []
