"""These test documents are synthetic, based on public license texts, and grant no rights."""

import re

import pytest

from ocellus.llm.license_templates import BASE_PHRASES, NOTICES, Template
from ocellus.llm.licenses import find_licenses
from ocellus.llm.queries import license_summary
from tests.comparison import assert_rows
from tests.llm.brute_force import ascii_lowercase, sliding_windows
from tests.llm.corpora import (
    Doc,
    create_docs_df,
    generate_text,
    read_docs,
    with_conflicting_columns,
)


def base_summary(doc: Doc) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(doc.text))
    matches = [
        (start, phrase.label)
        for phrase in BASE_PHRASES
        for start, window in enumerate(sliding_windows(words, len(phrase.text.split())))
        if window == phrase.text.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc.doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_license_matches(spark, texts, templates) -> list[list[tuple]]:
    rows = (
        find_licenses(
            create_docs_df(spark, map(Doc, range(len(texts)), texts)), templates
        )
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(match.label, match.start, match.length, match.score) for match in row.matches]
        for row in rows
    ]


def test_finds_base_phrases_in_sample_corpus_and_edge_case_documents(
    spark, medium, odd, tmp_path
):
    docs = [*read_docs(medium), *odd]
    docs += [
        Doc(
            5000,
            "CC-BY-NC cc by nc, under\nthe_MIT license; Apache License, Version 2.0",
        )
    ] * 2
    docs += [
        Doc(None, "cc by nc " * 300),
        Doc(5001, "under the mit x the mit license cc by ncé cc by"),
    ]
    docs += [Doc(5002, "nc apache license version 20. All Rights Reserved")]
    with_conflicting_columns(create_docs_df(spark, docs)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = license_summary(spark, str(tmp_path)).collect()

    assert_rows([row[:6] for row in rows], map(base_summary, docs))
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert {
        row.doc_id: (row.labels, row.score)
        for row in rows
        if row.doc_id in (5000, 5001, 5002)
    } == {
        5000: ("apache-2,cc-by-nc,mit", 1.0),
        5001: ("", 0.0),
        5002: ("all-rights-reserved", 1.0),
    }


def test_merges_nearby_diagonals_and_verifies_word_order(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [
        ["x", *words, *words],
        [*words[:10], "a", "b", "c", "d", "e", *words[10:]],
        ["x", *words[:8], *words[12:]],
        [*words[:10], *["x"] * 7, *words[10:]],
        [
            *words[3:6],
            *words[0:3],
            *words[9:12],
            *words[6:9],
            *words[15:18],
            *words[12:15],
        ],
    ]

    assert collect_license_matches(
        spark, [" ".join(text) for text in texts], [Template("t", " ".join(words), 0.7)]
    ) == [
        [("t", 1, 20, 1.0), ("t", 21, 20, 1.0)],
        [("t", 0, 25, 0.8)],
        [("t", 1, 16, 0.8)],
        [],
        [],
    ]


def test_edited_notice_matches_only_its_own_label(spark):
    def with_insertion(text: str) -> str:
        return f"{generate_text(20, 0)} {' '.join(text.split()[:6])} Example Corp {' '.join(text.split()[6:])} {generate_text(9, 1)}"

    actual = collect_license_matches(
        spark, [with_insertion(notice.text) for notice in NOTICES], NOTICES
    )

    assert [[match[:2] for match in matches] for matches in actual] == [
        [(notice.label, 20)] for notice in NOTICES
    ]


def test_handles_empty_input_and_rejects_short_template(no_docs):
    assert find_licenses(no_docs).collect() == []
    with pytest.raises(ValueError, match="words"):
        find_licenses(no_docs, [Template("mit", "MIT licence")])
