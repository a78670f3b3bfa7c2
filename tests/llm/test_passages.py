from random import Random

import pytest

from ocellus.llm.passages import remove_repeated_passages, find_repeated_passages
from tests.comparison import assert_rows
from tests.llm.brute_force import flag_repeated_words, find_runs, split_words
from tests.llm.corpora import (
    Doc,
    assert_columns_preserved,
    replace_random_words,
    create_docs_df,
    generate_text,
)


def assert_matches_brute_force(cleaned_df, docs, window):
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [tuple(span) for span in row.removed_spans],
            split_words(row.text),
        )
        for row in cleaned_df.collect()
    ]
    expected = [
        (
            doc.doc_id,
            len(mask),
            sum(mask),
            find_runs(mask),
            [
                word
                for word, is_removed in zip(split_words(doc.text), mask)
                if not is_removed
            ],
        )
        for doc, mask in zip(docs, flag_repeated_words(docs, window))
    ]
    assert_rows(actual, expected)


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    docs_df = create_docs_df(
        spark,
        [
            Doc(7, "x\n a b\tc  y z"),
            Doc(3, "a b c d a b c"),
            Doc(9, "a b C b c"),
            Doc(1, None),
        ],
    )

    assert_rows(
        remove_repeated_passages(docs_df, window=3).select("doc_id", "text"),
        [(7, "x\n y z"), (3, "a b c d "), (9, "a b C b c"), (1, None)],
    )
    assert_rows(
        find_repeated_passages(docs_df, window=3),
        [(3, 0, 3, 3, 0), (3, 4, 3, 3, 0), (7, 1, 3, 3, 0)],
    )


@pytest.mark.parametrize("max_variants", [2, 4096])
def test_frequent_passage_and_near_duplicates_match_brute_force(
    spark, many_tasks, max_variants
):
    passage = generate_text(55, 0)
    page = generate_text(100, 1)
    docs = [
        Doc(
            n, f"{generate_text(n % 30, n + 10)} {passage} {generate_text(25, n + 500)}"
        )
        for n in range(60)
    ]
    docs += [Doc(100 + n, replace_random_words(page, n % 4, n)) for n in range(40)]
    docs += [
        Doc(
            200 + n,
            f"{generate_text(30, n + 900)} {' '.join(passage.split()[n : 19 + n + n % 2])}",
        )
        for n in range(20)
    ]
    docs += docs[5:9]

    assert_matches_brute_force(
        remove_repeated_passages(
            create_docs_df(spark, docs), max_variants=max_variants
        ),
        docs,
        20,
    )


@pytest.mark.parametrize("window", [1, 12])
def test_random_texts_with_two_word_vocabulary_match_brute_force(spark, window):
    rng = Random(window)
    docs = [
        Doc(n, " ".join(rng.choices(["a", "b"], [1, n % 5], k=rng.randrange(90))))
        for n in range(80)
    ]

    assert_matches_brute_force(
        remove_repeated_passages(create_docs_df(spark, docs), window, max_variants=30),
        docs,
        window,
    )


def test_edge_case_documents(odd, odd_frame):
    cleaned_df = remove_repeated_passages(odd_frame)

    assert_matches_brute_force(cleaned_df, odd, 20)
    assert_columns_preserved(cleaned_df, replaced=["n_words", "n_removed"])


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
