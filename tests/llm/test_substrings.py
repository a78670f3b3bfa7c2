from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ocellus.llm.queries import byte_removals
from ocellus.llm.substrings import remove_repeated_bytes
from ocellus.llm.suffix_order import sort_suffixes
from tests.comparison import assert_rows
from tests.llm.brute_force import flag_repeated_symbols, find_runs
from tests.llm.corpora import (
    Doc,
    assert_columns_preserved,
    replace_random_words,
    create_docs_df,
    generate_text,
    read_docs,
)


def brute_force(docs, length):
    texts = [(doc.text or "").encode() for doc in docs]
    return [
        (
            doc.doc_id,
            len(text),
            sum(removal_mask),
            find_runs(removal_mask),
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        )
        for doc, text, removal_mask in zip(
            docs, texts, flag_repeated_symbols(texts, length)
        )
    ]


def assert_matches_brute_force(cleaned_df, docs, length):
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            [tuple(span) for span in row.removed_spans],
            row.kept_bytes,
        )
        for row in cleaned_df.collect()
    ]
    assert_rows(actual, brute_force(docs, length))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.binary(min_size=1, max_size=70), min_size=1, max_size=4),
    st.randoms(use_true_random=False),
)
def test_sort_suffixes_matches_naive_sort(blocks, rng):
    text = b"".join(rng.choice(blocks) for _ in range(rng.randint(1, 40)))

    suffix_array = sort_suffixes(np.frombuffer(text, np.uint8), np.arange(len(text)))

    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_removes_all_occurrences_without_spanning_document_boundaries(spark):
    docs = [Doc(1, "abcdéX"), Doc(2, "bcdèab"), Doc(3, "cd zzzzz"), Doc(4, "yyyy")]

    cleaned_df = remove_repeated_bytes(
        create_docs_df(spark, docs, partitions=1), length=4
    )

    assert_rows(
        cleaned_df.select("doc_id", "kept_bytes"),
        [(1, b"a\xa9X"), (2, b"\xa8ab"), (3, b"cd "), (4, b"yyyy")],
    )


def test_sample_corpus_matches_brute_force(spark, small):
    removals = brute_force(read_docs(small), 400)
    expected = [
        (*counts, len(spans), sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in removals
    ]

    assert_rows(byte_removals(spark, small), expected)


@pytest.mark.parametrize("max_variants", [2, 4096])
def test_shared_passage_and_near_duplicates_match_brute_force(spark, max_variants):
    passage = generate_text(110, 0).encode("ascii", "ignore").decode()
    page = generate_text(250, 1)
    docs = [
        Doc(n, f"{generate_text(n, n + 10)} {passage} {generate_text(70, n + 500)}")
        for n in range(50)
    ]
    docs += [Doc(100 + n, replace_random_words(page, 1 + n % 4, n)) for n in range(30)]
    docs += [
        Doc(
            200 + n, f"{chr(65 + n)}{passage[7 * n : 7 * n + 399 + n % 2]}{chr(65 + n)}"
        )
        for n in range(20)
    ]
    docs += docs[5:7]

    assert_matches_brute_force(
        remove_repeated_bytes(create_docs_df(spark, docs), max_variants=max_variants),
        docs,
        400,
    )


def test_periodic_and_binary_alphabet_texts_match_brute_force(spark):
    rng = Random(0)
    docs = [
        Doc(n, "".join(rng.choices("ab", [1, 3 * (n % 5)], k=rng.randrange(300))))
        for n in range(60)
    ]
    docs += [
        Doc(100 + n, (f"{n}{'.' * (n % 9)}" * 50)[: 30 + n % 17]) for n in range(60)
    ]

    assert_matches_brute_force(
        remove_repeated_bytes(create_docs_df(spark, docs), length=32, max_variants=20),
        docs,
        32,
    )


def test_edge_case_documents_match_brute_force(odd, odd_frame):
    cleaned_df = remove_repeated_bytes(odd_frame)

    assert_matches_brute_force(cleaned_df, odd, 400)
    assert_columns_preserved(cleaned_df, replaced=["n_removed"])


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_bytes(no_docs).collect() == []
