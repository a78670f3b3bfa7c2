import os
import pickle
from collections import defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ocellus.llm.packing import PackingConfig, pack_documents, place
from ocellus.llm.queries import packing_manifest
from ocellus.llm.tokens import Encoder, load_vocabulary
from tests.comparison import assert_rows
from tests.llm.corpora import Doc, create_docs_df, generate_text, read_docs


def vocabulary_path(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(file):
    tokenizer = Tokenizer.from_file(vocabulary_path(file))
    rng = Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "　",
        "\x1c",
        "'s",
        "'",
        "ll",
        "a",
        "The",
        "é",
        "😀",
        "42",
        "!?",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(15)))
        for _ in range(3000)
    ]
    texts += [
        f"a{chr(codepoint)}'s 1{chr(codepoint)}'s  {chr(codepoint)}"
        for codepoint in range(0x900)
    ]

    token_ids, offsets = Encoder(*load_vocabulary(vocabulary_path(file))).encode(
        pa.array(texts)
    )

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_pickled_vocabulary_does_not_require_package_on_executors():
    assert b"ocellus.llm" not in pickle.dumps(load_vocabulary())


def test_assigns_document_to_lowest_cost_sequence_not_shortest():
    # The first sequence (40 tokens) costs 173; the second (21 + 20 tokens) costs 111.
    assert place([40, 21, 20, 10], PackingConfig(capacity=60, model_width=1)) == [
        (0, 0, 0, 0, 40),
        (1, 0, 1, 0, 21),
        (1, 21, 2, 0, 20),
        (1, 41, 3, 0, 10),
    ]


def test_splits_document_that_does_not_fit_unless_gaps_are_below_min_gap():
    base_placements = [(0, 0, 0, 0, 10), (1, 0, 0, 10, 7), (2, 0, 1, 0, 7)]

    assert place([17, 7, 5], PackingConfig(capacity=10, min_gap=3)) == sorted(
        [*base_placements, (1, 7, 2, 0, 3), (2, 7, 2, 3, 2)]
    )
    assert place([17, 7, 5], PackingConfig(capacity=10, min_gap=4)) == [
        *base_placements,
        (3, 0, 2, 0, 5),
    ]


def test_packs_entire_sample_corpus_with_low_padding(spark, medium, ids_of):
    expected = {
        doc.doc_id: np.array(ids_of(doc.text), "<u4") for doc in read_docs(medium)
    }
    pieces = packing_manifest(spark, medium).collect()

    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert max(tokens_per_sequence.values()) == 1024 and sum(
        tokens_per_sequence.values()
    ) > 0.995 * 1024 * len(tokens_per_sequence)


def test_edge_case_documents_round_trip_through_packing(odd, odd_frame, ids_of):
    pieces_by_doc = defaultdict(dict)
    for sequence in pack_documents(
        odd_frame, layout=PackingConfig(capacity=96), pool_bytes=1
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert token_ids[sequence.length :] == [0] * (
            0 if sequence.length.bit_count() == 1 else 96 - sequence.length
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id, piece.row_id][piece.start] = token_ids[
                piece.offset : piece.offset + piece.length
            ]

    actual = [
        (key[0], [token for start in sorted(pieces) for token in pieces[start]])
        for key, pieces in pieces_by_doc.items()
    ]
    assert_rows(actual, [(doc.doc_id, ids_of(doc.text)) for doc in odd])


def test_result_is_independent_of_input_order(spark):
    docs = [Doc(n, generate_text(n, n)) for n in range(100)]

    assert (
        pack_documents(create_docs_df(spark, docs, 1)).collect()
        == pack_documents(create_docs_df(spark, docs[::-1], 1)).collect()
    )


def test_empty_input(no_docs):
    assert pack_documents(no_docs).collect() == []
