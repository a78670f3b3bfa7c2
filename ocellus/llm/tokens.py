"""Turning a batch of texts into token ids, inside a task."""

from __future__ import annotations

import os
from base64 import b64decode
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ocellus.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# How a byte-level tokenizer splits text before it merges bytes.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SHORT_CHUNK_BYTES = 256
# UTF-8 stays below this byte for the first 2048 code points, which current Unicode versions class alike.
_LEGACY_SCRIPT_BOUND = 0xE0
_BYTES_PER_BATCH = 2**16


def load_vocabulary(file: str | None = None) -> tuple[Tokenizer, Encoding | None]:
    """A tokenizer from its JSON file and, if it lies beside that as ``.tiktoken`` ranks, the same vocabulary again.

    The default is ``DEFAULT_VOCABULARY`` in the folder ``$TOKENIZER_DIR``. The result holds nothing of this
    package, so it can be broadcast to executors that lack it.
    """
    if file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}."
        )
    path = Path(file) if file else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _read_ranks(path.with_suffix(".tiktoken"))


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts.

    Two shortcuts leave those ids as they are. A byte-level tokenizer never joins a printable ASCII character
    with a space after it, so its texts are cut there and each distinct chunk is encoded once. And if its
    vocabulary is also given as ranks, that faster library encodes the ordinary chunks.
    """

    def __init__(self, tokenizer: Tokenizer, by_ranks: Encoding | None) -> None:
        self.tokenizer = tokenizer
        self._cuts_at_spaces = _splits_before_spaces(tokenizer)
        self._by_ranks = by_ranks if self._cuts_at_spaces else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, without special tokens added, and their bounds."""
        data, bounds = arrays.byte_view(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._cuts_at_spaces:
            is_cut[1:-1] = (
                (data[1:] == ord(" "))
                & (data[:-1] >= ord("!"))
                & (data[:-1] <= ord("~"))
            )
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)

        chunks = arrays.binary_array(data, cuts).dictionary_encode()
        ids, id_bounds = self._encode_each(chunks.dictionary)
        chunk = chunks.indices.to_numpy()
        lengths = np.diff(id_bounds)[chunk]
        return (
            ids[arrays.concat_ranges(id_bounds[chunk], lengths)],
            arrays.lengths_to_offsets(lengths)[np.searchsorted(cuts, bounds)],
        )

    def _encode_each(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def ids_of(chunk: bytes, ordinary: bool) -> list[int]:
            if ordinary:
                return self._by_ranks.encode_ordinary(chunk.decode(errors="replace"))
            return self.tokenizer.encode(
                chunk.decode(errors="replace"), add_special_tokens=False
            ).ids

        ids, lengths = [np.zeros(0, "<u4")], []
        for rows in arrays.slice_by_bytes(chunks, _BYTES_PER_BATCH):
            some = chunks[rows]
            encoded = list(
                map(
                    ids_of,
                    some.to_numpy(zero_copy_only=False),
                    self._ordinary(some).tolist(),
                )
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), arrays.lengths_to_offsets(
            np.array(lengths, np.int64)
        )

    def _ordinary(self, chunks: pa.Array) -> np.ndarray:
        """Which chunks can be encoded by ranks: short ones in long-standing scripts, without an added token."""
        data, bounds = arrays.byte_view(chunks)
        ordinary = (np.diff(bounds) <= _SHORT_CHUNK_BYTES) & (
            np.maximum.reduceat(data, bounds[:-1]) < _LEGACY_SCRIPT_BOUND
        )
        for token in self.tokenizer.get_added_tokens_decoder().values():
            ordinary &= ~pc.match_substring(chunks, token.content).to_numpy(
                zero_copy_only=False
            )
        return ordinary & (self._by_ranks is not None)


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            " " in token.content or token.lstrip or token.rstrip for token in added
        )
    )


def _read_ranks(path: Path) -> Encoding | None:
    if not path.is_file():
        return None
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return Encoding(
        path.name, pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
