"""Brute-force reference implementations of the corpus operators over in-memory lists of documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpora import Doc


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(symbols: Sequence, width: int) -> list[Sequence]:
    return [symbols[start : start + width] for start in range(len(symbols) - width + 1)]


def find_runs(flags: Sequence[bool]) -> list[tuple[int, int]]:
    runs = [
        list(indices)
        for flag, indices in groupby(range(len(flags)), flags.__getitem__)
        if flag
    ]
    return [(indices[0], len(indices)) for indices in runs]


def by_id(doc: Doc) -> tuple:
    return doc.doc_id is None, doc.doc_id or 0


def flag_repeated_words(docs: Sequence[Doc], window: int) -> list[list[bool]]:
    """Flag the words in each document that are covered by an n-gram occurring earlier in the corpus."""
    first_occurrence = {}
    for doc in sorted(docs, key=by_id):
        for start, ngram in enumerate(
            sliding_windows(tuple(split_words(doc.text)), window)
        ):
            first_occurrence.setdefault(ngram, (doc.doc_id, start))
    masks = []
    for doc in docs:
        masks.append([False] * len(split_words(doc.text)))
        for start, ngram in enumerate(
            sliding_windows(tuple(split_words(doc.text)), window)
        ):
            if first_occurrence[ngram] != (doc.doc_id, start):
                masks[-1][start : start + window] = [True] * window
    return masks


def flag_repeated_symbols(texts: Sequence[Sequence], length: int) -> list[list[bool]]:
    """Flag the symbols in each text that are covered by an n-gram occurring more than once in the corpus."""
    ngram_counts = Counter(
        ngram for text in texts for ngram in sliding_windows(text, length)
    )
    masks = [[False] * len(text) for text in texts]
    for mask, text in zip(masks, texts):
        for start, ngram in enumerate(sliding_windows(text, length)):
            if ngram_counts[ngram] > 1:
                mask[start : start + length] = [True] * length
    return masks


def strip_boilerplate(docs: Sequence[Doc], min_sites: int) -> list[str | None]:
    sites_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc.text or "").encode().split(b"\n"):
            if line.strip() and doc.source is not None:
                sites_by_line[line.strip()].add(doc.source)
    return [
        doc.text
        and "\n".join(
            line
            for line in doc.text.split("\n")
            if len(sites_by_line[line.encode().strip()]) < min_sites
        )
        for doc in docs
    ]


def near_copy_classes(docs: Sequence[Doc], threshold: float = 0.8) -> list[tuple]:
    """Return each document's ID, cluster ID, cluster size and number of near-duplicate links."""
    doc_words = [tuple(split_words(ascii_lowercase(doc.text))) for doc in docs]
    shingles = [
        set(sliding_windows(words, min(5, len(words)))) if words else set()
        for words in doc_words
    ]
    clusters = [{index} for index in range(len(docs))]
    link_counts = Counter()
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
        ):
            link_counts.update([a, b])
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                for member in merged:
                    clusters[member] = merged
    return [
        (
            doc.doc_id,
            min((docs[member] for member in members), key=by_id).doc_id,
            len(members),
            link_counts[index],
        )
        for index, (doc, members) in enumerate(zip(docs, clusters))
    ]


def compute_text_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams; flag base rule failure."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_repeated = sum(flag_repeated_symbols([tuple(words)], 5)[0])
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )
