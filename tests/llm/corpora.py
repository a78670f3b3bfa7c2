"""Small test corpora. All text is synthetic, and some is intentionally malformed."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()

# Column names that the operators also use, plus names that require quoting.
CONFLICTING_COLUMNS = (
    "row doc key range size shard slot digest number count copy rate spans kept lines n_lines n_words n_removed "
    "group winner data cut identity _rank a.b"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "xx"
    source: str | None = "web"


def generate_text(num_words: int, seed: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build documents covering nulls in each column, empty and very long texts, duplicate IDs and rows, and unusual characters."""
    base_text = generate_text(150, 1)
    other_text = generate_text(120, 2)
    long_text = generate_text(90_000, 3)
    return [
        Doc(1, base_text),
        Doc(2, base_text.translate(str.maketrans("abc", "ABC")), source="news"),
        Doc(3, base_text.upper(), lang=None),
        Doc(4, base_text.replace(" ", " \t\r\n", 40), source=None),
        Doc(5, replace_random_words(base_text, 2, 5), source="wiki"),
        Doc(6, None),
        Doc(7, ""),
        Doc(8, " \n\n\x0b\x0c "),
        Doc(9, "solo"),
        Doc(10, other_text),
        Doc(10, other_text),
        Doc(10, generate_text(80, 4)),
        Doc(None, other_text, source="news"),
        Doc(None, generate_text(70, 5)),
        Doc(None, None, None, None),
        Doc(-11, f"{long_text} {long_text[5000:9000]}"),
        Doc(12, "a" * 401),
        Doc(13, "la " * 700),
        Doc(14, "\x00 nul space 世界 😀 É é <|endoftext|> it's   9,000 #$% " * 12),
        Doc(2**62, long_text[70_000:73_000]),
    ]


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], _SCHEMA)
    return (
        spark.createDataFrame(table)
        .withColumn("n_chars", length("text").cast("long"))
        .repartition(partitions)
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_columns_preserved(
    result_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that each conflicting column appears once and that exactly those in ``replaced`` were overwritten."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        replaced
    )


def read_docs(corpus_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(f"{corpus_dir}/documents.parquet")
        .select(Doc._fields)
        .to_pylist()
    ]
