from collections import Counter

import corpus_pipeline
from ocellus.sources.scratch import materialize
from tests.llm.corpora import (
    Doc,
    replace_random_words,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark, odd, tmp_path):
    footer = "Made-up footer of every site"
    clean_docs = [
        Doc(100 + n, generate_text(150, 100 + n), "yy", f"site{n % 12}")
        for n in range(60)
    ]
    near_duplicates = [
        doc._replace(doc_id=doc.doc_id + 100, text=replace_random_words(doc.text, 1, 0))
        for doc in clean_docs[:5]
    ]
    low_quality_docs = [
        Doc(300, generate_text(150, 0).replace(" ", "### "), "yy"),
        Doc(301, "too short", "yy"),
    ]
    input_docs = [
        *odd,
        *(
            doc._replace(text=f"{doc.text}\n{footer}")
            for doc in clean_docs + near_duplicates + low_quality_docs
        ),
    ]
    with_conflicting_columns(create_docs_df(spark, input_docs)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    docs_df, stage_outputs = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(
            [row for row in docs_df.collect() if row.doc_id in range(100, 400)]
        )
    filtered, stripped, deduplicated, mixed, pieces = stage_outputs

    assert {tuple(rows[0].asDict()) for rows in stage_outputs[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    assert sorted(row.doc_id for row in filtered) == [
        doc.doc_id for doc in clean_docs + near_duplicates
    ]
    originals = [
        clean_docs[0]._replace(text=f"{clean_docs[0].text}\n{footer}"),
        *clean_docs[1:],
    ]
    assert sorted(stripped) == [
        (*doc, len(doc.text)) for doc in originals + near_duplicates
    ]
    assert sorted(deduplicated) == [(*doc, len(doc.text)) for doc in originals]
    assert set(mixed) < set(deduplicated) and len(mixed) > len(set(mixed))
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )

    end_to_end_pieces = (
        corpus_pipeline.run(spark, str(tmp_path))
        .filter("start = 0 AND doc_id BETWEEN 100 AND 399")
        .collect()
    )
    assert Counter(piece.doc_id for piece in end_to_end_pieces) == Counter(
        row.doc_id for row in mixed
    )


def test_boilerplate_stage_drops_only_later_cross_site_duplicates(spark):
    docs = [Doc(n, "Home\n\n", source=f"site{n}") for n in range(10)] + [
        Doc(10, None),
        Doc(11, ""),
        Doc(None, "own"),
    ]

    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, with_conflicting_columns(create_docs_df(spark, docs)), ""
    )

    assert {row[:2] for row in stripped_df.collect()} == {
        (0, "Home\n\n"),
        (10, None),
        (11, ""),
        (None, "own"),
    }


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
