from ocellus.llm.boilerplate import remove_boilerplate
from tests.comparison import assert_rows
from tests.llm.brute_force import strip_boilerplate
from tests.llm.corpora import Doc, assert_columns_preserved, create_docs_df


def test_counts_distinct_sites_not_occurrences(spark):
    docs = [
        Doc(1, "Home\nour slogan\n\nstory one\nHome", source="a"),
        Doc(2, "our slogan\nour slogan\nweather", source="a"),
        Doc(3, "  Home\r\n\nweather", source="b"),
        Doc(4, "Home", source="c"),
        Doc(5, "\nweather\nHome\nhome", source=None),
        Doc(6, None, source="c"),
    ]

    assert_rows(
        remove_boilerplate(create_docs_df(spark, docs), min_sites=3).select(
            "doc_id", "text", "n_lines", "removed_lines"
        ),
        [
            (1, "our slogan\n\nstory one", 5, [0, 4]),
            (2, "our slogan\nour slogan\nweather", 3, []),
            (3, "\nweather", 3, [0]),
            (4, "", 1, [0]),
            (5, "\nweather\nhome", 4, [2]),
            (6, None, 0, []),
        ],
    )


def test_site_threshold_is_exact_with_low_precision_sketch(spark, many_tasks):
    site_counts = [3, 40, *range(190, 211), 600]
    texts = [
        "\n".join(f"on {num_sites} sites" for num_sites in site_counts if n < num_sites)
        for n in range(600)
    ]
    docs = [Doc(n, text, source=f"site{n}") for n, text in enumerate(texts)]

    cleaned_df = remove_boilerplate(
        create_docs_df(spark, docs), min_sites=200, precision=6
    )

    assert_rows(
        cleaned_df.select("doc_id", "text"), enumerate(strip_boilerplate(docs, 200))
    )


def test_keep_first_retains_syndicated_article_without_boilerplate(spark, many_tasks):
    docs = [
        Doc(n, f"Home\nheadline\nby site {n}\nstory", source=f"site{n}")
        for n in (7, 5, None)
    ]
    docs += [Doc(1, "Home\nweather"), docs[1], Doc(9, "headline\nstory"), Doc(0, None)]

    assert_rows(
        remove_boilerplate(
            create_docs_df(spark, docs), min_sites=3, keep_first=True
        ).select("doc_id", "text"),
        [
            (0, None),
            (1, "Home\nweather"),
            (7, "by site 7"),
            (9, ""),
            (None, "by site None"),
        ]
        + [(5, "headline\nby site 5\nstory")] * 2,
    )


def test_edge_case_documents(odd, odd_frame):
    cleaned_df = remove_boilerplate(odd_frame, min_sites=2)

    assert_rows(
        cleaned_df.select("doc_id", "text"),
        zip([doc.doc_id for doc in odd], strip_boilerplate(odd, 2)),
    )
    assert_columns_preserved(cleaned_df, replaced=["n_lines"])


def test_empty_input(no_docs):
    assert remove_boilerplate(no_docs).collect() == []
