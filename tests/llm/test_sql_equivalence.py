import duckdb
import pytest

from ocellus.llm import queries
from ocellus.sql import sql_for
from tests.comparison import assert_rows

JOBS_WITH_SQL = [
    queries.passage_removals,
    queries.texts_without_boilerplate,
    queries.exact_copy_groups,
]


@pytest.mark.parametrize("query", JOBS_WITH_SQL)
def test_query_matches_reference_sql(spark, medium, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium}/documents.parquet").create_view("documents")
        expected = connection.sql(sql_for(query))
        actual = query(spark, medium)

        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())
