from __future__ import annotations

import pytest

from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    with_conflicting_columns,
)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def odd():
    return make_edge_case_docs()


@pytest.fixture(scope="session")
def odd_frame(spark, odd):
    """Return the edge-case documents as a DataFrame, with extra columns whose names conflict with operator columns."""
    return with_conflicting_columns(create_docs_df(spark, odd))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_docs_df(spark, [])
