"""Build small DataFrames from literal values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame by embedding its rows as a literal in the query plan.

    Unlike ``createDataFrame``, this starts no Python workers, and the optimizer knows the table is small.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed_rows = from_json(lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))
