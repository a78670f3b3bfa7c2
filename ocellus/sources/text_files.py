"""Import and export tables as CSV and JSON Lines files."""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, from_csv, inline, lit, when

from ocellus.functions.fields import parse_fields
from ocellus.model import TABLES, Table
from ocellus.operators.relational import union_by_name
from ocellus.outcomes import BAD_SHAPE, BAD_VALUE
from ocellus.sources.exports import Source, open_store
from ocellus.sources.scratch import materialize
from ocellus.sources.warehouse import Warehouse, Write

# RFC 4180 quoting, with whitespace trimming and line ending normalization disabled.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_csv(rows: DataFrame) -> Write:
    """Configure a CSV write with headers. Nulls are written as empty fields and empty strings are quoted."""
    options = {**CSV_OPTIONS, "header": "true"}
    # The reader converts any value equal to nullValue to null, so use a sentinel that does not occur in the data.
    return Write(
        rows,
        file_format="csv",
        write_options=options,
        read_options={**options, "nullValue": uuid4().hex},
    )


def as_json_lines(rows: DataFrame) -> Write:
    """Configure a JSON Lines write (one object per line)."""
    options = {"encoding": "UTF-8", "lineSep": "\n"}
    return Write(rows, file_format="json", write_options=options, read_options=options)


TEXT_FORMATS = {"csv": as_csv, "json": as_json_lines}


def warranty_file_round_trip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the warranties, including their long terms text, in each text format and read them back.

    Each run writes to ``<output>/export-<id>/<format>``, so each folder contains every warranty exactly once.
    The ``warranties_<format>`` tables are then repointed from any earlier run's folders to the new ones.
    """
    warranties = open_store(spark, source)["warranty"]
    warehouse = Warehouse(spark, output)
    export_dir = f"export-{uuid4().hex}"
    writes = {
        name: replace(build_write(warranties), folder=f"{export_dir}/{name}")
        for name, build_write in TEXT_FORMATS.items()
    }
    warehouse.publish({f"warranties_{name}": write for name, write in writes.items()})
    return union_by_name(
        warehouse[f"warranties_{name}"].select(lit(name).alias("file_format"), "*")
        for name in TEXT_FORMATS
    )


def read_delimited(
    spark: SparkSession, path: str, table: Table, multiline: bool = True
) -> DataFrame:
    """Read headerless CSV records consisting of a row number followed by the table's fields.

    Returns ``row_no`` and the typed columns, plus a ``reason`` and the original ``raw_text`` for
    invalid records. Keys are not validated. With ``multiline``, fields may contain line breaks and
    each file is read by a single task. Otherwise, each line is a record and files are splittable.
    """
    schema = ", ".join(
        f"{column} string" for column in ["row_no", *table.columns, "misshapen"]
    )
    parser_options = {
        name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"
    }
    fields = from_csv(
        "raw_text", schema, {**parser_options, "columnNameOfCorruptRecord": "misshapen"}
    )
    records = _read_raw_records(spark, path, multiline).select(
        "raw_text", inline(array(fields))
    )
    values, has_invalid_value = parse_fields(
        [col(column) for column in table.columns], table
    )
    row_no = col("row_no").try_cast("bigint")
    reason = when(col("misshapen").isNotNull(), BAD_SHAPE).when(
        has_invalid_value | row_no.isNull(), BAD_VALUE
    )
    raw_text = when(col("reason").isNotNull(), col("raw_text")).alias("raw_text")
    return materialize(
        records.withColumn("reason", reason).select(
            row_no.alias("row_no"), *values, "reason", raw_text
        )
    )


def _read_raw_records(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    if not multiline:
        return (
            spark.read.text(path, lineSep="\n")
            .toDF("raw_text")
            .filter(col("raw_text") != "")
        )
    # Spark only exposes the raw text of corrupt records, so use a schema that forces every record
    # to fail parsing. The only exception is a record with a single empty field.
    force_corrupt_options = {
        "dateFormat": f"'{uuid4().hex}'yyyy",
        "enableDateTimeParsingFallback": "false",
    }
    reader = spark.read.options(
        **CSV_OPTIONS, **force_corrupt_options, columnNameOfCorruptRecord="raw_text"
    )
    records = reader.csv(path, "unreadable date, raw_text string")
    return records.select(
        coalesce("raw_text", col("unreadable").cast("string"), lit('""')).alias(
            "raw_text"
        )
    )


def load_purchase_files(
    spark: SparkSession, path: str, output: str | None = None, multiline: bool = True
) -> DataFrame:
    """Load purchase files, writing valid records to ``purchases`` and invalid ones to ``file_quarantine``."""
    records = read_delimited(spark, path, TABLES["buys_details"], multiline)
    is_valid = col("reason").isNull()
    warehouse = Warehouse(spark, output)
    warehouse.publish(
        {
            "purchases": records.filter(is_valid).drop("reason", "raw_text"),
            "file_quarantine": records.filter(~is_valid).select(
                "row_no", "reason", "raw_text"
            ),
        }
    )
    return warehouse["purchases"]
