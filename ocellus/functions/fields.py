"""Parse raw strings and validate values against the types and limits declared in the schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import isnull, length, lit, when

from ocellus.functions.text import null_if_empty
from ocellus.model import Field, Table

# Spark's casts are more lenient than these patterns: they trim whitespace and accept exponents and partial dates.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_field(raw_value: Column, field: Field) -> Column:
    """Parse a raw string into the field's type, returning null if it is empty or cannot be parsed."""
    if field.data_type == "string":
        return null_if_empty(raw_value)
    if field.data_type == "date":
        return when(raw_value.rlike(DATE_PATTERN), raw_value.try_cast("date"))
    return when(raw_value.rlike(NUMBER_PATTERN), round_to_field(raw_value, field))


def parse_fields(
    raw_values: Sequence[Column], table: Table
) -> tuple[list[Column], Column]:
    """Parse raw strings given in schema order. Return the typed columns and a flag for any invalid value."""
    parsed_columns, error_flags = [], []
    for raw_value, field in zip(raw_values, table.fields, strict=True):
        value = parse_field(raw_value, field)
        parsed_columns.append(value.alias(field.name))
        is_string = field.data_type == "string"
        error_flags.append(
            exceeds_limit(raw_value, field)
            if is_string
            else null_if_empty(raw_value).isNotNull() & value.isNull()
        )
    return parsed_columns, any_of(error_flags)


def round_to_field(value: Column, field: Field) -> Column:
    """Round half away from zero to the field's scale, returning null if the result overflows its precision."""
    return value.try_cast(f"decimal({field.digits},{field.scale})").cast(
        field.data_type
    )


def problem(raw_value: Column, field: Field) -> Column:
    """Return the validation error code for a raw string, or null if it is valid. Missing values are always valid."""
    if field.data_type == "string":
        return when(exceeds_limit(raw_value, field), "too_long")
    if field.data_type == "date":
        return when(
            (raw_value != "") & parse_field(raw_value, field).isNull(), "not_a_date"
        )
    return when(
        raw_value.rlike(NUMBER_PATTERN),
        when(round_to_field(raw_value, field).isNull(), "out_of_range"),
    ).when(raw_value != "", "not_a_number")


def exceeds_limit(value: Column, field: Field) -> Column:
    """Check whether a correctly typed value exceeds the field's length or precision. Never returns null."""
    if field.max_length is not None:
        return value.isNotNull() & (length(value) > field.max_length)
    if field.digits is not None:
        return value.isNotNull() & round_to_field(value, field).isNull()
    return lit(False)


def coerce(value: Column, field: Field) -> Column:
    """Cast a value of any type to the field's type, returning null for empty strings and failed casts."""
    if field.data_type == "string":
        return null_if_empty(value.cast("string"))
    return (
        value.try_cast("date")
        if field.data_type == "date"
        else round_to_field(value, field)
    )


def is_valid_for_field(value: Column, field: Field) -> Column:
    """Check whether a value is missing or ``coerce`` can cast it within the field's limit. Never returns null."""
    string_value = value.cast("string")
    if field.data_type == "string":
        return ~exceeds_limit(string_value, field)
    return null_if_empty(string_value).isNull() | coerce(value, field).isNotNull()


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(isnull(column) for column in columns)
