"""Sums and ratios of quantities and monetary amounts. Amounts stay decimal unless the result requires a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif, try_divide

MONEY_TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Sum a monetary column as ``MONEY_TOTAL_TYPE``, returning 0 for empty or all-null input."""
    return total(value).cast(MONEY_TOTAL_TYPE)


def list_value(units_column: str = "quantity") -> Column:
    """Multiply the units by the list price in the ``price`` column."""
    return col(units_column) * col("price")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round half away from zero to two decimal places, returning null if the denominator is 0.

    Spark's decimal division already rounds, and double rounding can be off by a cent.
    Truncating the quotient to three decimal places first avoids this.
    """
    thousandths = call_function(
        "div",
        _column(numerator).cast("decimal(33,2)") * 1000,
        nullif(denominator, lit(0)),
    )
    return F.round(thousandths.cast("decimal(20,0)") / 1000, 2).cast(MONEY_TOTAL_TYPE)


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
