"""Date helpers for calendar periods, period labels and ages."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_format, get, lit, month, trunc, year

# Default as-of date for jobs. Fixed to keep reruns reproducible; ``as_of=None`` uses the current date.
REPORTING_DATE = date(2025, 1, 15)

# Three-month seasons, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")


def resolve_as_of(as_of: date | None) -> date:
    """Return ``as_of``, or the current date if it is None. Call once per job so all steps use the same date."""
    return as_of or date.today()


def truncate_to_month(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month. Cheaper to group by than the month label."""
    return trunc(date_column, "month")


def truncate_to_quarter(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return trunc(date_column, "quarter")


def month_label(date_column: Column | str) -> Column:
    """Format a date as a month label, such as ``2024-05``."""
    return date_format(date_column, "yyyy-MM")


def quarter_label(date_column: Column | str, separator: str = "-") -> Column:
    """Format a date as a quarter label, such as ``2024-Q2``."""
    return date_format(date_column, f"yyyy'{separator}Q'Q")


def month_number(date_column: Column | str) -> Column:
    """Return the number of months since the start of year zero, for computing differences in calendar months."""
    return year(date_column) * 12 + month(date_column) - 1


def season_number(date_column: Column | str) -> Column:
    """Return the index of the date's season in ``SEASONS``."""
    return (month(date_column) % 12 / 3).cast("int")


def season_name(season_index: Column | str) -> Column:
    """Return the season name for an index produced by ``season_number``."""
    return get(lit(list(SEASONS)), season_index)


def age_on(as_of: Column, birth_date: Column) -> Column:
    """Return the age in whole years on ``as_of``. A 29 February birthday falls on 28 February in non-leap years."""
    years = year(as_of) - year(birth_date)
    return years - (add_months(birth_date, years * 12) > as_of).cast("int")


def quarter_start(day: date) -> date:
    """Return the first day of the calendar quarter containing ``day``."""
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def quarter_end(day: date) -> date:
    """Return the last day of the calendar quarter containing ``day``."""
    return quarter_start(quarter_start(day) + timedelta(days=92)) - timedelta(days=1)


def previous_quarter(as_of: date) -> tuple[date, date]:
    """Return the first and last day of the quarter before the one containing ``as_of``."""
    end_date = quarter_start(as_of) - timedelta(days=1)
    return quarter_start(end_date), end_date


def months_around(dates: Iterable[date], before: int = 0, after: int = 0) -> list[str]:
    """Return the sorted, distinct month labels covering each date, padded by ``before`` and ``after`` days."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-before, after + 1)
    }
    return sorted(
        {
            date.fromordinal(ordinal).isoformat()[:7]
            for ordinal in ordinals
            if 1 <= ordinal <= date.max.toordinal()
        }
    )
