"""Date helpers. A trailing year includes both endpoints, so it spans 366 or 367 days."""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_add, date_format, greatest, trunc

MAX_TRAILING_YEAR_DAYS = 367


def as_date(value: date | str) -> date:
    """Validate a date parameter, given as a date or as ``yyyy-MM-dd``."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return date.fromisoformat(value)
    raise ValueError(f"expected a date or yyyy-MM-dd, not {value!r}")


def year_before(day: date) -> date:
    """Return the same date one calendar year earlier, clamping 29 February to the 28th."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return date(day.year - 1, day.month, 28 if is_leap_day else day.day)


def in_trailing_year(day: Column, as_of: date | str) -> Column:
    """Check whether ``day`` is in the year ending on ``as_of``. Supports predicate pushdown."""
    end_date = as_date(as_of)
    return day.between(year_before(end_date), end_date)


def in_calendar_year(day: Column, year: int) -> Column:
    """Check whether ``day`` is in ``year``. Supports predicate pushdown."""
    return day.between(date(year, 1, 1), date(year, 12, 31))


def trailing_year_expiry(day: Column) -> Column:
    """Return the first date whose trailing year no longer includes ``day``."""
    # The two forms differ only around leap days, where clamping makes one of them a day early.
    return greatest(add_months(date_add(day, 1), 12), date_add(add_months(day, 12), 1))


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month")


def format_compact_date(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return date_format(day, "yyyyMMdd")
