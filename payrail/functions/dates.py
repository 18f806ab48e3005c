"""Date and time expressions used by every feed.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Open interval ends arrive either as NULL or as the sentinel date 1000-01-01; inside the
library they are NULL, and the sentinel is written back only at the payroll sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date the payroll side uses for "no end date".
SENTINEL = dt.date(1000, 1, 1)


def lit_date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def lit_ts(value) -> Column:
    """A literal local timestamp without time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def school_year_start_of(day) -> dt.date:
    """1 March of the day's year, or of the year before in January and February."""
    d = as_date(day)
    return dt.date(d.year if d.month >= 3 else d.year - 1, 3, 1)


def school_year_start(col: Column) -> Column:
    """Column form of :func:`school_year_start_of`."""
    return F.make_date(F.year(F.add_months(col, -2)), F.lit(3), F.lit(1))


def month_start_after(day) -> dt.date:
    """First day of the month after the day's month."""
    d = as_date(day)
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def month_before(day) -> tuple[int, int]:
    """(year, month) of the month before the day's month."""
    d = as_date(day)
    return (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)


def closing_cutoff(as_of, grace_days: int = 10) -> dt.date:
    """First day of as_of's month, or of the month before while as_of is within the grace days."""
    d = as_date(as_of) - dt.timedelta(days=grace_days)
    return dt.date(d.year, d.month, 1)


def current_years(as_of) -> list[int]:
    """The report's current years: as_of's year, plus the year before in January and February."""
    d = as_date(as_of)
    return [d.year - 1, d.year] if d.month <= 2 else [d.year]


def in_window(col: Column, start, end) -> Column:
    """Half-open [start, end) test on a timestamp column; NULL is outside."""
    return (col >= lit_ts(start)) & (col < lit_ts(end))


def in_date_window(col: Column, start, end) -> Column:
    """Half-open window compared on calendar dates."""
    return (col >= lit_date(as_date(start))) & (col < lit_date(as_date(end)))


def from_sentinel(col: Column) -> Column:
    """NULL for the open-end sentinel, the date otherwise."""
    return F.when(col == lit_date(SENTINEL), F.lit(None).cast("date")).otherwise(col)


def to_sentinel(col: Column) -> Column:
    return F.coalesce(col, lit_date(SENTINEL))


def is_open(col: Column) -> Column:
    return col.isNull() | (col == lit_date(SENTINEL))


def overlaps(lo: Column, hi: Column, start, end) -> Column:
    """Closed interval [lo, hi] overlaps [start, end]; NULL ends are open."""
    return (lo.isNull() | (lo <= lit_date(end))) & (hi.isNull() | (hi >= lit_date(start)))


def active_on(lo: Column, hi: Column, day) -> Column:
    return overlaps(lo, hi, day, day)


def strict_greatest(*cols: Column) -> Column:
    """GREATEST that is NULL when any input is NULL (Spark's greatest skips NULLs)."""
    cond = cols[0].isNotNull()
    for c in cols[1:]:
        cond = cond & c.isNotNull()
    return F.when(cond, F.greatest(*cols))


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("int")
