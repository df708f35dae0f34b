"""Period predicates on wall-clock timestamps (``timestamp_ntz``).

Dates given as bounds mean their midnight, so an end date of 2024-03-31 keeps
2024-03-31 00:00:00 but not a second later.  "Last N days" starts at midnight
of the clock's date minus N days and has no upper bound.  Bounds are literals,
so the predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    """A ``datetime`` from a date, a datetime or ISO text (``T`` or space separated)."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    if len(text) <= 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return dt.datetime.fromisoformat(text)


def ts_literal(value: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, free of the session time zone."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: str | dt.date | dt.datetime) -> Column:
    """A ``date`` literal of the given day."""
    return F.lit(to_datetime(value).date().isoformat()).cast("date")


def midnight(value: str | dt.date | dt.datetime, days_back: int = 0) -> dt.datetime:
    """Midnight of ``value``'s date minus ``days_back`` days."""
    day = to_datetime(value).date() - dt.timedelta(days=int(days_back))
    return dt.datetime(day.year, day.month, day.day)


def in_range(col: Column | str, start=None, end=None) -> Column:
    """Inclusive range between two date (or timestamp) bounds; a missing bound is open."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ts_literal(start))
    if end is not None:
        cond = cond & (c <= ts_literal(end))
    return cond


def in_last_days(col: Column | str, days: int, as_of) -> Column:
    """At or after midnight of (as_of's date minus ``days``); no upper bound."""
    c = F.col(col) if isinstance(col, str) else col
    return c >= ts_literal(midnight(as_of, days))


def since_midnight(col: Column | str, as_of) -> Column:
    """At or after midnight of as_of's date; no upper bound."""
    return in_last_days(col, 0, as_of)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, fractions included, whatever the session's time zone."""
    gap = end - start
    days, hours, minutes, seconds = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (days * 86400 + hours * 3600 + minutes * 60).cast("double") + seconds.cast("double")
