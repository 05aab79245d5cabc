"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathwright.functions._util import as_col

_MICROS_PER_DAY = 86_400_000_000.0


def parse_iso_date(text: str | None) -> _dt.date:
    """Parse a ``yyyy-MM-dd`` job parameter; empty, NULL or other formats raise ``ValueError``."""
    if text is None or not isinstance(text, str) or not text.strip():
        raise ValueError("a start date is required (yyyy-MM-dd)")
    try:
        value = _dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"not an ISO date (yyyy-MM-dd): {text!r}") from exc
    if value.isoformat() != text:
        raise ValueError(f"not an ISO date (yyyy-MM-dd): {text!r}")
    return value


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(as_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(as_col(end)) - F.unix_micros(as_col(start))) / F.lit(1_000_000.0)


def day_range(start, end) -> Column:
    """Array of days from ``start`` to ``end``, both included; empty when start is after end.
    Spark's ``sequence`` would count down for a reversed range."""
    s, e = as_col(start), as_col(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def partition_id(day) -> Column:
    """A day as its ``yyyyMMdd`` partition id."""
    return F.date_format(as_col(day), "yyyyMMdd")
