"""Dates of messages, and parsing the free-form posting date of a listing.

The service never parsed ``addDate``; exports hold three shapes.  After
trimming blanks a text must match one shape exactly and name a valid calendar
date and time; it is read as UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted posting-date shapes: name, exact pattern, datetime pattern.
DATE_SHAPES: list[tuple[str, str, str]] = [
    ("space", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    ("iso", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    ("dotted", r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}$", "dd.MM.yyyy HH:mm"),
]


def utc_day(timestamp: Column | str = "timestamp") -> Column:
    """The UTC date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def trimmed(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_add_date(col: Column | str = "addDate") -> Column:
    """The posting time as a UTC timestamp, or null when the text is not a valid date."""
    t = trimmed(col)
    expr = None
    for _, shape, pattern in DATE_SHAPES:
        parsed = F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit(pattern + "Z"))
        expr = (F.when(t.rlike(shape), parsed) if expr is None
                else expr.when(t.rlike(shape), parsed))
    return expr


def add_date_format(col: Column | str = "addDate") -> Column:
    """Which shape a posting date used: space, iso, dotted, or empty / other when unparsed."""
    t = trimmed(col)
    expr = None
    for name, shape, pattern in DATE_SHAPES:
        ok = t.rlike(shape) & F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit(pattern + "Z")).isNotNull()
        expr = F.when(ok, F.lit(name)) if expr is None else expr.when(ok, F.lit(name))
    return expr.when(F.coalesce(t, F.lit("")) == "", F.lit("empty")).otherwise(F.lit("other"))
