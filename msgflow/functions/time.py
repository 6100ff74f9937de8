"""Times written as text.

The results do not depend on the session time zone: text is read as a wall
clock in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parsed(text: str | Column, fmt: str) -> Column:
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def epoch_seconds(text: str | Column, fmt: str = "yyyyMMddHHmm") -> Column:
    """Seconds since 1970-01-01 00:00 UTC of the text read as a UTC wall
    clock; NULL when the text does not match the format exactly."""
    ts = _parsed(text, fmt)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    ).cast("bigint")


def parse_date(text: str | Column, fmt: str = "yyyyMMddHHmm") -> Column:
    """The calendar date of the text; NULL when it does not match."""
    return F.to_date(_parsed(text, fmt))


def start_of_day(text: str | Column, fmt: str = "yyyyMMddHHmm") -> Column:
    """Midnight UTC of the text's date, as a timestamp; the time of day is dropped."""
    return F.timestamp_seconds(F.unix_date(parse_date(text, fmt)).cast("bigint") * 86400)


def stamp_processing_time(at=None) -> Column:
    """The processing time: ``at`` when given (for repeatable runs), else the
    query's start time."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")
