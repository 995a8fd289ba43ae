"""Date and time expressions.

Time stamps in the inputs carry no zone (``TIMESTAMP_NTZ``).  All helpers
here stay zone-less: ``to_date`` and ``trunc`` rather than ``date_trunc``,
which would turn an NTZ stamp into a zoned one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def normalize_to_day(ts: Column) -> Column:
    """Calendar date of a stamp: drops the time of day, keeps the day."""
    return F.to_date(ts)


def snap_to_month(d: Column) -> Column:
    """First day of the month of a date or stamp."""
    return F.trunc(F.to_date(d), "month")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Date from year, month and day; an impossible date is an error (ANSI)."""
    return F.make_date(year, month, day)


def year_month(d: Column) -> Column:
    """``year * 100 + month`` as an int, the lake's month partition key."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def time_parts(df: DataFrame, column: str = "time") -> DataFrame:
    """Add year, month, day, hour, minute and second of a timestamp column.

    Strings and numbers are rejected rather than converted: a textual or
    epoch time column means the input was read with the wrong schema.
    """
    dtype = df.schema[column].dataType
    if not isinstance(dtype, (TimestampNTZType, TimestampType)):
        raise ValueError(f"column {column!r} is {dtype.simpleString()}, not a timestamp")
    c = F.col(column)
    return df.select(
        c.alias(column),
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        F.hour(c).alias("hour"),
        F.minute(c).alias("minute"),
        F.second(c).cast("int").alias("second"),
    )


def month_starts_between(first: Column, last: Column) -> Column:
    """Array of month-start dates from ``first`` to ``last`` (both month starts).

    Empty when ``last`` precedes ``first``; ``sequence`` itself would throw.
    """
    return F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def stamp(at: dt.datetime) -> Column:
    """A zone-less timestamp literal.

    ``F.lit`` would take a ``datetime`` for an instant in the time zone of the Python
    process, and so move it when the session has another zone.
    """
    return F.to_timestamp_ntz(F.lit(at.isoformat(sep=" ")))
