"""Column expressions shared by the jobs.

Every function here takes and returns a ``Column`` (except ``run_time``) and
stays inside Spark's built-in expressions, so plans keep whole-stage codegen
and never call back into Python.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts accepted as timestamps: exactly "YYYY-MM-DD HH:MM:SS". The end anchor is \z because
# Java's $ also matches before a trailing line break.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Texts accepted as integers once outer spaces are trimmed: optional sign, digits.
INTEGER_TEXT = r"^[+-]?\d+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_ascii(c: str | Column) -> Column:
    """Delete every character above code point 127; NULL stays NULL.

    Nothing is transliterated: accented letters and emoji simply vanish, while
    newlines, quotes and spaces are kept.
    """
    return F.regexp_replace(col(c), r"[^\x00-\x7F]+", "")


def is_blank(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def timestamp_text_ok(c: str | Column) -> Column:
    """True when the text is NULL, empty, or a real YYYY-MM-DD HH:MM:SS instant."""
    c = col(c)
    return is_blank(c) | (c.rlike(TIMESTAMP_TEXT) & c.try_cast("timestamp_ntz").isNotNull())


def parse_timestamp(c: str | Column) -> Column:
    """Strict wall-clock timestamp (no zone) from text; NULL when blank or invalid.

    The pattern check rejects forms Spark's cast would accept (``2018``,
    ``2018-01-01T10:00``); the cast itself rejects impossible calendar dates
    such as February 30th. Casting text straight to ``timestamp_ntz`` never
    consults the session time zone.
    """
    c = col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def integer_text_ok(c: str | Column) -> Column:
    """True when the text is NULL, empty, or (trimmed) a sign and digits within int range."""
    c = col(c)
    t = F.trim(c)
    return is_blank(c) | (t.rlike(INTEGER_TEXT) & t.try_cast("int").isNotNull())


def parse_int(c: str | Column) -> Column:
    """Strict 32-bit integer from text after trimming outer spaces; NULL when blank or invalid."""
    t = F.trim(col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def padded_day_name(d: str | Column) -> Column:
    """English weekday name, blank-padded to nine characters ('Monday   ')."""
    return F.rpad(F.date_format(col(d), "EEEE"), 9, " ")


def padded_month_name(d: str | Column) -> Column:
    """English month name, blank-padded to nine characters ('May      ')."""
    return F.rpad(F.date_format(col(d), "MMMM"), 9, " ")


def exact_mean_2dp(total: Column, count: Column, precision: int = 16) -> Column:
    """Exact decimal mean rounded half away from zero to two places.

    The total, of at most two places, is divided in whole cents, so there is one
    rounding and no quotient to cut off. NULL when the count is zero.
    """
    cents = F.abs(total * 100).cast("decimal(36,0)")
    n = count.cast("decimal(20,0)")
    # Remainders are exact for decimals; the rest after them divides evenly.
    rest = cents % n
    whole = ((cents - rest) / n).cast("decimal(36,0)") + F.when(rest * 2 >= n, 1).otherwise(0)
    mean = (F.signum(total).cast("decimal(1,0)") * whole).cast("decimal(34,0)") * F.lit("0.01").cast("decimal(3,2)")
    return F.when(count > 0, mean).cast(f"decimal({precision},2)")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed seconds between two timestamp_ntz values, zone-independent."""
    delta = later - earlier  # day-time interval
    return (
        F.extract(F.lit("DAY"), delta).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), delta).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), delta).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), delta).cast("double")
    )


def run_time(value: str | datetime | date) -> Column:
    """One wall-clock instant (timestamp_ntz literal) shared by every row a run writes.

    Spark's ``current_timestamp()`` is fixed per query, not per multi-query
    load, so the run time is passed in explicitly.
    """
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def run_time_text(value: str | datetime | date) -> str:
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)
