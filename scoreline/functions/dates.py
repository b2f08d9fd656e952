"""Day and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_token(c: Column) -> Column:
    """First whitespace-separated token of a date text (drops a time part)."""
    return F.regexp_extract(c, r"\S+", 0)


def parse_day(c: Column) -> Column:
    """Calendar day of a ``year-month-day[ time]`` text; zero padding optional.
    NULL when the text is NULL or not a valid day."""
    token = date_token(c)
    return F.when(token.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(token, "yyyy-M-d"))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Timestamp without zone: the epoch plus ``floor(ms / 1000)`` whole seconds."""
    seconds = (ms - F.pmod(ms, F.lit(1000))) / 1000
    return F.timestamp_add("SECOND", seconds.cast("long"), _epoch())


def weekday_sunday0(ts: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(ts) - 1


def calendar_parts(ts: Column) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday (Sunday 0)."""
    return [
        F.hour(ts).cast("int").alias("hour"),
        F.dayofmonth(ts).cast("int").alias("day"),
        F.weekofyear(ts).cast("int").alias("week"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
        weekday_sunday0(ts).cast("int").alias("weekday"),
    ]


def season_start_year(season: Column) -> Column:
    """First year of a season text such as ``2015/2016``."""
    return F.try_to_number(F.regexp_extract(season, r"^(\d{4})", 1), F.lit("9999")).cast("int")


def age_on(day: Column, birth: Column) -> Column:
    """Whole years from ``birth`` to ``day``; a 29 February birthday counts from
    1 March in other years."""
    before = (F.month(day) * 100 + F.dayofmonth(day)) < (F.month(birth) * 100
                                                         + F.dayofmonth(birth))
    return (F.year(day) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")
