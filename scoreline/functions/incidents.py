"""Reading the match incident text (``<incident>...</incident>`` elements).

The text is parsed with Spark's regular-expression and higher-order array
functions, so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def incidents(text: Column) -> Column:
    """Array of the bodies of every ``<incident>`` element; empty for empty text."""
    return F.regexp_extract_all(text, F.lit(r"(?s)<incident>(.*?)</incident>"), 1)


def element(body: Column, tag: str) -> Column:
    """Text of the first ``<tag>`` element inside ``body``, NULL when absent."""
    value = F.regexp_extract(body, rf"(?s)<{tag}>(.*?)</{tag}>", 1)
    return F.when(body.rlike(rf"<{tag}>"), value)


def filled_element(body: Column, tag: str) -> Column:
    """Text of the first ``<tag>`` element, NULL when absent or empty."""
    return F.nullif(element(body, tag), F.lit(""))


def whole_number(text: Column, kind: str) -> Column:
    """``text`` as a number of type ``kind``; NULL if it isn't a whole number."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(kind))


def count_incidents(text: Column) -> Column:
    """Number of ``<incident>`` occurrences."""
    return F.size(F.regexp_extract_all(text, F.lit("<incident>"), 0))


def count_where(text: Column, predicate) -> Column:
    """Incidents whose body satisfies ``predicate(body)``."""
    return F.size(F.filter(incidents(text), predicate))


def possession_values(text: Column) -> Column:
    """Array of ``struct(minute, homepos, awaypos)`` of every ``<value>`` element."""
    values = F.regexp_extract_all(text, F.lit(r"(?s)<value>(.*?)</value>"), 1)
    return F.transform(values, lambda v: F.struct(
        F.try_to_number(element(v, "minute"), F.lit("99999")).cast("int").alias("minute"),
        F.try_to_number(element(v, "homepos"), F.lit("99999")).cast("int").alias("homepos"),
        F.try_to_number(element(v, "awaypos"), F.lit("99999")).cast("int").alias("awaypos")))
