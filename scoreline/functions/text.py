"""String cleaning applied when a table is staged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreline.schemas import TableSpec


# Characters that count as blank: space, tab, line feed, vertical tab, form feed,
# carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def blank_as_null(c: Column) -> Column:
    """NULL for an empty or whitespace-only string (spaces, tabs, line breaks);
    other values keep their padding."""
    return F.when(F.btrim(c, F.lit(BLANKS)) != "", c)


def truncate_utf8(c: Column, width: int) -> Column:
    """Cut a string to at most ``width`` UTF-8 bytes, ending on a character boundary.

    A UTF-8 character is at most 4 bytes, so the longest valid prefix is one of the
    first ``width``, ``width-1``, ``width-2`` or ``width-3`` bytes.
    """
    raw = F.encode(c, "UTF-8")
    cut = F.coalesce(*[F.try_validate_utf8(F.substring(raw, 1, width - k).cast("string"))
                       for k in range(4) if width - k >= 0])
    return F.when(F.octet_length(c) <= width, c).otherwise(cut)


def staged_string(c: Column, width: int | None) -> Column:
    """Blank strings to NULL, then cut to the column width."""
    cleaned = blank_as_null(c)
    return truncate_utf8(cleaned, width) if width else cleaned


def stage_strings(df, spec: TableSpec):
    """Apply the staging rules to every string column of ``df`` that ``spec`` declares."""
    out = []
    for name in df.columns:
        if name in spec.names and spec.is_string(name):
            out.append(staged_string(F.col(name), spec.width(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
