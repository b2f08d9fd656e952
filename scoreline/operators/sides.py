"""One match row to one row per side (home and away), in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_sides(df: DataFrame, keep: list[str], home: dict[str, Column],
                  away: dict[str, Column]) -> DataFrame:
    """Stack a home row and an away row for every input row (``UNION ALL``
    semantics, no de-duplication), reading the input once.

    ``home`` and ``away`` map the same output names to per-side expressions; a
    ``side`` column ('home' or 'away') and ``side_order`` (0, 1) are added.
    """
    names = list(home)
    if names != list(away):
        raise ValueError("home and away must define the same columns")
    home_struct = F.struct(F.lit("home").alias("side"), F.lit(0).alias("side_order"),
                           *[home[n].alias(n) for n in names])
    away_struct = F.struct(F.lit("away").alias("side"), F.lit(1).alias("side_order"),
                           *[away[n].alias(n) for n in names])
    return df.select(*keep, F.inline(F.array(home_struct, away_struct)))
