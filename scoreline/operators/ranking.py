"""Ranking without a window over the whole table.

``rank = 1 + number of items with a larger score``. Instead of sorting every item
in one task, items are first counted per distinct score (a histogram with at most
about sqrt(2 * total) rows when scores are counts), the histogram is ranked, and
items are joined back to the ranks they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.session import ensure_checkpoint_dir


def competition_rank(df: DataFrame, score: str, max_rank: int | None = None,
                     out: str = "rank") -> DataFrame:
    """Add ``out`` = 1 + rows of ``df`` with a strictly larger ``score``.

    With ``max_rank`` only rows whose rank is at most ``max_rank`` are kept (ties at
    the boundary all kept). NULL scores are not ranked and are dropped.
    """
    hist = df.where(F.col(score).isNotNull()).groupBy(score).agg(F.count(F.lit(1)).alias("n"))
    if max_rank is not None:  # the k-th largest distinct score has rank k or worse
        hist = hist.orderBy(F.desc(score)).limit(max_rank)
    # The histogram has one row per distinct score, far fewer than items.
    ahead = Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(score, (F.coalesce(F.sum("n").over(ahead), F.lit(0)) + 1)
                        .cast("int").alias(out))
    if max_rank is not None:
        ranks = ranks.where(F.col(out) <= max_rank)
    return df.join(ranks, score, "inner")


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the position of each row in its order, from 0, as ``name``."""
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.rdd.zipWithIndex().map(lambda found: (*found[0], found[1]))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    return df.sparkSession.createDataFrame(rows, ", ".join([*fields, f"{name} int"])).checkpoint()
