"""Joining texts that differ in few characters, without comparing all with all.

Two texts are alike if the characters to insert, delete or replace are at most a fifth of
the longer one's length. One such edit changes at most two of a text's pairs of
neighbouring characters, and only one if it inserts a character. So, with all pairs in
one order, two alike texts share one of the first pairs of each, one more than can have
changed. Rare pairs come first in that order, which leaves few candidates; these are then
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARE = 5  # one edit is allowed for every so many characters


def alike(a: Column, b: Column) -> Column:
    """Whether the texts differ in few enough characters."""
    longer = F.greatest(F.length(a), F.length(b))
    near = F.abs(F.length(a) - F.length(b)) * SHARE <= longer  # spares most of the comparisons
    return near & F.when(near, F.levenshtein(a, b) * SHARE <= longer)


def _pairs(texts: DataFrame) -> DataFrame:
    """Rows (text, pair, nth) of each text's neighbouring characters, with marks at its
    ends; the n-th occurrence of a pair is one of its own."""
    marked = F.concat(F.lit("\x02"), F.col("text"), F.lit("\x03"))
    split = texts.select("text", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("text") + 1), lambda at: F.substr(marked, at, F.lit(2)))).alias("pair"))
    counted = split.groupBy("text", "pair").agg(F.count("*").cast("int").alias("times"))
    return counted.select("text", "pair", F.explode(F.sequence(F.lit(1), "times")).alias("nth"))


def alike_pairs(left: DataFrame, right: DataFrame, *within: str) -> DataFrame:
    """Rows (a, b, distance) of all alike texts ``a`` of ``left`` and ``b`` of ``right``,
    two tables of different rows. Texts are in the first column; with ``within``, only texts
    with equal values in these columns are compared, and the values are returned too."""
    c = F.col
    rows = [df.select(c(df.columns[0]).alias("text"), *within).where("text IS NOT NULL") for df in (left, right)]
    both = [df.select("text").distinct() for df in rows] if within else rows
    usage = _pairs(both[1]).groupBy("pair", "nth").agg(F.count("*").alias("uses"))
    # A longer text may allow for one more edit, but some of its edits are insertions then.
    length = F.length("text")
    needed = 2 * F.floor(length / SHARE) + F.when(length % SHARE == SHARE - 1, 2).otherwise(1)
    rare = Window.partitionBy("text").orderBy(F.coalesce("uses", F.lit(0)), "pair", "nth")
    first = [_pairs(texts).join(usage, ["pair", "nth"], "left").withColumn("place", F.row_number().over(rare))
             .where(c("place") <= needed).select("pair", "nth", c("text").alias(name))
             for texts, name in zip(both, "ab")]
    if within:
        first = [pairs.join(df.withColumnRenamed("text", name), name) for pairs, df, name in zip(first, rows, "ab")]
    # Texts are compared before candidates are made distinct, as few pass.
    return (first[0].join(first[1], [*within, "pair", "nth"]).where(alike(c("a"), c("b")))
            .select(*within, "a", "b").distinct()
            .withColumn("distance", F.levenshtein("a", "b")))
