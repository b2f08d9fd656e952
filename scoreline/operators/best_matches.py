"""The best partners of every row by the product of two factor tables, without scoring all pairs.

A product is at most the product of both lengths. Partners are therefore taken longest first,
in growing portions, and a row is done once no later partner can reach the best it has.
Rows and partners meet in blocks, each scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.ranking import numbered

BLOCK = 8192  # rows or partners in a block
SLICE = 512  # rows of a block that are scored at a time
SLACK = 1.0001  # lengths and products are rounded


def _best_of_blocks(count: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, partners, known in zip(batch["rows"], batch["partners"], batch["known"]):
                rows, partners = rows.values, partners.values
                left, right = (side.field("features").flatten().to_numpy().reshape(len(side), -1)
                               for side in (rows, partners))
                row, partner = rows.field("row").to_numpy(), partners.field("partner").to_numpy()
                by_row, by_partner = np.argsort(row), np.argsort(partner)
                row, left, partner, right = row[by_row], left[by_row], partner[by_partner], right[by_partner]
                bar = rows.field("bar").to_numpy()[by_row]
                taken = np.empty((2, 0), np.int64)
                if known.is_valid:
                    pairs = known.values
                    r, p = pairs.field("row").to_numpy(), pairs.field("partner").to_numpy()
                    at = np.searchsorted(row, r)
                    here = row[np.minimum(at, len(row) - 1)] == r  # others are done
                    taken = np.stack([at[here], np.searchsorted(partner, p[here])])
                    taken = taken[:, np.argsort(taken[0], kind="stable")]
                for start in range(0, len(row), SLICE):
                    score = left[start:start + SLICE] @ right.T
                    lo, hi = np.searchsorted(taken[0], [start, start + SLICE])
                    score[taken[0, lo:hi] - start, taken[1, lo:hi]] = -np.inf
                    least = bar[start:start + SLICE]
                    some = np.flatnonzero(score.max(axis=1) >= least)
                    score, least = score[some], least[some]
                    if score.shape[1] > count:
                        least = np.maximum(least, np.partition(score, -count, axis=1)[:, -count])
                    r, p = np.nonzero((score >= least[:, None]) & (score > -np.inf))
                    found = score[r, p]
                    order = np.lexsort((p, -found, r))  # ties: the smaller partner
                    r, p, found = r[order], p[order], found[order]
                    kept = np.arange(len(r)) - np.searchsorted(r, r) < count
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row[start + some[r[kept]]], pa.int32()), pa.array(partner[p[kept]], pa.int32()),
                         pa.array(found[kept], pa.float64())], ["row", "partner", "score"])
    return best


def best_matches(rows: DataFrame, partners: DataFrame, known: DataFrame, count: int) -> DataFrame:
    """Rows (row, partner, score): for every row of ``rows`` its ``count`` best of ``partners``,
    without the pairs of ``known``; ties go to the smaller partner.

    ``rows`` and ``partners`` have the columns id and features, ``known`` row and partner;
    all ids are whole numbers, those of rows from 0 without large gaps.
    """
    c = F.col
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = rows.select(c("id").alias("row"), "features", length.alias("length"),
                       F.floor(c("id") / BLOCK).cast("int").alias("row_block")).checkpoint()
    placed = numbered(partners.select(c("id").alias("partner"), length.alias("length"))
                      .orderBy(F.desc("length"), "partner"), "place")
    placed = placed.withColumn("block", F.floor(c("place") / BLOCK).cast("int"))
    blocks = (placed.join(partners, c("partner") == c("id")).groupBy("block")
              .agg(F.collect_list(F.struct("partner", "features")).alias("partners"))).checkpoint()
    longest = [r["longest"] for r in placed.groupBy("block").agg(F.max("length").alias("longest"))
               .orderBy("block").collect()]  # a number for every block
    known = (known.join(placed.select("partner", "block"), "partner")
             .groupBy(F.floor(c("row") / BLOCK).cast("int").alias("row_block"), "block")
             .agg(F.collect_list(F.struct("row", "partner")).alias("known"))).checkpoint()

    order = Window.partitionBy("row").orderBy(F.desc("score"), "partner")
    best, first, portion = None, 0, 1
    while first < len(longest):
        if best is None:
            active = rows.withColumn("bar", F.lit(float("-inf")))
        else:
            bars = best.where(c("rank") == count).select("row", c("score").alias("bar"))
            active = (rows.join(bars, "row", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
                      .where(c("length") * (longest[first] * SLACK) >= c("bar")))
        met = (active.groupBy("row_block").agg(F.collect_list(F.struct("row", "features", "bar")).alias("rows"))
               .crossJoin(blocks.where(c("block").between(first, first + portion - 1)))
               .join(known.hint("merge"), ["row_block", "block"], "left").select("rows", "partners", "known"))
        found = met.mapInArrow(_best_of_blocks(count), "row int, partner int, score double")
        found = found if best is None else found.unionAll(best.drop("rank"))
        best = found.withColumn("rank", F.row_number().over(order)).where(c("rank") <= count).checkpoint()
        first, portion = first + portion, portion * 4
    return best.drop("rank")
