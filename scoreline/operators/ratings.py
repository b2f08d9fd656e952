"""Club strength ratings that need a numeric solver per group.

Spark reduces the matches to small per-group inputs first (pair counts, result
sums, weighted edges), so the pandas step only sees one row per club or pair of
a league-season, never the matches themselves. Elo is the exception: it is a
recurrence over a league's matches in order: each partition holds whole leagues,
sorted, and is read as a stream, so only one rating per club is kept in memory.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's functions with the tasks, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELO_SCHEMA = ("league_id long, team_api_id long, matches long, rating double, "
              "peak_rating double")


def _elo_stream(batches, start: float, k: float):
    """Rate the matches of a partition sorted by (league_id, day, id), batch by batch.

    Only one rating, peak and match count per club of the current league is held;
    a league's rows are emitted when the next league begins or the input ends.
    """
    league = None
    rating: dict[int, float] = {}
    peak: dict[int, float] = {}
    played: dict[int, int] = {}

    def finish():
        clubs = sorted(rating)
        return pd.DataFrame({"league_id": pd.Series([league] * len(clubs), dtype="int64"),
                             "team_api_id": pd.Series(clubs, dtype="int64"),
                             "matches": pd.Series([played[c] for c in clubs], dtype="int64"),
                             "rating": pd.Series([rating[c] for c in clubs], dtype="float64"),
                             "peak_rating": pd.Series([max(peak[c], start) for c in clubs],
                                                      dtype="float64")})

    for pdf in batches:
        for lg, home, away, score in zip(pdf["league_id"].to_numpy(), pdf["home"].to_numpy(),
                                         pdf["away"].to_numpy(), pdf["score"].to_numpy()):
            if lg != league:
                if rating:
                    yield finish()
                league, rating, peak, played = lg, {}, {}, {}
            h = rating.get(home, start)
            a = rating.get(away, start)
            expected = 1.0 / (1.0 + 10.0 ** ((a - h) / 400.0))
            delta = k * (score - expected)
            rating[home] = h + delta
            rating[away] = a - delta
            for club in {home, away}:
                played[club] = played.get(club, 0) + 1
                peak[club] = max(peak.get(club, start), rating[club])
    if rating:
        yield finish()


def elo(matches: DataFrame, start: float = 1500.0, k: float = 20.0) -> DataFrame:
    """Elo rating of every club per league, matches taken in (day, id) order.

    ``matches`` has league_id, id, day, home, away and score (1, 0.5, 0 for the
    home side). Leagues are hash-partitioned and each partition is sorted by
    (league_id, day, id), a sort that spills to disk, then read as a stream of
    Arrow batches: a league with a large share of all matches is never held in
    memory at once, and leagues are rated in parallel.
    """
    narrow = matches.select("league_id", "id", "day", "home", "away",
                            F.col("score").cast("double"))
    ordered = narrow.repartition("league_id").sortWithinPartitions("league_id", "day", "id")
    return ordered.mapInPandas(lambda it: _elo_stream(it, start, k), ELO_SCHEMA)


COLLEY_SCHEMA = "league_id long, season string, team_api_id long, rating double"


def _colley_group(pdf: pd.DataFrame) -> pd.DataFrame:
    clubs = sorted(set(pdf["a"].dropna().astype("int64")) | set(pdf["b"].dropna().astype("int64")))
    index = {c: i for i, c in enumerate(clubs)}
    n = len(clubs)
    c = np.zeros((n, n))
    b = np.ones(n)
    np.fill_diagonal(c, 2.0)
    for a_, b_, games, diff in zip(pdf["a"], pdf["b"], pdf["games"], pdf["diff"]):
        i, j = index[int(a_)], index[int(b_)]
        c[i, i] += games
        c[j, j] += games
        c[i, j] -= games
        c[j, i] -= games
        b[i] += diff / 2.0
        b[j] -= diff / 2.0
    r = np.linalg.solve(c, b)
    return pd.DataFrame({"league_id": [pdf["league_id"].iloc[0]] * n,
                         "season": [pdf["season"].iloc[0]] * n, "team_api_id": clubs,
                         "rating": r})


def colley(results: DataFrame) -> DataFrame:
    """Colley ratings per (league_id, season).

    ``results`` has league_id, season, home, away and diff (+1 home win, -1 away
    win, 0 draw). Matches are first reduced to one row per unordered pair of clubs
    with games played and the first club's wins minus losses.
    """
    a = F.least("home", "away")
    sign = F.when(F.col("home") == a, F.col("diff")).otherwise(-F.col("diff"))
    pairs = results.where(F.col("home") != F.col("away")).groupBy(
        "league_id", "season", a.alias("a"), F.greatest("home", "away").alias("b")).agg(
        F.count(F.lit(1)).cast("double").alias("games"), F.sum(sign).cast("double").alias("diff"))
    return pairs.groupBy("league_id", "season").applyInPandas(_colley_group, COLLEY_SCHEMA)


PAGERANK_SCHEMA = "league_id long, season string, team_api_id long, score double"


def _pagerank_group(pdf: pd.DataFrame, damping: float, tol: float,
                    max_iter: int) -> pd.DataFrame:
    nodes = sorted(set(pdf["node"].dropna().astype("int64")))
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    edges = pdf[pdf["dst"].notna()]
    for src, dst, weight in zip(edges["node"], edges["dst"], edges["w"]):
        w[index[int(src)], index[int(dst)]] += weight
    out = w.sum(axis=1)
    dangling = out == 0
    share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    score = np.full(n, 1.0 / n)
    for _ in range(max_iter):
        nxt = (1 - damping) / n + damping * (score @ share + score[dangling].sum() / n)
        if np.abs(nxt - score).sum() < tol:
            score = nxt
            break
        score = nxt
    return pd.DataFrame({"league_id": [pdf["league_id"].iloc[0]] * n,
                         "season": [pdf["season"].iloc[0]] * n, "team_api_id": nodes,
                         "score": score / score.sum()})


def pagerank(results: DataFrame, damping: float = 0.85, tol: float = 1e-13,
             max_iter: int = 10000) -> DataFrame:
    """PageRank per (league_id, season) over loser -> winner edges.

    ``results`` has league_id, season, home, away and diff as for :func:`colley`.
    Every club with a match is a node; each decisive match adds weight 1.
    """
    c = F.col
    nodes = results.select("league_id", "season", F.explode(F.array("home", "away"))
                           .alias("node")).distinct().select(
        "league_id", "season", "node", F.lit(None).cast("long").alias("dst"),
        F.lit(None).cast("double").alias("w"))
    decisive = results.where(c("diff") != 0)
    edges = decisive.groupBy(
        "league_id", "season",
        F.when(c("diff") > 0, c("away")).otherwise(c("home")).alias("node"),
        F.when(c("diff") > 0, c("home")).otherwise(c("away")).alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    graph = nodes.unionByName(edges)
    return graph.groupBy("league_id", "season").applyInPandas(
        lambda pdf: _pagerank_group(pdf, damping, tol, max_iter), PAGERANK_SCHEMA)


def position(df: DataFrame, score: str, keys: list[str], digits: int = 9) -> DataFrame:
    """1 + rows of the same group with a larger score (scores compared after
    rounding to ``digits`` so solver noise does not split ties)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(F.round(score, digits)))
    return df.withColumn("position", F.rank().over(w).cast("int"))
