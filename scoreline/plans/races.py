"""How open title races are, by playing the remaining matches many times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.dates import parse_day
from scoreline.operators.sides import explode_sides
from scoreline.plans.odds import outcome_probabilities
from scoreline.plans.standings import season_filter
from scoreline.sources.tables import read_table

RUNS = 2000  # seasons played out at once
BLOCKS = 20  # so often, each in a row of its own; an error of 0.01 is four standard errors


def title_shares(points: np.ndarray, home: np.ndarray, away: np.ndarray, p_home: np.ndarray,
                 p_draw: np.ndarray, runs: int, seed: int) -> np.ndarray:
    """Each club's mean share of the title over ``runs`` ends of a season. ``points`` are
    those of the clubs so far; ``home`` and ``away`` are positions of clubs."""
    drawn = np.random.default_rng(seed).random((runs, len(home)))
    home_won, away_won = drawn < p_home, drawn >= p_home + p_draw
    level = ~(home_won | away_won)
    clubs = np.arange(len(points))
    total = (points + (3.0 * home_won + level) @ (home[:, None] == clubs)
             + (3.0 * away_won + level) @ (away[:, None] == clubs))
    first = total == total.max(axis=1, keepdims=True)
    return (first / first.sum(axis=1, keepdims=True)).mean(axis=0)


def _played_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for race in batch.itertuples():
            clubs = [club["team_api_id"] for club in race.clubs]
            place = {club: i for i, club in enumerate(clubs)}
            left = race.fixtures if race.fixtures is not None else []
            home, away = (np.array([place[m[side]] for m in left], np.int64) for side in ("home", "away"))
            p_home, p_draw = (np.array([m[p] for m in left], float) for p in ("p_home", "p_draw"))
            points = np.array([club["points"] for club in race.clubs], float)
            shares = title_shares(points, home, away, p_home, p_draw, RUNS, race.seed % 2**63)
            yield pd.DataFrame({"league_id": race.league_id, "season": race.season, "team_api_id": clubs, "share": shares})


def title_odds(matches: DataFrame, season_prefix: str = "2015", day: str = "2016-01-01") -> DataFrame:
    """Every club's points on ``day``, its matches left and its chance of the title if those
    end as the bookmakers' odds say. Clubs level on top share the title.

    The clubs and fixtures of a league-season are few, so they travel in one row; the
    rows are repeated to play the season out in many tasks.
    """
    c, season = F.col, ["league_id", "season"]
    dated = season_filter(matches, season_prefix).withColumn("day", parse_day(c("date"))).where(c("day").isNotNull())
    ahead = c("day") > F.lit(day).cast("date")
    used = (outcome_probabilities(dated).withColumn("open", ahead)
            .where(ahead | (c("home_team_goal").isNotNull() & c("away_team_goal").isNotNull())))

    def side(own: str, other: str) -> dict:
        mine, theirs = c(f"{own}_team_goal"), c(f"{other}_team_goal")
        return {"team_api_id": c(f"{own}_team_api_id"),
                "won": F.when(c("open"), 0).when(mine > theirs, 3).when(mine == theirs, 1).otherwise(0)}

    clubs = (explode_sides(used, [*season, "open"], side("home", "away"), side("away", "home"))
             .groupBy(*season, "team_api_id").agg(F.sum("won").alias("points"), F.count_if("open").alias("matches_left")))
    third = F.lit(1 / 3)
    fixtures = used.where("open").groupBy(*season).agg(F.sort_array(F.collect_list(F.struct(
        c("home_team_api_id").alias("home"), c("away_team_api_id").alias("away"),
        F.coalesce("p_home", third).alias("p_home"), F.coalesce("p_draw", third).alias("p_draw")))).alias("fixtures"))
    races = (clubs.groupBy(*season).agg(F.sort_array(F.collect_list(F.struct("team_api_id", "points"))).alias("clubs"))
             .join(fixtures, season, "left").withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(BLOCKS))))
             .withColumn("seed", F.xxhash64(*season, "block")).repartition(*season, "block"))
    odds = (races.mapInPandas(_played_out, "league_id bigint, season string, team_api_id bigint, share double")
            .groupBy(*season, "team_api_id").agg(F.avg("share").alias("title_odds")))
    return clubs.join(odds, [*season, "team_api_id"])


def run_title_odds(spark: SparkSession, folder: str) -> DataFrame:
    return title_odds(read_table(spark, folder, "match"))
