"""Schedule-aware club strength: Elo through each league's history, and Colley
and win-graph PageRank per league-season, over valid matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.ratings import colley, elo, pagerank, position
from scoreline.plans.matches import valid_matches
from scoreline.sources.tables import read_table


def _results(valid: DataFrame) -> DataFrame:
    c = F.col
    diff = F.signum(c("home_team_goal") - c("away_team_goal")).cast("int")
    return valid.select("league_id", "season", "id", "day",
                        c("home_team_api_id").alias("home"), c("away_team_api_id").alias("away"),
                        diff.alias("diff"))


def elo_ratings(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Final and peak Elo rating and matches played per league and club."""
    r = _results(valid_matches(matches, team)).withColumn(
        "score", (F.col("diff") + 1) / 2)
    return elo(r)


def colley_ratings(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Colley rating and position per league-season and club."""
    rated = colley(_results(valid_matches(matches, team)))
    return position(rated, "rating", ["league_id", "season"])


def team_win_pagerank(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Who-beat-whom PageRank score and position per league-season and club."""
    ranked = pagerank(_results(valid_matches(matches, team)))
    return position(ranked, "score", ["league_id", "season"])


def _mt(spark, folder):
    return read_table(spark, folder, "match"), read_table(spark, folder, "team")


def run_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return elo_ratings(*_mt(spark, folder))


def run_colley_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return colley_ratings(*_mt(spark, folder))


def run_team_win_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return team_win_pagerank(*_mt(spark, folder))
