"""League standings after every stage of a season.

Each match gives two rows, one per side. Running totals accumulate per league,
season and club (a club is its name) in calendar-day order; positions are taken
per league, season and stage by a weighted score, ties sharing a place.

Distribution: the running window shuffles on (league, season, club) and the
rank window on (league, season, stage). Both keys are finer than a
league-season, so even a league-season holding a large share of all matches is
spread over many tasks; every window is partitioned, none runs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.dates import parse_day
from scoreline.functions.scoring import match_outcome, points_earned, rank_score
from scoreline.operators.guards import fail_if
from scoreline.operators.lookups import lookup_first, lookup_strict
from scoreline.operators.sides import explode_sides
from scoreline.sources.tables import read_table

POINTS_COLUMNS = ["league_name", "season", "stage", "table_position", "team_name_stats",
                  "W", "D", "L", "GF", "GA", "GD", "cum_points"]


def season_filter(matches: DataFrame, season_prefix: str | None) -> DataFrame:
    """Matches whose season text starts with ``season_prefix`` (exact, case-sensitive);
    all matches when it is None. The prefix test reaches the Parquet scan."""
    if season_prefix is None:
        return matches
    return matches.where(F.col("season").startswith(season_prefix))


def match_extract(matches: DataFrame, league: DataFrame, team: DataFrame,
                  season_prefix: str | None = "2015") -> DataFrame:
    """One season's matches with league, home and away club names attached.

    League and home names are the smallest name for the key (NULL if none). The
    away name is too, but the job fails when a returned match's away id is held
    by two or more team rows.
    """
    m = season_filter(matches, season_prefix).select(
        "id", "league_id", "stage", "season", "date", "match_api_id", "home_team_api_id",
        "away_team_api_id", "home_team_goal", "away_team_goal", "goal")
    m = lookup_first(m, league, "league_id", "id", "name", "league_name")
    m = lookup_first(m, team, "home_team_api_id", "team_api_id", "team_long_name", "home_team")
    m = lookup_strict(m, team, "away_team_api_id", "team_api_id", "team_long_name", "away_team")
    return m.select("id", "league_id", "league_name", "stage", "season", "date",
                    "match_api_id", "home_team_api_id", "home_team", "away_team_api_id",
                    "away_team", "home_team_goal", "away_team_goal", "goal")


def require_complete(extract: DataFrame) -> DataFrame:
    """Fail the job on a match the standings cannot place: NULL goals, stage or
    league, an unreadable date, or a club without a name."""
    c = F.col
    bad = (c("home_team_goal").isNull() | c("away_team_goal").isNull() | c("stage").isNull()
           | c("league_id").isNull() | parse_day(c("date")).isNull()
           | c("home_team").isNull() | c("away_team").isNull())
    message = F.concat(F.lit("match cannot be placed in the standings: id "),
                       F.coalesce(c("id").cast("string"), F.lit("NULL")))
    return fail_if(extract, bad, message)


def standings(extract: DataFrame, keep_league_id: bool = False, win: int = 3,
              draw: int = 1, loss: int = 0) -> DataFrame:
    """Running record and table position of every club after each of its matches."""
    c = F.col
    checked = require_complete(extract).withColumn("day", parse_day(c("date")))
    hg, ag = c("home_team_goal"), c("away_team_goal")
    rows = explode_sides(
        checked,
        keep=["id", "league_id", "league_name", "season", "stage", "day", "home_team",
              "away_team", "home_team_goal", "away_team_goal"],
        home={"team_name_stats": c("home_team")},
        away={"team_name_stats": c("away_team")},
    )
    team = c("team_name_stats")
    is_home_name = team == c("home_team")
    outcome = match_outcome(c("home_team"), c("away_team"), hg, ag, team)
    rows = rows.select(
        "id", "league_id", "league_name", "season", "stage", "day", "home_team",
        "side_order", "team_name_stats",
        points_earned(outcome, win, draw, loss).alias("pts"),
        F.when(outcome == "W", 1).otherwise(0).alias("won"),
        F.when(outcome == "D", 1).otherwise(0).alias("drawn"),
        F.when(outcome == "L", 1).otherwise(0).alias("lost"),
        F.when(is_home_name, hg).otherwise(ag).alias("scored"),
        F.when(is_home_name, ag).otherwise(hg).alias("conceded"),
    )
    running = (Window.partitionBy("league_id", "season", "team_name_stats")
               .orderBy("day", "home_team", "side_order", "id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = rows.select(
        "league_id", "league_name", "season", "stage", "team_name_stats",
        F.sum("won").over(running).cast("long").alias("W"),
        F.sum("drawn").over(running).cast("long").alias("D"),
        F.sum("lost").over(running).cast("long").alias("L"),
        F.sum("scored").over(running).cast("long").alias("GF"),
        F.sum("conceded").over(running).cast("long").alias("GA"),
        F.sum("pts").over(running).cast("long").alias("cum_points"),
    ).withColumn("GD", c("GF") - c("GA"))
    by_stage = Window.partitionBy("league_id", "season", "stage").orderBy(
        F.desc("rank_calc"))
    ranked = (totals.withColumn("rank_calc", rank_score(c("cum_points"), c("GD"), c("GF")))
              .withColumn("table_position", F.rank().over(by_stage).cast("long")))
    cols = (["league_id"] if keep_league_id else []) + POINTS_COLUMNS
    return ranked.select(*cols)


def points_table(matches: DataFrame, league: DataFrame, team: DataFrame,
                 season_prefix: str | None = "2015", keep_league_id: bool = False) -> DataFrame:
    """Standings of every club after each stage of the seasons starting with
    ``season_prefix``."""
    return standings(match_extract(matches, league, team, season_prefix), keep_league_id)


def sorted_points(points: DataFrame) -> DataFrame:
    """Presentation order: league, season, stage, position, club, then the rest.

    A global sort; use it for reports, not before writing large tables."""
    order = ["league_id"] if "league_id" in points.columns else []
    order += ["season", "stage", "table_position", "team_name_stats"]
    rest = [c for c in points.columns if c not in order]
    return points.orderBy(*[F.asc_nulls_last(c) for c in order + rest])


def preview_rows(points: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows in presentation order (a top-n, not a full sort)."""
    return sorted_points(points).limit(n)


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "match"), read_table(spark, folder, "league"),
            read_table(spark, folder, "team"))


def run_match_extract(spark: SparkSession, folder: str) -> DataFrame:
    return match_extract(*_inputs(spark, folder), season_prefix="2015")


def run_points_table(spark: SparkSession, folder: str) -> DataFrame:
    return points_table(*_inputs(spark, folder), season_prefix="2015")


def run_preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    points = points_table(*_inputs(spark, folder), season_prefix="2015", keep_league_id=True)
    return preview_rows(points, 20).select(*POINTS_COLUMNS)
