"""Match-level views shared by the club, line-up and player queries.

``validation`` names every rule a match breaks for the standings transform;
``valid_matches`` are those breaking none. ``club_sides`` turns each valid match
into one row per club (a club is its ``team_api_id``) with goals for and against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.dates import parse_day
from scoreline.operators.sides import explode_sides
from scoreline.schemas import SIDES, SLOTS

REASONS = ("null_goal", "bad_date", "null_stage", "null_league", "unknown_home_team",
           "unknown_away_team", "ambiguous_away_team")


def team_rows_per_id(team: DataFrame) -> DataFrame:
    """How many team rows hold each non-NULL team_api_id."""
    return team.where(F.col("team_api_id").isNotNull()).groupBy("team_api_id").agg(
        F.count(F.lit(1)).alias("n"))


def with_reasons(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Matches with ``reasons``: the broken rules, empty for a valid match."""
    counts = team_rows_per_id(team)
    home = counts.select(F.col("team_api_id").alias("_h"), F.col("n").alias("_hn"))
    away = counts.select(F.col("team_api_id").alias("_a"), F.col("n").alias("_an"))
    m = (matches.join(home, matches["home_team_api_id"] == home["_h"], "left")
         .join(away, matches["away_team_api_id"] == away["_a"], "left"))
    c = F.col
    reasons = F.array_compact(F.array(
        F.when(c("home_team_goal").isNull() | c("away_team_goal").isNull(), F.lit("null_goal")),
        F.when(parse_day(c("date")).isNull(), F.lit("bad_date")),
        F.when(c("stage").isNull(), F.lit("null_stage")),
        F.when(c("league_id").isNull(), F.lit("null_league")),
        F.when(c("_hn").isNull(), F.lit("unknown_home_team")),
        F.when(c("_an").isNull(), F.lit("unknown_away_team")),
        F.when(c("_an") >= 2, F.lit("ambiguous_away_team"))))
    return m.withColumn("reasons", reasons).drop("_h", "_hn", "_a", "_an")


def validation(matches: DataFrame, team: DataFrame) -> DataFrame:
    """One row per match and broken rule: id, season, reason."""
    return with_reasons(matches, team).select(
        "id", "season", F.explode("reasons").alias("reason"))


def invalid_matches(matches: DataFrame, team: DataFrame) -> DataFrame:
    """The offending match rows, unchanged."""
    cols = matches.columns
    return with_reasons(matches, team).where(F.size("reasons") > 0).select(*cols)


def valid_matches(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Matches breaking no rule, with their calendar ``day``."""
    cols = matches.columns
    return (with_reasons(matches, team).where(F.size("reasons") == 0).select(*cols)
            .withColumn("day", parse_day(F.col("date"))))


def club_sides(valid: DataFrame) -> DataFrame:
    """One row per valid match and club: goals for and against and the result."""
    c = F.col
    rows = explode_sides(
        valid, keep=["id", "league_id", "season", "stage", "day"],
        home={"team_api_id": c("home_team_api_id"), "opponent": c("away_team_api_id"),
              "gf": c("home_team_goal"), "ga": c("away_team_goal")},
        away={"team_api_id": c("away_team_api_id"), "opponent": c("home_team_api_id"),
              "gf": c("away_team_goal"), "ga": c("home_team_goal")})
    return rows.withColumn("result", F.when(c("gf") > c("ga"), "W")
                           .when(c("gf") == c("ga"), "D").otherwise("L"))


def lineup_rows(matches: DataFrame) -> DataFrame:
    """One row per match, side and slot with a starting player: id, side, slot,
    player_api_id, x, y, plus the match's league, season, club and calendar day."""
    entries = []
    for side in SIDES:
        for n in SLOTS:
            entries.append(F.struct(
                F.lit(side).alias("side"), F.lit(n).alias("slot"),
                F.col(f"{side}_player_{n}").alias("player_api_id"),
                F.col(f"{side}_player_X{n}").alias("x"),
                F.col(f"{side}_player_Y{n}").alias("y"),
                F.col(f"{side}_team_api_id").alias("team_api_id")))
    return (matches.select("id", "league_id", "season",
                           parse_day(F.col("date")).alias("day"),
                           F.inline(F.array(*entries)))
            .where(F.col("player_api_id").isNotNull()))
