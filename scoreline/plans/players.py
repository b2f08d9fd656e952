"""Line-ups and player ratings: starters in long form, appearances, career paths,
rating snapshots as of the match day, squad strength and age.

Snapshot lookups use the as-of operator (no pairing of every start with every
snapshot of the player).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.dates import age_on, parse_day
from scoreline.operators.asof import asof_latest
from scoreline.operators.lookups import keyed_values
from scoreline.plans.matches import lineup_rows
from scoreline.sources.tables import read_table


def lineup_long(matches: DataFrame) -> DataFrame:
    """One row per match, side and slot with a starting player."""
    return lineup_rows(matches).select(
        "id", "side", F.col("slot").cast("int").alias("slot"), "player_api_id",
        F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"))


def player_appearances(matches: DataFrame) -> DataFrame:
    """Starts per player and season, by side, with the number of clubs."""
    c = F.col
    rows = lineup_rows(matches)
    return rows.groupBy("player_api_id", "season").agg(
        F.count_distinct("id").alias("starts"),
        F.count_distinct(F.when(c("side") == "home", c("id"))).alias("home_starts"),
        F.count_distinct(F.when(c("side") == "away", c("id"))).alias("away_starts"),
        F.count_distinct("team_api_id").alias("clubs"))


def player_club_history(matches: DataFrame) -> DataFrame:
    """Clubs each player started for in each season, with first and last match day."""
    rows = lineup_rows(matches)
    return rows.groupBy("player_api_id", "season", "team_api_id").agg(
        F.count_distinct("id").alias("starts"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))


def usable_snapshots(attrs: DataFrame) -> DataFrame:
    """Rating snapshots with an overall rating, with their calendar ``day``."""
    return attrs.where(F.col("overall_rating").isNotNull()).withColumn(
        "day", parse_day(F.col("date")))


def player_latest_attributes(attrs: DataFrame, player: DataFrame) -> DataFrame:
    """Each player's latest usable snapshot (latest day, then largest id)."""
    snaps = usable_snapshots(attrs)
    latest = snaps.groupBy("player_api_id").agg(F.max_by(
        F.struct("id", "date", "overall_rating", "potential", "preferred_foot"),
        F.struct("day", "id")).alias("s"))
    names = keyed_values(player, "player_api_id", "player_name", "_pid", "player_name")
    out = latest.join(names, latest["player_api_id"] == names["_pid"], "left")
    return out.select("player_api_id", "player_name", "s.id", "s.date", "s.overall_rating",
                      "s.potential", "s.preferred_foot")


def player_rating_asof_match(matches: DataFrame, attrs: DataFrame) -> DataFrame:
    """Each starter's rating from the latest usable snapshot on or before match day."""
    rows = lineup_rows(matches).select("id", "side", F.col("slot").cast("int").alias("slot"),
                                       "player_api_id", "day")
    snaps = usable_snapshots(attrs)
    out = asof_latest(rows, snaps, "player_api_id", F.col("day"), F.col("day"), F.col("id"),
                      {"snapshot_id": F.col("id"), "rating_date": F.col("date"),
                       "overall_rating": F.col("overall_rating")})
    return out.select("id", "side", "slot", "player_api_id", "snapshot_id", "rating_date",
                      "overall_rating")


def team_lineup_strength(matches: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per match and side: rated starters, their mean and best match-day rating."""
    r = player_rating_asof_match(matches, attrs).where(F.col("overall_rating").isNotNull())
    return r.groupBy("id", "side").agg(
        F.count(F.lit(1)).cast("int").alias("rated_players"),
        F.avg("overall_rating").alias("mean_rating"),
        F.max("overall_rating").cast("int").alias("max_rating"))


def team_attributes_asof_match(matches: DataFrame, team_attrs: DataFrame) -> DataFrame:
    """Each side's team style snapshot valid on the match day."""
    c = F.col
    sides = matches.select("id", parse_day(c("date")).alias("day"), F.inline(F.array(
        F.struct(F.lit("home").alias("side"), c("home_team_api_id").alias("team_api_id")),
        F.struct(F.lit("away").alias("side"), c("away_team_api_id").alias("team_api_id")))))
    snaps = team_attrs.withColumn("_day", parse_day(c("date")))
    out = asof_latest(sides, snaps, "team_api_id", c("day"), c("_day"), c("id"),
                      {"attributes_id": c("id"), "buildUpPlaySpeed": c("buildUpPlaySpeed"),
                       "chanceCreationShooting": c("chanceCreationShooting"),
                       "defencePressure": c("defencePressure")})
    return out.select("id", "side", "team_api_id", "attributes_id", "buildUpPlaySpeed",
                      "chanceCreationShooting", "defencePressure")


def squad_age_by_match(matches: DataFrame, player: DataFrame) -> DataFrame:
    """Average age (days / 365.25) of each starting eleven on the match day."""
    births = player.where(F.col("player_api_id").isNotNull()).groupBy(
        F.col("player_api_id").alias("_pid")).agg(F.min(parse_day(F.col("birthday"))).alias("birthday"))
    rows = lineup_rows(matches)
    j = rows.join(births, rows["player_api_id"] == births["_pid"], "left")
    age = F.datediff(F.col("day"), F.col("birthday")) / 365.25
    aged = j.select("id", "side", age.alias("age")).where(F.col("age").isNotNull())
    return aged.groupBy("id", "side").agg(F.count(F.lit(1)).cast("int").alias("aged_players"),
                                          F.avg("age").alias("mean_age"))


def rating_by_age(attrs: DataFrame, player: DataFrame) -> DataFrame:
    """Mean overall rating of players by their age on the snapshot day, per
    snapshot year. A player's birthday is the smallest one recorded for the id;
    snapshots without a readable day or birthday are left out."""
    c = F.col
    births = player.where(c("player_api_id").isNotNull()).groupBy(
        c("player_api_id").alias("_pid")).agg(F.min(parse_day(F.col("birthday"))).alias("birthday"))
    snaps = usable_snapshots(attrs).where(c("day").isNotNull())
    j = snaps.join(births, snaps["player_api_id"] == births["_pid"])
    aged = j.select(F.year("day").cast("int").alias("year"), age_on(c("day"), c("birthday")).alias("age"),
                    "player_api_id", "overall_rating").where(c("age").isNotNull())
    return aged.groupBy("year", "age").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("player_api_id").alias("players"),
        F.avg("overall_rating").alias("mean_rating"))


def player_attribute_history(attrs: DataFrame) -> DataFrame:
    """Per player: usable snapshots, first, last and peak rating and the change."""
    c = F.col
    snaps = usable_snapshots(attrs)
    out = snaps.groupBy("player_api_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("overall_rating", F.struct(c("day"), -c("id"))).alias("first_rating"),
        F.max_by("overall_rating", F.struct(c("day"), c("id"))).alias("last_rating"),
        F.max("overall_rating").alias("peak_rating"))
    return out.select("player_api_id", "snapshots", c("first_rating").cast("int"),
                      c("last_rating").cast("int"), c("peak_rating").cast("int"),
                      (c("last_rating") - c("first_rating")).cast("int").alias("rating_change"))


def approx_distinct_players_per_league(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct starters per league-season (HyperLogLog++)."""
    return lineup_rows(matches).groupBy("league_id", "season").agg(
        F.approx_count_distinct("player_api_id", rsd).alias("players"))


def approx_rating_percentiles(attrs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per snapshot year: snapshots and approximate quartiles of overall rating."""
    c = F.col
    a = attrs.where(c("overall_rating").isNotNull()).withColumn(
        "year", F.substring("date", 1, 4).try_cast("int"))
    q = F.percentile_approx("overall_rating", [0.25, 0.5, 0.75], accuracy)
    return a.groupBy("year").agg(F.count(F.lit(1)).alias("snapshots"), q.alias("q")).select(
        "year", "snapshots", c("q")[0].cast("int").alias("p25"),
        c("q")[1].cast("int").alias("p50"), c("q")[2].cast("int").alias("p75"))


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def run_lineup_long(spark: SparkSession, folder: str) -> DataFrame:
    return lineup_long(_t(spark, folder, "match"))


def run_player_appearances(spark: SparkSession, folder: str) -> DataFrame:
    return player_appearances(_t(spark, folder, "match"))


def run_player_club_history(spark: SparkSession, folder: str) -> DataFrame:
    return player_club_history(_t(spark, folder, "match"))


def run_player_latest_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return player_latest_attributes(_t(spark, folder, "player_attributes"),
                                    _t(spark, folder, "player"))


def run_player_rating_asof_match(spark: SparkSession, folder: str) -> DataFrame:
    return player_rating_asof_match(_t(spark, folder, "match"),
                                    _t(spark, folder, "player_attributes"))


def run_team_lineup_strength(spark: SparkSession, folder: str) -> DataFrame:
    return team_lineup_strength(_t(spark, folder, "match"),
                                _t(spark, folder, "player_attributes"))


def run_team_attributes_asof_match(spark: SparkSession, folder: str) -> DataFrame:
    return team_attributes_asof_match(_t(spark, folder, "match"),
                                      _t(spark, folder, "team_attributes"))


def run_squad_age_by_match(spark: SparkSession, folder: str) -> DataFrame:
    return squad_age_by_match(_t(spark, folder, "match"), _t(spark, folder, "player"))


def run_rating_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return rating_by_age(_t(spark, folder, "player_attributes"), _t(spark, folder, "player"))


def run_player_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    return player_attribute_history(_t(spark, folder, "player_attributes"))


def run_approx_distinct_players_per_league(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_players_per_league(_t(spark, folder, "match"))


def run_approx_rating_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_rating_percentiles(_t(spark, folder, "player_attributes"))
