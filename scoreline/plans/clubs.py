"""Club-level tables over valid matches: final and as-of-day standings, champions,
head-to-head records, home advantage, form, streaks and season-over-season change.

A club is its ``team_api_id``, named by its smallest ``team_long_name``. Every
per-club computation first aggregates to one row per club and league-season,
so windows only rank a league-season's clubs, never its matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.dates import season_start_year
from scoreline.functions.scoring import rank_score
from scoreline.operators.lookups import keyed_values
from scoreline.plans.matches import club_sides, valid_matches
from scoreline.plans.standings import points_table, season_filter
from scoreline.sources.tables import read_table

STANDING_COLUMNS = ["league_id", "season", "team_api_id", "team_name", "played", "W", "D",
                    "L", "GF", "GA", "GD", "points", "position"]


def club_table(sides: DataFrame, team: DataFrame) -> DataFrame:
    """League table over the given club rows: record, goals, points and position."""
    c = F.col
    agg = sides.groupBy("league_id", "season", "team_api_id").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(c("result") == "W").alias("W"),
        F.count_if(c("result") == "D").alias("D"), F.count_if(c("result") == "L").alias("L"),
        F.sum("gf").cast("long").alias("GF"), F.sum("ga").cast("long").alias("GA"))
    agg = agg.withColumn("GD", c("GF") - c("GA")).withColumn("points", c("W") * 3 + c("D"))
    by_season = Window.partitionBy("league_id", "season").orderBy(
        F.desc(rank_score(c("points"), c("GD"), c("GF"))))
    ranked = agg.withColumn("position", F.rank().over(by_season).cast("long"))
    names = keyed_values(team, "team_api_id", "team_long_name", "_tid", "team_name")
    out = ranked.join(names, ranked["team_api_id"] == names["_tid"], "left")
    return out.select(*STANDING_COLUMNS)


def final_standings(matches: DataFrame, team: DataFrame) -> DataFrame:
    """End-of-season table of every league-season over its valid matches."""
    return club_table(club_sides(valid_matches(matches, team)), team)


def standings_as_of_day(matches: DataFrame, team: DataFrame, season_prefix: str = "2015",
                        day: str = "2016-01-01") -> DataFrame:
    """Tables as they stood on ``day``: valid matches of the season played by then."""
    valid = valid_matches(season_filter(matches, season_prefix), team)
    valid = valid.where(F.col("day") <= F.lit(day).cast("date"))
    return club_table(club_sides(valid), team)


def season_champions(matches: DataFrame, team: DataFrame, league: DataFrame) -> DataFrame:
    """Clubs in first place of every final table (ties give several rows)."""
    top = final_standings(matches, team).where(F.col("position") == 1)
    names = keyed_values(league, "id", "name", "_lid", "league_name")
    out = top.join(names, top["league_id"] == names["_lid"], "left")
    return out.select("league_id", "league_name", "season", "team_api_id", "team_name",
                      "points", "GD", "GF")


def title_decided(matches: DataFrame, team: DataFrame) -> DataFrame:
    """The day after which no other club could reach the champion's points any more, even
    by winning all its remaining matches; the last match day if that never happened.

    A rival's best possible total only falls, by what it drops, and the champion's points
    only rise, so the gap is a running sum over the days on which one of the two plays.
    """
    c, season = F.col, ["league_id", "season"]
    sides = club_sides(valid_matches(matches, team))
    points = F.when(c("result") == "W", 3).when(c("result") == "D", 1).otherwise(0)
    daily = sides.groupBy(*season, "team_api_id", "day").agg(
        F.sum(points).alias("won"), F.sum(3 - points).alias("dropped"), F.count(F.lit(1)).alias("played"))
    clubs = daily.groupBy(*season, "team_api_id").agg((3 * F.sum("played")).alias("possible"))
    champions = club_table(sides, team).where("position = 1").select(*season, c("team_api_id").alias("champion"))
    rivals = clubs.join(champions, season).where("team_api_id <> champion")

    mine = rivals.withColumnRenamed("team_api_id", "rival").join(
        daily.select(*season, c("team_api_id").alias("champion"), "day", c("won").alias("gain")), [*season, "champion"])
    theirs = rivals.join(daily.select(*season, "team_api_id", "day", c("dropped").alias("gain")),
                         [*season, "team_api_id"]).withColumnRenamed("team_api_id", "rival")
    pair = Window.partitionBy(*season, "champion", "rival").orderBy("day")
    gaps = mine.unionByName(theirs).withColumn("ahead", F.sum("gain").over(pair) > c("possible"))
    settled = (gaps.groupBy(*season, "champion", "rival").agg(F.min(F.when(c("ahead"), c("day"))).alias("day"))
               .groupBy(*season, "champion").agg(F.max("day").alias("settled"),
                                                 F.count_if(c("day").isNull()).alias("open")))
    days = daily.groupBy(*season).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    decided = (champions.join(days, season).join(settled, [*season, "champion"], "left")
               .withColumn("decided_on", F.when(c("open").isNull(), c("first_day"))  # no rivals
                           .when(c("open") > 0, c("last_day")).otherwise(c("settled"))))
    left = daily.select(*season, c("team_api_id").alias("champion"), "day", "played")
    return (decided.join(left, [*season, "champion"]).groupBy(*season, c("champion").alias("team_api_id"), "decided_on")
            .agg(F.coalesce(F.sum(F.when(c("day") > c("decided_on"), c("played"))), F.lit(0)).alias("matches_left")))


def head_to_head(matches: DataFrame, team: DataFrame) -> DataFrame:
    """All-time record of every pair of distinct clubs that met, regardless of venue."""
    c = F.col
    v = valid_matches(matches, team).where(c("home_team_api_id") != c("away_team_api_id"))
    a = F.least("home_team_api_id", "away_team_api_id")
    home_is_a = c("home_team_api_id") == a
    goals_a = F.when(home_is_a, c("home_team_goal")).otherwise(c("away_team_goal"))
    goals_b = F.when(home_is_a, c("away_team_goal")).otherwise(c("home_team_goal"))
    pairs = v.select(a.alias("team_a"),
                     F.greatest("home_team_api_id", "away_team_api_id").alias("team_b"),
                     goals_a.alias("ga_"), goals_b.alias("gb_"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(c("ga_") > c("gb_")).alias("wins_a"),
        F.count_if(c("ga_") < c("gb_")).alias("wins_b"),
        F.count_if(c("ga_") == c("gb_")).alias("draws"),
        F.sum("ga_").cast("long").alias("goals_a"), F.sum("gb_").cast("long").alias("goals_b"))


def home_advantage(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Per league-season: share of home wins and mean goals of each side."""
    c = F.col
    v = valid_matches(matches, team)
    hg, ag = c("home_team_goal"), c("away_team_goal")
    return v.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(hg > ag).alias("home_wins"),
        F.count_if(hg == ag).alias("draws"), F.count_if(hg < ag).alias("away_wins"),
        F.avg(hg).alias("mean_home_goals"), F.avg(ag).alias("mean_away_goals")).select(
        "league_id", "season", "matches", "home_wins", "draws", "away_wins",
        (c("home_wins") / c("matches")).alias("home_win_share"), "mean_home_goals",
        "mean_away_goals")


def home_away_split(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Each club's record per league-season, split into its home and away matches:
    one row per club, league-season and side."""
    c = F.col
    sides = club_sides(valid_matches(matches, team))
    agg = sides.groupBy("league_id", "season", "team_api_id", "side").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(c("result") == "W").alias("W"),
        F.count_if(c("result") == "D").alias("D"), F.count_if(c("result") == "L").alias("L"),
        F.sum("gf").cast("long").alias("GF"), F.sum("ga").cast("long").alias("GA"))
    points = c("W") * 3 + c("D")
    return agg.select("league_id", "season", "team_api_id", "side", "played", "W", "D", "L",
                      "GF", "GA", points.alias("points"),
                      (points / c("played")).alias("points_per_match"))


def _club_order():
    return Window.partitionBy("league_id", "season", "team_api_id").orderBy("day", "id")


def team_form_last5(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Each club's results in its previous five valid matches of the league-season."""
    sides = club_sides(valid_matches(matches, team))
    previous = _club_order().rowsBetween(-5, -1)
    form = F.array_join(F.collect_list("result").over(previous), "")
    out = sides.select("id", "team_api_id", form.alias("form"))
    pts = F.aggregate(F.split(F.col("form"), ""), F.lit(0),
                      lambda acc, r: acc + F.when(r == "W", 3).when(r == "D", 1).otherwise(0))
    return out.select("id", "team_api_id", "form", pts.cast("int").alias("form_points"),
                      F.length("form").cast("int").alias("form_games"))


def longest_unbeaten_run(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Longest unbeaten and longest winning streak per club and league-season."""
    c = F.col
    sides = club_sides(valid_matches(matches, team))
    upto = _club_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Islands: matches since the last loss (or non-win) share a group number.
    tagged = sides.select(
        "league_id", "season", "team_api_id", "result",
        F.sum(F.when(c("result") == "L", 1).otherwise(0)).over(upto).alias("_lg"),
        F.sum(F.when(c("result") != "W", 1).otherwise(0)).over(upto).alias("_wg"))
    # Every non-win starts a winning group, so each lies within one unbeaten group.
    k = ["league_id", "season", "team_api_id"]
    return (tagged.groupBy(*k, "_lg", "_wg").agg(F.count_if(c("result") != "L").alias("unbeaten"),
                                                 F.count_if(c("result") == "W").alias("wins"))
            .groupBy(*k, "_lg").agg(F.sum("unbeaten").alias("unbeaten"), F.max("wins").alias("wins"))
            .groupBy(*k).agg(F.max("unbeaten").cast("int").alias("longest_unbeaten"),
                             F.max("wins").cast("int").alias("longest_winning")))


def season_over_season(matches: DataFrame, team: DataFrame) -> DataFrame:
    """Final points and position against the club's previous season in the league."""
    fs = final_standings(matches, team).withColumn("_y", season_start_year(F.col("season")))
    prev = fs.select("league_id", "team_api_id", (F.col("_y") + 1).alias("_y"),
                     F.col("points").alias("prev_points"),
                     F.col("position").alias("prev_position"))
    j = fs.join(prev, ["league_id", "team_api_id", "_y"])
    return j.select("league_id", "season", "team_api_id", "points", "prev_points",
                    (F.col("points") - F.col("prev_points")).alias("points_change"),
                    "position", "prev_position")


def position_changes(matches: DataFrame, league: DataFrame, team: DataFrame,
                     season_prefix: str = "2015") -> DataFrame:
    """Best, worst and final table position and stages on top through the season."""
    p = points_table(matches, league, team, season_prefix, keep_league_id=True)
    c = F.col
    final = F.max(F.struct(c("stage"), -c("table_position")))
    return p.groupBy("league_id", "season", "team_name_stats").agg(
        F.min("table_position").alias("best_position"),
        F.max("table_position").alias("worst_position"),
        (-final["col2"]).cast("long").alias("final_position"),
        F.count_distinct(F.when(c("table_position") == 1, c("stage"))).alias("stages_on_top"))


def _mt(spark, folder):
    return read_table(spark, folder, "match"), read_table(spark, folder, "team")


def run_final_standings(spark: SparkSession, folder: str) -> DataFrame:
    return final_standings(*_mt(spark, folder))


def run_standings_as_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return standings_as_of_day(*_mt(spark, folder), season_prefix="2015", day="2016-01-01")


def run_season_champions(spark: SparkSession, folder: str) -> DataFrame:
    return season_champions(*_mt(spark, folder), read_table(spark, folder, "league"))


def run_title_decided(spark: SparkSession, folder: str) -> DataFrame:
    return title_decided(*_mt(spark, folder))


def run_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return head_to_head(*_mt(spark, folder))


def run_home_advantage(spark: SparkSession, folder: str) -> DataFrame:
    return home_advantage(*_mt(spark, folder))


def run_home_away_split(spark: SparkSession, folder: str) -> DataFrame:
    return home_away_split(*_mt(spark, folder))


def run_team_form_last5(spark: SparkSession, folder: str) -> DataFrame:
    return team_form_last5(*_mt(spark, folder))


def run_longest_unbeaten_run(spark: SparkSession, folder: str) -> DataFrame:
    return longest_unbeaten_run(*_mt(spark, folder))


def run_season_over_season(spark: SparkSession, folder: str) -> DataFrame:
    return season_over_season(*_mt(spark, folder))


def run_position_changes(spark: SparkSession, folder: str) -> DataFrame:
    return position_changes(read_table(spark, folder, "match"),
                            read_table(spark, folder, "league"),
                            read_table(spark, folder, "team"), "2015")


