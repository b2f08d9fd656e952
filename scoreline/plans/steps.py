"""Each step of the standings and song-play jobs as its own query over the whole
input tables: filters, lookups, the side unpivot, outcome and goal columns,
running totals, positions, sort orders, time and key functions, and the
staging rules. They share their code with the full jobs, so each step can be
inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.dates import calendar_parts, date_token, epoch_ms_to_timestamp, parse_day
from scoreline.functions.scoring import match_outcome, points_earned
from scoreline.functions.text import blank_as_null, truncate_utf8
from scoreline.operators.guards import fail_if
from scoreline.operators.lookups import lookup_first, lookup_strict
from scoreline.operators.sides import explode_sides
from scoreline.plans.plays import catalogue_keys, play_key, plays, whole_seconds
from scoreline.plans.standings import match_extract, points_table, season_filter, sorted_points
from scoreline.schemas import ALL_SPECS
from scoreline.sources.tables import read_plays, read_staged, read_table

EXTRACT_READ = ["id", "league_id", "stage", "season", "date", "match_api_id", "home_team_api_id",
                "away_team_api_id", "home_team_goal", "away_team_goal", "goal"]


def _soccer(spark, folder):
    return (read_table(spark, folder, "match"), read_table(spark, folder, "league"),
            read_table(spark, folder, "team"))


def _extract(spark, folder):
    return match_extract(*_soccer(spark, folder), season_prefix="2015")


def _all_results(spark, folder):
    return side_results(match_extract(*_soccer(spark, folder), season_prefix=None))


def _standings(spark, folder):
    return points_table(*_soccer(spark, folder), season_prefix="2015", keep_league_id=True)


def team_rows(extract: DataFrame) -> DataFrame:
    """Every match as a home row and an away row tagged with the club name."""
    c = F.col
    return explode_sides(extract, keep=[c for c in extract.columns if c != "goal"],
                         home={"team_name_stats": c("home_team")},
                         away={"team_name_stats": c("away_team")})


def side_results(extract: DataFrame) -> DataFrame:
    """Team rows with outcome, points, goals for and against and 0/1 flags; a
    NULL goal gives no outcome and one point."""
    c = F.col
    rows = team_rows(extract)
    outcome = match_outcome(c("home_team"), c("away_team"), c("home_team_goal"),
                            c("away_team_goal"), c("team_name_stats"))
    is_home = c("team_name_stats") == c("home_team")
    return rows.select(
        "id", "league_id", "season", "stage", "date", "side", "team_name_stats",
        outcome.alias("outcome"), points_earned(outcome).alias("points_earned"),
        F.when(is_home, c("home_team_goal")).otherwise(c("away_team_goal")).alias("goal_scored"),
        F.when(is_home, c("away_team_goal")).otherwise(c("home_team_goal")).alias("goal_conceded"),
        F.when(outcome == "W", 1).otherwise(0).alias("won"),
        F.when(outcome == "D", 1).otherwise(0).alias("draw"),
        F.when(outcome == "L", 1).otherwise(0).alias("loss"))


def run_filter_season(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of the seasons starting with '2015' (whole rows)."""
    return season_filter(read_table(spark, folder, "match"), "2015")


def run_filter_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Song-play events (page exactly 'NextSong'), whole rows."""
    return plays(read_table(spark, folder, "staging_events"))


def run_scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The match table as stored."""
    return read_table(spark, folder, "match")


def run_project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven match columns the standings read, renamed by position."""
    m = read_table(spark, folder, "match").select(*EXTRACT_READ)
    return m.toDF("id", "league_id", "stage", "season", "match_date", "match_api_id",
                  "home_id", "away_id", "home_goals", "away_goals", "goal_text")


def run_drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Side rows with their helper columns dropped."""
    return _all_results(spark, folder).drop("won", "draw", "loss", "goal_scored",
                                                      "goal_conceded")


def run_derived_table(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with a computed start time placed before all stored columns."""
    p = plays(read_table(spark, folder, "staging_events"))
    return p.select(epoch_ms_to_timestamp(F.col("ts")).alias("start_time"), "*")


def run_match_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return side_results(_extract(spark, folder)).select("id", "side", "team_name_stats", "outcome")


def run_points_earned(spark: SparkSession, folder: str) -> DataFrame:
    return _all_results(spark, folder).select("id", "side", "team_name_stats", "outcome",
                                                        "points_earned")


def run_goals_for_against(spark: SparkSession, folder: str) -> DataFrame:
    return _all_results(spark, folder).select("id", "side", "team_name_stats",
                                                        "goal_scored", "goal_conceded")


def run_outcome_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _all_results(spark, folder).select("id", "side", "team_name_stats", "won",
                                                        "draw", "loss")


def run_team_rows(spark: SparkSession, folder: str) -> DataFrame:
    return team_rows(_extract(spark, folder))


def run_lookup_first(spark: SparkSession, folder: str) -> DataFrame:
    """Every match with its league name and home club name (smallest if several)."""
    m, league, team = _soccer(spark, folder)
    m = m.select("id", "league_id", "home_team_api_id")
    m = lookup_first(m, league, "league_id", "id", "name", "league_name")
    return lookup_first(m, team, "home_team_api_id", "team_api_id", "team_long_name",
                        "home_team")


def run_lookup_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Every match with its away club name; an id naming two clubs fails the job."""
    m, _, team = _soccer(spark, folder)
    return lookup_strict(m.select("id", "away_team_api_id"), team, "away_team_api_id",
                         "team_api_id", "team_long_name", "away_team")


def left_join_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays left-joined to catalogue rows on title, artist and whole-second duration."""
    p = plays(events).withColumn("_len", whole_seconds(F.col("length")))
    cat = catalogue_keys(songs)
    j = p.join(cat, (p["song"] == cat["_title"]) & (p["artist"] == cat["_artist"])
               & (p["_len"] == cat["_dur"]), "left")
    return j.drop("_len", "_title", "_artist", "_dur")


def run_left_join_songs(spark: SparkSession, folder: str) -> DataFrame:
    return left_join_songs(read_plays(spark, folder), read_staged(spark, folder, "staging_songs"))


def run_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every input table."""
    names = ["country", "league", "player", "player_attributes", "team", "team_attributes",
             "match", "staging_events", "staging_songs"]
    parts = [read_table(spark, folder, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogue rows over all columns (exact repeats collapse)."""
    return read_table(spark, folder, "staging_songs").distinct()


def _running(spark, folder, cols):
    return _standings(spark, folder).select("league_id", "season", "stage", "team_name_stats", *cols)


def run_running_points(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, ["cum_points"])


def run_running_record(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, ["W", "D", "L"])


def run_running_goals(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, ["GF", "GA"])


def run_goal_difference(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, ["GF", "GA", "GD"])


def run_rank_score(spark: SparkSession, folder: str) -> DataFrame:
    s = _standings(spark, folder)
    return s.select("league_id", "season", "stage", "team_name_stats",
                    (F.col("cum_points") * 10000 + F.col("GD") * 50 + F.col("GF")).alias("rank_calc"))


def run_table_position(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, ["table_position"])


def run_cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """The position as a whole number (bigint)."""
    return _running(spark, folder, [F.col("table_position").cast("long").alias("table_position")])


def run_sort_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The season's matches ordered by their date text (then id)."""
    return _extract(spark, folder).orderBy("date", "id")


def run_sort_team_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Team rows ordered by day, home club name, side and match id."""
    extract = match_extract(*_soccer(spark, folder), season_prefix=None)
    rows = team_rows(extract).withColumn("day", parse_day(F.col("date")))
    return rows.orderBy(F.asc_nulls_last("day"), F.asc_nulls_last("home_team"), "side_order",
                        "id")


def run_sort_standings(spark: SparkSession, folder: str) -> DataFrame:
    return sorted_points(_standings(spark, folder))


def run_date_token(spark: SparkSession, folder: str) -> DataFrame:
    m = read_table(spark, folder, "match")
    return m.select("id", "date", date_token(F.col("date")).alias("day_text"))


def run_parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar day of every match; an unreadable date fails the job."""
    m = read_table(spark, folder, "match").select("id", "date", parse_day(F.col("date")).alias("day"))
    return fail_if(m, F.col("day").isNull(), F.concat(F.lit("unreadable date of match "),
                                                      F.col("id").cast("string")))


def _play_times(spark, folder):
    p = plays(read_table(spark, folder, "staging_events"))
    return p.select("sessionid", "ts", epoch_ms_to_timestamp(F.col("ts")).alias("start_time"))


def run_epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return _play_times(spark, folder).select("ts", "start_time")


def run_concat_key(spark: SparkSession, folder: str) -> DataFrame:
    t = _play_times(spark, folder)
    return t.select("sessionid", "start_time", F.concat(
        F.col("sessionid").cast("string"),
        F.date_format("start_time", "yyyy-MM-dd HH:mm:ss")).alias("key_text"))


def run_md5_key(spark: SparkSession, folder: str) -> DataFrame:
    t = _play_times(spark, folder)
    return t.select("sessionid", "start_time",
                    play_key(F.col("sessionid"), F.col("start_time")).alias("playid"))


def run_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    t = _play_times(spark, folder)
    return t.select("start_time", *calendar_parts(F.col("start_time")))


def run_blank_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """The event log with empty and whitespace-only strings as NULL."""
    e = read_table(spark, folder, "staging_events")
    spec = ALL_SPECS["staging_events"]
    return e.select(*[blank_as_null(F.col(n)).alias(n) if spec.width(n) else F.col(n)
                      for n in e.columns])


def run_truncate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The song catalogue with strings cut to 256 bytes on a character boundary."""
    s = read_table(spark, folder, "staging_songs")
    spec = ALL_SPECS["staging_songs"]
    return s.select(*[truncate_utf8(F.col(n), spec.width(n)).alias(n) if spec.width(n)
                      else F.col(n) for n in s.columns])


