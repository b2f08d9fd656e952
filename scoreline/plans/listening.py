"""Listening reports over the event log: daily and hourly activity, rankings,
sessions, subscription history and log quality.

Per-user work never orders all of one user's events in a single task: one user
may send a large share of the log, so ordered scans go through the bucketed
operators of :mod:`scoreline.operators.sessions`, and per-user aggregates rely
on partial (map-side) aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.dates import epoch_ms_to_timestamp, weekday_sunday0
from scoreline.operators.ranking import competition_rank
from scoreline.operators.sessions import sessionize, value_runs
from scoreline.plans.plays import catalogue_keys, plays, songplays_fact, whole_seconds
from scoreline.sources.tables import read_plays, read_staged, read_table

SESSION_GAP_MS = 30 * 60 * 1000


def _with_start(df: DataFrame) -> DataFrame:
    return df.withColumn("start_time", epoch_ms_to_timestamp(F.col("ts")))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per day with a play: plays, distinct listeners and distinct paying listeners."""
    p = _with_start(plays(events)).withColumn("day", F.to_date("start_time"))
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("userid").alias("users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("userid"))).alias("paid_users"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Cohorts of users by the week (starting Monday) of their first play: for each
    later week, how many of the cohort played then and their share of the cohort.
    Plays without a user or a ts are left out.

    Plays are first reduced to one row per (user, week), so the per-user window
    and the per-cohort window see at most one row per week of history.
    """
    c = F.col
    p = _with_start(plays(events)).where(c("userid").isNotNull() & c("ts").isNotNull())
    active = p.select("userid", F.to_date(F.date_trunc("week", "start_time")).alias("week")
                      ).distinct()
    cohort = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
    weeks_after = (F.datediff(c("week"), c("cohort_week")) / 7).cast("int")
    counts = cohort.groupBy("cohort_week", weeks_after.alias("weeks_after")).agg(
        F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(c("weeks_after") == 0, c("users"))).over(
        Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", size).select(
        "cohort_week", "weeks_after", "users", "cohort_users",
        (c("users") / c("cohort_users")).alias("share"))


def plays_by_hour(events: DataFrame) -> DataFrame:
    """Plays per weekday (Sunday 0), hour and level; a NULL level is its own group."""
    p = _with_start(plays(events))
    return p.groupBy(
        weekday_sunday0(F.col("start_time")).cast("int").alias("weekday"),
        F.hour("start_time").cast("int").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"))


def top_songs(fact: DataFrame, songs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most played catalogue songs, ties at the boundary kept."""
    counts = fact.where(F.col("songid").isNotNull()).groupBy("songid").agg(
        F.count(F.lit(1)).alias("plays"))
    ranked = competition_rank(counts, "plays", n)
    titles = songs.where(F.col("song_id").isNotNull()).groupBy(
        F.col("song_id").alias("songid")).agg(F.min("title").alias("title"))
    return ranked.join(titles, "songid", "left").select("songid", "title", "plays", "rank")


def top_artists(events: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` artists with the most distinct listeners, with play counts."""
    counts = plays(events).where(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.count_distinct("userid").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    return competition_rank(counts, "listeners", n).select("artist", "listeners", "plays",
                                                           "rank")


def user_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions rebuilt from inactivity gaps, exact repeated rows counted once."""
    distinct = events.where(F.col("userid").isNotNull()).distinct()
    tagged = sessionize(distinct.select("userid", "ts", "page"), "userid", "ts", gap_ms)
    return tagged.groupBy("userid", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays")).select(
        "userid", "session_start", "session_end", "events", "plays")


def session_summary(events: DataFrame) -> DataFrame:
    """Per reported session id: users, events, plays, first and last ts, duration."""
    return events.groupBy("sessionid").agg(
        F.count_distinct("userid").alias("users"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).withColumn(
        "duration_s", F.floor((F.col("last_ts") - F.col("first_ts")) / 1000).cast("long"))


def session_funnel(events: DataFrame) -> DataFrame:
    """Per reported session id: its events, the ts of its first play, and the
    events and distinct pages (sorted) that came strictly before that play. A
    session without plays has NULL ``first_play_ts`` and counts every event.

    The first play per session is a reduced relation (one row per session, map-side
    combined) joined back to the narrow event rows, so a very long session is split
    by adaptive skew handling instead of being held whole by one window task.
    """
    c = F.col
    narrow = events.select("sessionid", "ts", "page")
    first = narrow.groupBy(c("sessionid").alias("_sid")).agg(
        F.min(F.when(c("page") == "NextSong", c("ts"))).alias("first_play_ts"))
    j = narrow.join(first, narrow["sessionid"].eqNullSafe(first["_sid"]))
    before = c("first_play_ts").isNull() | (c("ts") < c("first_play_ts"))
    return j.groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("events"), F.min("first_play_ts").alias("first_play_ts"),
        F.count_if(before).alias("events_before_first_play"),
        F.array_sort(F.collect_set(F.when(before, c("page")))).alias("pages_before_first_play"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per user: plays, active days, sessions, distinct songs and the latest level."""
    p = _with_start(plays(events)).where(F.col("userid").isNotNull())
    latest = F.max_by("level", F.struct(F.col("ts"), (F.col("level") == "paid"),
                                        F.col("level")))
    return p.groupBy("userid").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.to_date("start_time")).alias("active_days"),
        F.count_distinct("sessionid").alias("sessions"),
        F.count_distinct(F.struct("song", "artist")).alias("distinct_songs"),
        latest.alias("last_level"))


def song_plays_by_level(fact: DataFrame) -> DataFrame:
    """Per matched song: free, paid and other plays, and distinct listeners."""
    f = fact.where(F.col("songid").isNotNull())
    level = F.col("level")
    return f.groupBy("songid").agg(
        F.count_if(level == "free").alias("free_plays"),
        F.count_if(level == "paid").alias("paid_plays"),
        F.count_if(level.isNull() | ~level.isin("free", "paid")).alias("other_plays"),
        F.count_distinct("userid").alias("listeners"))


def level_changes(events: DataFrame) -> DataFrame:
    """Each user's level periods: from the first event at a level to the next change."""
    runs = value_runs(events.select("userid", "ts", "level"), "userid", "ts", "level")
    return runs.select("userid", "level", "valid_from", "valid_to",
                       F.col("valid_to").isNull().alias("is_current"))


def level_durations(events: DataFrame) -> DataFrame:
    """Time each user spent at each level: number of level periods and their total
    length in ms, the current period closed at the user's last event with a level;
    ``current`` marks the level the user is on now."""
    c = F.col
    periods = level_changes(events)
    last = events.where(c("userid").isNotNull() & c("level").isNotNull()).groupBy(
        c("userid").alias("_uid")).agg(F.max("ts").alias("_last"))
    j = periods.join(last, periods["userid"] == last["_uid"])
    length = F.coalesce(c("valid_to"), c("_last")) - c("valid_from")
    return j.groupBy("userid", "level").agg(
        F.count(F.lit(1)).alias("periods"), F.sum(length).cast("long").alias("duration_ms"),
        F.bool_or("is_current").alias("current"))


def cancelled_users(events: DataFrame) -> DataFrame:
    """Users with a cancelling event (auth exactly 'Cancelled'): when they first cancelled,
    their plays before that, and the level they were last seen at before it."""
    c = F.col
    cancelled = events.where((c("auth") == "Cancelled") & c("userid").isNotNull()).groupBy(
        c("userid").alias("user")).agg(F.min("ts").alias("cancelled_ts"))
    before = c("ts") < c("cancelled_ts")
    return (events.select("userid", "ts", "page", "level").join(cancelled, c("userid") == c("user"))
            .groupBy("userid", "cancelled_ts").agg(
                F.count_if(before & (c("page") == "NextSong")).alias("plays"),
                F.max(F.when(before, F.struct("ts", "level")))["level"].alias("level"))
            .select("userid", "cancelled_ts", "plays", "level"))


def listening_time(events: DataFrame) -> DataFrame:
    """Seconds listened per user and day: a play lasts its length, but not beyond the
    user's next play. Plays of a user that start at once count as one, the longest.

    The next play is looked up within the day; only the first plays of the days are
    ordered per user, so the events of one user never come together in one task.
    """
    c = F.col
    length = F.greatest(F.coalesce(F.nanvl("length", F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    starts = (plays(events).where(c("userid").isNotNull()).groupBy("userid", "ts").agg(F.max(length).alias("length"))
              .withColumn("day", F.to_date(epoch_ms_to_timestamp(c("ts")))))
    days = starts.groupBy("userid", "day").agg(F.min("ts").alias("first")).withColumn(
        "next_day", F.lead("first").over(Window.partitionBy("userid").orderBy("day"))).drop("first")
    following = F.lead("ts").over(Window.partitionBy("userid", "day").orderBy("ts"))
    until = F.coalesce("following", "next_day")
    return (starts.withColumn("following", following).join(days, ["userid", "day"])
            .groupBy("userid", "day").agg(F.sum(F.least("length", (until - c("ts")) / 1000)).alias("seconds")))


def latest_user_rows(events: DataFrame) -> DataFrame:
    """One row per user from the play with the largest ts (ties: largest
    iteminsession, then 'paid', then the smallest first name)."""
    p = plays(events).where(F.col("userid").isNotNull())
    # min_by on a key that sorts the wanted play first: newest, latest item,
    # paid before anything else, smallest first name.
    key = F.struct(-F.col("ts"), -F.col("iteminsession"), F.col("level") != "paid",
                   F.col("firstname"))
    row = F.struct(F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"),
                   "gender", "level", F.col("ts").alias("last_ts"))
    return p.groupBy("userid").agg(F.min_by(row, key).alias("r")).select("userid", "r.*")


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per day: plays, plays matching no catalogue row, and their share."""
    keys = catalogue_keys(songs).select("_title", "_artist", "_dur").distinct().withColumn(
        "_hit", F.lit(True))
    p = _with_start(plays(events)).select(
        F.to_date("start_time").alias("day"), "song", "artist",
        whole_seconds(F.col("length")).alias("_len"))
    j = p.join(keys, (p["song"] == keys["_title"]) & (p["artist"] == keys["_artist"])
               & (p["_len"] == keys["_dur"]), "left")
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("_hit").isNull()).alias("unmatched")).withColumn(
        "unmatched_share", F.col("unmatched") / F.col("plays"))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Exact repeats in the log: total, distinct and repeated rows, and repeated plays.

    Rows are told apart by a digest of all columns, each with its length or marked as NULL,
    so neither the tasks' memory nor the shuffle holds whole rows.
    """
    texts = [F.col(f"`{name}`") if kind != "double" else F.col(f"`{name}`") + F.lit(0.0)  # -0.0 equals 0.0
             for name, kind in events.dtypes]
    texts = [text.cast("string") for text in texts]
    row = F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts])
    groups = (events.select(F.unhex(F.sha2(row, 256)).alias("digest"), (F.col("page") == "NextSong").alias("is_play"))
              .groupBy("digest", "is_play").agg(F.count(F.lit(1)).alias("_n")))
    is_play = F.col("is_play")
    return groups.agg(
        F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(is_play, F.col("_n"))).alias("_plays"),
        F.count_if(is_play).alias("_distinct_plays")).select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("long")
        .alias("repeated_rows"),
        (F.coalesce(F.col("_plays"), F.lit(0)) - F.col("_distinct_plays")).cast("long")
        .alias("repeated_plays"))


def approx_daily_listeners(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listeners per day (HyperLogLog++) and exact plays."""
    p = _with_start(plays(events)).withColumn("day", F.to_date("start_time"))
    return p.groupBy("day").agg(
        F.approx_count_distinct("userid", rsd).alias("listeners"),
        F.count(F.lit(1)).alias("plays"))


def approx_session_length_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Session count and approximate p50, p90, p99 of reported session length."""
    s = session_summary(events)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return s.agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "sessions", F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def approx_top_songs(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Songs (song, artist) holding at least ``share`` of all plays with a song.

    One pass: a frequent-items sketch of bounded size per task gives the counts, which
    are off by far less than ``share`` of all plays.
    """
    song = F.struct("song", "artist")
    kind = "song string, artist string"
    found = (plays(events).where(F.col("song").isNotNull()).select(F.to_json(song).alias("item"))
             .agg(F.count(F.lit(1)).alias("total"),
                  F.expr(f"approx_top_k(item, {math.ceil(1 / share)}, 65536)").alias("top")))
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * share)
            .select(F.from_json("item", kind).alias("item"), F.col("count").alias("plays"))
            .select("item.song", "item.artist", "plays"))


def _raw(spark, folder):
    return read_table(spark, folder, "staging_events")


def _staged(spark, folder):
    return read_plays(spark, folder), read_staged(spark, folder, "staging_songs")


def run_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return daily_active_users(_raw(spark, folder))


def run_weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_retention(_raw(spark, folder))


def run_plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_hour(_raw(spark, folder))


def run_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    events, songs = _staged(spark, folder)
    return top_songs(songplays_fact(events, songs, check=False), songs)


def run_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    return top_artists(_raw(spark, folder))


def run_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return user_sessions(_raw(spark, folder))


def run_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return session_summary(_raw(spark, folder))


def run_session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return session_funnel(_raw(spark, folder))


def run_user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return user_activity_summary(_raw(spark, folder))


def run_song_plays_by_level(spark: SparkSession, folder: str) -> DataFrame:
    events, songs = _staged(spark, folder)
    return song_plays_by_level(songplays_fact(events, songs, check=False))


def run_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    return level_changes(_raw(spark, folder))


def run_level_durations(spark: SparkSession, folder: str) -> DataFrame:
    return level_durations(_raw(spark, folder))


def run_unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_plays(*_staged(spark, folder))


def run_duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_events(_raw(spark, folder))


def run_approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_listeners(_raw(spark, folder))


def run_approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_session_length_quantiles(_raw(spark, folder))


def run_approx_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_songs(_raw(spark, folder))


def run_cancelled_users(spark: SparkSession, folder: str) -> DataFrame:
    return cancelled_users(_raw(spark, folder))


def run_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    return listening_time(_raw(spark, folder))
