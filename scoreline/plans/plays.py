"""Song-play star schema: the fact table of plays and its four dimensions.

Inputs are taken as the staging load leaves them (blank strings NULL, strings
cut to 256 bytes). The fact joins plays to the catalogue on title, artist name
and duration in whole seconds; a play matching k catalogue rows gives k rows
and a play matching none gives one row without a song.

Distribution: the fact join is an equi-join on three columns. When the
catalogue is small at run time adaptive execution broadcasts it; otherwise it
is a sort-merge join whose skewed partitions (a song holding a large share of
plays) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.dates import calendar_parts, epoch_ms_to_timestamp
from scoreline.operators.guards import fail_if
from scoreline.schemas import ARTISTS, SONGPLAYS, SONGS, USERS
from scoreline.sources.tables import read_plays, read_staged

FACT_COLUMNS = SONGPLAYS.names


def whole_seconds(c: Column) -> Column:
    """Round to whole units, halves away from zero, as decimal(18,0)."""
    return c.cast("decimal(18,0)")


def plays(events: DataFrame) -> DataFrame:
    """Song-play events: page exactly 'NextSong'; repeated rows stay separate plays."""
    return events.where(F.col("page") == "NextSong")


def play_key(sessionid: Column, start_time: Column) -> Column:
    """Hex MD5 of the session id followed by the start time text; NULL if either is."""
    return F.md5(F.concat(sessionid.cast("string"),
                          F.date_format(start_time, "yyyy-MM-dd HH:mm:ss")))


def require_columns(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    bad = None
    for name in columns:
        cond = F.col(name).isNull()
        bad = cond if bad is None else bad | cond
    return fail_if(df, bad, f"NULL in a NOT NULL column of {table} ({', '.join(columns)})")


def catalogue_keys(songs: DataFrame) -> DataFrame:
    """Catalogue rows reduced to the play-matching key and the ids they give."""
    return songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
        whole_seconds(F.col("duration")).alias("_dur"), "song_id", "artist_id")


def songplays_fact(events: DataFrame, songs: DataFrame, check: bool = True) -> DataFrame:
    """One row per play and matching catalogue song, with a hashed play key."""
    p = plays(events).select(
        epoch_ms_to_timestamp(F.col("ts")).alias("start_time"), "userid", "level",
        "sessionid", "location", "useragent", "song", "artist",
        whole_seconds(F.col("length")).alias("_len"))
    cat = catalogue_keys(songs)
    joined = p.join(cat, (p["song"] == cat["_title"]) & (p["artist"] == cat["_artist"])
                    & (p["_len"] == cat["_dur"]), "left")
    fact = joined.select(
        play_key(F.col("sessionid"), F.col("start_time")).alias("playid"),
        "start_time", "userid", "level", F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"), "sessionid", "location",
        F.col("useragent").alias("user_agent"))
    return require_columns(fact, list(SONGPLAYS.not_null), "songplays") if check else fact


def users_dim(events: DataFrame, check: bool = True) -> DataFrame:
    """Distinct user descriptions among plays; a user seen at two levels has two rows."""
    users = plays(events).select(
        "userid", F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"), "gender", "level").distinct()
    return require_columns(users, list(USERS.not_null), "users") if check else users


def songs_dim(songs: DataFrame, check: bool = True) -> DataFrame:
    """Distinct catalogue songs with the duration in whole seconds."""
    out = songs.select(
        F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"),
        "year", whole_seconds(F.col("duration")).alias("duration")).distinct()
    return require_columns(out, list(SONGS.not_null), "songs") if check else out


def artists_dim(songs: DataFrame, check: bool = True) -> DataFrame:
    """Distinct artist descriptions with whole-number coordinates. Each location
    variant of an artist is its own row."""
    out = songs.select(
        F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        whole_seconds(F.col("artist_latitude")).alias("lattitude"),
        whole_seconds(F.col("artist_longitude")).alias("longitude")).distinct()
    return require_columns(out, list(ARTISTS.not_null), "artists") if check else out


def time_dim(fact: DataFrame) -> DataFrame:
    """Calendar parts of every fact row's start time, one row per fact row."""
    return fact.select("start_time", *calendar_parts(F.col("start_time")))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_plays(spark, folder)


def _songs(spark: SparkSession, folder: str) -> DataFrame:
    return read_staged(spark, folder, "staging_songs")


def run_songplays_fact(spark: SparkSession, folder: str) -> DataFrame:
    return songplays_fact(_events(spark, folder), _songs(spark, folder))


def run_users_dim(spark: SparkSession, folder: str) -> DataFrame:
    return users_dim(_events(spark, folder))


def run_songs_dim(spark: SparkSession, folder: str) -> DataFrame:
    return songs_dim(_songs(spark, folder))


def run_artists_dim(spark: SparkSession, folder: str) -> DataFrame:
    return artists_dim(_songs(spark, folder))


def run_time_dim(spark: SparkSession, folder: str) -> DataFrame:
    return time_dim(songplays_fact(_events(spark, folder), _songs(spark, folder), check=False))

