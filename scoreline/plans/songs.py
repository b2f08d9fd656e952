"""Songs by how they are played: songs heard together, and what misnamed plays meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.operators.alike import alike_pairs
from scoreline.plans.plays import catalogue_keys, plays, songplays_fact, whole_seconds
from scoreline.sources.tables import read_plays, read_staged

PART = 500  # songs of a session that are paired in one place


def related_songs(fact: DataFrame, companions: int = 10) -> DataFrame:
    """For every played catalogue song, the songs most often heard in the same sessions,
    by the share of sessions with either that hold both.

    The songs of a long session are dealt out in parts and each two parts are paired by
    themselves, so no task pairs all songs of a session. Pairs are counted before they
    are shuffled, in one direction only.
    """
    c = F.col
    heard = fact.where(c("songid").isNotNull() & c("sessionid").isNotNull()).select("sessionid", "songid").distinct()
    sizes = heard.groupBy(c("sessionid").alias("session")).agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    dealt = (heard.join(sizes, c("sessionid") == c("session"))
             .select("session", "songid", "parts", F.pmod(F.xxhash64("songid"), "parts").cast("int").alias("part")))
    every_part = F.explode(F.sequence(F.lit(0), c("parts") - 1))
    left = dealt.select("session", c("part").alias("i"), every_part.alias("j"), c("songid").alias("a"))
    right = dealt.select("session", every_part.alias("i"), c("part").alias("j"), c("songid").alias("b"))
    together = (left.join(right, ["session", "i", "j"]).where("a < b")
                .groupBy("a", "b").agg(F.count("*").alias("together")))
    both_ways = together.select("together", F.inline(F.array(
        F.struct(c("a").alias("songid"), c("b").alias("related_songid")),
        F.struct(c("b").alias("songid"), c("a").alias("related_songid")))))
    sessions = heard.groupBy("songid").agg(F.count("*").alias("sessions"))
    related = sessions.select(c("songid").alias("related_songid"), c("sessions").alias("related_sessions"))
    scored = (both_ways.join(sessions, "songid").join(related, "related_songid")
              .withColumn("similarity", c("together") / (c("sessions") + c("related_sessions") - c("together"))))
    best = Window.partitionBy("songid").orderBy(F.desc("similarity"), F.desc("together"), "related_songid")
    return (scored.withColumn("rank", F.row_number().over(best)).where(c("rank") <= companions)
            .select("songid", "related_songid", "together", "similarity", "rank"))


def plain(text: Column) -> Column:
    """Lower case, with single blanks between words and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def song_match_candidates(events: DataFrame, songs: DataFrame) -> DataFrame:
    """For every song and artist of plays without a catalogue song, the songs whose title
    and artist are both spelled alike, with the number of characters that differ.

    Artists are far fewer than songs, so alike artists are found first, then alike titles
    among the songs of alike artists.
    """
    c = F.col
    missed = (plays(events).where(c("song").isNotNull() & c("artist").isNotNull())
              .join(catalogue_keys(songs), (c("song") == c("_title")) & (c("artist") == c("_artist"))
                    & (whole_seconds(c("length")) == c("_dur")), "left_anti")
              .groupBy("song", "artist").agg(F.count("*").alias("plays"))
              .withColumn("wanted_title", plain(c("song"))).withColumn("wanted_artist", plain(c("artist"))))
    known = (songs.where(c("title").isNotNull() & c("artist_name").isNotNull() & c("song_id").isNotNull())
             .select("song_id", plain(c("title")).alias("title"), plain(c("artist_name")).alias("name")).distinct())
    artists = alike_pairs(missed.select("wanted_artist").distinct(), known.select("name").distinct())
    artists = artists.select(c("a").alias("wanted_artist"), c("b").alias("name"), c("distance").alias("artist_distance"))
    wanted = missed.join(artists, "wanted_artist")
    titles = alike_pairs(wanted.select("wanted_title", "name").distinct(), known.select("title", "name").distinct(), "name")
    titles = titles.select("name", c("a").alias("wanted_title"), c("b").alias("title"), "distance")
    return (wanted.join(titles, ["name", "wanted_title"]).join(known, ["name", "title"])
            .groupBy("song", "artist", c("song_id").alias("songid"), "plays")
            .agg(F.min(c("distance") + c("artist_distance")).cast("int").alias("distance"))
            .select("song", "artist", "songid", "distance", "plays"))


def _staged(spark, folder):
    return read_plays(spark, folder), read_staged(spark, folder, "staging_songs")


def run_related_songs(spark: SparkSession, folder: str) -> DataFrame:
    return related_songs(songplays_fact(*_staged(spark, folder), check=False))


def run_song_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return song_match_candidates(*_staged(spark, folder))
