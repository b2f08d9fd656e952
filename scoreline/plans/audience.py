"""Who listens and how they get around: distinct listeners of any range of days from
stored sketches, and the page sequences that many sessions follow."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.dates import epoch_ms_to_timestamp
from scoreline.plans.loads import new_store
from scoreline.plans.plays import plays
from scoreline.sources.store import TableStore
from scoreline.sources.tables import read_table

SKETCH_BITS = 14  # 2**14 registers: 16 KB a day, off by less than 1% two times in three


def daily_sketches(events: DataFrame) -> DataFrame:
    """One sketch of the distinct listeners of each day with a play."""
    day = F.to_date(epoch_ms_to_timestamp(F.col("ts")))
    return plays(events).groupBy(day.alias("day")).agg(
        F.hll_sketch_agg("userid", SKETCH_BITS).alias("listeners"))


def listeners_of_ranges(sketches: DataFrame) -> DataFrame:
    """Estimated distinct listeners from each day to each later one. A range is the range
    up to the day before, joined with one more sketch."""
    c = F.col
    starts = sketches.select(c("day").alias("from_day"))
    # One row per pair of days, whatever the number of listeners.
    pairs = sketches.join(starts, c("from_day") <= c("day"))
    upto = Window.partitionBy("from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = F.hll_union_agg("listeners").over(upto)
    return pairs.select("from_day", c("day").alias("to_day"), F.hll_sketch_estimate(joined).alias("listeners"))


def load_listener_sketches(store: TableStore, events: DataFrame) -> DataFrame:
    """Store the daily sketches as table ``listener_sketches`` and answer all ranges from it."""
    store.replace("listener_sketches", daily_sketches(events))
    return listeners_of_ranges(store.read("listener_sketches"))


def page_paths(events: DataFrame, share: float = 0.05) -> DataFrame:
    """Page sequences that at least ``share`` of the sessions follow, plays left out, with
    any other pages in between. Repeated rows count once."""
    c = F.col
    visits = (events.where(c("page").isNotNull() & (c("page") != "NextSong")).distinct()
              .select("sessionid", F.struct("ts", "iteminsession", "page").alias("visit")))
    sessions = visits.groupBy("sessionid").agg(F.array_sort(F.collect_list("visit")).alias("visits")).select(
        F.transform("visits", lambda v: F.array(v["page"])).alias("sequence")).persist()
    total = sessions.count()
    # A little below the share, as it is rounded there; the exact test follows.
    found = PrefixSpan(minSupport=share * (1 - 1e-9), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sessions)
    pages = F.flatten("sequence")
    return found.where(c("freq") >= share * total * (1 - 1e-12)).select(
        F.array_join(pages, " > ").alias("path"), F.size(pages).alias("pages"), c("freq").alias("sessions"),
        (c("freq") / total).alias("share"))


def run_listener_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return load_listener_sketches(new_store(spark, "sketches"), read_table(spark, folder, "staging_events"))


def run_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    return page_paths(read_table(spark, folder, "staging_events"))
