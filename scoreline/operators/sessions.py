"""Ordered per-key scans that stay exact when one key holds a large share of rows.

A window partitioned only by a hot key (one user sending a third of all events)
would put all its rows in one task. These operators partition the row-level
windows by (key, time bucket) and carry state across buckets through small
per-(key, bucket) summaries, which are the only thing ordered per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _bucketed(df: DataFrame, key: str, ts: str, bucket_ms: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_ms)).cast("long"))


def sessionize(df: DataFrame, key: str, ts: str, gap_ms: int,
               bucket_ms: int = DAY_MS) -> DataFrame:
    """Add ``session_start``: the ``ts`` of the first event of the row's session,
    where a session is a maximal run of a key's events (ordered by ``ts``) whose
    consecutive gaps are at most ``gap_ms``. Rows with NULL key or ts are dropped.

    Inside a (key, bucket) the previous event decides whether an event opens a
    session. Only the first event of a bucket needs the previous bucket: one
    summary row per (key, bucket) (first and last ts, latest inner start) is
    ordered per key to decide it and to carry the latest start forward.
    """
    c = F.col
    ev = _bucketed(df.where(c(key).isNotNull() & c(ts).isNotNull()), key, ts, bucket_ms)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(in_bucket)
    ev = ev.withColumn("_inner", F.when(prev.isNotNull() & (c(ts) - prev > gap_ms), c(ts)))
    # The default RANGE frame includes events with the same ts, which always share
    # a session whatever order the sort gives them.
    ev = ev.withColumn("_open", F.max("_inner").over(in_bucket))
    summary = ev.groupBy(key, "_bucket").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_inner").alias("_inner"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    before = F.lag("_last").over(per_key)
    summary = summary.withColumn(
        "_first_start", F.when(before.isNull() | (c("_first") - before > gap_ms), c("_first")))
    summary = summary.withColumn(
        "_carry", F.max(F.coalesce(c("_inner"), c("_first_start"))).over(
            per_key.rowsBetween(Window.unboundedPreceding, -1)))
    ev = ev.join(summary.select(key, "_bucket", "_first_start", "_carry"), [key, "_bucket"])
    start = F.coalesce(c("_open"), c("_first_start"), c("_carry"))
    return ev.withColumn("session_start", start).drop(
        "_bucket", "_inner", "_open", "_first_start", "_carry")


def value_runs(df: DataFrame, key: str, ts: str, value: str,
               bucket_ms: int = DAY_MS) -> DataFrame:
    """Maximal runs of equal ``value`` in each key's events ordered by (ts, value).

    Returns one row per run: key, value, ``valid_from`` (ts of its first event) and
    ``valid_to`` (ts of the next run's first event, NULL for the last run).
    """
    c = F.col
    ev = _bucketed(df.where(c(key).isNotNull() & c(ts).isNotNull() & c(value).isNotNull()),
                   key, ts, bucket_ms)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts, value)
    # Only the first event of each run inside a bucket can start a run overall.
    starts = (ev.withColumn("_prev", F.lag(value).over(in_bucket))
              .where(c("_prev").isNull() | (c("_prev") != c(value)))
              .select(key, ts, value))
    per_key = Window.partitionBy(key).orderBy(ts, value)
    starts = (starts.withColumn("_prev", F.lag(value).over(per_key))
              .where(c("_prev").isNull() | (c("_prev") != c(value))))
    return starts.select(
        key, value, c(ts).alias("valid_from"),
        F.lead(ts).over(per_key).alias("valid_to"))
