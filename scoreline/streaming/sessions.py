"""Listening sessions kept current while events arrive, in any order and however late.

A stateful operator keeps the runs of events of every UTC day, for many users at a time:
users are dealt out to ``SLOTS`` groups a day, so that neither an active user nor a long
list of users makes one group large or the groups many. A new event extends a run, starts
one or joins two. Each micro-batch stores the runs of the users and days that it touched in
a partition of its own, overwritten if the batch is run again; readers take the latest runs
of each day and join those that go on past midnight.

The state holds a 16-byte digest of every event, to tell repeated ones, and a few numbers
a run. Beyond the memory of the executors, keep it in RocksDB, by the setting
``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scoreline.operators.sessions import DAY_MS
from scoreline.plans.listening import SESSION_GAP_MS

SLOTS = 64
RUNS = "userid bigint, day bigint, run_start bigint, run_end bigint, events bigint, plays bigint"
STORED = f"{RUNS}, batch_id bigint"
STATE = "digests binary, runs binary"


def joined_runs(runs: np.ndarray, gap_ms: int) -> np.ndarray:
    """Rows (user, start, end, events, plays) with those of a user joined that are at most
    ``gap_ms`` apart."""
    # All users share one time axis, each moved so far that no two users can be joined.
    low = runs[:, 1].min()
    user = np.unique(runs[:, 0], return_inverse=True)[1]
    moved = user * (runs[:, 2].max() - low + gap_ms + 1) - low
    order = np.argsort(runs[:, 1] + moved, kind="stable")
    runs, moved = runs[order], moved[order]
    reach = np.maximum.accumulate(runs[:, 2] + moved)
    first = np.flatnonzero(np.append(True, (runs[:, 1] + moved)[1:] - reach[:-1] > gap_ms))
    last = np.append(first[1:], len(runs)) - 1
    return np.column_stack([runs[first, :2], (reach - moved)[last], np.add.reduceat(runs[:, 3:], first)])


def _revised(gap_ms: int):
    def revise(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, stored = state.get if state.exists else (b"", b"")
        known, runs = np.frombuffer(known, "S16"), np.frombuffer(stored, np.int64).reshape(-1, 5)
        events = pd.concat(batches)
        digests, first = np.unique(np.frombuffer(b"".join(events["digest"]), "S16"), return_index=True)
        unseen = ~np.isin(digests, known)
        if not unseen.any():
            return
        events = events.iloc[first[unseen]]
        new = events[["userid", "ts", "ts"]].assign(events=1, plays=events["play"]).to_numpy(np.int64)
        runs = joined_runs(np.concatenate([runs, new]), gap_ms)
        state.update((np.concatenate([known, digests[unseen]]).tobytes(), runs.tobytes()))
        touched = pd.DataFrame(runs[np.isin(runs[:, 0], new[:, 0])],
                               columns=["userid", "run_start", "run_end", "events", "plays"])
        touched.insert(1, "day", key[0])
        yield touched
    return revise


def start_session_stream(events_stream: DataFrame, runs_dir: str, checkpoint_dir: str,
                         gap_ms: int = SESSION_GAP_MS) -> StreamingQuery:
    """Start storing the runs of arriving events in ``runs_dir``."""
    c = F.col
    events = (events_stream.where(c("userid").isNotNull() & c("ts").isNotNull())
              .select("userid", "ts", (c("page").eqNullSafe("NextSong")).cast("bigint").alias("play"),
                      F.floor(c("ts") / DAY_MS).cast("bigint").alias("day"),
                      F.pmod(F.hash("userid"), F.lit(SLOTS)).alias("slot"),
                      F.unhex(F.md5(F.to_json(F.struct("*")))).alias("digest")))
    runs = events.groupBy("day", "slot").applyInPandasWithState(
        _revised(gap_ms), RUNS, STATE, "append", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(runs_dir))

    # An empty table, for readers that come before the first batch.
    spark = events_stream.sparkSession
    spark.createDataFrame([], STORED).write.mode("append").partitionBy("batch_id").parquet(runs_dir)
    return (runs.writeStream.outputMode("append").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).start())


def current_sessions(spark: SparkSession, runs_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """The sessions of all events taken in so far, open ones included."""
    c = F.col
    latest = F.max("batch_id").over(Window.partitionBy("userid", "day"))
    runs = spark.read.schema(STORED).parquet(runs_dir).withColumn("latest", latest).where(c("batch_id") == c("latest"))
    # A day has at most 48 runs of a user, so even the most active one has few rows here.
    order = Window.partitionBy("userid").orderBy("run_start")
    opens = F.coalesce(c("run_start") - F.lag("run_end").over(order) > gap_ms, F.lit(True))
    start = F.max(F.when(c("opens"), c("run_start"))).over(order)
    return (runs.withColumn("opens", opens).withColumn("session_start", start).groupBy("userid", "session_start")
            .agg(F.max("run_end").alias("session_end"), F.sum("events").alias("events"), F.sum("plays").alias("plays")))
