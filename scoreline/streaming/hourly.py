"""Plays and listeners per hour on the event stream, counting late events.

Each micro-batch is reduced to one row per (hour, user) with its plays and
written to its own partition ``batch_id=N`` of a Parquet table; a batch replayed
after a restart overwrites its own partition, so nothing is counted twice.
The hourly figures are the sum of plays and the number of distinct users over
all batches, so an event arriving any time after its hour (48 hours or more)
still counts. The stored rows are partial aggregates: at most one per user,
hour and batch, far fewer than events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline.functions.dates import epoch_ms_to_timestamp
from scoreline.plans.plays import plays


def hourly_partials(events: DataFrame) -> DataFrame:
    """(window_start, userid, plays) of the plays in ``events``."""
    p = plays(events).withColumn("start_time", epoch_ms_to_timestamp(F.col("ts")))
    return p.groupBy(F.date_trunc("hour", "start_time").cast("timestamp_ntz")
                     .alias("window_start"), "userid").agg(F.count(F.lit(1)).alias("plays"))


def start_hourly_stream(events_stream: DataFrame, partials_dir: str,
                        checkpoint_dir: str) -> StreamingQuery:
    """Start writing per-batch partial counts of ``events_stream`` to ``partials_dir``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (hourly_partials(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(partials_dir))
    return (events_stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).start())


def hourly_plays(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Plays and distinct listeners per hour from the stored partial counts."""
    parts = spark.read.parquet(partials_dir)
    per_user = parts.groupBy("window_start", "userid").agg(F.sum("plays").alias("plays"))
    return per_user.groupBy("window_start").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.count("userid").alias("listeners"))
