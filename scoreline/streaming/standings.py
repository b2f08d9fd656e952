"""Standings kept current as match results arrive.

Each micro-batch of new matches is appended to a table of received matches
(partitions by league, season and ``batch_id``, overwritten on replay). The
league-seasons it touches are then recomputed from everything received for them
(reading only their partitions) and only their partitions
of the standings table are overwritten, so a late result revises the later
totals and positions of its league-season and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline.plans.loads import require_league
from scoreline.plans.standings import points_table, season_filter
from scoreline.schemas import MATCH, POINTS_BY_LEAGUE
from scoreline.sources.store import TableStore, conform
from scoreline.sources.tables import arriving_files


def match_stream(spark: SparkSession, matches_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    return arriving_files(spark, matches_dir, MATCH.schema, files_per_batch)


def start_standings_stream(store: TableStore, stream: DataFrame, league: DataFrame,
                           team: DataFrame, received_dir: str, checkpoint_dir: str,
                           table: str = "live_standings",
                           season_prefix: str | None = "2015") -> StreamingQuery:
    """Start maintaining table ``table`` (partitioned by league_id and season)."""
    spark = store.spark
    store.create(POINTS_BY_LEAGUE, table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = season_filter(batch, season_prefix)
        require_league(kept)
        # Rows are brought together first, so a league-season gets one file, not one of every task.
        (kept.hint("rebalance", "league_id", "season").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("league_id", "season", "batch_id").parquet(received_dir))
        touched = kept.select("league_id", "season").distinct()
        received = spark.read.schema(MATCH.schema).parquet(received_dir).select(*MATCH.names)
        scope = received.join(touched, ["league_id", "season"], "left_semi")
        fresh = points_table(scope, league, team, season_prefix, keep_league_id=True)
        store.overwrite_partitions(table, conform(fresh, POINTS_BY_LEAGUE))

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).start())
