"""The song-play fact built continuously from arriving event files.

Events are read with the file stream source (new files in arrival order), joined
to the static catalogue (a stream-static left join, no streaming state), and
appended to a Parquet file sink. The sink and the checkpoint together give
exactly-once output: after a restart, files of a micro-batch that was not
committed are ignored and the batch is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoreline.functions.text import stage_strings
from scoreline.plans.plays import songplays_fact
from scoreline.schemas import STAGING_EVENTS
from scoreline.sources.tables import arriving_files


def event_stream(spark: SparkSession, events_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Events arriving as Parquet files in ``events_dir``, with staging rules applied."""
    return stage_strings(arriving_files(spark, events_dir, STAGING_EVENTS.schema, files_per_batch), STAGING_EVENTS)


def start_songplays_stream(spark: SparkSession, events_dir: str, songs: DataFrame,
                           output_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = 1) -> StreamingQuery:
    """Start appending fact rows for every arriving event file to ``output_dir``."""
    fact = songplays_fact(event_stream(spark, events_dir, files_per_batch), songs)
    return (fact.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir).start(output_dir))
