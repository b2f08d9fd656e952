"""Reading the Parquet input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreline.functions.text import stage_strings
from scoreline.schemas import ALL_SPECS

# Input tables are stored under these names; the match table's file is ``matches``.
FILE_NAMES = {"match": "matches"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Only the columns a plan uses are read and its filters are pushed into the
    Parquet scan by Catalyst, so callers select and filter freely.
    """
    file_name = FILE_NAMES.get(name, name)
    reader = spark.read
    if name in ALL_SPECS:
        # A declared schema spares the reader a pass over file footers.
        reader = reader.schema(ALL_SPECS[name].schema)
    df = reader.parquet(f"{folder.rstrip('/')}/{file_name}.parquet")
    return df


def arriving_files(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """A stream of the Parquet files that arrive in ``folder``. A micro-batch takes at most
    ``files_per_batch`` of them; with None all that are there."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Staged song-play events. The page test runs on the stored text, so it reaches
    the Parquet scan; staging cannot change whether a page equals 'NextSong'
    (that value is neither blank nor over the width)."""
    raw = read_table(spark, folder, "staging_events")
    return stage_strings(raw.where(F.col("page") == "NextSong"), ALL_SPECS["staging_events"])


def read_staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as the staging load leaves it: blank strings NULL and
    strings cut to their declared byte width."""
    return stage_strings(read_table(spark, folder, name), ALL_SPECS[name])
