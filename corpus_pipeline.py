"""The training corpus pipeline: from raw documents to a mixed, clean corpus.

Each stage is a function of (spark, docs, folder), where ``docs`` holds what the stage
before it kept and ``folder`` the other tables. ``run`` writes every stage's result as
Parquet to the shared folder and reads it again, so a lost executor costs one stage's
work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import decontamination, lines, mixing, near_duplicates, quality
from scoreline.llm.inputs import read
from scoreline.session import fresh_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality score accepts."""
    scored = quality.score(docs, quality.fit_on_folder(spark, folder))
    return scored.where("predicted = 1").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one holds; a document that
    held nothing else is gone."""
    cut = lines.remove_repeated_lines(docs)
    return (cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text")).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.find_benchmark(docs, read(spark, folder, "benchmark"))
    return found.where("size(spans) = 0").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The final corpus in reading order, one row per copy of a document."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
