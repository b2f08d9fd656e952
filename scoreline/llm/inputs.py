"""Reading the training-data tables of a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.session import fresh_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name``, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns an operator is about to add, so that an input
    column of the same name (in any letter case) gives way to the new one."""
    taken = {n.lower() for n in names}
    return df.select([df[c] for c in df.columns if c.lower() not in taken])


def carrying(df: DataFrame, needed: tuple[str, ...], added: tuple[str, ...],
             operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operate`` on the columns ``needed``, with all others carried along in one struct,
    where their names can't meet those of helper columns. Columns called like one of
    ``added`` give way to it."""
    df = without(df, *added)
    others = [c for c in df.columns if c not in needed]
    if not others:
        return operate(df)
    result = operate(df.select(*needed, F.struct(*(df[c] for c in others)).alias("_others")))
    new = [c for c in result.columns if c not in (*needed, "_others")]
    kept = [c for c in df.columns if c in others or c in result.columns]
    return result.select(*(result["_others"][c].alias(c) if c in others else result[c] for c in kept),
                         *(result[c] for c in new))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def text_key(text: Column) -> Column:
    """A 16-byte key of a text's content; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again, so that later steps neither
    compute it anew nor depend on the executors that made it."""
    path = fresh_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
