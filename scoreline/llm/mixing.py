"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual
finish time is the number of words its source has served up to and including it,
divided by the source's weight. Reading all queues in order of that time gives each
source its weighted share at every point of the mix, and the mix ends where the
budget (the words of all documents) is spent. A source that runs out starts again,
up to ``max_repeats`` times; what it then leaves goes to the other sources by weight.

Only DataFrame operations are used. A source may hold any share of the rows: its
shuffled order is cut into ``BUCKETS`` ranges of the shuffle key, running sums are
taken within a range, and only one sum per source and range meets in one place.

Defined results: a NULL text has no words; documents of a NULL source form one
source, ordered last; documents without words take nothing; repeated rows are
separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scoreline.llm.inputs import carrying, read

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096  # ranges of the shuffle key in which a source's running sums are taken
NEEDED = ("doc_id", "source", "text")
ADDED = ("size", "source_size", "target", "copies", "virtual_finish")


def _source_targets(served: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: words, weight and the words the mix should take of it.

    With the budget ``T`` and the end of the mix at virtual time ``v``, a source
    gives ``min(v * weight, limit)``. Sorted by the time at which they run out, each
    source k yields the time at which the mix would end if exactly the sources
    before it had run out; the true end is the latest of these times.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_end = Window.orderBy("runs_out", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return (served.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
            .withColumn("weight", F.get(listed, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("runs_out", F.col("limit") / F.col("weight"))
            .withColumn("ended", F.sum("limit").over(by_end) - F.col("limit"))
            .withColumn("open_weight", F.sum("weight").over(everything)
                        - F.sum("weight").over(by_end) + F.col("weight"))
            .withColumn("end", F.max((F.sum("source_size").over(everything) - F.col("ended"))
                                     / F.col("open_weight")).over(everything))
            .select("source", "source_size", "weight",
                    F.least(F.col("end") * F.col("weight"), F.col("limit")).alias("target")))


def schedule(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
             seed: int = 1) -> DataFrame:
    """Every row of ``docs`` with its words, its source's words and target, the times
    the mix takes it (``copies``) and the virtual finish time of its first copy.

    A copy belongs to the mix if at least half of it is served before the budget is
    spent, so each source ends within half a document of its target. The order within
    a source depends on ``seed`` and the row alone, so reruns agree.
    """
    return carrying(docs, NEEDED, ADDED, lambda df: _schedule(df, weights, max_repeats, seed).drop("_lap"))


def _schedule(docs: DataFrame, weights: Sequence[float], max_repeats: int, seed: int) -> DataFrame:
    """The columns of :func:`schedule` and the time between two copies (``_lap``)."""
    sized = (docs
             .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("_shuffle", F.xxhash64(F.lit(seed), "doc_id", "size"))
             .withColumn("_bucket", F.shiftrightunsigned("_shuffle", 52)))
    by_bucket = Window.partitionBy("source").orderBy("_bucket")
    served = (sized.groupBy("source", "_bucket").agg(F.sum("size").alias("bucket_size"))
              .withColumn("before", F.sum("bucket_size").over(by_bucket) - F.col("bucket_size")))
    targets = _source_targets(served, weights, max_repeats)
    offsets = (served.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
               .select(F.col("s.source").alias("_source"), F.col("_bucket").alias("_b"), "before",
                       "source_size", "weight", "target"))
    in_bucket = (Window.partitionBy("source", "_bucket")
                 .orderBy("_shuffle", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("_served") - F.col("size") / 2
    rounds = F.ceil((F.col("target") - middle) / F.nullif(F.col("source_size"), F.lit(0)))
    return (sized.withColumn("_in_bucket", F.sum("size").over(in_bucket))
            .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
            .withColumn("_served", F.col("before") + F.col("_in_bucket"))
            .withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(max_repeats),
                                                               F.coalesce(rounds, F.lit(0)))).cast("int"))
            .withColumn("virtual_finish", F.col("_served") / F.col("weight"))
            .withColumn("_lap", F.col("source_size") / F.col("weight"))
            .drop("_source", "_b", "before", "weight", "_shuffle", "_bucket", "_in_bucket", "_served"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
        seed: int = 1) -> DataFrame:
    """The mixed corpus in reading order: the columns of ``docs``, one row per copy
    taken, its number (``copy``, from 0) and its ``virtual_finish``."""
    return carrying(docs, NEEDED, ("copy", "virtual_finish"), lambda df: _copies(
        _schedule(df, weights, max_repeats, seed))).orderBy("virtual_finish", "doc_id", "copy")


def _copies(plan: DataFrame) -> DataFrame:
    return (plan.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .withColumn("virtual_finish", F.col("virtual_finish") + F.col("copy") * F.col("_lap"))
            .drop("size", "source_size", "target", "copies", "_lap"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix of all documents takes each of them, in reading order."""
    plan = schedule(read(spark, folder, "documents").select("doc_id", "source", "text"))
    return (plan.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "virtual_finish")
            .orderBy("virtual_finish", "doc_id"))
