"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are assigned to the ``PROBES`` nearest of the cells of a spherical k-means,
which is fitted on a bounded sample. Two vectors are compared if one's nearest cell is
among the other's. Large cells are cut into blocks, so every comparison is one matrix
product of bounded size. A block counts the links of its vectors and returns them as a
spanning forest, never as pairs, so thousands of copies cost no more than their
comparison. Equal vectors are compared once.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite components link
with nothing, nor do vectors without a vec_id; vectors link only with those of their own
length; rows that share a vec_id are one node of the link graph; an empty table gives no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.components import components
from scoreline.llm.inputs import read, stored, without

SAMPLE = 20_000  # vectors on which the cells are fitted
PROBES = 8  # nearest cells in which a vector looks for links
BLOCK = 1_000  # vectors on each side of a matrix product, about
ROWS = "a bigint, b bigint, links bigint"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def spherical_kmeans(sample: np.ndarray, cells: int, passes: int = 8, seed: int = 1) -> np.ndarray:
    """Unit centres that maximise the cosine between vectors and their nearest centre."""
    sample = unit(sample)
    centres = sample[np.random.default_rng(seed).choice(len(sample), cells, replace=False)]
    for _ in range(passes):
        nearest = np.concatenate([np.argmax(part @ centres.T, axis=1)
                                  for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        filled = np.linalg.norm(sums, axis=1) > 0
        centres[filled] = unit(sums[filled])
    return centres


def _numbers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors, each scaled by a power of two, which changes no cosine but keeps
    squares of tiny and huge components within a double's range."""
    vectors = _numbers(column)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _assign(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        probes = min(PROBES, len(centres))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                near = unit(_matrix(part.column(2))) @ centres.T
                cells = np.argpartition(-near, probes - 1, axis=1)[:, :probes]
                order = np.argsort(-np.take_along_axis(near, cells, 1), axis=1, kind="stable")
                cells = np.take_along_axis(cells, order, 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(cells), pa.list_(pa.int32()))],
                    names=[*part.schema.names, "cells"])
    return run


def _local_groups(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``count`` nodes can reach over links (a, b)."""
    label = np.arange(count)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        rows = {n: table[n].combine_chunks() for n in table.column_names}
        ids, copies = (rows[n].to_numpy() for n in ("node", "copies"))
        order = np.argsort(ids, kind="stable")  # so that the smallest index has the smallest id
        ids, copies = ids[order], copies[order]
        vectors, cells = _matrix(rows["vector"])[order], _numbers(rows["cells"])[order]
        in_home, in_probe = (rows[n].to_numpy(zero_copy_only=False)[order] for n in ("home", "probe"))
        cell, norms = rows["cell"][0].as_py(), np.linalg.norm(vectors, axis=1)
        left, right = np.flatnonzero(in_home), np.flatnonzero(in_probe)
        i, j = np.nonzero(vectors[left] @ vectors[right].T >= threshold * np.outer(norms[left], norms[right]))
        i, j = left[i], right[j]
        # A pair meets up to twice: at home with each other, or each in the other's cell.
        at_home = cells[j, 0] == cell
        mutual = (cells[i] == cells[j, :1]).any(axis=1)
        once = np.where(at_home, ids[i] < ids[j], ~mutual | (cell < cells[j, 0])) & (ids[i] != ids[j])
        i, j = i[once], j[once]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        label = _local_groups(len(ids), i, j)
        linked = links > 0
        return pa.table({"a": ids[linked], "b": ids[label[linked]], "links": links[linked].astype(np.int64)})
    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vectors`` with ``n_links`` (other vectors at a cosine of ``threshold`` or more),
    ``component_id`` (the smallest vec_id reachable by links) and ``kept``, true for the
    representative of each group."""
    vectors = without(vectors, "n_links", "component_id", "kept")
    names, spark = vectors.columns, vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(value, lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    keys = [F.xxhash64(F.lit(seed), "embedding").alias(f"_k{seed}") for seed in (1, 2)]
    distinct = (vectors.where(usable).select(*keys, "vec_id", value.alias("vector"))
                .groupBy("_k1", "_k2").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
                                           F.first("vector").alias("vector")))
    distinct = stored(distinct)
    found = spark.createDataFrame([], ROWS)
    for length in distinct.groupBy(F.size("vector").alias("n")).count().where("count > 1").orderBy("n").collect():
        found = found.unionAll(stored(_find(distinct.where(F.size("vector") == length["n"]), length["count"], threshold)))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "g")
    counts = found.groupBy(F.col("a").alias("c")).agg(F.sum("links").alias("links"))
    per_value = (distinct.join(counts, F.col("node") == F.col("c"), "left")
                 .join(groups, F.col("node") == F.col("g"), "left")
                 .select(F.col("_k1").alias("_v1"), F.col("_k2").alias("_v2"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id")))
    keyed = vectors.select(*names, *keys, usable.alias("_usable"))
    return (keyed.join(per_value, (F.col("_k1") == F.col("_v1")) & (F.col("_k2") == F.col("_v2"))
                       & F.col("_usable"), "left")
            .select(*names, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _find(vectors: DataFrame, count: int, threshold: float) -> DataFrame:
    """Links per vector and a spanning forest of them, from all blocks of all cells."""
    spark = vectors.sparkSession
    sample = _matrix(vectors.select("vector").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow()["vector"].combine_chunks())
    cells = max(1, min(round((8 * count) ** 0.5), len(sample) // 8))
    centres = spherical_kmeans(sample, cells)
    assigned = stored(vectors.select("node", "copies", "vector").mapInArrow(
        _assign(spark.sparkContext.broadcast(centres)),
        "node bigint, copies bigint, vector array<double>, cells array<int>"))
    placed = assigned.select("*", F.posexplode("cells").alias("rank", "cell"))
    # Two counts per cell, of which there are at most SAMPLE / 8.
    blocks = F.broadcast(placed.groupBy(F.col("cell").alias("c")).agg(
        F.ceil(F.count_if(F.col("rank") == 0) / BLOCK).cast("int").alias("home_blocks"),
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("probe_blocks")))
    placed = placed.join(blocks, F.col("cell") == F.col("c")).where("home_blocks > 0")
    own_home, own_probe = (F.pmod(F.xxhash64(F.lit(s), "node"), F.col(n)).cast("int")
                           for s, n in ((1, "home_blocks"), (2, "probe_blocks")))
    as_home = (placed.where("rank = 0").withColumn("i", own_home)
               .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("probe_blocks") - 1))))
    as_probe = (placed.withColumn("j", own_probe)
                .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1))))
    columns = ["cell", "i", "j", "node", "copies", "vector", "cells"]
    both = (as_home.select(*columns, F.lit(True).alias("home"), F.lit(False).alias("probe"))
            .unionAll(as_probe.select(*columns, F.lit(False).alias("home"), F.lit(True).alias("probe"))))
    return both.groupBy("cell", "i", "j").applyInArrow(_compare(threshold), ROWS)


def run_embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return link_vectors(read(spark, folder, "embeddings").select("vec_id", "embedding")).drop("embedding")
