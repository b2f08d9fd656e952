"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.inputs import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: rows (node, component).

    ``links`` has columns a and b. Every pass gives a node the smallest label among
    itself and its neighbours, and then that label's own label, so the length of the
    paths still to walk at least halves. Labels are combined before the shuffle, and
    adaptive execution splits the joins, so a node may have any number of links.
    """
    both = stored(links.where("a <> b").select("a", "b")
                        .unionAll(links.where("a <> b").select(F.col("b"), F.col("a"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                          .select("node", F.least("node", "b").alias("component")))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node"))
                .groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, F.col("node") == F.col("a"))
                 .select("node", F.least("component", "near").alias("label"), F.col("component").alias("old")))
        root = lower.select(F.col("node").alias("root"), F.col("label").alias("root_label"))
        passed = stored(lower.join(root, F.col("label") == F.col("root"))
                              .select("node", F.col("root_label").alias("component"), "old"))
        labels = passed.select("node", "component")
        if passed.where("component <> old").isEmpty():
            return labels
