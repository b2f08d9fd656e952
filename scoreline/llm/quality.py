"""A text quality score from a sparse ensemble of rules over text statistics.

A small random forest is fitted to labelled documents; every path from a root to a
node is a rule, a conjunction of bounds on the statistics. A logistic regression with
an L1 penalty then weighs the rules and drops most of them. The remaining rules are
compiled into one Spark column expression, so scoring a corpus runs without Python.

Defined results: a NULL text has the statistics of an empty one and gets a score;
labels that are NULL are not used; with labels of one kind only, or none, every score
is that label (or 0.5).
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.inputs import read, without

PREFIX = "stat_"
Rule = tuple[tuple[str, str, float], ...]  # (statistic, "<=" or ">", bound), ...


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; shares are per character or per word."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.split(text, "\n")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return {
        "log_chars": F.log1p(F.length(text).cast("double")),
        "capitals": share(r"\p{Lu}"),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s.,;:'\"()-]"),
        "digits": share(r"\p{N}"),
        "stops": share(r"[.!?]"),
        "chars_per_word": chars / F.greatest(F.size(words), F.lit(1)),
        "distinct_words": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    found = {PREFIX + name: column.cast("double") for name, column in statistics(F.col("text")).items()}
    return without(docs, *found).withColumns(found)


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path to a node of the trees in a model's description, without repeats."""
    path: list[tuple[int, tuple[str, str, float]]] = []
    rules: dict[Rule, None] = {}
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
        rules.setdefault(tuple(sorted(condition for _, condition in path)))
    return list(rules)


def rule_column(rule: Rule) -> Column:
    tests = [F.col(name) <= bound if sign == "<=" else F.col(name) > bound for name, sign, bound in rule]
    return reduce(Column.__and__, tests).cast("double")


class RuleEnsemble:
    """Weighted rules and their score as a column over the statistics."""

    def __init__(self, base: float, weights: dict[Rule, float]):
        self.base, self.weights = base, weights

    def score(self) -> Column:
        total = reduce(Column.__add__, [rule_column(r) * w for r, w in self.weights.items()],
                       F.lit(self.base))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3,
        penalty: float = 0.001, seed: int = 1) -> RuleEnsemble:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    ``max_rows`` bounds the labelled rows used; they are picked by a hash of doc_id.
    """
    picked = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "label").limit(max_rows))
    # At most max_rows rows of two numbers, so the side sent to every executor is bounded.
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    names = [c for c in rows.columns if c.startswith(PREFIX)]
    rows = rows.select("label", *names).persist()
    try:
        counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(counts) < 2:  # nothing to tell apart
            return RuleEnsemble({0.0: -30.0, 1.0: 30.0}.get(next(iter(counts), None), 0.0), {})
        packed = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7)
        rules = tree_rules(forest.fit(packed).toDebugString, names)
        if not rules:
            share = counts[1.0] / (counts[0.0] + counts[1.0])
            return RuleEnsemble(float(_logit(share)), {})
        held = rows.select("label", F.array(*[rule_column(r) for r in rules]).alias("held"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
        model = lasso.fit(held.select("label", array_to_vector("held").alias("features")))
        weights = {r: float(w) for r, w in zip(rules, model.coefficients.toArray()) if w}
        return RuleEnsemble(float(model.intercept), weights)
    finally:
        rows.unpersist()


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def score(docs: DataFrame, ensemble: RuleEnsemble, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (how likely its label is 1) and ``predicted`` (0 or 1)."""
    scored = with_statistics(without(docs, "score", "predicted")).withColumn("score", ensemble.score())
    return (scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
            .drop(*[PREFIX + name for name in statistics(F.lit(""))]))


def held_out(doc_id: Column) -> Column:
    """Rows kept back from learning, by the checksum of their id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def fit_on_folder(spark: SparkSession, folder: str) -> RuleEnsemble:
    """The ensemble learnt from a folder's labels, without the held-out ones."""
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return fit(read(spark, folder, "documents"), labels)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return (score(docs, fit_on_folder(spark, folder))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
