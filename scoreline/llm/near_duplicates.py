"""Near-duplicate documents by DartMinHash signatures.

A text is a weighted set of five-word shingles; a shingle's weight is its count. The
plane over weight and rank is cut into unit regions, and a hash of shingle and region
says how many darts hit the region, at which rank and for which coordinate of the
signature. Only regions a text covers are looked at, up to the rank at which its darts
fill all coordinates, so the work is about one hash per shingle plus a constant. The
lowest dart of each coordinate makes the signature: two texts agree in a coordinate
with a probability equal to their weighted Jaccard similarity.

Signatures are cut into bands; texts that share a band are compared. In every bucket
all texts are first compared with a few members, picked by a hash: with one, then with
sixteen. That joins most groups and is all for buckets of up to sixteen texts. Larger ones
that still hold different groups stem from passages that many texts share. Their texts are
matched by what else they hold: two texts at the threshold share so many shingles that,
with the common ones put last, one is among the first fifth of both. So only texts that
share such a shingle are compared, and no similar pair of them is missed. Similarity is always computed from the
whole texts; groups are the connected components of the links.

Defined results: words are compared in lower case without punctuation; equal texts
always share a group; texts without words are in a group only with equal ones; a NULL
text is empty; repeated rows are copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.llm.components import components
from scoreline.llm.inputs import read, stored, text_key
from scoreline.llm.shingles import FACTOR, INVERSE, WordHasher, mix, raw_texts, shingles

BANDS, ROWS = 14, 3  # two texts at similarity 0.8 share a band in all but 4 of 100,000 cases
PICKS = 16  # members of a bucket with which its texts are compared in a later round
PART = 256  # texts of a bucket that are compared in one place
COMMON = 2**20  # shingles that are told apart as common
# Chances that a region of area 1 holds more than 0, 1, 2, ... darts, as bounds of a hash.
MORE = [np.uint64((1 - sum(math.exp(-1) / math.factorial(i) for i in range(n + 1))) * 2**64)
        for n in range(12)]
STEPS = np.arange(1, 13, dtype=np.uint64) * FACTOR


def signature(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The lowest dart of each coordinate, for a weighted set given by its unit weights."""
    darts_wanted = size * (math.log(size) + 3)
    lowest = np.zeros(size, np.uint64)
    filled = np.zeros(size, bool)
    while not filled.all():
        reach = darts_wanted / len(elements)  # ranks up to which darts are thrown
        cells = np.arange(math.ceil(reach), dtype=np.uint64)
        region = mix(elements + (cells[:, None] + np.uint64(1)) * INVERSE).ravel()
        cell = np.repeat(cells, len(elements))
        ranks, names = [], []
        for more, step in zip(MORE, STEPS):  # regions hit by more than 0, 1, 2, ... darts
            hit = region < more
            region, cell = region[hit], cell[hit]
            if not len(region):
                break
            dart = mix(region + step)
            rank = cell + (dart >> np.uint64(11)) * 2.0**-53
            ranks.append(rank[rank < reach])
            names.append(dart[rank < reach])
        rank, name = np.concatenate(ranks), np.concatenate(names)
        order = np.argsort(-rank, kind="stable")
        name = name[order]
        coordinate = (mix(name + INVERSE) % np.uint64(size)).astype(np.int64)
        lowest[coordinate] = name  # written in falling rank, so the lowest dart stays
        filled[coordinate] = True
        darts_wanted *= 2
    return lowest


def bands(elements: np.ndarray, count: int = BANDS, size: int = ROWS) -> np.ndarray:
    """Hashes of ``count`` bands of ``size`` rows."""
    rows = signature(elements, count * size).reshape(count, size)
    total = np.arange(1, count + 1, dtype=np.uint64)
    for i in range(size):
        total = mix(total * INVERSE + rows[:, i])
    return total.view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        found = [bands(e) if len(e) else () for e in map(shingles, map(hasher, raw_texts(batch.column(1))))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                         names=["node", "bands"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        found = [np.sort((shingles(hasher(t)) >> np.uint64(32)).astype(np.uint32)).tobytes()
                 for t in raw_texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                         names=["node", "elements"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each element."""
    for batch in batches:
        found = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)
        element, uses = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(element.astype(np.int64)), pa.array(uses.astype(np.int64))],
                                         names=["element", "uses"])


def _first_elements(shared, threshold: float):
    """The first elements of each text, in one order for all in which common ones come last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, rank = shared.value
        for batch in batches:
            rarest, others = [], []
            for raw in batch.column(2).to_pylist():
                own = np.frombuffer(raw, np.uint32)
                at = np.minimum(np.searchsorted(common, own), max(0, len(common) - 1))
                usual = common[at] == own if len(common) else np.zeros(len(own), bool)
                order = np.concatenate([own[~usual], own[usual][np.argsort(rank[at[usual]])]]).astype(np.int64)
                # So many elements can be missing from a text at the threshold, and one more
                # is shared; from one that is at least as long, fewer can.
                most, least = (len(own) - math.ceil(len(own) * share - 1e-9) + 1
                               for share in (threshold, 2 * threshold / (1 + threshold)))
                rarest.append(order[:least])
                others.append(order[least:most])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(x, pa.list_(pa.int64())) for x in (rarest, others))],
                names=["node", "component", "rarest", "others"])
    return run


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted sets of elements."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / max(1, len(both) - shared)


def _compared(threshold: float):
    """Links between the rows of a bucket's part and its picked members, which come first."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, picked = None, []
        for batch in batches:
            links = set()
            for bucket, part, member, component, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if place != (bucket, part):
                    place, picked = (bucket, part), []
                own = np.frombuffer(raw, np.uint32)
                if not member:
                    picked.append((component, own))
                    continue
                for other, theirs in picked:
                    pair = (min(component, other), max(component, other))
                    if (component != other and pair not in links
                            and min(len(own), len(theirs)) >= threshold * max(len(own), len(theirs))
                            and similarity(own, theirs) >= threshold):
                        links.add(pair)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.binary()) for i in (0, 1)],
                                             names=["a", "b"])
    return compare


def _links(buckets: DataFrame, elements: DataFrame, threshold: float, number: int) -> DataFrame:
    """Links (a, b) between groups: of the texts of a bucket with the members picked in
    this round, one at first and ``PICKS`` in later rounds. Large buckets are dealt out in
    parts; the picked members go to each part and the others stream past them, so no
    pair is ever a row."""
    parts = F.ceil(F.col("texts") / PART).cast("int")
    order = Window.partitionBy("bucket").orderBy("order", "node")
    picked = (buckets.withColumn("order", F.xxhash64(F.lit(number), "node"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= (PICKS if number else 1))
              .select("bucket", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
                      F.lit(False).alias("member"), "component", "node"))
    members = buckets.select("bucket", F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"),
                             F.lit(True).alias("member"), "component", "node")
    return _compare_parts(picked.unionAll(members), elements, threshold)


def _rare_links(rare: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between groups, of the texts that share a rare element: those for which
    it is among the ``rarest`` are compared with all, both in parts of bounded size."""
    c = F.col
    counts = rare.groupBy(c("bucket").alias("b")).agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.count("*") / PART).cast("int").alias("parts"),
        F.ceil(F.count_if("rarest") / PART).cast("int").alias("picks")).where("low <> high AND picks > 0")
    dealt = rare.join(counts, c("bucket") == c("b")).select("*", *(
        F.pmod(F.xxhash64("node"), n).cast("int").alias(name) for name, n in (("part_in", "parts"), ("pick_in", "picks"))))
    picked = dealt.where("rarest").withColumn("part_in", F.explode(F.sequence(F.lit(0), c("parts") - 1)))
    members = dealt.withColumn("pick_in", F.explode(F.sequence(F.lit(0), c("picks") - 1)))
    rows = [df.select("bucket", (c("pick_in") * c("parts") + c("part_in")).alias("part"), F.lit(member).alias("member"),
                      "component", "node") for df, member in ((picked, False), (members, True))]
    return _compare_parts(rows[0].unionAll(rows[1]), elements, threshold)


def _compare_parts(rows: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    return (rows.join(elements, "node").drop("node")
            .repartition("bucket", "part").sortWithinPartitions("bucket", "part", "member")
            .mapInArrow(_compared(threshold), "a binary, b binary").distinct())


def _regroup(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each component replaced by the one that it is now part of."""
    merged = merged.select(F.col("node").alias("was"), F.col("component").alias("now"))
    return (rows.join(merged, F.col("component") == F.col("was"), "left")
            .withColumn("component", F.coalesce("now", "component")).drop("was", "now"))


def _rare_elements(texts: DataFrame, picked: DataFrame, threshold: float) -> DataFrame:
    """Rows (node, component, bucket, rarest) of each text's first elements, as many as are sure
    to hold one that it shares with a text at the threshold. Of the longer text in such a pair
    that takes more elements than of the shorter one, whose are marked ``rarest``; so the others
    are of use only where they are among the rarest of some text.

    Any order of the elements finds all pairs; with common ones last, few texts meet in one.
    What many texts share has put them into the same buckets, so it is found in the texts
    ``picked`` from these, and no other text has to be counted. The elements of these come
    last, the most common at the very end. At most ``COMMON`` are told apart.
    """
    uses = stored(picked.select("elements").mapInArrow(_counted, "element bigint, uses bigint")
                  .groupBy("element").agg(F.sum("uses").alias("uses")))
    total = uses.agg(F.sum("uses")).first()[0] or 0
    # No more than COMMON elements can have more than this share of all uses.
    often = uses.where(F.col("uses") > total // COMMON).toArrow()
    element, count = (often[name].to_numpy() for name in ("element", "uses"))
    order = np.argsort(element)
    rank = np.empty(len(order), np.int64)
    rank[np.lexsort((element, count))] = np.arange(len(order))
    shared = texts.sparkSession.sparkContext.broadcast((element[order].astype(np.uint32), rank[order]))
    first = stored(texts.select("node", "component", "elements").mapInArrow(
        _first_elements(shared, threshold),
        "node binary, component binary, rarest array<bigint>, others array<bigint>"))
    rarest, others = (first.select("node", "component", F.explode(name).alias("bucket"), F.lit(name == "rarest").alias("rarest"))
                      for name in ("rarest", "others"))
    rarest = stored(rarest)
    return rarest.unionAll(others.join(rarest.select("bucket").distinct(), "bucket", "left_semi").select(*rarest.columns))


def text_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups of different texts: rows (node, component) of text keys, for texts that
    share a band with another."""
    texts = docs.select(text_key(F.col("text")).alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    members = stored(texts.mapInArrow(_bands, "node binary, bands array<bigint>")
                     .select("node", F.explode("bands").alias("bucket")).distinct())
    buckets = _open(members.withColumn("component", F.col("node")))
    involved = buckets.select(F.col("node").alias("n")).distinct()
    elements = stored(texts.join(involved, F.col("node") == F.col("n")).select("node", "text")
                      .dropDuplicates(["node"]).mapInArrow(_elements, "node binary, elements binary"))
    groups = elements.select("node", F.col("node").alias("component"))

    for number, compared in enumerate((1, PICKS)):
        found = stored(_links(buckets, elements, threshold, number))
        if not found.isEmpty():
            merged = components(found)
            groups, buckets = _regroup(groups, merged), _regroup(buckets, merged)
        buckets = _open(buckets, compared)
        if buckets.isEmpty():
            return groups
    left = elements.join(buckets.select("node", "component").distinct(), "node")
    picked = buckets.groupBy("bucket").agg(F.min("node").alias("node")).select("node").distinct()
    rare = _rare_elements(left, elements.join(picked, "node", "left_semi"), threshold)
    found = stored(_rare_links(stored(rare), elements, threshold))
    return groups if found.isEmpty() else _regroup(groups, components(found))


def _open(buckets: DataFrame, compared: int = 1) -> DataFrame:
    """The rows of buckets of more than ``compared`` texts that are in more than one group,
    with the number of ``texts`` of their bucket."""
    mixed = (buckets.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.count("*").alias("texts"))
             .where((F.col("low") != F.col("high")) & (F.col("texts") > compared)).select(F.col("bucket").alias("open"), "texts"))
    return stored(buckets.drop("texts").join(mixed, F.col("bucket") == F.col("open"))
                  .drop("open"))


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every row's doc_id and text key, with ``group_id``, the smallest doc_id of its
    group of near duplicates, and ``kept``, true for one document of each group."""
    groups = text_groups(docs, threshold).withColumnRenamed("node", "n")
    copies = docs.select("doc_id", text_key(F.col("text")).alias("node"))
    firsts = (copies.groupBy("node").agg(F.min("doc_id").alias("first"))
              .join(groups, F.col("node") == F.col("n"), "left")
              .select("node", "first", F.coalesce("component", "node").alias("component")))
    ids = firsts.groupBy(F.col("component").alias("c")).agg(F.min("first").alias("group_id"))
    named = (firsts.join(ids, F.col("component") == F.col("c"))
             .select(F.col("node").alias("n"), "group_id"))
    return (copies.join(named, F.col("node") == F.col("n"))
            .select("doc_id", "node", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept")))


def keep_one_per_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the
    smallest doc_id; of repeated rows one stays."""
    names = docs.columns
    kept = (near_duplicate_groups(docs, threshold).where("kept")
            .select(F.col("node").alias("_node"), F.col("doc_id").alias("_doc")).distinct())
    return (docs.withColumn("_text", text_key(F.col("text")))
            .join(kept, (F.col("_text") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
            .dropDuplicates(["_text"]).select(*names))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return (near_duplicate_groups(read(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "group_id", "kept"))
