"""Removing long byte strings that repeat anywhere in a corpus, by run-length indexes.

Every ``LENGTH``-byte window of a text is named by the smallest hash of the short grams
in it, so equal windows have equal names wherever they stand. Neighbouring windows with
their smallest gram in the same place form a segment. A segment that occurs twice with the same content is repeated
as a whole. What is left to search are different segments of one name, at the edges of
copied passages: they are brought together by name and indexed in batches.

The index of a batch is its Burrows-Wheeler transform in runs. The length of the match
between a suffix and its neighbour in suffix order is computed at the ends of runs only;
streaming over the text, it falls by one per byte until the next run end, which gives
the matching statistics of every position. A window repeats where they reach ``LENGTH``.

A name shared by more than ``max_segments`` different segments (a common line in
varying surroundings) is not indexed in one place; its windows are counted by hash.

Defined results: a NULL text is empty; texts shorter than ``LENGTH`` keep all; repeated
rows repeat each other, so nothing of them is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.inputs import read, stored, text_key
from scoreline.llm.shingles import BLOCK, FACTOR, INVERSE, _powers, mix, raw_texts

LENGTH, GRAM = 200, 24
PLACE = np.uint64(2**21 - 1)  # bits for a position in a block
BATCH = 2_000_000  # bytes indexed at once, about
SEGMENTS = "key binary, name bigint, content bigint, start int, windows int"
SPANS = "key binary, start int, stop int"


class Hasher:
    """Hashes of all substrings of given bounds, by prefix sums."""

    def __init__(self):
        self.up, self.down = _powers(FACTOR, BLOCK + 1), _powers(INVERSE, BLOCK + 1)
        self.byte = mix(np.arange(1, 257, dtype=np.uint64))

    def sums(self, raw: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.byte[raw] * self.up[:len(raw)], out=sums[1:])
        return sums

    def every(self, sums: np.ndarray, width: int) -> np.ndarray:
        return mix((sums[width:] - sums[:-width]) * self.down[:len(sums) - width])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(hasher: Hasher, raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Name, content hash, start and number of windows of every segment of a text."""
    found = []
    for at in range(0, max(0, len(raw) - LENGTH + 1), BLOCK - LENGTH + 1):
        sums = hasher.sums(raw[at:at + BLOCK])
        grams = hasher.every(sums, GRAM)
        # The position in the low bits lets the leftmost of equal grams win.
        places = _smallest((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1) & PLACE
        cuts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        counts = np.diff(np.append(cuts, len(places)))
        ends = cuts + counts + LENGTH - 1
        content = mix((sums[ends] - sums[cuts]) * hasher.down[cuts] + counts.astype(np.uint64))
        found.append((grams[places[cuts].astype(np.int64)].view(np.int64), content.view(np.int64), cuts + at, counts))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 4


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        found = [segments(hasher, raw) for raw in raw_texts(batch.column(1))]
        rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        if len(rows):
            name, content, start, windows = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(name), pa.array(content),
                 pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                names=["key", "name", "content", "start", "windows"])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` (symbols below 512) in order, by doubling the sorted length."""
    count, known = len(text), 7
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(known, np.int64)])  # an end sorts first
    keys = np.zeros(count, np.int64)
    for i in range(known):
        keys = (keys << 9) | padded[i:i + count]
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty(count, np.int64)
        ranks[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        if ranks[order[-1]] == count or known >= count:
            return order
        later = np.zeros(count, np.int64)
        later[:-known] = ranks[known:]
        keys = (ranks << 32) | later
        known *= 2


def _match_lengths(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from positions ``a`` and ``b`` on."""
    text = np.append(text, [-1])  # differs from every symbol
    length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    end = len(text) - 1
    while len(open_):
        x, y = a[open_] + length[open_], b[open_] + length[open_]
        same = (text[np.minimum(x, end)] == text[np.minimum(y, end)]) & (x < end) & (y < end)
        open_ = open_[same]
        length[open_] += 1
    return length


def matching_statistics(text: np.ndarray) -> np.ndarray:
    """For every position the length of the longest match that starts elsewhere."""
    order = suffix_order(text)
    transform = text[order - 1]
    run_end = transform[1:] != transform[:-1]
    best = np.zeros(len(text), np.int64)
    for own, other in ((order[1:], order[:-1]), (order[:-1], order[1:])):
        sampled = np.full(len(text), -1, np.int64)
        at = own[run_end | (own == 0) | (other == 0)]
        sampled[at] = _match_lengths(text, at, other[run_end | (own == 0) | (other == 0)])
        last = np.maximum.accumulate(np.where(sampled >= 0, np.arange(len(text)), 0))
        best = np.maximum(best, sampled[last] - (np.arange(len(text)) - last))
    return best


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the segments of a batch of names; rows come sorted by name."""
    def groups() -> Iterator[list[dict]]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > BATCH and row["name"] != held[-1]["name"]:
                    yield held
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield held

    for held in groups():
        text = np.frombuffer(b"".join(r["bytes"] + b"\0" for r in held), np.uint8).astype(np.int16) + 1
        ends = np.cumsum([len(r["bytes"]) + 1 for r in held])
        text[ends - 1] = 0
        repeated = matching_statistics(text) >= LENGTH
        spans = []
        for row, end in zip(held, ends):
            if row["copies"] == 1:
                first = end - 1 - len(row["bytes"])
                spans += [(row["key"], row["start"] + a, row["start"] + b)
                          for a, b in covered(repeated[first:first + row["windows"]])]
        yield _span_batch(spans)


def covered(starts: np.ndarray) -> list[tuple[int, int]]:
    """Spans covered by the windows that start at the marked places."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], starts.astype(np.int8), [0]])))
    return [(int(a), int(b) + LENGTH - 1) for a, b in zip(edges[::2], edges[1::2])]


def _span_batch(spans: list[tuple]) -> pa.RecordBatch:
    keys, starts, stops = zip(*spans) if spans else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(starts, pa.int32()),
                                       pa.array(stops, pa.int32())], names=["key", "start", "stop"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every single window of a segment."""
    hasher = Hasher()
    for batch in batches:
        for row in batch.to_pylist():
            raw = np.frombuffer(row["bytes"], np.uint8)
            one = hasher.every(hasher.sums(raw), LENGTH)
            two = hasher.every(hasher.sums(raw ^ np.uint8(0x5A)), LENGTH)
            count = len(one)
            yield pa.RecordBatch.from_arrays(
                [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array([row["key"]] * count, pa.binary()),
                 pa.array((row["start"] + np.arange(count)).astype(np.int32)),
                 pa.array(np.full(count, row["copies"], np.int64))],
                names=["one", "two", "key", "start", "copies"])


def repeated_spans(docs: DataFrame, max_segments: int = 20_000) -> DataFrame:
    """Rows (key, start, stop): bytes of a text, by its key, that repeat elsewhere."""
    texts = docs.select(text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(texts.mapInArrow(_segments, SEGMENTS))
    kinds = stored(found.groupBy("name", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "windows")).alias("first")))
    whole = (found.join(kinds.where("copies > 1").select(F.col("name").alias("n"), F.col("content").alias("c")),
                        (F.col("name") == F.col("n")) & (F.col("content") == F.col("c")))
             .select("key", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("stop")))
    several = (kinds.groupBy(F.col("name").alias("n")).agg(F.count(F.lit(1)).alias("kinds"))
               .where("kinds > 1"))
    wanted = (kinds.join(several, F.col("name") == F.col("n"))
              .groupBy(F.col("first.key").alias("k"))
              .agg(F.collect_list(F.struct("name", "copies", "kinds", "first.start", "first.windows")).alias("held")))
    pieces = stored(texts.join(wanted, F.col("key") == F.col("k")).dropDuplicates(["key"])
                    .select("key", F.encode("text", "UTF-8").alias("raw"), F.explode("held").alias("h"))
                    .select("key", "h.*", F.substring("raw", F.col("h.start") + 1,
                                                      F.col("h.windows") + LENGTH - 1).alias("bytes")))
    indexed = (pieces.where(F.col("kinds") <= max_segments).repartition("name").sortWithinPartitions("name")
               .mapInArrow(_index, SPANS))
    windows = (pieces.where(F.col("kinds") > max_segments).select("key", "start", "copies", "bytes")
               .mapInArrow(_windows, "one bigint, two bigint, key binary, start int, copies bigint"))
    twice = (windows.groupBy(F.col("one").alias("o"), F.col("two").alias("t"))
             .agg(F.count(F.lit(1)).alias("times")).where("times > 1"))
    counted = (windows.where("copies = 1").join(twice, (F.col("one") == F.col("o")) & (F.col("two") == F.col("t")))
               .select("key", "start", (F.col("start") + LENGTH).alias("stop")))
    return whole.unionAll(indexed).unionAll(counted)


def remove_repeats(docs: DataFrame, max_segments: int = 20_000) -> DataFrame:
    """Per distinct text: its key, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept``, the bytes left."""
    spans = (repeated_spans(docs, max_segments).groupBy(F.col("key").alias("k"))
             .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    texts = (docs.select(text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
             .dropDuplicates(["key"]).join(spans, F.col("key") == F.col("k"), "left").select("key", "text", "spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                raw, at, kept, runs = text.as_py(), 0, [], 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                    if start > at or not runs:
                        kept.append(raw[at:start])
                        runs += 1
                    at = max(at, stop)
                left = b"".join([*kept, raw[at:]])
                rows.append((len(raw), len(raw) - len(left), runs, left))
            total, removed, runs, left = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(left, pa.binary())],
                names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(cut, "key binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def run_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that repeat elsewhere."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    cut = remove_repeats(docs).select(F.col("key").alias("k"), "n_bytes", "n_removed", "n_spans",
                                      F.sha2("kept", 256).alias("kept_sha256"))
    return (docs.select("doc_id", text_key(F.col("text")).alias("key")).join(cut, F.col("key") == F.col("k"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))
