"""Removing runs of lines that repeat across documents.

Documents are cut into chunks of lines where a rolling hash of the last two lines hits
a fixed pattern. The cuts depend on nearby lines only, so a passage copied into another
document is cut alike there, wherever it stands. The lines at a passage's edges, and
short passages, hold no whole chunk; they are found by every two written lines that
follow each other. Of every chunk or pair that occurs again, the first occurrence
(smallest doc_id, then position) counts as the source of the others. Those that continue
each other from the same source are joined into runs, which go after their characters
were compared with the source. So any passage of two or more lines that stands in an
earlier place is removed, and the first occurrence of every line stays.

Defined results: a NULL text has no lines and stays NULL; blank lines do not make a
passage repeat; two lines that repeat only by overlapping themselves stay; rows that
repeat a doc_id and its text are one document, so each keeps what the other keeps;
documents without a doc_id come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.inputs import carrying, read, stored

PASSAGES = "key binary, doc_id {id}, start int, stop int, content binary"
RUNS = "key binary, start int, stop int, source binary, source_start int"


def line_chunks(text: str, mean_lines: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and content hash of every chunk with two or more written lines."""
    start = at = written = 0
    before, content = 0, xxhash.xxh3_128()
    lines = text.split("\n")
    for number, line in enumerate(lines):
        raw = line.encode()
        content.update(raw + b"\n")
        mark = xxhash.xxh3_64_intdigest(raw)
        written += not line.isspace() and line != ""
        at += len(line) + 1
        # The rolling hash over two lines: the older one is shifted, then dropped. A chunk
        # has two written lines at least; copies fall into step again at the next common cut.
        rolled = (before * 0x9E3779B97F4A7C15 + mark) & 0xFFFFFFFFFFFFFFFF
        if (written > 1 and (rolled >> 32) % (mean_lines - 1) == 0) or number == len(lines) - 1:
            if written > 1:
                yield start, at - 1, content.digest()
            start, written, content = at, 0, xxhash.xxh3_128()
        before = mark


def line_pairs(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and content hash of every two written lines that follow each other."""
    at, before = 0, None
    for line in text.split("\n"):
        if line and not line.isspace():
            stop = at + len(line)
            if before is not None:
                yield before, stop, xxhash.xxh3_128_digest(text[before:stop].encode())
            before = at
        at += len(line) + 1


def join_runs(passages: list[dict]) -> list[list]:
    """Start, end, source and start in the source of the runs that ``passages`` make up."""
    runs: list[list] = []
    covered = -1
    for p in sorted(passages, key=lambda p: (p["start"], -p["stop"])):
        if p["stop"] <= covered:
            continue
        covered = p["stop"]
        if runs:
            start, stop, source, source_start = runs[-1]
            if (p["start"] <= stop + 1 and p["source"] == source
                    and p["source_start"] - p["start"] == source_start - start):
                runs[-1][1] = covered
                continue
        runs.append([p["start"], covered, p["source"], p["source_start"]])
    return runs


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(key, *run) for key, found in zip(*(c.to_pylist() for c in batch.columns))
                for run in join_runs(found)]
        columns = zip(*rows) if rows else ((),) * 5
        types = (pa.binary(), pa.int32(), pa.int32(), pa.binary(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["key", "start", "stop", "source", "source_start"])


def cut(text: str, spans: list[dict]) -> tuple[str, int]:
    """``text`` without the spans whose characters are as expected, and the lines removed."""
    kept, at, lines = [], 0, 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["stop"] >= at and text[span["start"]:span["stop"]] == span["same"]:
            start = max(at, span["start"])  # spans may share lines
            kept.append(text[at:start])
            at = span["stop"] + 1
            lines += text.count("\n", start, span["stop"]) + 1
    kept.append(text[at:])
    left = "".join(kept)
    return (left[:-1] if at > len(text) and left.endswith("\n") else left), lines


def remove_repeated_lines(docs: DataFrame, mean_lines: int = 3) -> DataFrame:
    """``docs`` with repeated passages of lines cut from the text, and the number of
    lines before (``n_lines``) and removed (``n_removed``)."""
    return carrying(docs, ("doc_id", "text"), ("n_lines", "n_removed"), lambda df: _without_repeats(df, mean_lines))


def _without_repeats(docs: DataFrame, mean_lines: int) -> DataFrame:
    names = docs.columns
    key = F.unhex(F.md5(F.concat_ws("|", F.col("doc_id").cast("string"), "text"))).alias("_key")
    id_type = docs.schema["doc_id"].dataType

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                for one in chain(line_chunks(text or "", mean_lines), line_pairs(text or "")):
                    rows.append(row)
                    found.append(one)
            starts, stops, contents = zip(*found) if found else ((), (), ())
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(starts, pa.int32()),
                 pa.array(stops, pa.int32()), pa.array(contents, pa.binary())],
                names=["key", "doc_id", "start", "stop", "content"])

    passages = docs.select(key, "doc_id", "text").mapInArrow(find, PASSAGES.format(id=id_type.simpleString()))
    place = F.struct("doc_id", "key", "start", "stop")
    repeated = (passages.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first <> last").select(F.col("content").alias("repeated"), "first"))
    others = (passages.join(repeated, F.col("content") == F.col("repeated"))
              .where((F.col("key") != F.col("first.key")) | (F.col("start") > F.col("first.stop")))
              .select("key", F.struct("start", "stop", F.col("first.key").alias("source"),
                                      F.col("first.start").alias("source_start")).alias("found")))
    runs = stored(others.groupBy("key").agg(F.collect_set("found")).mapInArrow(_runs, RUNS))
    # One row per document with the runs of which it is the source.
    size = (F.col("stop") - F.col("start")).alias("size")
    sources = (runs.select("source", "source_start", size).distinct()
               .groupBy("source").agg(F.collect_list(F.struct("source_start", "size")).alias("held")))
    texts = docs.select(key, *names)
    kept_texts = (texts.select("_key", "text").join(sources, F.col("_key") == F.col("source"))
                  .dropDuplicates(["_key"])
                  .select("source", "text", F.explode("held").alias("c"))
                  .select("source", "c.*", F.substring("text", F.col("c.source_start") + 1, F.col("c.size")).alias("same")))
    spans = (runs.withColumn("size", size).join(kept_texts, ["source", "source_start", "size"])
             .groupBy("key").agg(F.collect_list(F.struct("start", "stop", "same")).alias("_spans")))
    marked = texts.join(spans, F.col("_key") == F.col("key"), "left").select(*names, "_spans")
    schema = docs.schema.add("n_lines", "long").add("n_removed", "long")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            texts = columns["text"].to_pylist()
            totals = [0 if t is None else t.count("\n") + 1 for t in texts]
            removed = [0] * len(texts)
            for i, spans in enumerate(columns["_spans"]):
                if spans.is_valid:
                    texts[i], removed[i] = cut(texts[i], spans.as_py())
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [columns[n] for n in names] + [pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=[*names, "n_lines", "n_removed"])

    return marked.mapInArrow(rewrite, schema)


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document holds."""
    return remove_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
