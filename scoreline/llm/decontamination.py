"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised alike: A-Z in lower case, everything between words dropped. A
benchmark item counts as found where any ``window`` consecutive words of it occur (an
item of fewer words: all of them). Each benchmark word is one symbol of the
automaton's alphabet, so a document is scanned once, whatever the number of items,
and a match gives word positions, which are mapped back to the original text.

The items are sent to every executor in blocks of at most ``block_chars`` characters. A benchmark larger
than a block is scanned for block by block.

Defined results: NULL texts have no words; items without words match nothing; rows
that share an item_id are one item, and items without an id are one item named ''.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreline.llm.inputs import read, without

# Per byte: lower case for A-Z, itself for other word bytes, blank for the rest.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
FOUND = ("n_words bigint, spans array<struct<first_word:int,last_word:int,start:int,end:int>>, "
         "items array<string>")
ADDED = ("n_words", "spans", "items")


def words_of(raw: bytes | None) -> list[bytes]:
    return raw.translate(WORD_BYTES).split() if raw else []


class Windows:
    """The automaton over all windows of some benchmark items."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        import ahocorasick
        self.symbols: dict[bytes, str] = {}
        found: dict[str, set[str]] = {}
        for item_id, raw in items:
            text = "".join(self._symbol(w) for w in words_of(raw))
            for i in range(max(1, len(text) - window + 1) if text else 0):
                found.setdefault(text[i:i + window], set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for key, ids in found.items():
            self.automaton.add_word(key, (len(key), sorted(ids)))
        self.automaton.make_automaton()
        self.any = bool(found)

    def _symbol(self, word: bytes) -> str:
        n = len(self.symbols) + 1
        return self.symbols.setdefault(word, chr(n if n < 0xD800 else n + 0x800))

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Maximal runs of hit words (first, last) and the items found."""
        runs: list[list[int]] = []
        items: set[str] = set()
        if self.any:
            text = "".join(map(self.symbols.get, words, repeat("\0")))
            for last, (length, ids) in self.automaton.iter(text):
                runs.append([last - length + 1, last])
                items.update(ids)
        return merge(runs), items


def merge(runs: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def offsets(raw: bytes, runs: list[list[int]]) -> list[dict]:
    """Each run with the characters of the original text that it covers."""
    plain, spans, at, chars, word = raw.translate(WORD_BYTES), [], 0, 0, -1
    bounds: dict[int, tuple[int, int]] = {}
    wanted = {w for run in runs for w in run}
    while wanted:
        while plain[at:at + 1] == b" ":
            at += 1
        end = plain.find(b" ", at)
        end = len(plain) if end < 0 else end
        word += 1
        if word in wanted:
            wanted.remove(word)
            bounds[word] = (at, end)
        at = end
    seen = 0
    for first, last in runs:
        start, end = bounds[first][0], bounds[last][1]
        chars += len(raw[seen:start].decode())
        length = len(raw[start:end].decode())
        spans.append({"first_word": first, "last_word": last, "start": chars, "end": chars + length})
        seen, chars = end, chars + length
    return spans


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items, in lists of at most ``block_chars`` characters (or one item)."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                            F.encode("text", "UTF-8").alias("raw")).where("raw IS NOT NULL")
    for row in rows.toLocalIterator():
        if block and size + len(row.raw) > block_chars:
            yield block
            block, size = [], 0
        block.append((row["item"], bytes(row.raw)))
        size += len(row.raw)
    yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   keep_text: bool = True, block_chars: int = 16_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (maximal runs of hit words, with their
    character offsets in the text) and ``items`` (ids found, sorted as strings)."""
    result = without(docs, *ADDED)
    blocks = list(_blocks(benchmark, block_chars)) or [[]]
    for number, block in enumerate(blocks):
        names = [c for c in result.columns if keep_text or c != "text" or number < len(blocks) - 1]
        result = _scan(result, names, docs.sparkSession.sparkContext.broadcast(block), window)
    return result


def _scan(docs: DataFrame, names: list[str], items, window: int) -> DataFrame:
    plain = [n for n in names if n not in ADDED]
    schema = docs.select(*[docs[n] for n in plain]).schema
    schema = StructType(schema.fields + StructType.fromDDL(FOUND).fields)
    span = pa.struct([(n, pa.int32()) for n in ("first_word", "last_word", "start", "end")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(items.value, window)
        for batch in batches:
            column = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            counts, spans, found = [], [], []
            for i, raw in enumerate(column["text"].cast(pa.binary())):
                raw = raw.as_py() or b""
                words = words_of(raw)
                runs, ids = windows.scan(words)
                if "items" in column:  # what earlier blocks of items found
                    ids.update(column["items"][i].as_py())
                    runs = merge(runs + [[s["first_word"], s["last_word"]] for s in column["spans"][i].as_py()])
                counts.append(len(words))
                spans.append(offsets(raw, runs) if runs else [])
                found.append(sorted(ids))
            yield pa.RecordBatch.from_arrays(
                [column[n] for n in plain] + [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)),
                                              pa.array(found, pa.list_(pa.string()))],
                names=[*plain, *ADDED])

    return docs.mapInArrow(scan, schema)


def run_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = find_benchmark(read(spark, folder, "documents").select("doc_id", "text"),
                           read(spark, folder, "benchmark"), keep_text=False)
    hit = F.aggregate("spans", F.lit(0).cast("long"),
                      lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
