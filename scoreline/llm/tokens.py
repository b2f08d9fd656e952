"""Exact token counts of whole documents, with bounded memory for huge ones.

A document longer than ``chunk_chars`` is encoded in overlapping chunks. Two
neighbours are spliced inside their overlap, at a boundary that is proven stable:
the white space before a word of which both chunks hold the whole text, and from
which on both read the same words with the same offsets and token counts. If an overlap holds
no such boundary (one unbroken run of characters), it is widened until it does.

The tokenizer must drop white space between words, so that no token and no
normalisation step reaches across a blank; a word's tokens then never depend on its
neighbours, and the counts of words already seen are kept per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreline.llm.inputs import read, without

# Blanks that every tokenizer treats as white space; rarer ones stay inside a word
# and are left to the tokenizer.
BLANKS = re.compile(r"[ \t\n\r]+")


class WordCounter:
    """Tokens per word, by the tokenizer library, kept for words seen before."""

    def __init__(self, tokenizer_json: str, max_words: int = 500_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_words = max_words
        self.known: dict[str, int] = {"": 0}

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.max_words:
            self.known = {"": 0}
            new = list(words)
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded)))

    def count(self, words: list[str]) -> int:
        return sum(map(self.known.__getitem__, words))

    def encode(self, chunk: str) -> tuple[list[int], list[int], list[int]]:
        """Start, end and token count of every word of ``chunk``."""
        words = BLANKS.split(chunk)
        self.learn(set(words))
        spans = [(m.start(), m.end()) for m in re.finditer(r"[^ \t\n\r]+", chunk)]
        counts = [self.known[w] for w in words if w]
        return [s for s, _ in spans], [e for _, e in spans], counts


def count_long(counter: WordCounter, text: str, chunk_chars: int, overlap: int) -> int:
    """Tokens of ``text``, encoded in overlapping chunks and spliced between them."""
    total, done, size = 0, 0, chunk_chars
    # ``done`` is the offset up to which tokens are counted, always a stable boundary.
    while done < len(text):
        end = min(len(text), done + size)
        starts, ends, counts = counter.encode(text[done:end])
        if end == len(text):
            return total + sum(counts)
        splice = _splice(counter, text, done, end, overlap, starts, ends, counts)
        if splice is None:
            size *= 2  # no stable boundary in the overlap: widen and encode again
            continue
        words_before, done = splice
        total += sum(counts[:words_before])
        size = chunk_chars
    return total


def _splice(counter: WordCounter, text: str, done: int, end: int, overlap: int,
            starts: list[int], ends: list[int], counts: list[int]) -> tuple[int, int] | None:
    """Where the next chunk takes over: words counted so far and the text offset."""
    width = overlap
    while width < end - done:
        begin = end - width
        n_starts, n_ends, n_counts = counter.encode(text[begin:end])
        # Left out: the first word, which may have begun earlier, and the last, which may go on.
        right = [(begin + s, begin + e, c) for s, e, c in zip(n_starts, n_ends, n_counts)][1:-1]
        k = len(starts) - 1 - len(right)
        left = [(done + s, done + e, c)
                for s, e, c in zip(starts[k:-1], ends[k:-1], counts[k:-1])]
        if right and left == right:
            return k, right[0][0]
        width *= 2
    return None


def count_tokens(docs: DataFrame, tokenizer_json: str, chunk_chars: int = 1_000_000,
                 overlap: int = 1_000, limit: int = 2048) -> DataFrame:
    """``docs`` without its text, with ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_json`` is the content of a tokenizer file. Nothing is added,
    truncated or padded; special strings inside a text count as the library's default
    has them. A NULL or empty text has no tokens, every row is counted by itself.
    """
    kept = without(docs, "text", "n_bytes", "n_tokens", "over_limit")
    names = kept.columns
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file
    schema = kept.schema.add("n_bytes", "long").add("n_tokens", "long").add("over_limit", "boolean")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(shared.value)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            texts = ["" if t is None else t for t in column.to_pylist()]
            split = [BLANKS.sub(" ", t).split(" ") if len(t) <= chunk_chars else None for t in texts]
            # Learnt in groups below the table's bound, so that no group is dropped before use.
            totals, first = [0] * len(texts), 0
            sizes = list(accumulate(len(s) if s else 0 for s in split))
            while first < len(texts):
                last, base = first + 1, sizes[first - 1] if first else 0
                while last < len(texts) and sizes[last] - base <= counter.max_words // 2:
                    last += 1
                counter.learn(set().union(*(s for s in split[first:last] if s)))
                for i in range(first, last):
                    if split[i]:
                        totals[i] = counter.count(split[i])
                first = last
            for i, s in enumerate(split):
                if s is None:
                    totals[i] = count_long(counter, texts[i], chunk_chars, overlap)
            sizes = column.cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(n)) for n in names] + [
                    pa.array([len(b or b"") for b in sizes], pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array([t > limit for t in totals], pa.bool_())],
                names=[*names, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(*[docs[n] for n in names], docs["text"]).mapInArrow(count, schema)


def run_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokens of every document for the lower-casing word vocabulary.

    The vocabulary file is read by the driver from ``tokenizer_folder`` (by default
    the folder named by the environment variable TOKENIZER_DIR).
    """
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as fh:
        return count_tokens(read(spark, folder, "documents").select("doc_id", "text"), fh.read())
