"""Hashes of words and five-word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from scoreline.llm.decontamination import WORD_BYTES

WORDS = 5  # words in a shingle
BLOCK = 2_000_000  # bytes hashed at once
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
NORMAL = np.frombuffer(WORD_BYTES, np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(factor: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class WordHasher:
    """Word hashes by prefix sums of a polynomial over the normalised bytes."""

    def __init__(self):
        self.up, self.down = _powers(FACTOR, BLOCK), _powers(INVERSE, BLOCK)
        self.byte = mix(np.arange(1, 257, dtype=np.uint64))

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        """Hashes of the words of one text, in order."""
        parts, at = [], 0
        while at < len(raw):
            block = NORMAL[raw[at:at + BLOCK]]
            if at + BLOCK < len(raw):  # end the block after its last whole word
                gaps = np.flatnonzero(block == 32)
                # A word longer than a block is hashed in pieces.
                block = block[:gaps[-1] + 1] if len(gaps) else block
            parts.append(self._block(block))
            at += len(block)
        return np.concatenate(parts) if parts else np.empty(0, np.uint64)

    def _block(self, text: np.ndarray) -> np.ndarray:
        inside = np.empty(len(text) + 2, np.int8)
        inside[0] = inside[-1] = 0
        np.not_equal(text, 32, out=inside[1:-1], casting="unsafe")
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.byte[text] * self.up[:len(text)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct elements of a text's weighted set of shingles.

    The n-th occurrence of a shingle is an element of its own, so shared elements over
    all elements is the weighted Jaccard similarity. A text of fewer than five words
    has one shingle, of all its words.
    """
    if not len(words):
        return words
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * FACTOR + words[i:i + count]
    ordered = np.sort(mix(total))
    fresh = np.empty(count, bool)
    fresh[0] = True
    np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
    if fresh.all():
        return ordered
    first = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
    repeat = (np.arange(count) - first).astype(np.uint64)
    return np.where(fresh, ordered, mix(ordered + repeat * INVERSE))


def raw_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every text of a column, without copying; NULL is empty."""
    column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield data[start:end]
