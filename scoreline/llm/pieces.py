"""Encoding texts with a SentencePiece BPE model, exactly as its library does, and decoding them.

Merging pairs by score gives the one sequence of pieces in which every two neighbours are
compatible: merging their joined text anew gives the same two pieces. So the longest
matches of an Aho-Corasick automaton are taken from left to right; a match that is not
compatible with the piece before it gives way to a shorter one, and where none is left
the piece before is taken back. A bit per position remembers where that happened, so no
position is tried twice and the work is linear in the text.

Texts are cut into words where no piece of the vocabulary reaches across; words already
seen are looked up. A text without such places is encoded as one word.

Defined results: a NULL text is empty; an empty text has begin and end only; repeated
rows are encoded each; further columns are kept, save those named like an added one,
which give way to it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from scoreline.llm.inputs import read, without

SPACE = "▁"  # stands for a blank in pieces
KNOWN = 24_000_000  # characters of words kept per task, each word counted as 20 more


def words_of(pieces: list[str]) -> re.Pattern:
    """A pattern that cuts texts where no piece reaches across: into runs of characters that
    are neighbours in some piece or linked by such, with the blanks before them."""
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        return re.compile(".+", re.S)
    group: dict[str, set[str]] = {}
    for piece in pieces:
        letters = set(piece) - {SPACE}
        joined = letters.union(*(group[c] for c in letters if c in group))
        if any(group.get(c) != joined for c in letters):
            group.update(dict.fromkeys(joined, joined))
    runs = sorted({"".join(sorted(g)) for g in group.values()}, key=len, reverse=True)
    return re.compile("|".join([*(f"{SPACE}*[{re.escape(run)}]+" for run in runs), f"{SPACE}+", "."]), re.S)


class KnownWords(dict):
    """Ids of words, made when first asked for; forgotten when there are too many."""

    def __init__(self, ids):
        self.ids, self.room = ids, KNOWN

    def __missing__(self, word: str) -> bytes:
        self.room -= len(word) + 20
        if self.room < 0:
            self.clear()
            self.room = KNOWN
        self[word] = found = self.ids(word)
        return found


class PieceEncoder:
    """Piece ids of normalised text by backtracking over longest matches."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(map(self.library.is_unused, ids)) or self.library.unk_id() in self.bytes:
            raise ValueError("only models with a piece for every byte and without unused pieces are supported")
        plain = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i)
                                        or self.library.is_byte(i))]
        self.id = {self.library.id_to_piece(i): i for i in plain}
        self.score = {piece: self.library.get_score(i) for piece, i in self.id.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.id:
            if len(piece) > 1 and self.merge(piece) == [piece]:  # some pieces are never reached
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.words = words_of([piece for piece in self.id if len(piece) > 1])
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known = KnownWords(self.word_ids)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by the definition: the best pair merges, the first of equals."""
        parts = list(text)
        while True:
            pairs = [(-self.score[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when their joined text is merged anew."""
        pair = (left, right)
        if pair not in self.compatible:
            if len(self.compatible) >= KNOWN // 20:
                self.compatible.clear()
            self.compatible[pair] = self.merge(left + right) == [left, right]
        return self.compatible[pair]

    def split(self, word: str) -> list[str]:
        """The pieces of a word; characters outside the vocabulary are pieces of their own."""
        matches = [1] * len(word)  # bit n: n + 1 characters from here are a piece
        for last, length in self.automaton.iter(word):
            matches[last - length + 1] |= 1 << length - 1
        failed = bytearray(len(word) // 8 + 1)  # a bit per position from which no way leads on
        pieces: list[str] = []
        shorter: list[int] = []  # the matches still to try in place of each piece
        at, left = 0, matches[0]
        while at < len(word):
            while left:
                length = left.bit_length()
                left ^= 1 << length - 1
                end = at + length
                if not failed[end >> 3] >> (end & 7) & 1 and (not pieces or self.fits(pieces[-1], word[at:end])):
                    pieces.append(word[at:end])
                    shorter.append(left)
                    at = end
                    left = matches[at] if at < len(word) else 0
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(pieces.pop())
                left = shorter.pop()
        return pieces

    def word_ids(self, word: str) -> bytes:
        """Ids of a word as little-endian 32-bit integers."""
        ids: list[int] = []
        for piece in self.split(word):
            if piece in self.id:
                ids.append(self.id[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text with begin and end, as little-endian 32-bit integers."""
        # The model's own rules for blanks, compatibility forms and the blank in front.
        words = self.words.findall(self.library.normalize(text))
        ends = np.array([self.library.bos_id(), self.library.eos_id()], "<u4").tobytes()
        return b"".join([ends[:4], *map(self.known.__getitem__, words), ends[4:]])


def _with_each(df: DataFrame, model: bytes, column: str, added: str, make) -> DataFrame:
    """``df`` with ``column`` replaced by the columns ``added``, the values that
    ``make(encoder, value)`` gives for each of its values."""
    schema = StructType.fromDDL(added)
    kept = without(df, column, *schema.names)
    names, shared = kept.columns, df.sparkSession.sparkContext.broadcast(model)  # one vocabulary file
    kinds = to_arrow_schema(schema).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = zip(*(make(encoder, value.as_py()) for value in part.column(len(names))))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(values, kind) for values, kind in zip(made, kinds))],
                    names=[*names, *schema.names])

    return df.select(*[df[n] for n in names], df[column]).mapInArrow(run, StructType([*kept.schema.fields, *schema.fields]))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the piece ids of each text, begin and end included, as ``ids`` in
    place of ``text``. ``model`` is the content of a model file."""
    return _with_each(docs, model, "text", "ids array<int>",
                      lambda encoder, text: (np.frombuffer(encoder.encode(text or ""), "<i4"),))


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for, in their place."""
    return _with_each(encoded, model, "ids", "text string",
                      lambda encoder, ids: (encoder.library.decode(ids or []),))


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document, in place of its text: ``n_tokens``, a digest of the ids and one of
    the text decoded from them. They tell whether a stored encoding is still the right one."""
    def digests(encoder: PieceEncoder, text: str | None) -> tuple[int, str, str]:
        ids = encoder.encode(text or "")
        decoded = encoder.library.decode(np.frombuffer(ids, "<u4").tolist())
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    return _with_each(docs, model, "text", "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def run_piece_encoding(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of every document's pieces, for the 32,000-piece vocabulary in
    ``tokenizer_folder`` (by default the folder that TOKENIZER_DIR names)."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as fh:
        return encoding_digests(read(spark, folder, "documents").select("doc_id", "text"), fh.read())
