"""Formatting conversations as training texts with marked loss spans.

Turns are sorted within partitions and streamed through the compiled template, so a
conversation that holds a large share of all rows needs no more memory than its
longest turn; its text is returned in parts of about ``part_chars`` characters.

Control strings that occur inside a text are escaped (``<|`` becomes ``<\\|``) in a way
that ``unescape`` reverses exactly, so they can neither end a turn nor start one.

Defined results: a NULL text or role is empty; turns are read in the order of turn
(NULL first), role and text; repeated rows are repeated turns; rows without a conv_id
form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreline.llm.templates import compile_template

TEMPLATE = ("{% for m in messages %}<|im_start|>{{ m.role | escape_name }}\n"
            "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
            "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
FORMATTED = "part int, formatted string, loss array<struct<start:int,end:int>>"
DIGEST = ("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
          "formatted_chars bigint")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_name(name: str) -> str:
    return escape(name.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_name(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


def format_conversations(turns: DataFrame, template: str = TEMPLATE,
                         part_chars: int = 1_000_000) -> DataFrame:
    """Rows (conv_id, part, formatted, loss): the text of each conversation, in parts
    if it is long, and the spans of it that the model is trained to write.

    The parts of a conversation follow each other in one partition.
    """
    compile_template(template, {"escape": escape, "escape_name": escape_name})  # refuse errors early
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(FORMATTED).fields])
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict]]:
        for batch in batches:
            ids, roles, texts = (c.to_pylist() for c in batch.columns)
            for conv, role, text in zip(ids, roles, texts):
                yield conv, {"role": role or "", "text": text or ""}

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        render = compile_template(template, {"escape": escape, "escape_name": escape_name})
        for conv, group in groupby(rows(batches), key=lambda r: r[0]):
            part, pieces, loss, length = 0, [], [], 0
            for text, generated in render(message for _, message in group):
                if length and length + len(text) > part_chars:
                    yield conv, part, "".join(pieces), loss
                    part, pieces, loss, length = part + 1, [], [], 0
                if generated and text:
                    loss.append({"start": length, "end": length + len(text)})
                pieces.append(text)
                length += len(text)
            yield conv, part, "".join(pieces), loss

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def typed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal kind
            for batch in source:
                kind = batch.schema.field(0).type
                yield batch

        def packed(some: list[tuple]) -> pa.RecordBatch:
            ids, numbers, texts, loss = zip(*some)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array(numbers, pa.int32()), pa.array(texts, pa.string()),
                 pa.array(loss, spans)], names=["conv_id", "part", "formatted", "loss"])

        held, size = [], 0
        for row in parts(typed(batches)):
            held.append(row)
            size += len(row[2])
            if size > 4 * part_chars or len(held) >= 5000:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    return (turns.select("conv_id", "role", "text", "turn").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, schema))


class Digest:
    """Running digests of one conversation, read back from its formatted text."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.rest = ""

    def add(self, formatted: str, loss: list[dict]) -> None:
        self.chars += len(formatted)
        for span in loss:
            text = unescape(formatted[span["start"]:span["end"]])
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.rest += formatted
        end = 0
        for turn in TURN.finditer(self.rest):
            self.turns.update(f"{unescape_name(turn[1])}\n{unescape(turn[2])}\n".encode())
            self.n_turns, end = self.n_turns + 1, turn.end()
        self.rest = self.rest[end:]

    def row(self) -> tuple:
        if self.rest:
            raise ValueError("the formatted text does not end with a whole turn")
        return (self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: turns, trained text and length, read back from the formatted
    output, to prove that a store of formatted texts still holds every turn unchanged."""
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(DIGEST).fields])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, kind = None, None, None

        def packed(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done))
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=schema.names)

        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if state:
                        done.append((conv, *state.row()))
                    conv, state = row["conv_id"], Digest()
                state.add(row["formatted"], row["loss"])
            if done:
                yield packed(done)
        if state:
            yield packed([(conv, *state.row())])

    return format_conversations(turns).mapInArrow(digest, schema)
