"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty or has an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Rows can be kept, given the role that
fits (cost 2) or deleted (3), and empty turns can be inserted (2). Blank and repeated rows
must go; a text that breaks off costs 1 more if it stays.

The edits of a conversation are a path through states "last role so far". A path's weight
is one whole number: its high digits are the cost, the low ones the letters of its edits
(D, I, K, R) from the first on, padded with zeros at the end. The smallest number is thus
the cheapest path and, of several, the one whose letters come first in the alphabet. Two
edits of one row that lead on from the same state have different letters, so a tie is
settled by its first letter. Long conversations are therefore worked through in blocks of
rows, from the last to the first, with the costs alone handed on, in time and memory
linear in their rows.

Defined results: NULL roles and texts are empty, so such texts are blank; rows are read in
the order of turn (NULL first), role and text; rows without a conv_id form one
conversation; only the first letter of a role counts, and a role that starts with none of
s, u and a never fits; further columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreline.llm.inputs import stored, text_key

BLANKS = " \t\n\x0b\f\r"
BLOCK = 128  # rows whose edits fit one number
LETTERS = 3 * BLOCK + 2  # up to two inserts before each row and at the end
LOW = 3 * LETTERS  # bits of the letters
CODE = {"D": 1, "I": 2, "K": 3, "R": 4}
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role that fits after each state
NAMES = {"u": "user", "a": "assistant"}
DIGEST = "cost bigint, audit string, repaired_sha256 string"


def _led_by(letter: str, extra: int, rest: int) -> int:
    """The weight of a path that starts with one more edit."""
    cost, letters = rest >> LOW, rest & (1 << LOW) - 1
    return cost + COST[letter] + extra << LOW | CODE[letter] << LOW - 3 | letters >> 3


def _with_inserts(best: dict[str, int]) -> dict[str, int]:
    for _ in range(2):
        best = {state: min(best[state], _led_by("I", 0, best[FOLLOWS[state]])) for state in best}
    return best


def _after(state: str, letter: str, role: str) -> str:
    """The state that an edit leads to, of a row with this role's initial."""
    return state if letter == "D" else role if letter == "K" else FOLLOWS[state]


def cheapest_edits(rows: list[tuple[str, str]]) -> str:
    """The letters of the cheapest edits for rows of (role's initial, fault), where the
    fault is "blank", "duplicate", "truncated" or empty."""
    never = 4 * len(rows) + 8 << LOW  # dearer than deleting all
    best = _with_inserts({"": 0, "s": never, "u": never, "a": 0})
    blocks = []
    for start in range((len(rows) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        for role, fault in reversed(rows[start:start + BLOCK]):
            now = {}
            for state, rest in best.items():
                ways = [_led_by("D", 0, rest)]
                if fault not in ("blank", "duplicate"):
                    extra = int(fault == "truncated")
                    ways.append(_led_by("R", extra, best[FOLLOWS[state]]))
                    if role == FOLLOWS[state] or role == "s" and not state:
                        ways.append(_led_by("K", extra, best[role]))
                now[state] = min(ways)
            best = _with_inserts(now)
        blocks.append(best)
        best = {state: weight >> LOW << LOW for state, weight in best.items()}
    audit, state, done = [], "", 0
    for best in reversed(blocks):
        letters = best[state] & (1 << LOW) - 1
        for place in range(LOW - 3, -1, -3):
            code = letters >> place & 7
            if not code:
                break
            letter = "DIKR"[code - 1]
            audit.append(letter)
            state = _after(state, letter, rows[done][0] if letter == "K" else "")
            done += letter != "I"
    return "".join(audit)


def _edits(rows: list[tuple[str, str]]) -> Iterator[tuple[int, int, str, int, str | None]]:
    """Step, row (from 1; an insert has that of the row it precedes), letter, cost and new
    role, if any, of each edit."""
    state, row = "", 0
    for step, letter in enumerate(cheapest_edits(rows), 1):
        role, fault = rows[row] if letter != "I" else ("", "")
        state = _after(state, letter, role)
        yield (step, row + 1, letter, COST[letter] + (fault == "truncated" and letter != "D"),
               NAMES[state] if letter in "IR" else None)
        row += letter != "I"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The rows (conv_id, place, turn, role, text) with their ``fault``, whether their turn
    is ``fresh`` (not that of the row before) and whether the role before them is ``illegal``."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    placed = stored(
        turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
        .select("*", F.row_number().over(order).alias("place"), F.lag("turn").over(order).alias("turn_before"),
                F.lag(initial).over(order).alias("role_before"))
        .withColumn("fresh", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before")))
        .withColumn("illegal", F.coalesce(~F.concat("role_before", initial).isin("su", "ua", "au"), F.lit(False)))
        .drop("turn_before", "role_before"))
    # The first of equal rows, found by grouping them, so that no conversation is held in one task.
    first = (placed.groupBy("conv_id", "role", text_key(F.col("text"))).agg(F.min("place").alias("first_place"))
             .select(F.col("conv_id").alias("first_conv"), "first_place"))
    body = F.rtrim("text", F.lit(BLANKS))
    return (placed.join(first, F.col("conv_id").eqNullSafe(F.col("first_conv"))
                        & (F.col("place") == F.col("first_place")), "left")
            .withColumn("fault", F.when(body == "", "blank").when(F.col("first_place").isNull(), "duplicate")
                        .when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
            .drop("first_conv", "first_place"))


def edit_turns(ordered: DataFrame) -> DataFrame:
    """One row per edit: conv_id, ``step``, ``edit`` (K, R, D or I), ``cost``, role and
    text. Without the rows of edit D, in the order of step, it is the repaired table.
    ``ordered`` comes from :func:`ordered_turns`."""
    schema = StructType([ordered.schema["conv_id"], *StructType.fromDDL(
        "step int, row int, edit string, cost int, new_role string").fields])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def codes():
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield from zip(*(c.to_pylist() for c in batch.columns))

        def packed(edits: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*edits), kinds)], names=schema.names)

        held = []
        for conv, rows in groupby(codes(), key=lambda r: r[0]):
            for edit in _edits([r[1:] for r in rows]):  # a letter and a word per row, never its text
                held.append((conv, *edit))
                if len(held) == 10_000:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    plans = (ordered.select("conv_id", F.substring("role", 1, 1).alias("initial"), "fault", "place")
             .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(plan, schema))
    rows = ordered.select(F.col("conv_id").alias("own_conv"), "place", "role", "text")
    return (plans.join(rows, F.col("conv_id").eqNullSafe(F.col("own_conv")) & (F.col("row") == F.col("place"))
                       & (F.col("edit") != "I"), "left")
            .select("conv_id", "step", "edit", "cost", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def _digests(edits: DataFrame) -> DataFrame:
    """Cost, letters and a digest of the repaired turns of each conversation."""
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(DIGEST).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows():
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield from zip(*(c.to_pylist() for c in batch.columns))

        done = []
        for conv, steps in groupby(rows(), key=lambda r: r[0]):
            total, audit, digest, joint = 0, [], hashlib.sha256(), ""
            for _, edit, cost, role, text in steps:
                total += cost
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
            done.append((conv, total, "".join(audit), digest.hexdigest()))
        if done:
            kinds = [kind, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=schema.names)

    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
            .select("conv_id", "edit", "cost", "role", "text").mapInArrow(run, schema))


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults (``gaps`` in the turn numbers, ``blank``, ``duplicate``
    and ``truncated`` rows, ``illegal`` role changes), the cost and letters (``audit``) of
    its repair, and a digest of the repaired turns."""
    ordered = stored(ordered_turns(turns))
    span = F.max("turn") - F.min("turn") + 1 - F.count_if("fresh")
    faults = ordered.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"))
    repaired = _digests(edit_turns(ordered)).withColumnRenamed("conv_id", "own_conv")
    return faults.join(repaired, F.col("conv_id").eqNullSafe(F.col("own_conv"))).drop("own_conv")
