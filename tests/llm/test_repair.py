"""Repaired conversations against a search through all edits. All turns are made up."""

import hashlib
import random
import re
from itertools import groupby

from scoreline.llm import repair
from scoreline.llm.repair import cheapest_edits, edit_turns, ordered_turns, repair_report

SOUND = re.compile("(s?(ua)+)?")


def search(rows, most):
    """The cheapest edits of up to ``most`` cost, by trying all."""
    found = []

    def go(row, roles, cost, audit):
        if cost > most or audit.endswith("III"):
            return
        if row == len(rows):
            if SOUND.fullmatch(roles):
                found.append((cost, audit))
        else:
            role, fault = rows[row]
            go(row + 1, roles, cost + 3, audit + "D")
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                go(row + 1, roles + role, cost + more, audit + "K")
                for new in "ua":
                    go(row + 1, roles + new, cost + 2 + more, audit + "R")
        for new in "ua":
            go(row, roles + new, cost + 2, audit + "I")

    go(0, "", 0, "")
    return min(found)[1]


def test_edits_against_a_search(monkeypatch):
    pick = random.Random(8)
    for block in (repair.BLOCK, 2):  # also with conversations longer than a block
        monkeypatch.setattr(repair, "BLOCK", block)
        for _ in range(60):
            rows = [(pick.choice("suuaaax"), pick.choice(["", "", "", "blank", "duplicate", "truncated"]))
                    for _ in range(pick.randrange(5))]
            assert cheapest_edits(rows) == search(rows, 3 * len(rows)), rows


def test_long_conversations_are_the_same_in_blocks_of_any_size(monkeypatch):
    pick = random.Random(9)
    rows = [(pick.choice("suuaa"), pick.choice(["", "", "duplicate", "truncated"])) for _ in range(700)]
    audit = cheapest_edits(rows)
    for name, value in {"BLOCK": 700, "LETTERS": 2102, "LOW": 6306}.items():
        monkeypatch.setattr(repair, name, value)
    assert cheapest_edits(rows) == audit


def test_report_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello.\n"), (1, 3, "assistant", "Hello.\n"),
            (1, 6, "user", "Bye!"), (1, 7, "user", " \t"), (2, None, None, None), (2, None, "assistant", "Well"),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "Me.")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "conv_id long, turn long, role string, text string, place string, fault int")
    got = {r.conv_id: r for r in repair_report(turns).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [got[1][n] for n in names] == [3, 1, 1, 0, 2, 8, "KKKDKDI"]
    assert [got[2][n] for n in names] == [0, 1, 0, 1, 1, 6, "DD"]
    assert [got[None][n] for n in names] == [0, 0, 0, 0, 0, 0, "KK"]
    assert got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    edits = edit_turns(ordered_turns(turns)).where("edit <> 'D'").orderBy("conv_id", "step").collect()
    repaired = {c: [f"{r.role}:{r.text}" for r in g] for c, g in groupby(edits, key=lambda r: r.conv_id)}
    assert repaired[1] == ["system:Be kind.", "user:Hi?", "assistant:Hello.\n", "user:Bye!", "assistant:"]
    for conv, texts in repaired.items():
        assert got[conv].repaired_sha256 == hashlib.sha256("\n".join(texts).encode()).hexdigest()
    assert repair_report(turns.limit(0)).count() == 0
