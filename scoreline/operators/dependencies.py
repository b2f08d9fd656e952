"""Which sets of columns identify a row, and which columns follow from others.

A set determines a column if adding it makes no more different combinations, and is a key
if it has as many as there are different rows. So only the numbers of combinations are
needed. They are counted for all sets of one size in one aggregation, from the smallest
sizes on; sets whose number follows from what is known already are not counted.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Columns = frozenset[int]


def _counts(rows: DataFrame, sets: list[Columns]) -> dict[Columns, int]:
    """Different combinations of each set of columns, NULL being a value like others."""
    if not sets:
        return {}
    names, size = rows.columns, len(rows.columns)
    grouped = rows.groupingSets([[names[i] for i in sorted(s)] for s in sets], *names).agg(F.grouping_id().alias("left_out"))
    found = grouped.groupBy("left_out").count().collect()  # a row per set
    bits = {sum(1 << size - 1 - i for i in range(size) if i not in s): s for s in sets}
    return {bits[r.left_out]: r["count"] for r in found}


def column_dependencies(df: DataFrame) -> DataFrame:
    """Rows (kind, column_set, determines): every minimal ``key`` of the different rows of
    ``df``, and every minimal set on which another column depends (``dependency``).

    Sets are column names in table order, joined by commas. The number of sets grows
    with two to the number of columns, which should therefore be small; an empty table
    has a single combination of no columns, as if it had one row.
    """
    names = df.columns
    rows = df.toDF(*(f"c{i}" for i in range(len(names)))).distinct().persist()
    total = max(1, rows.count())
    known: dict[Columns, int] = {frozenset(): 1}
    keys: list[Columns] = [frozenset()] if total == 1 else []
    found: list[tuple[Columns, int]] = []

    def follows(columns: Columns) -> int | None:
        """The count of a set that holds a key or a column that depends on the others."""
        if any(key <= columns for key in keys):
            return total
        return next((known[columns - {c}] for left, c in found if c in columns and left <= columns - {c}), None)

    for size in range(1, len(names) + 1):
        sets = [frozenset(s) for s in combinations(range(len(names)), size)]
        counted = _counts(rows, [s for s in sets if follows(s) is None])
        known |= {s: counted.get(s, 1) if follows(s) is None else follows(s) for s in sets}
        new = [(s - {c}, c) for s in sets for c in s if known[s - {c}] == known[s]]
        found += [(left, c) for left, c in new if not any(c == d and other < left for other, d in found)]
        keys += [s for s in sets if known[s] == total and not any(key < s for key in keys)]
    rows.unpersist()

    def text(columns: Columns) -> str:
        return ",".join(names[i] for i in sorted(columns))

    result = [("key", text(s), None) for s in keys] + [("dependency", text(s), names[c]) for s, c in found]
    return df.sparkSession.createDataFrame(result, "kind string, column_set string, determines string")
