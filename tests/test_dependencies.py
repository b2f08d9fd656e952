"""Keys and dependent columns against a search through all sets of columns."""

import random
from itertools import combinations

import pytest

from scoreline.operators.dependencies import column_dependencies


def search(rows, names):
    rows, want = set(rows), set()
    sets = [s for n in range(len(names) + 1) for s in combinations(range(len(names)), n)]

    def groups(s):
        return len({tuple(r[i] for i in s) for r in rows})

    for s in sets:
        smaller = [t for t in sets if set(t) < set(s)]
        if groups(s) == len(rows) and not any(groups(t) == len(rows) for t in smaller):
            want.add(("key", ",".join(names[i] for i in s), None))
        for c in set(range(len(names))) - set(s):
            if groups(s) == groups((*s, c)) and not any(groups(t) == groups((*t, c)) for t in smaller):
                want.add(("dependency", ",".join(names[i] for i in s), names[c]))
    return want


@pytest.mark.parametrize("case", range(3))
def test_dependencies_against_a_search(spark, case):
    pick, names = random.Random(case), ["id", "a", "b", "text", "fixed"]
    rows = []
    for _ in range(25):
        a = pick.choice([None, 1, 2, 3])
        rows.append((pick.randrange(8 + 40 * (case == 1)), a, pick.randrange(3), str(a) if case else pick.choice("xy"), 7))
    rows += rows[:4]
    df = spark.createDataFrame(rows, "id int, a int, b int, text string, fixed int")
    assert {tuple(r) for r in column_dependencies(df).collect()} == search(rows, names)
