"""Best partners by factors, against scoring all pairs."""

import numpy as np

from scoreline.operators import best_matches as operator


def test_best_partners_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(operator, "BLOCK", 50)
    rng = np.random.default_rng(5)
    # Small whole numbers give exact products with many ties; a few partners are much longer.
    left = rng.integers(-3, 4, (120, 4)).astype(np.float32)
    right = (rng.integers(-3, 4, (400, 4)) * np.where(np.arange(400) % 40 == 7, 5, 1)[:, None]).astype(np.float32)
    known = {(r, p) for r in range(0, 120, 3) for p in range(0, 400) if (r + p) % 5 < 3} | {(0, p) for p in range(397)}
    tables = [spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(side)], "id int, features array<float>")
              for side in (left, right)]
    pairs = spark.createDataFrame(sorted(known), "row int, partner int")
    got = {}
    for r, p, score in operator.best_matches(*tables, pairs, 6).collect():
        got.setdefault(r, []).append((-score, p))
    scores = left @ right.T
    for r in range(120):
        want = sorted((-float(scores[r, p]), p) for p in range(400) if (r, p) not in known)[:6]
        assert sorted(got[r]) == want
