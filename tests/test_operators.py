"""Operators against brute-force versions on small rows that include odd cases:
a hot key spread over many time buckets, equal timestamps, gaps across bucket
boundaries, NULL keys and days."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from scoreline.operators.asof import asof_latest
from scoreline.operators.ranking import competition_rank
from scoreline.operators.sessions import sessionize, value_runs

DAY = 86_400_000


def _events(seed=3):
    rnd = random.Random(seed)
    rows = []
    for user in [1, 2, 3]:
        t = 1_550_000_000_000
        for _ in range(300 if user == 1 else 40):  # user 1 is the hot key
            t += rnd.choice([0, 1000, 60_000, 1_700_000, 1_900_000, DAY // 2, 2 * DAY])
            rows.append((user, t, rnd.choice(["free", "paid"])))
    rows.append((None, 1_550_000_000_000, "free"))
    return rows


def test_sessionize_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "userid long, ts long, level string")
    got = {(r["userid"], r["ts"], r["session_start"]) for r in
           sessionize(df, "userid", "ts", 1_800_000, bucket_ms=DAY).collect()}
    want = set()
    by_user = defaultdict(list)
    for u, t, _ in rows:
        if u is not None:
            by_user[u].append(t)
    for u, ts in by_user.items():
        start, prev = None, None
        for t in sorted(ts):
            if prev is None or t - prev > 1_800_000:
                start = t
            want.add((u, t, start))
            prev = t
    assert got == want


def test_value_runs_match_brute_force(spark):
    rows = _events(5)
    df = spark.createDataFrame(rows, "userid long, ts long, level string")
    got = {tuple(r) for r in value_runs(df, "userid", "ts", "level", bucket_ms=DAY).collect()}
    want = set()
    by_user = defaultdict(list)
    for u, t, lv in rows:
        if u is not None:
            by_user[u].append((t, lv))
    for u, evs in by_user.items():
        evs.sort()
        starts = []
        for t, lv in evs:
            if not starts or starts[-1][1] != lv:
                starts.append((t, lv))
        for i, (t, lv) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            want.add((u, lv, t, nxt))
    assert got == want


def test_asof_latest_matches_brute_force(spark):
    rnd = random.Random(11)
    snaps = [(k, rnd.randint(0, 3000), i) for i in range(400) for k in [rnd.choice([1, 2, 3])]]
    snaps.append((4, None, 999))
    lefts = [(n, rnd.choice([1, 2, 3, 4, 5]), rnd.choice([None] + list(range(0, 3500))))
             for n in range(300)]
    sdf = spark.createDataFrame(snaps, "k long, d int, sid long").withColumn(
        "day", F.date_add(F.lit("2000-01-01").cast("date"), F.col("d")))
    ldf = spark.createDataFrame(lefts, "n long, k long, d int").withColumn(
        "day", F.date_add(F.lit("2000-01-01").cast("date"), F.col("d")))
    out = asof_latest(ldf, sdf, "k", F.col("day"), F.col("day"), F.col("sid"),
                      {"found": F.col("sid")}, bucket_days=200)
    got = {r["n"]: r["found"] for r in out.collect()}
    for n, k, d in lefts:
        cands = [(sd, sid) for sk, sd, sid in snaps if sk == k and sd is not None
                 and d is not None and sd <= d]
        assert got[n] == (max(cands)[1] if cands else None), n


def test_competition_rank_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 3), ("e", None)],
                               "k string, s long")
    got = {r["k"]: r["rank"] for r in competition_rank(df, "s", 3).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}
