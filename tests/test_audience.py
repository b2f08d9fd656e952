"""Listener sketches against exact counts, and page paths against a search."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from paths import data_dir
from scoreline.plans import audience, listening
from scoreline.sources.tables import read_table


def test_sketches_answer_every_range(spark):
    events = read_table(spark, data_dir("sf0.01"), "staging_events")
    got = audience.run_listener_sketches(spark, data_dir("sf0.01")).collect()
    day = F.to_date(F.timestamp_seconds(F.col("ts") / 1000))
    days: dict = {}
    for r in listening.plays(events).select(day.alias("day"), "userid").distinct().collect():
        days.setdefault(r.day, set()).update({r.userid} - {None})
    assert len(got) == len(days) * (len(days) + 1) // 2
    off = [abs(r.listeners / len(set().union(*(u for d, u in days.items() if r.from_day <= d <= r.to_day))) - 1) for r in got]
    assert max(off) <= 0.1 and sum(o <= 0.05 for o in off) >= 0.95 * len(off)


def test_days_of_unknown_listeners_have_none(spark):
    events = spark.createDataFrame([("NextSong", None, 0), ("NextSong", None, 86_400_000), ("NextSong", 5, 2 * 86_400_000)],
                                   "page string, userid long, ts long")
    got = audience.listeners_of_ranges(audience.daily_sketches(events)).orderBy("from_day", "to_day").collect()
    assert [r.listeners for r in got] == [0, 0, 1, 0, 1, 1]


def test_page_paths_against_a_search(spark):
    pick, rows = random.Random(6), []
    for session in range(60):
        for item in range(pick.randrange(7)):
            rows.append((session, pick.randrange(5), item, pick.choice(["Home", "Help", "About", "NextSong", "Logout"])))
    rows += rows[:30] + [(99, 1, 1, "NextSong"), (98, 1, 1, None)]
    events = spark.createDataFrame(rows, "sessionid long, ts long, iteminsession int, page string")
    sessions: dict = {}
    for session, _, _, page in sorted(r for r in set(rows) if r[3] not in (None, "NextSong")):
        sessions.setdefault(session, []).append(page)
    follow = Counter()
    for pages in sessions.values():
        follow.update({tuple(p) for n in range(1, len(pages) + 1) for p in combinations(pages, n)})
    want = {(" > ".join(p), len(p), n, n / len(sessions)) for p, n in follow.items() if 20 * n >= len(sessions)}
    assert {tuple(r) for r in audience.page_paths(events).collect()} == want
