"""Sessions kept current on a stream of made-up events, against the batch report."""

import random

from scoreline.plans.listening import user_sessions
from scoreline.streaming.sessions import SLOTS, current_sessions, start_session_stream

MINUTE = 60_000
EVENTS = "userid bigint, ts bigint, page string, song string"


def test_late_and_repeated_events_revise_sessions_across_a_restart(spark, scratch_dir):
    pick = random.Random(5)
    events = [(pick.choice([1, 1, 1, 2, 3, None]), pick.randrange(4 * 24 * 60) * MINUTE - 24 * 60 * MINUTE,
               pick.choice(["NextSong", "Home"]), pick.choice(["a", None])) for _ in range(900)]
    events += [(4, 0, "Home", None), (4, 60 * MINUTE, "Home", None), (5, 0, "Home", None), (5, 30 * MINUTE + 1, "Home", None)]
    events += pick.sample(events, 100)
    pick.shuffle(events)
    events.append((4, 30 * MINUTE, "NextSong", "a"))  # joins two sessions
    folders = [f"{scratch_dir}/{name}" for name in ("events", "runs", "checkpoint")]
    stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1)
    taken = []
    for part in (events[:300], events[300:700], events[700:]):
        for half in (part[::2], part[1::2]):
            spark.createDataFrame(half, EVENTS).coalesce(1).write.mode("append").parquet(folders[0])
        taken += part
        query = start_session_stream(stream.parquet(folders[0]), *folders[1:])
        query.processAllAvailable()
        got = sorted(map(tuple, current_sessions(spark, folders[1]).collect()))
        query.stop()
        assert got == sorted(map(tuple, user_sessions(spark.createDataFrame(taken, EVENTS)).collect()))
    assert (4, 0, 60 * MINUTE, 3, 1) in got


def test_many_users_share_few_groups_of_state(spark, scratch_dir):
    folders = [f"{scratch_dir}/{name}" for name in ("many_events", "many_runs", "many_checkpoint")]
    events = spark.range(2000).selectExpr("id % 1000 userid", "id * 1000 ts", "'Home' page", "'a' song")
    events.union(events).write.parquet(folders[0])
    query = start_session_stream(spark.readStream.schema(EVENTS).parquet(folders[0]), *folders[1:])
    query.processAllAvailable()
    state = query.lastProgress["stateOperators"]
    query.stop()
    assert 0 < sum(operator["numRowsTotal"] for operator in state) <= SLOTS
    want = user_sessions(events)
    assert sorted(map(tuple, current_sessions(spark, folders[1]).collect())) == sorted(map(tuple, want.collect()))
