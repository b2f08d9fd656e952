"""Song recommendations: held-out hits, and small made-up histories."""

from itertools import islice

from pyspark.sql import functions as F

from paths import data_dir
from scoreline.plans import recommendations


def test_recommended_songs_are_played_later_more_often_than_popular_ones(spark):
    folder = data_dir("sf0.01")
    history = spark.read.parquet(f"{folder}/listening_history.parquet")
    known = {r[0] for r in spark.read.parquet(f"{folder}/staging_songs.parquet").select("song_id").collect()}
    heard, later, listeners = {}, set(), {}
    for user, song, month in history.select("userid", "songid", "month").distinct().collect():
        if month >= "2019-01":
            later.add((user, song))
        else:
            heard.setdefault(user, set()).add(song)
    for songs in heard.values():
        for song in songs & known:
            listeners[song] = listeners.get(song, 0) + 1
    popular = sorted(listeners, key=lambda song: (-listeners[song], song))
    base = sum((user, song) in later for user, songs in heard.items()
               for song in islice((s for s in popular if s not in songs), 10))

    got = [tuple(r) for r in recommendations.run_song_recommendations(spark, folder).collect()]
    assert len({row[:2] for row in got}) == len(got)
    assert all(song in known - heard[user] for user, song, _ in got)
    assert sorted((user, rank) for user, _, rank in got) == sorted((user, n) for user in heard for n in range(1, 11))
    assert sum(row[:2] in later for row in got) >= 1.25 * base


def test_users_whom_the_model_knows_too_little_get_popular_songs(spark):
    # Made up: user 1 played all songs but two, user 2 only one that is gone, user 3 all.
    songs = [f"S{n:02}" for n in range(30)]
    rows = [(1, s) for s in songs[:28]] + [(2, "gone")] + [(3, s) for s in songs] + [(4, "S05"), (4, "S05"), (5, "S05")]
    history = spark.createDataFrame(rows, "userid bigint, songid string")
    catalogue = spark.createDataFrame([(s,) for s in songs] + [("S07",), (None,), ("never played",)], "song_id string")
    got = {}
    for user, song, rank in recommendations.song_recommendations(history, catalogue).orderBy("userid", "rank").collect():
        got.setdefault(user, []).append(song)
        assert rank == len(got[user])
    assert set(got[1]) == {"S28", "S29", "never played"} and got[3] == ["never played"]
    assert got[2] == ["S05", *songs[:5], *songs[6:10]]
    assert len(set(got[4])) == 10 and "S05" not in got[4]
    empty = recommendations.song_recommendations(history.where(F.lit(False)), catalogue)
    assert empty.count() == 0
