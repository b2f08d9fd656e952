"""Songs heard together and misnamed songs, on small made-up logs."""

import random

from pyspark.sql import functions as F

from scoreline.operators.alike import alike_pairs
from scoreline.plans import songs

EVENTS = "page string, song string, artist string, length double, sessionid long"
SONGS = "song_id string, artist_id string, title string, artist_name string, duration double"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a, b):
    return 5 * distance(a, b) <= max(len(a), len(b))


def misspelt(pick, text, edits):
    for _ in range(edits):
        at = pick.randrange(len(text) + 1)
        text = text[:at] + pick.choice(["", "e", "ñ", "q"]) + text[at + pick.randrange(2):]
    return text


def test_alike_texts_against_all_pairs(spark):
    pick = random.Random(3)
    known = {"".join(pick.choices("aabe ñ", k=pick.randrange(1, 24))) for _ in range(250)} | {"a" * n for n in range(1, 30)}
    wanted = {misspelt(pick, text, pick.randrange(5)) for text in known} - {""}
    got = alike_pairs(*(spark.createDataFrame([(t,) for t in texts], "text string") for texts in (wanted, known)))
    want = {(a, b, distance(a, b)) for a in wanted for b in known if near(a, b)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) > 300 and set(rows) == want


def test_misnamed_songs_find_what_they_meant(spark):
    catalogue = [("S1", "A1", "Blue Morning", "The Larks", 200.0), ("S1", "A1", "Blue  Mornings", "The Larks", 201.0),
                 ("S2", "A1", "Blue Evening", "The Larks", 100.0), ("S3", "A2", "Blue Morning", "Someone Else", 100.0),
                 ("S4", "A3", "Él", "Ab", 9.0), (None, "A3", "Él", "Ab", 9.0)]
    log = [("blue morning ", "the larks", 200.0)] * 2 + [("Blue Morning", "The Lark", 200.0), ("Blue Morning", "The Larks", 200.0),
           ("Blue Morning", "The Larks", 90.0), ("él", "AB", 1.0), ("el", "AB", 1.0), (None, "The Larks", 1.0)]
    events = spark.createDataFrame([("NextSong", *row, 1) for row in log] + [("Home", "él", "AB", 1.0, 1)], EVENTS)
    got = songs.song_match_candidates(events, spark.createDataFrame(catalogue, SONGS))
    assert {tuple(r) for r in got.collect()} == {
        ("blue morning ", "the larks", "S1", 0, 2), ("Blue Morning", "The Lark", "S1", 1, 1),
        ("Blue Morning", "The Larks", "S1", 0, 1), ("él", "AB", "S4", 0, 1)}


def test_songs_of_long_sessions_are_paired_in_parts(spark, monkeypatch):
    pick = random.Random(1)
    heard = {(s, f"S{pick.randrange(40):02}") for s in range(12) for _ in range(2 + 40 * (s == 0))}
    fact = spark.createDataFrame([(s, song) for s, song in heard for _ in range(2)], "sessionid long, songid string")
    fact = fact.unionByName(fact.limit(3).withColumn("songid", F.lit(None).cast("string")))
    want = []
    for a in {song for _, song in heard}:
        mine = {s for s, song in heard if song == a}
        scored = []
        for b in {song for s, song in heard if s in mine} - {a}:
            theirs = {s for s, song in heard if song == b}
            scored.append((-len(mine & theirs) / len(mine | theirs), -len(mine & theirs), b))
        want += [(a, b, -n, -share, rank) for rank, (share, n, b) in enumerate(sorted(scored)[:10], 1)]
    for part in (songs.PART, 7):
        monkeypatch.setattr(songs, "PART", part)
        assert sorted(map(tuple, songs.related_songs(fact).collect())) == sorted(want)


def test_alike_texts_are_compared_within_a_group(spark):
    # Made up: every title is spelled alike in both groups, but only one group's pairs count.
    wanted = spark.createDataFrame([("Tal Belnor (Live)", "x"), ("Ker", "y"), (None, "x")], "text string, name string")
    known = spark.createDataFrame([("Tal Bilnor (Live)", "x"), ("Tal Belnor (Live)", "y"), ("Ker", "x"), ("Ker", "y")],
                                  "text string, name string")
    got = {tuple(r) for r in alike_pairs(wanted, known, "name").collect()}
    assert got == {("x", "Tal Belnor (Live)", "Tal Bilnor (Live)", 1), ("y", "Ker", "Ker", 0)}
