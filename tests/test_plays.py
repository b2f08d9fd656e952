"""Song-play fact and dimensions on hand-made rows."""

from scoreline.plans import plays
from scoreline.schemas import STAGING_EVENTS, STAGING_SONGS


def _song(song_id, title, duration):
    d = dict.fromkeys(STAGING_SONGS.names)
    d.update(num_songs=1, artist_id="AR1", artist_name="Band X", song_id=song_id, title=title,
             duration=duration, year=2000)
    return tuple(d[n] for n in STAGING_SONGS.names)


def _event(page, ts, userid, level, sessionid, song, length):
    d = dict.fromkeys(STAGING_EVENTS.names)
    d.update(page=page, ts=ts, userid=userid, level=level, sessionid=sessionid, song=song,
             length=length, artist="Band X", auth="Logged In", iteminsession=0, method="PUT",
             status=200, firstname=f"U{userid}", lastname="L", gender="F")
    return tuple(d[n] for n in STAGING_EVENTS.names)


def test_golden_song_plays(spark):
    songs = spark.createDataFrame([_song("S1", "Song A", 200.0), _song("S2", "Song B", 180.0),
                                   _song("S3", "Song B", 180.0)], STAGING_SONGS.schema)
    events = spark.createDataFrame([
        _event("NextSong", 1541903636796, 1, "free", 7, "Song A", 200.0),
        _event("NextSong", 1546214400000, 1, "paid", 8, "Song B", 180.0),
        _event("NextSong", 1546214401999, 2, "free", 9, "Song A", 201.0),
        _event("Home", 1546214402000, 3, "free", 10, None, None),
    ], STAGING_EVENTS.schema)
    fact = plays.songplays_fact(events, songs).collect()
    got = sorted((r["playid"], str(r["start_time"]), r["songid"]) for r in fact)
    assert got == sorted([
        ("3f5db8d5fb51ac894dc6b3d36df6a28f", "2018-11-11 02:33:56", "S1"),
        ("a330708155f766a910da22be6b33890c", "2018-12-31 00:00:00", "S2"),
        ("a330708155f766a910da22be6b33890c", "2018-12-31 00:00:00", "S3"),
        ("c42a7b873e0a3f05d6f96a7e0c85e934", "2018-12-31 00:00:01", None)])
    assert plays.users_dim(events).count() == 3
    assert plays.songs_dim(songs).count() == 3
    assert plays.artists_dim(songs).count() == 1
    assert plays.time_dim(plays.songplays_fact(events, songs)).count() == 4


def test_half_second_rounding_joins(spark):
    songs = spark.createDataFrame([_song("S1", "Song A", 199.7)], STAGING_SONGS.schema)
    events = spark.createDataFrame([_event("NextSong", 1, 1, "free", 1, "Song A", 200.2)],
                                   STAGING_EVENTS.schema)
    assert plays.songplays_fact(events, songs).first()["songid"] == "S1"


def test_null_session_fails_the_fact(spark):
    import pytest
    songs = spark.createDataFrame([_song("S1", "Song A", 200.0)], STAGING_SONGS.schema)
    events = spark.createDataFrame([_event("NextSong", 1, 1, "free", None, "Song A", 200.0)],
                                   STAGING_EVENTS.schema)
    with pytest.raises(Exception):
        plays.songplays_fact(events, songs).collect()


def test_session_funnel_edges(spark):
    from scoreline.plans.listening import session_funnel
    events = spark.createDataFrame([
        # Session 1: two pages, then a play; a page at the play's own ts is not before it.
        _event("Home", 100, 1, "free", 1, None, None),
        _event("Home", 150, 1, "free", 1, None, None),
        _event("Settings", 160, 1, "free", 1, None, None),
        _event("NextSong", 200, 1, "free", 1, "Song A", 200.0),
        _event("About", 200, 1, "free", 1, None, None),
        _event("NextSong", 300, 1, "free", 1, "Song A", 200.0),
        # Session 2: no plays at all, one event without a page.
        _event("Home", 10, 2, "free", 2, None, None),
        _event(None, 20, 2, "free", 2, None, None),
        # Session 3: starts with a play.
        _event("NextSong", 5, 3, "paid", 3, "Song A", 200.0),
        _event("Home", 6, 3, "paid", 3, None, None),
        # No session id: grouped on its own.
        _event("Help", 1, None, None, None, None, None),
        _event("NextSong", 2, None, None, None, "Song A", 200.0),
    ], STAGING_EVENTS.schema)
    got = {r["sessionid"]: (r["events"], r["first_play_ts"], r["events_before_first_play"],
                            r["pages_before_first_play"])
           for r in session_funnel(events).collect()}
    assert got == {1: (6, 200, 3, ["Home", "Settings"]), 2: (2, None, 2, ["Home"]),
                   3: (2, 5, 0, []), None: (2, 2, 1, ["Help"])}


def test_weekly_retention_week_edges(spark):
    from scoreline.plans.listening import weekly_retention
    sun = 1551657599000   # 2019-03-03 23:59:59 UTC, a Sunday
    mon = 1551657600000   # 2019-03-04 00:00:00 UTC, the next Monday
    week = 7 * 86_400_000
    events = spark.createDataFrame([
        _event("NextSong", sun, 1, "free", 1, "Song A", 200.0),
        _event("NextSong", mon, 1, "free", 1, "Song A", 200.0),
        _event("NextSong", mon + 2 * week, 1, "free", 2, "Song A", 200.0),
        _event("NextSong", mon, 2, "free", 3, "Song A", 200.0),
        _event("NextSong", mon + 1, 2, "free", 3, "Song A", 200.0),
        _event("Home", sun, 3, "free", 4, None, None),
        _event("NextSong", mon, None, None, 5, "Song A", 200.0),
    ], STAGING_EVENTS.schema)
    got = sorted((str(r["cohort_week"]), r["weeks_after"], r["users"], r["cohort_users"])
                 for r in weekly_retention(events).collect())
    assert got == [("2019-02-25", 0, 1, 1), ("2019-02-25", 1, 1, 1), ("2019-02-25", 3, 1, 1),
                   ("2019-03-04", 0, 1, 1)]


def test_level_durations(spark):
    from scoreline.plans.listening import level_durations
    events = spark.createDataFrame([
        _event("Home", 100, 1, "free", 1, None, None),
        _event("NextSong", 150, 1, "free", 1, "Song A", 200.0),
        _event("Submit Upgrade", 200, 1, "paid", 1, None, None),
        _event("NextSong", 500, 1, "free", 2, "Song A", 200.0),
        _event("Home", 900, 1, "free", 2, None, None),
        # Equal ts: free sorts before paid, so the user ends on paid.
        _event("Home", 10, 2, "paid", 3, None, None),
        _event("Home", 10, 2, "free", 3, None, None),
        _event("Home", 40, 2, "paid", 3, None, None),
        _event("Home", 50, 3, None, 4, None, None),
    ], STAGING_EVENTS.schema)
    got = sorted(tuple(r) for r in level_durations(events).collect())
    assert got == [(1, "free", 2, 500, True), (1, "paid", 1, 300, False),
                   (2, "free", 1, 0, False), (2, "paid", 1, 30, True)]


def test_star_schema_audit_reports_nulls_and_repeated_keys(spark):
    from scoreline.plans.quality import audit_star_schema
    from scoreline.schemas import STAGING_EVENTS, STAGING_SONGS

    def table(spec, rows):
        return spark.createDataFrame([tuple(r.get(n) for n in spec.names) for r in rows], spec.schema)
    play = {"page": "NextSong", "sessionid": 1, "ts": 1000, "userid": 5, "level": "free"}
    events = table(STAGING_EVENTS, [play, play | {"level": "paid", "ts": 5000}, play | {"userid": None, "ts": 9000}])
    songs = table(STAGING_SONGS, [{"song_id": "a", "title": "x"}, {"song_id": "a", "title": "y", "artist_id": "b"}])
    got = {tuple(r) for r in audit_star_schema(events, songs).collect()}
    assert got == {("songplays", "not null", "userid", None, 1), ("users", "not null", "userid", None, 1),
                   ("users", "primary key", "userid", "5", 2), ("songs", "primary key", "songid", "a", 2),
                   ("artists", "not null", "artistid", None, 1)}
