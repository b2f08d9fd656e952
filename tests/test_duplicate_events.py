"""Repeated events are counted without keeping whole rows."""

from explained import plan_text
from scoreline.plans.listening import duplicate_events
from scoreline.schemas import STAGING_EVENTS


def test_repeated_events_are_told_apart_by_every_column(spark):
    blank = {name: None for name in STAGING_EVENTS.names}
    # Made up: rows whose texts are alike when they are put together, and zeros of both signs.
    rows = [{"song": "a", "page": "NextSong"}, {"song": "a", "page": "NextSong"}, {"artist": "a", "page": "NextSong"},
            {"artist": "-"}, {"artist": ""}, {}, {}, {"artist": "1:a"}, {"artist": "a", "auth": "b"},
            {"artist": "a1:b"}, {"length": 0.0}, {"length": -0.0}, {"length": 0.1}]
    events = spark.createDataFrame([tuple((blank | row).values()) for row in rows], STAGING_EVENTS.schema)
    counted = duplicate_events(events)
    assert tuple(counted.first()) == (13, 10, 3, 1)
    exchanges = [line for line in plan_text(counted).splitlines() if "Exchange" in line]
    assert exchanges and not any("useragent" in line for line in exchanges)
