"""Estimates against exact answers, within each query's allowed error."""

import math
import os

from pyspark.sql import functions as F

from paths import data_dir
from oracle import duckdb_rows
from scoreline.plans import listening, players, standings
from scoreline.sources.tables import read_table

FOLDER = "sf0.01"


def _within(pairs, loose=0.05, strict=0.10, share=0.95):
    errors = [abs(est - exact) / exact for est, exact in pairs if exact]
    assert errors
    assert max(errors) <= strict
    assert sum(e <= loose for e in errors) >= share * len(errors)


def test_daily_listeners(spark):
    folder = data_dir(FOLDER)
    est = {r["day"]: (r["listeners"], r["plays"]) for r in
           listening.run_approx_daily_listeners(spark, folder).collect()}
    exact = {r["day"]: (r["users"], r["plays"]) for r in
             listening.run_daily_active_users(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(est[d][1] == exact[d][1] for d in est)
    _within([(est[d][0], exact[d][0]) for d in est])


def test_distinct_players(spark):
    folder = data_dir(FOLDER)
    sql_dir = os.path.join(os.path.dirname(standings.__file__), "sql")
    with open(os.path.join(sql_dir, "approx_distinct_players_per_league.sql")) as fh:
        exact = {(r[0], r[1]): r[2] for r in duckdb_rows(fh.read(), folder)}
    est = {(r["league_id"], r["season"]): r["players"] for r in
           players.run_approx_distinct_players_per_league(spark, folder).collect()}
    assert est.keys() == exact.keys()
    _within([(est[k], exact[k]) for k in est])


def _rank_ok(values, q, got, tolerance):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    slack = tolerance * n
    assert lo - slack <= target <= hi + slack, (q, got, lo, hi, target)


def test_session_length_quantiles(spark):
    folder = data_dir(FOLDER)
    durations = [r["duration_s"] for r in
                 listening.run_session_summary(spark, folder).select("duration_s").collect()]
    row = listening.run_approx_session_length_quantiles(spark, folder).first()
    assert row["sessions"] == len(durations)
    for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        _rank_ok(durations, q, row[col], 0.01)


def test_rating_percentiles(spark):
    folder = data_dir(FOLDER)
    attrs = read_table(spark, folder, "player_attributes").where(
        F.col("overall_rating").isNotNull()).select(
        F.substring("date", 1, 4).cast("int").alias("year"), "overall_rating").collect()
    by_year = {}
    for r in attrs:
        by_year.setdefault(r["year"], []).append(r["overall_rating"])
    for row in players.run_approx_rating_percentiles(spark, folder).collect():
        values = by_year[row["year"]]
        assert row["snapshots"] == len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            _rank_ok(values, q, row[col], 0.01)


def test_heavy_hitters(spark):
    folder = data_dir(FOLDER)
    events = read_table(spark, folder, "staging_events")
    exact = {(r["song"], r["artist"]): r["n"] for r in listening.plays(events).where(
        F.col("song").isNotNull()).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {(r["song"], r["artist"]): r["plays"] for r in
           listening.run_approx_top_songs(spark, folder).collect()}
    for key, n in exact.items():
        if n >= 0.002 * total:
            assert key in got
        if n < 0.0005 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.0005 * total
