import pytest
from pyspark.sql import functions as F

from paths import data_dir
from explained import plan_text
from oracle import assert_same
from scoreline.plans import standings
from scoreline.plans.sql import statement
from scoreline.schemas import LEAGUE, MATCH, TEAM

@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_points_table_matches_sql(spark, sf):
    df = standings.run_points_table(spark, data_dir(sf))
    assert df.columns == standings.POINTS_COLUMNS
    assert_same(df, statement("points_table"), data_dir(sf))


def _matches(spark, rows):
    """rows: (id, season, stage, date, home_id, away_id, hg, ag)."""
    base = {n: None for n in MATCH.names}
    data = []
    for r in rows:
        d = dict(base)
        d.update(dict(zip(["id", "season", "stage", "date", "home_team_api_id",
                           "away_team_api_id", "home_team_goal", "away_team_goal"], r)))
        d["league_id"] = 1
        d["country_id"] = 1
        d["match_api_id"] = r[0]
        data.append(tuple(d[n] for n in MATCH.names))
    return spark.createDataFrame(data, MATCH.schema)


def _teams(spark, names):
    return spark.createDataFrame([(i, i, None, n, n[:3]) for i, n in names], TEAM.schema)


def _league(spark):
    return spark.createDataFrame([(1, 1, "Test League")], LEAGUE.schema)


def test_golden_standings(spark):
    # Match 4 is postponed past stage 3; match 7 belongs to another season.
    m = _matches(spark, [
        (1, "2015/2016", 1, "2015-08-08 00:00:00", 1, 2, 2, 0),
        (2, "2015/2016", 1, "2015-08-08 00:00:00", 3, 4, 1, 1),
        (3, "2015/2016", 2, "2015-08-15 00:00:00", 2, 3, 3, 1),
        (4, "2015/2016", 2, "2015-08-29 00:00:00", 4, 1, 1, 0),
        (5, "2015/2016", 3, "2015-08-22 00:00:00", 1, 3, 2, 2),
        (6, "2015/2016", 3, "2015-08-22 00:00:00", 2, 4, 0, 1),
        (7, "2014/2015", 1, "2014-08-09 00:00:00", 1, 2, 5, 0),
    ])
    t = _teams(spark, [(1, "Alder"), (2, "Birch"), (3, "Cedar"), (4, "Dogwood")])
    got = standings.points_table(m, _league(spark), t).select(
        "stage", "table_position", "team_name_stats", "W", "D", "L", "GF", "GA", "GD",
        "cum_points").collect()
    want = {
        (1, 1, "Alder", 1, 0, 0, 2, 0, 2, 3), (1, 2, "Cedar", 0, 1, 0, 1, 1, 0, 1),
        (1, 2, "Dogwood", 0, 1, 0, 1, 1, 0, 1), (1, 4, "Birch", 0, 0, 1, 0, 2, -2, 0),
        (2, 1, "Dogwood", 2, 1, 0, 3, 1, 2, 7), (2, 2, "Alder", 1, 1, 1, 4, 3, 1, 4),
        (2, 3, "Birch", 1, 0, 1, 3, 3, 0, 3), (2, 4, "Cedar", 0, 1, 1, 2, 4, -2, 1),
        (3, 1, "Alder", 1, 1, 0, 4, 2, 2, 4), (3, 2, "Dogwood", 1, 1, 0, 2, 1, 1, 4),
        (3, 3, "Birch", 1, 0, 2, 3, 4, -1, 3), (3, 4, "Cedar", 0, 2, 1, 4, 6, -2, 2),
    }
    assert {tuple(r) for r in got} == want


def test_same_day_wins_accumulate_row_by_row(spark):
    m = _matches(spark, [
        (1, "2015/2016", 1, "2015-08-08 00:00:00", 1, 2, 1, 0),
        (2, "2015/2016", 1, "2015-08-08 00:00:00", 3, 1, 0, 1),
    ])
    t = _teams(spark, [(1, "Alder"), (2, "Birch"), (3, "Cedar")])
    rows = standings.points_table(m, _league(spark), t).where(
        F.col("team_name_stats") == "Alder").collect()
    assert sorted(r["cum_points"] for r in rows) == [3, 6]


def test_shared_name_both_sides_win(spark):
    m = _matches(spark, [(1, "2015/2016", 1, "2015-08-08 00:00:00", 1, 2, 2, 0)])
    t = _teams(spark, [(1, "Twin"), (2, "Twin")])
    rows = standings.points_table(m, _league(spark), t).collect()
    # One club by name: both rows are wins with the home goals, accumulated in turn.
    assert sorted((r["W"], r["L"], r["GF"], r["GA"]) for r in rows) == [(1, 0, 2, 0),
                                                                         (2, 0, 4, 0)]


@pytest.mark.parametrize("bad", [
    (1, "2015/2016", 1, "2015-08-08 00:00:00", 1, 2, None, 0),
    (1, "2015/2016", None, "2015-08-08 00:00:00", 1, 2, 1, 0),
    (1, "2015/2016", 1, "2015-13-45 00:00:00", 1, 2, 1, 0),
    (1, "2015/2016", 1, "2015-08-08 00:00:00", 1, 99, 1, 0),
])
def test_unplaceable_match_fails(spark, bad):
    t = _teams(spark, [(1, "Alder"), (2, "Birch")])
    with pytest.raises(Exception):
        standings.points_table(_matches(spark, [bad]), _league(spark), t).collect()


def test_unpadded_date_and_unknown_league(spark):
    m = _matches(spark, [(1, "2015/2016", 1, "2015-8-8 00:00:00", 1, 2, 1, 0)])
    t = _teams(spark, [(1, "Alder"), (2, "Birch")])
    empty_league = spark.createDataFrame([], LEAGUE.schema)
    rows = standings.points_table(m, empty_league, t).collect()
    assert len(rows) == 2 and all(r["league_name"] is None for r in rows)


def test_ambiguous_away_club_fails_only_when_used(spark):
    t = spark.createDataFrame([(1, 1, None, "Alder", "ALD"), (2, 2, None, "Birch", "BIR"),
                               (3, 2, None, "Birch B", "BIB"), (4, 9, None, "X", "X"),
                               (5, 9, None, "Y", "Y")], TEAM.schema)
    ok = _matches(spark, [(1, "2015/2016", 1, "2015-08-08 00:00:00", 2, 1, 1, 0)])
    rows = standings.match_extract(ok, _league(spark), t).collect()
    assert rows[0]["home_team"] == "Birch"
    bad = _matches(spark, [(1, "2015/2016", 1, "2015-08-08 00:00:00", 1, 2, 1, 0)])
    with pytest.raises(Exception):
        standings.match_extract(bad, _league(spark), t).collect()


def test_season_filter_is_pushed_to_scan(spark):
    df = standings.run_points_table(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "StringStartsWith(season,2015)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_preview_rows_order(spark):
    rows = standings.run_preview_rows(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 20
    keys = [(r["season"], r["stage"], r["table_position"], r["team_name_stats"]) for r in rows]
    assert keys == sorted(keys)


def test_home_and_away_splits_add_up_to_the_final_table(spark):
    from scoreline.plans import clubs
    from scoreline.sources.tables import read_table
    folder = data_dir("sf0.01")
    m, t = read_table(spark, folder, "match"), read_table(spark, folder, "team")
    k = ["league_id", "season", "team_api_id"]
    summed = clubs.home_away_split(m, t).groupBy(*k).agg(
        *[F.sum(c).alias(c) for c in ("played", "W", "D", "L", "GF", "GA", "points")])
    final = clubs.final_standings(m, t).select(*k, "played", "W", "D", "L", "GF", "GA",
                                               "points")
    assert summed.count() == final.count()
    assert summed.exceptAll(final).count() == 0
