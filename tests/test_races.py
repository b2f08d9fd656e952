"""Title odds and player impact, against every outcome and the exact solution."""

from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from paths import data_dir
from scoreline.plans import impact, races
from scoreline.schemas import MATCH, SIDES, SLOTS
from scoreline.sources.tables import read_table


def matches(spark, rows):
    """Match rows from made-up values by column name."""
    return spark.createDataFrame([tuple(row.get(name) for name in MATCH.names) for row in rows], MATCH.schema)


def match(home, away, day, goals=(None, None), **more):
    return {"league_id": 1, "season": "2015/2016", "home_team_api_id": home, "away_team_api_id": away, "date": day,
            "home_team_goal": goals[0], "away_team_goal": goals[1], **more}


def test_title_odds_against_all_outcomes(spark):
    priced = {"B365H": Decimal("1.5"), "B365D": Decimal(4), "B365A": Decimal(6)}
    left = [match(1, 2, "2016-01-02", (9, 0), **priced), match(2, 3, "2016-2-3 00:00:00"), match(3, 1, "2016-05-01", **priced)]
    rows = [match(1, 2, "2016-01-01", (1, 1)), match(2, 3, "2015-09-01", (0, 2)), match(3, 1, "2015-10-01", (None, 2)),
            match(1, 3, "unknown", (5, 0)), {**match(7, 8, "2015-08-01", (0, 0)), "league_id": 2}, *left]
    share = np.array([1 / 1.5, 1 / 4, 1 / 6])
    chances = [share / share.sum(), [1 / 3] * 3, share / share.sum()]
    want = {1: 0.0, 2: 0.0, 3: 0.0}
    for ends in product(range(3), repeat=3):
        points = {1: 1, 2: 1, 3: 3}
        for m, end in zip(left, ends):
            points[m["home_team_api_id"]] += (3, 1, 0)[end]
            points[m["away_team_api_id"]] += (0, 1, 3)[end]
        first = [club for club in points if points[club] == max(points.values())]
        for club in first:
            want[club] += np.prod([chance[end] for chance, end in zip(chances, ends)]) / len(first)
    got = {r.team_api_id: r for r in races.title_odds(matches(spark, rows)).collect()}
    assert {club: (r.points, r.matches_left) for club, r in got.items()} == {
        1: (1, 2), 2: (1, 2), 3: (3, 2), 7: (1, 0), 8: (1, 0)}
    for club, odds in {**want, 7: 0.5, 8: 0.5}.items():
        assert got[club].title_odds == pytest.approx(odds, abs=0.01)


def test_player_impact_against_the_exact_solution(spark):
    table = read_table(spark, data_dir("sf0.01"), "match")
    slots = [f"{side}_player_{n}" for side in SIDES for n in SLOTS]
    rows = table.select("home_team_goal", "away_team_goal", *slots).dropna().collect()
    players = sorted({p for row in rows for p in row[2:]})
    place = {p: i for i, p in enumerate(players)}
    design = np.zeros((len(rows), len(players) + 1))
    design[:, -1] = 1
    for i, row in enumerate(rows):
        for slot, player in enumerate(row[2:]):
            design[i, place[player]] += 1 if slot < 11 else -1
    penalty = np.diag([20.0] * len(players) + [0.0])
    want = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([row[0] - row[1] for row in rows], float))
    got = {r.player_api_id: r for r in impact.player_impact(table).collect()}
    assert sorted(got) == players
    assert max(abs(got[p].impact - want[place[p]]) for p in players) < 1e-5
    assert all(got[p].matches == np.count_nonzero([p in row[2:] for row in rows]) for p in players[:50])


def test_player_impact_without_differences(spark):
    row = match(1, 2, "2015-09-01", (2, 1), **{f"{side}_player_{n}": n + 20 * (side == "away") for side in SIDES for n in SLOTS})
    got = impact.player_impact(matches(spark, [row, row, match(1, 2, "2015-09-01", (2, 1))])).collect()
    assert len(got) == 22 and all((r.matches, r.impact) == (2, 0.0) for r in got)
    assert impact.player_impact(matches(spark, [row]).where(F.lit(False))).count() == 0
