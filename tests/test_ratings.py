"""Rating solvers against plain-Python versions written from their definitions."""

from collections import defaultdict

import numpy as np
import pytest

from paths import data_dir
from scoreline.plans import ratings
from scoreline.plans.matches import valid_matches
from scoreline.sources.tables import read_table


@pytest.fixture(scope="module")
def valid(spark):
    folder = data_dir("sf0.01")
    v = valid_matches(read_table(spark, folder, "match"), read_table(spark, folder, "team"))
    rows = v.select("league_id", "season", "id", "day", "home_team_api_id", "away_team_api_id",
                    "home_team_goal", "away_team_goal").collect()
    return rows


def test_elo_matches_definition(spark, valid):
    rating, peak, played = {}, {}, defaultdict(int)
    for r in sorted(valid, key=lambda r: (r["league_id"], r["day"], r["id"])):
        lg, h_id, a_id = r["league_id"], r["home_team_api_id"], r["away_team_api_id"]
        h, a = rating.get((lg, h_id), 1500.0), rating.get((lg, a_id), 1500.0)
        s = 1.0 if r["home_team_goal"] > r["away_team_goal"] else (
            0.5 if r["home_team_goal"] == r["away_team_goal"] else 0.0)
        e = 1 / (1 + 10 ** ((a - h) / 400))
        rating[(lg, h_id)], rating[(lg, a_id)] = h + 20 * (s - e), a - 20 * (s - e)
        for key in {(lg, h_id), (lg, a_id)}:
            played[key] += 1
            peak[key] = max(peak.get(key, 1500.0), rating[key])
    got = {(r["league_id"], r["team_api_id"]): r for r in
           ratings.run_elo_ratings(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(rating)
    for key, value in rating.items():
        assert got[key]["rating"] == pytest.approx(value, abs=1e-9)
        assert got[key]["peak_rating"] == pytest.approx(peak[key], abs=1e-9)
        assert got[key]["matches"] == played[key]


def test_colley_solves_its_system(spark, valid):
    got = ratings.run_colley_ratings(spark, data_dir("sf0.01")).collect()
    groups = defaultdict(list)
    for r in valid:
        groups[(r["league_id"], r["season"])].append(r)
    for (lg, season), rows in groups.items():
        clubs = sorted({r["home_team_api_id"] for r in rows} | {r["away_team_api_id"] for r in rows})
        idx = {c: i for i, c in enumerate(clubs)}
        c = np.eye(len(clubs)) * 2
        b = np.ones(len(clubs))
        for r in rows:
            i, j = idx[r["home_team_api_id"]], idx[r["away_team_api_id"]]
            c[i, i] += 1
            c[j, j] += 1
            c[i, j] -= 1
            c[j, i] -= 1
            d = np.sign(r["home_team_goal"] - r["away_team_goal"]) / 2
            b[i] += d
            b[j] -= d
        want = np.linalg.solve(c, b)
        mine = {r["team_api_id"]: r["rating"] for r in got
                if r["league_id"] == lg and r["season"] == season}
        assert len(mine) == len(clubs)
        for club, value in zip(clubs, want):
            assert mine[club] == pytest.approx(value, abs=1e-9)
        assert np.mean(list(mine.values())) == pytest.approx(0.5, abs=1e-9)


def test_pagerank_fixed_point(spark, valid):
    got = ratings.run_team_win_pagerank(spark, data_dir("sf0.01")).collect()
    groups = defaultdict(list)
    for r in valid:
        groups[(r["league_id"], r["season"])].append(r)
    for (lg, season), rows in groups.items():
        score = {r["team_api_id"]: r["score"] for r in got
                 if r["league_id"] == lg and r["season"] == season}
        n = len(score)
        out = defaultdict(float)
        edges = defaultdict(float)
        for r in rows:
            if r["home_team_goal"] == r["away_team_goal"]:
                continue
            win, lose = ((r["home_team_api_id"], r["away_team_api_id"])
                         if r["home_team_goal"] > r["away_team_goal"]
                         else (r["away_team_api_id"], r["home_team_api_id"]))
            edges[(lose, win)] += 1
            out[lose] += 1
        dangling = sum(s for c, s in score.items() if out[c] == 0)
        for v in score:
            inflow = sum(score[u] * w / out[u] for (u, t), w in edges.items() if t == v)
            assert score[v] == pytest.approx(0.15 / n + 0.85 * (inflow + dangling / n), abs=1e-9)
        assert sum(score.values()) == pytest.approx(1.0, abs=1e-9)
