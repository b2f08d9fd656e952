"""Every query with an independent DuckDB statement returns the same rows."""

import pytest

from paths import data_dir
from oracle import assert_same
from scoreline.plans import (clubs, incidents, listening, odds, players, plays, quality, scoring, songs,
                             standings, steps)
from scoreline.plans.sql import NAMES, statement

MODULES = [clubs, incidents, listening, odds, players, plays, quality, scoring, songs, standings, steps]
# Estimates are checked against their exact SQL with a tolerance elsewhere.
APPROXIMATE = {"approx_distinct_players_per_league"}


def _runner(name):
    for module in MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(set(NAMES) - APPROXIMATE))
def test_query_matches_sql(spark, name):
    folder = data_dir("sf0.01")
    assert_same(_runner(name)(spark, folder), statement(name), folder)
