"""Quality laws of the learned models on held-out rows."""

import math

import pytest
from pyspark.sql import functions as F

from paths import data_dir
from scoreline.functions.scoring import result_code
from scoreline.plans import models
from scoreline.sources.tables import read_table


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_player_rating_model_beats_half_std(spark, sf):
    out = models.run_player_rating_model(spark, data_dir(sf))
    stats = out.agg(F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("rmse"),
                    F.stddev_pop("actual").alias("sd"), F.count(F.lit(1)).alias("n")).first()
    assert stats["n"] > 0
    assert stats["rmse"] <= 0.5 * stats["sd"]
    ids = {r["id"] for r in out.select("id").collect()}
    attrs = read_table(spark, data_dir(sf), "player_attributes")
    test_players = attrs.where(F.col("id").isin(list(ids))).select("player_api_id").collect()
    assert all(r["player_api_id"] % 5 == 0 for r in test_players)


def test_match_outcome_model_beats_frequencies(spark):
    folder = data_dir("sf0.01")
    matches = read_table(spark, folder, "match").where(
        F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull()).withColumn(
        "res", result_code(F.col("home_team_goal"), F.col("away_team_goal")))
    train = matches.where(F.col("season") < "2015/2016")
    freq = {r["res"]: r["n"] for r in train.groupBy("res").agg(F.count(F.lit(1)).alias("n"))
            .collect()}
    total = sum(freq.values())
    preds = models.run_match_outcome_model(spark, folder).join(
        matches.select("id", "res"), "id").collect()
    assert len(preds) == matches.where(F.col("season") == "2015/2016").count()
    loss, base = 0.0, 0.0
    for r in preds:
        p = {"H": r["p_home"], "D": r["p_draw"], "A": r["p_away"]}
        assert abs(sum(p.values()) - 1) < 1e-9 and all(0 <= v <= 1 for v in p.values())
        loss -= math.log(p[r["res"]])
        base -= math.log(freq[r["res"]] / total)
    assert loss / len(preds) < base / len(preds)


def test_player_clusters_cover_players(spark):
    out = models.run_player_clusters(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert len(rows) == len({r["player_api_id"] for r in rows})
    assert len({r["cluster"] for r in rows}) > 1
