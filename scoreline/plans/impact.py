"""Which players lift their side, apart from their team-mates and opponents."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.ranking import numbered
from scoreline.schemas import SIDES, SLOTS
from scoreline.session import ensure_checkpoint_dir
from scoreline.sources.tables import read_table


def player_impact(matches: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Per starter: matches, and the share in the goal difference of a match.

    A ridge regression explains the goal difference by the home advantage and the players,
    1 for each slot at home and -1 away; ``penalty`` weighs their squares. Matches without
    a goal count or with an unknown starter are left out; repeated rows count as often as
    they occur. A player's figure is one number of the model, so the driver holds one number
    per player, never the matches.
    """
    c = F.col
    ensure_checkpoint_dir(matches.sparkSession)
    slots = {side: [f"{side}_player_{n}" for n in SLOTS] for side in SIDES}
    goals = [f"{side}_team_goal" for side in SIDES]
    # Ids can repeat, so each row gets a number; the checkpoint keeps it.
    counted = (matches.select(*goals, *slots["home"], *slots["away"]).dropna().select(
        F.monotonically_increasing_id().alias("match"), (c(goals[0]) - c(goals[1])).cast("double").alias("difference"),
        F.array(*slots["home"]).alias("home"), F.array(*slots["away"]).alias("away")).checkpoint())
    starters = (counted.select("match", F.explode("home").alias("player_api_id"), F.lit(1.0).alias("slots"))
                .unionAll(counted.select("match", F.explode("away"), F.lit(-1.0)))
                .groupBy("match", "player_api_id").agg(F.sum("slots").alias("slots")))
    played = starters.groupBy("player_api_id").agg(F.count("*").alias("matches"))
    players = numbered(played.orderBy("player_api_id"), "place")
    rows, spread = counted.agg(F.count("*"), F.stddev("difference")).first()
    if not rows or not spread:  # no matches, one, or all ended alike: nobody made a difference
        return players.select("player_api_id", "matches", F.lit(0.0).alias("impact"))

    size = players.count()
    vector = F.udf(lambda entries: Vectors.sparse(size, [(e["place"], e["slots"]) for e in entries]), VectorUDT())
    sides = (starters.join(players, "player_api_id").groupBy("match")
             .agg(F.sort_array(F.collect_list(F.struct("place", "slots"))).alias("entries")))
    features = counted.select("match", "difference").join(sides, "match").select("difference", vector("entries").alias("features"))
    # The regression takes means instead of sums, and the penalty in units of the label's spread.
    model = LinearRegression(labelCol="difference", regParam=penalty / rows * spread, elasticNetParam=0.0,
                             standardization=False, solver="l-bfgs", maxIter=1000, tol=1e-10).fit(features)
    impact = pd.DataFrame({"place": range(size), "impact": model.coefficients.toArray()})
    return (players.join(matches.sparkSession.createDataFrame(impact, "place int, impact double"), "place")
            .select("player_api_id", "matches", "impact"))


def run_player_impact(spark: SparkSession, folder: str) -> DataFrame:
    return player_impact(read_table(spark, folder, "match"))
