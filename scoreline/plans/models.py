"""Learned models with Spark ML: overall rating from skills, match outcome from
pre-match information, and playing-style clusters.

Training and scoring are distributed Spark ML stages (feature assembly, linear
and logistic regression, k-means); only model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.dates import parse_day
from scoreline.functions.scoring import result_code
from scoreline.plans.odds import odds_long
from scoreline.plans.players import player_rating_asof_match, team_attributes_asof_match
from scoreline.schemas import SKILL_COLUMNS
from scoreline.session import ensure_checkpoint_dir
from scoreline.sources.tables import read_table


def complete_skill_rows(attrs: DataFrame) -> DataFrame:
    """Snapshots with an overall rating and all 33 skill ratings."""
    cond = F.col("overall_rating").isNotNull()
    for s in SKILL_COLUMNS:
        cond = cond & F.col(s).isNotNull()
    return attrs.where(cond)


def player_rating_model(attrs: DataFrame, holdout: int = 5) -> DataFrame:
    """Fit overall rating on the skills of players whose id is not divisible by
    ``holdout``; predict for the others (id, actual, predicted)."""
    rows = complete_skill_rows(attrs)
    is_test = (F.col("player_api_id") % holdout) == 0
    assembler = VectorAssembler(inputCols=list(SKILL_COLUMNS), outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(
        featuresCol="features", labelCol="overall_rating", predictionCol="predicted",
        regParam=0.0)]).fit(rows.where(~is_test))
    scored = model.transform(rows.where(is_test))
    return scored.select("id", F.col("overall_rating").alias("actual"),
                         F.col("predicted").cast("double"))


def pre_match_features(matches: DataFrame, attrs: DataFrame, team_attrs: DataFrame
                       ) -> DataFrame:
    """Per match: odds-implied probabilities averaged over bookmakers, match-day
    line-up strength of both sides and both sides' team style; only information
    known before kick-off."""
    c = F.col
    o = odds_long(matches, ["id"])
    total = 1 / c("h") + 1 / c("d") + 1 / c("a")
    implied = o.groupBy("id").agg(F.avg((1 / c("h")) / total).alias("q_home"),
                                  F.avg((1 / c("d")) / total).alias("q_draw"),
                                  F.avg((1 / c("a")) / total).alias("q_away"))
    strength = player_rating_asof_match(matches, attrs).groupBy("id").agg(
        F.avg(F.when(c("side") == "home", c("overall_rating"))).alias("home_rating"),
        F.avg(F.when(c("side") == "away", c("overall_rating"))).alias("away_rating"))
    style = team_attributes_asof_match(matches, team_attrs).groupBy("id").agg(
        *[F.max(F.when(c("side") == side, c(col))).cast("double").alias(f"{side}_{col}")
          for side in ("home", "away")
          for col in ("buildUpPlaySpeed", "chanceCreationShooting", "defencePressure")])
    base = matches.select("id", "season", "home_team_goal", "away_team_goal")
    return base.join(implied, "id", "left").join(strength, "id", "left").join(style, "id", "left")


FEATURES = ["q_home", "q_draw", "q_away", "home_rating", "away_rating",
            "home_buildUpPlaySpeed", "home_chanceCreationShooting", "home_defencePressure",
            "away_buildUpPlaySpeed", "away_chanceCreationShooting", "away_defencePressure"]
LABELS = {"H": 0.0, "D": 1.0, "A": 2.0}


def match_outcome_model(matches: DataFrame, attrs: DataFrame, team_attrs: DataFrame,
                        test_season: str = "2015/2016") -> DataFrame:
    """Train on seasons before ``test_season`` and give home/draw/away
    probabilities for its matches."""
    c = F.col
    feats = pre_match_features(matches, attrs, team_attrs).where(
        c("home_team_goal").isNotNull() & c("away_team_goal").isNotNull())
    label = result_code(c("home_team_goal"), c("away_team_goal"))
    mapping = F.create_map(*[x for k, v in LABELS.items() for x in (F.lit(k), F.lit(v))])
    feats = feats.withColumn("label", F.element_at(mapping, label))
    flags = [(c(f).isNull()).cast("double").alias(f"{f}_missing") for f in FEATURES]
    feats = feats.select("*", *flags, *[c(f).cast("double").alias(f"{f}_x") for f in FEATURES])
    # Training makes several passes; a reliable checkpoint (in the shared folder)
    # computes the as-of joins once and cuts the lineage.
    ensure_checkpoint_dir(feats.sparkSession)
    feats = feats.checkpoint(eager=True)
    imputed = [f"{f}_x" for f in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=imputed, outputCols=[f"{f}_i" for f in FEATURES], strategy="mean"),
        VectorAssembler(inputCols=[f"{f}_i" for f in FEATURES]
                        + [f"{f}_missing" for f in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(family="multinomial", regParam=0.01, elasticNetParam=0.0,
                           maxIter=200, labelCol="label", featuresCol="features"),
    ])
    train = feats.where(c("season") < test_season)
    test = feats.where(c("season") == test_season)
    model = pipeline.fit(train)
    p = vector_to_array(c("probability"))
    return model.transform(test).select(
        "id", p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away"))


def player_clusters(attrs: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Playing-style cluster of every player from their latest complete skill
    snapshot (standardized skills, k-means)."""
    rows = complete_skill_rows(attrs).withColumn("day", parse_day(F.col("date")))
    latest = rows.groupBy("player_api_id").agg(F.max_by(
        F.struct(*SKILL_COLUMNS), F.struct("day", "id")).alias("s")).select(
        "player_api_id", "s.*")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(SKILL_COLUMNS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(latest)
    return model.transform(latest).select("player_api_id", F.col("cluster").cast("int"))


def run_player_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    return player_rating_model(read_table(spark, folder, "player_attributes"))


def run_match_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    return match_outcome_model(read_table(spark, folder, "match"),
                               read_table(spark, folder, "player_attributes"),
                               read_table(spark, folder, "team_attributes"))


def run_player_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return player_clusters(read_table(spark, folder, "player_attributes"))
