"""New songs for every listener, learned from what they and others played before."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.operators.best_matches import best_matches
from scoreline.operators.ranking import numbered
from scoreline.session import ensure_checkpoint_dir
from scoreline.sources.tables import read_table

HISTORY = "userid bigint, songid string, month string, plays int"


def fit_tastes(heard: DataFrame, rank: int = 24, weight: float = 5.0, penalty: float = 1.0) -> ALSModel:
    """Factors of users and songs such that a user's songs score near 1 and others near 0,
    with heard songs counting 1 + ``weight`` times as much as others."""
    return ALS(rank=rank, alpha=weight, regParam=penalty, maxIter=10, implicitPrefs=True, seed=1,
               userCol="user", itemCol="song", ratingCol="heard").fit(heard.withColumn("heard", F.lit(1.0)))


def song_recommendations(history: DataFrame, songs: DataFrame, count: int = 10) -> DataFrame:
    """For every user of ``history`` the ``count`` catalogue songs that suit them best among
    those they haven't played.

    Where the model knows too few songs for a user, the most popular of the others follow.
    """
    c = F.col
    ensure_checkpoint_dir(history.sparkSession)
    played = history.select("userid", "songid").distinct()
    listeners = played.groupBy("songid").agg(F.count("*").alias("listeners"))
    catalogue = songs.where("song_id IS NOT NULL").select(c("song_id").alias("songid")).distinct()
    catalogue = numbered(catalogue.join(listeners, "songid", "left").select("songid", "listeners")
                         .orderBy(F.desc_nulls_last("listeners"), "songid").select("songid"), "song")
    users = numbered(played.select("userid").distinct().orderBy("userid"), "user")
    heard = played.join(catalogue, "songid").join(users, "userid").select("user", "song").checkpoint()
    sizes = users.join(heard, "user", "left").groupBy("user").agg(F.count("song").alias("songs")).checkpoint()

    fresh = heard.select("user", "song", F.lit(0.0).alias("score")).limit(0)
    if not heard.isEmpty():
        model = fit_tastes(heard)
        fresh = best_matches(model.userFactors, model.itemFactors,
                             heard.select(c("user").alias("row"), c("song").alias("partner")),
                             count).toDF("user", "song", "score")

    found = fresh.groupBy("user").agg(F.count("*").alias("found"))
    short = sizes.join(found, "user", "left").where(F.coalesce("found", F.lit(0)) < count)
    popular = (short.select("user", F.explode(F.sequence(F.lit(0), (c("songs") + 2 * count).cast("int"))).alias("song"))
               .join(catalogue.select("song"), "song").join(heard, ["user", "song"], "left_anti")
               .join(fresh, ["user", "song"], "left_anti").select("user", "song", F.lit(None).cast("double").alias("score")))
    order = Window.partitionBy("user").orderBy(F.desc_nulls_last("score"), "song")
    return (fresh.unionAll(popular).withColumn("rank", F.row_number().over(order)).where(c("rank") <= count)
            .join(users, "user").join(catalogue, "song").select("userid", "songid", "rank"))


def run_song_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten new songs for every listener of the months before 2019."""
    history = spark.read.schema(HISTORY).parquet(f"{folder.rstrip('/')}/listening_history.parquet")
    return song_recommendations(history.where("month < '2019-01'"), read_table(spark, folder, "staging_songs"))
