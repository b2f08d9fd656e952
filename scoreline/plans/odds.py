"""Bookmaker odds: implied probabilities, margins, favourites and consensus.

Per-match figures are computed within the match row (no shuffle); only the
per-bookmaker summaries group, over at most ten bookmaker keys with map-side
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.scoring import result_code
from scoreline.operators.sides import explode_sides
from scoreline.schemas import BOOKMAKERS
from scoreline.sources.tables import read_table


def _priced(b: str) -> Column:
    return F.col(f"{b}H").isNotNull() & F.col(f"{b}D").isNotNull() & F.col(f"{b}A").isNotNull()


def odds_long(matches: DataFrame, keep: list[str]) -> DataFrame:
    """One row per match and pricing bookmaker: ``keep`` columns, bookmaker, h, d, a
    (decimal odds as double)."""
    entries = [F.when(_priced(b), F.struct(
        F.lit(b).alias("bookmaker"), F.col(f"{b}H").cast("double").alias("h"),
        F.col(f"{b}D").cast("double").alias("d"), F.col(f"{b}A").cast("double").alias("a")))
        for b in BOOKMAKERS]
    return matches.select(*keep, F.inline(F.array_compact(F.array(*entries))))


def _margin() -> Column:
    return 1 / F.col("h") + 1 / F.col("d") + 1 / F.col("a") - 1


def odds_implied_probability(matches: DataFrame) -> DataFrame:
    """Per match and pricing bookmaker: margin and normalized outcome probabilities."""
    o = odds_long(matches, ["id"])
    total = 1 / F.col("h") + 1 / F.col("d") + 1 / F.col("a")
    return o.select("id", "bookmaker", _margin().alias("margin"),
                    ((1 / F.col("h")) / total).alias("p_home"),
                    ((1 / F.col("d")) / total).alias("p_draw"),
                    ((1 / F.col("a")) / total).alias("p_away"))


def outcome_probabilities(matches: DataFrame) -> DataFrame:
    """``matches`` with ``p_home``, ``p_draw`` and ``p_away``: means over the bookmakers that
    price all three outcomes above zero, NULL without any."""
    def probabilities(b: str) -> Column:
        odds = [F.col(b + outcome).cast("double") for outcome in "HDA"]
        share = [1 / o for o in odds]
        total = share[0] + share[1] + share[2]
        return F.when((odds[0] > 0) & (odds[1] > 0) & (odds[2] > 0), F.array(*(s / total for s in share)))

    priced = matches.withColumn("_prices", F.array_compact(F.array(*map(probabilities, BOOKMAKERS))))
    means = [F.when(F.size("_prices") > 0, F.aggregate("_prices", F.lit(0.0), lambda total, p: total + p[n])
                    / F.size("_prices")) for n in range(3)]
    return priced.withColumns(dict(zip(("p_home", "p_draw", "p_away"), means))).drop("_prices")


def points_vs_expected(matches: DataFrame) -> DataFrame:
    """Per club and league-season: points won, and the points that the odds promised."""
    c = F.col
    scored = matches.where(c("home_team_goal").isNotNull() & c("away_team_goal").isNotNull())
    priced = outcome_probabilities(scored).where(c("p_home").isNotNull())

    def side(own: str, other: str) -> dict[str, Column]:
        mine, theirs = c(f"{own}_team_goal"), c(f"{other}_team_goal")
        return {"team_api_id": c(f"{own}_team_api_id"),
                "won": F.when(mine > theirs, 3).when(mine == theirs, 1).otherwise(0),
                "expected": 3 * c(f"p_{own}") + c("p_draw")}

    sides = explode_sides(priced, ["league_id", "season"], side("home", "away"), side("away", "home"))
    return sides.groupBy("league_id", "season", "team_api_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("won").alias("points"), F.sum("expected").alias("expected_points"))


def bookmaker_margin(matches: DataFrame) -> DataFrame:
    """Per bookmaker and season: priced matches and mean, min and max margin."""
    o = odds_long(matches, ["season"]).withColumn("m", _margin())
    return o.groupBy("bookmaker", "season").agg(
        F.count(F.lit(1)).alias("matches_priced"), F.avg("m").alias("mean_margin"),
        F.min("m").alias("min_margin"), F.max("m").alias("max_margin"))


def favourite_win_rate(matches: DataFrame) -> DataFrame:
    """How often each bookmaker's single favourite outcome happened."""
    c = F.col
    m = matches.where(c("home_team_goal").isNotNull() & c("away_team_goal").isNotNull())
    o = odds_long(m, ["home_team_goal", "away_team_goal"])
    low = F.least("h", "d", "a")
    holders = ((c("h") == low).cast("int") + (c("d") == low).cast("int")
               + (c("a") == low).cast("int"))
    fav = F.when(c("h") == low, "H").when(c("d") == low, "D").otherwise("A")
    o = o.where(holders == 1).withColumn("fav", fav).withColumn(
        "res", result_code(c("home_team_goal"), c("away_team_goal")))
    return o.groupBy("bookmaker").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(c("fav") == c("res")).alias("favourite_won")).withColumn(
        "share", c("favourite_won") / c("matches"))


def consensus_columns() -> list[Column]:
    """bookmakers, mean_home, mean_draw, mean_away computed inside the match row."""
    n = sum(F.when(_priced(b), 1).otherwise(0) for b in BOOKMAKERS)

    def mean(o: str) -> Column:
        total = sum(F.when(_priced(b), F.col(f"{b}{o}").cast("double")).otherwise(0.0)
                    for b in BOOKMAKERS)
        return F.try_divide(total, n)
    return [n.cast("int").alias("bookmakers"), mean("H").alias("mean_home"),
            mean("D").alias("mean_draw"), mean("A").alias("mean_away")]


def bookmaker_consensus(matches: DataFrame) -> DataFrame:
    """Per match priced by at least one bookmaker: how many and mean odds."""
    out = matches.select("id", *consensus_columns())
    return out.where(F.col("bookmakers") > 0)


def upset_matches(matches: DataFrame) -> DataFrame:
    """Matches whose result had strictly the largest consensus odds.

    The three means share one divisor, so they are compared through exact decimal
    sums; a tie is never broken by floating-point rounding.
    """
    c = F.col
    m = matches.where(c("home_team_goal").isNotNull() & c("away_team_goal").isNotNull())

    def total(o: str) -> Column:
        return sum(F.when(_priced(b), F.col(f"{b}{o}")).otherwise(F.lit(0).cast("decimal(18,4)"))
                   for b in BOOKMAKERS)
    m = m.select("id", "league_id", "season",
                 result_code(c("home_team_goal"), c("away_team_goal")).alias("result"),
                 total("H").alias("th"), total("D").alias("td"), total("A").alias("ta"),
                 *consensus_columns()).where(c("bookmakers") > 0)

    def pick(h, d, a):
        return F.when(c("result") == "H", h).when(c("result") == "D", d).otherwise(a)
    mine = pick(c("th"), c("td"), c("ta"))
    other1 = pick(c("td"), c("th"), c("th"))
    other2 = pick(c("ta"), c("ta"), c("td"))
    odds = pick(c("mean_home"), c("mean_draw"), c("mean_away"))
    return m.where((mine > other1) & (mine > other2)).select(
        "id", "league_id", "season", "result", odds.alias("result_odds"))


def run_odds_implied_probability(spark: SparkSession, folder: str) -> DataFrame:
    return odds_implied_probability(read_table(spark, folder, "match"))


def run_bookmaker_margin(spark: SparkSession, folder: str) -> DataFrame:
    return bookmaker_margin(read_table(spark, folder, "match"))


def run_favourite_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return favourite_win_rate(read_table(spark, folder, "match"))


def run_bookmaker_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return bookmaker_consensus(read_table(spark, folder, "match"))


def run_upset_matches(spark: SparkSession, folder: str) -> DataFrame:
    return upset_matches(read_table(spark, folder, "match"))


def run_points_vs_expected(spark: SparkSession, folder: str) -> DataFrame:
    return points_vs_expected(read_table(spark, folder, "match"))
