"""Scoring and incident reports per match, stage and league-season.

The incident text is read with Spark's regular-expression and array functions
inside the match row; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.incidents import (count_incidents, count_where, element,
                                           incidents, possession_values)
from scoreline.operators.lookups import keyed_values
from scoreline.operators.sides import explode_sides
from scoreline.sources.tables import read_table


def _scored(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("home_team_goal").isNotNull()
                         & F.col("away_team_goal").isNotNull())


def goals_by_stage(matches: DataFrame) -> DataFrame:
    """Matches and goals at each stage of each league-season."""
    c = F.col
    m = _scored(matches).where(c("stage").isNotNull())
    return m.groupBy("league_id", "season", "stage").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(c("home_team_goal") + c("away_team_goal")).cast("long").alias("goals"),
        F.sum("home_team_goal").cast("long").alias("home_goals")).select(
        "league_id", "season", "stage", "matches", "goals",
        (c("goals") / c("matches")).alias("mean_goals"), "home_goals")


def biggest_wins(matches: DataFrame) -> DataFrame:
    """Matches reaching the widest winning margin of their league-season."""
    c = F.col
    m = _scored(matches).where(c("home_team_goal") != c("away_team_goal")).select(
        "league_id", "season", "id", "home_team_goal", "away_team_goal",
        F.abs(c("home_team_goal") - c("away_team_goal")).cast("int").alias("margin"))
    widest = m.groupBy("league_id", "season").agg(F.max("margin").alias("margin"))
    return m.join(widest, ["league_id", "season", "margin"]).select(
        "league_id", "season", "id", "home_team_goal", "away_team_goal", "margin")


def league_season_summary(matches: DataFrame) -> DataFrame:
    """Per league-season: matches, goals, goals per match, clean sheets, goalless draws."""
    c = F.col
    hg, ag = c("home_team_goal"), c("away_team_goal")
    return _scored(matches).groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(hg + ag).cast("long").alias("goals"),
        (F.count_if(hg == 0) + F.count_if(ag == 0)).alias("clean_sheets"),
        F.count_if((hg == 0) & (ag == 0)).alias("goalless"),
        F.max(hg + ag).cast("int").alias("max_total_goals")).select(
        "league_id", "season", "matches", "goals",
        (c("goals") / c("matches")).alias("goals_per_match"), "clean_sheets", "goalless",
        "max_total_goals")


def match_event_counts(matches: DataFrame) -> DataFrame:
    """Yellow and red cards per side from the card incident text."""
    c = F.col
    m = matches.where(c("card").isNotNull())

    def cards(team_col: str, kinds: tuple[str, ...]):
        team_text = c(team_col).cast("string")
        return count_where(c("card"), lambda body: (element(body, "club") == team_text)
                           & element(body, "kind").isin(*kinds)).cast("int")
    return m.select("id", cards("home_team_api_id", ("y",)).alias("home_yellow"),
                    cards("away_team_api_id", ("y",)).alias("away_yellow"),
                    cards("home_team_api_id", ("r", "y2")).alias("home_red"),
                    cards("away_team_api_id", ("r", "y2")).alias("away_red"))


def cards_per_league(matches: DataFrame) -> DataFrame:
    """Per league-season, over matches whose card text is reported: yellow cards
    (kind ``y``), red cards (kinds ``r`` and ``y2``) and cards per match."""
    c = F.col
    m = matches.where(c("card").isNotNull()).select(
        "league_id", "season",
        count_where(c("card"), lambda b: element(b, "kind") == "y").alias("_y"),
        count_where(c("card"), lambda b: element(b, "kind").isin("r", "y2")).alias("_r"))
    agg = m.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("_y").cast("long").alias("yellow_cards"),
        F.sum("_r").cast("long").alias("red_cards"))
    return agg.select("league_id", "season", "matches", "yellow_cards", "red_cards",
                      ((c("yellow_cards") + c("red_cards")) / c("matches"))
                      .alias("cards_per_match"))


def cards_by_club(matches: DataFrame) -> DataFrame:
    """Per club and league-season, over its matches whose card text is reported:
    matches, yellow cards (kind ``y``) and red cards (``r``, ``y2``) credited to the
    club in the text, and cards per match."""
    c = F.col
    m = matches.where(c("card").isNotNull() & c("league_id").isNotNull())
    sides = explode_sides(m, keep=["league_id", "season", "card"],
                          home={"team_api_id": c("home_team_api_id")},
                          away={"team_api_id": c("away_team_api_id")}).where(
        c("team_api_id").isNotNull())
    club_text = c("team_api_id").cast("string")

    def cards(kinds: tuple[str, ...]):
        return count_where(c("card"), lambda b: (element(b, "club") == club_text)
                           & element(b, "kind").isin(*kinds))
    per_side = sides.select("league_id", "season", "team_api_id", cards(("y",)).alias("_y"),
                            cards(("r", "y2")).alias("_r"))
    agg = per_side.groupBy("league_id", "season", "team_api_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("_y").cast("long").alias("yellow_cards"),
        F.sum("_r").cast("long").alias("red_cards"))
    return agg.select("league_id", "season", "team_api_id", "matches", "yellow_cards",
                      "red_cards",
                      ((c("yellow_cards") + c("red_cards")) / c("matches")).alias("cards_per_match"))


def match_stats_by_club(matches: DataFrame) -> DataFrame:
    """Per club and league-season: matches that report any incident text, shots on and
    off target, fouls committed, corners and crosses credited to the club. A count
    covers the matches whose text is not NULL, and is NULL if the club has none."""
    c = F.col
    texts = {"shots_on": "shoton", "shots_off": "shotoff", "fouls": "foulcommit",
             "corners": "corner", "crosses": "cross_stat"}
    home, away = c("home_team_api_id"), c("away_team_api_id")

    def side(club):
        return {"team_api_id": club} | {
            name: count_where(c(text), lambda b: element(b, "club") == club.cast("string"))
            for name, text in texts.items()}
    reporting = matches.where(F.coalesce(*texts.values()).isNotNull())
    # A match of a club with itself is one match of that club.
    sides = explode_sides(reporting, ["league_id", "season"], side(home),
                          side(F.when(~away.eqNullSafe(home), away)))
    return sides.where(c("team_api_id").isNotNull()).groupBy(
        "league_id", "season", "team_api_id").agg(
        F.count(F.lit(1)).alias("matches"), *[F.sum(n).cast("long").alias(n) for n in texts])


def goals_by_minute(matches: DataFrame) -> DataFrame:
    """Goal incidents per 15-minute band of every league-season, over matches whose
    goal text is reported: all goals, headers, penalties and own goals. Bands start
    at minutes 1, 16, 31, 46, 61 and 76; goals after minute 90 fall in band 91.
    Incidents without a readable minute are left out."""
    c = F.col
    inc = matches.where(c("goal").isNotNull()).select(
        "league_id", "season", F.explode(incidents(c("goal"))).alias("_b"))
    minute = F.try_to_number(element(c("_b"), "minute"), F.lit("99999")).cast("int")
    kind = element(c("_b"), "kind")
    band = (F.when(minute <= 15, 1).when(minute > 90, 91)
            .otherwise(F.floor((minute - 1) / 15) * 15 + 1))
    rows = inc.select("league_id", "season", band.cast("int").alias("band_start"),
                      kind.alias("_kind")).where(c("band_start").isNotNull())
    return rows.groupBy("league_id", "season", "band_start").agg(
        F.count(F.lit(1)).alias("goals"), F.count_if(c("_kind") == "header").alias("headers"),
        F.count_if(c("_kind") == "penalty").alias("penalties"),
        F.count_if(c("_kind") == "owngoal").alias("own_goals"))


def top_scorers(matches: DataFrame, player: DataFrame, n: int = 10) -> DataFrame:
    """Leading scorers of every league-season from the goal incident text: goals
    (own goals not counted), penalties and headers per player, ranked with ties
    sharing a place; players ranked ``n`` or better are kept. The player's name
    is the smallest recorded for the id."""
    c = F.col
    inc = matches.where(c("goal").isNotNull()).select(
        "league_id", "season", F.explode(incidents(c("goal"))).alias("_b"))
    scored = inc.select(
        "league_id", "season",
        F.try_to_number(element(c("_b"), "player"), F.lit("9" * 20)).cast("long")
        .alias("player_api_id"), element(c("_b"), "kind").alias("_kind")).where(
        c("player_api_id").isNotNull() & ~F.coalesce(c("_kind") == "owngoal", F.lit(False)))
    goals = scored.groupBy("league_id", "season", "player_api_id").agg(
        F.count(F.lit(1)).alias("goals"), F.count_if(c("_kind") == "penalty").alias("penalties"),
        F.count_if(c("_kind") == "header").alias("headers"))
    # A league-season has a few hundred scorers, so this window stays small.
    by_season = Window.partitionBy("league_id", "season").orderBy(F.desc("goals"))
    ranked = goals.withColumn("rank", F.rank().over(by_season).cast("int")).where(
        c("rank") <= n)
    names = keyed_values(player, "player_api_id", "player_name", "_pid", "player_name")
    out = ranked.join(names, ranked["player_api_id"] == names["_pid"], "left")
    return out.select("league_id", "season", "player_api_id", "player_name", "goals",
                      "penalties", "headers", "rank")


def goal_events_consistency(matches: DataFrame) -> DataFrame:
    """Matches whose number of goal incidents differs from the score."""
    c = F.col
    m = _scored(matches).where(c("goal").isNotNull()).select(
        "id", "league_id", "season", count_incidents(c("goal")).cast("int").alias("text_goals"),
        (c("home_team_goal") + c("away_team_goal")).cast("int").alias("score_goals"))
    return m.where(c("text_goals") != c("score_goals"))


def formation_by_match(matches: DataFrame) -> DataFrame:
    """Each side's formation (outfield players grouped by Y, in ascending Y order)."""
    c = F.col
    rows = []
    for side in ("home", "away"):
        ys = [c(f"{side}_player_Y{n}") for n in range(1, 12)]
        complete = F.greatest(*[y.isNull().cast("int") for y in ys]) == 0
        outfield = F.array(*ys[1:])
        sizes = F.transform(F.array_distinct(F.array_sort(outfield)),
                            lambda v: F.size(F.filter(outfield, lambda y: y == v)).cast("string"))
        rows.append(F.when(complete, F.struct(F.lit(side).alias("side"),
                                              F.array_join(sizes, "-").alias("formation"))))
    return matches.select("id", F.inline(F.array_compact(F.array(*rows))))


def possession_by_club(matches: DataFrame) -> DataFrame:
    """Average possession per club and season, from the latest possession value."""
    c = F.col
    last = F.array_max(F.filter(possession_values(c("possession")),
                                lambda v: v["minute"].isNotNull()))
    m = matches.select("league_id", "season", "home_team_api_id", "away_team_api_id",
                       last.alias("p")).where(c("p").isNotNull())
    sides = explode_sides(m, keep=["league_id", "season"],
                          home={"team_api_id": c("home_team_api_id"), "pos": c("p.homepos")},
                          away={"team_api_id": c("away_team_api_id"), "pos": c("p.awaypos")})
    return sides.groupBy("league_id", "season", "team_api_id").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("pos").alias("mean_possession"))


def _m(spark, folder):
    return read_table(spark, folder, "match")


def run_goals_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return goals_by_stage(_m(spark, folder))


def run_biggest_wins(spark: SparkSession, folder: str) -> DataFrame:
    return biggest_wins(_m(spark, folder))


def run_league_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return league_season_summary(_m(spark, folder))


def run_match_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return match_event_counts(_m(spark, folder))


def run_cards_per_league(spark: SparkSession, folder: str) -> DataFrame:
    return cards_per_league(_m(spark, folder))


def run_cards_by_club(spark: SparkSession, folder: str) -> DataFrame:
    return cards_by_club(_m(spark, folder))


def run_match_stats_by_club(spark: SparkSession, folder: str) -> DataFrame:
    return match_stats_by_club(_m(spark, folder))


def run_goals_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    return goals_by_minute(_m(spark, folder))


def run_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return top_scorers(_m(spark, folder), read_table(spark, folder, "player"))


def run_goal_events_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return goal_events_consistency(_m(spark, folder))


def run_formation_by_match(spark: SparkSession, folder: str) -> DataFrame:
    return formation_by_match(_m(spark, folder))


def run_possession_by_club(spark: SparkSession, folder: str) -> DataFrame:
    return possession_by_club(_m(spark, folder))
