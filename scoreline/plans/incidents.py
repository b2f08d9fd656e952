"""Match incidents as rows: the table of all incidents, and wins from behind.

The incident text is taken apart with Spark's array functions inside the match row, so
nothing is shuffled before the incidents are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.incidents import element, filled_element, incidents, whole_number
from scoreline.plans.loads import new_store, write_partitioned
from scoreline.sources.store import TableStore
from scoreline.sources.tables import read_table

INCIDENT_TEXTS = ["goal", "shoton", "shotoff", "foulcommit", "card", "cross_stat", "corner"]


def match_incidents(matches: DataFrame) -> DataFrame:
    """One row per incident of every match, numbered within its text. Fields that are
    missing, empty or, for all but ``kind``, no whole number are NULL."""
    c = F.col
    texts = matches.select("id", "league_id", "season", F.inline(F.array(*(
        F.struct(F.lit(name).alias("incident_type"), c(name).alias("text")) for name in INCIDENT_TEXTS))))
    rows = texts.select("id", "league_id", "season", "incident_type",
                        F.posexplode(incidents(c("text"))).alias("place", "body"))
    return rows.select(
        "id", "league_id", "season", "incident_type", (c("place") + 1).alias("position"),
        whole_number(element(c("body"), "minute"), "int").alias("minute"),
        whole_number(element(c("body"), "club"), "bigint").alias("team_api_id"),
        whole_number(element(c("body"), "player"), "bigint").alias("player_api_id"),
        filled_element(c("body"), "kind").alias("kind"),
        whole_number(element(c("body"), "ref"), "bigint").alias("ref"))


def load_match_incidents(store: TableStore, matches: DataFrame) -> DataFrame:
    """The incidents stored as table ``match_incidents``, partitioned by season."""
    rows = match_incidents(matches)
    return write_partitioned(store, "match_incidents", rows, ("season",)).select(*rows.columns)


def comeback_wins(matches: DataFrame) -> DataFrame:
    """Matches won by a club that was behind at some minute, and by how many goals at
    most. An own goal counts for the other club. Matches whose goal text doesn't give
    the final score are left out, as it can't tell who was behind."""
    c = F.col
    home, away = c("home_team_api_id"), c("away_team_api_id")

    def goal(body):
        club, own = whole_number(element(body, "club"), "bigint"), element(body, "kind").eqNullSafe("owngoal")
        lead = F.when(club == home, 1).when(club == away, -1)  # NULL for any other club
        return F.struct(whole_number(element(body, "minute"), "int").alias("minute"),
                        F.when(own, -lead).otherwise(lead).alias("lead"))

    def total(goals, value):
        return F.aggregate(goals, F.lit(0), lambda sum_, g: sum_ + value(g))

    scored = matches.where(c("home_team_goal").isNotNull() & c("away_team_goal").isNotNull()
                           & c("goal").isNotNull() & (c("home_team_goal") != c("away_team_goal")))
    goals = F.filter(F.transform(incidents(c("goal")), goal),
                     lambda g: g["minute"].isNotNull() & g["lead"].isNotNull())
    told = scored.withColumn("goals", goals).where(
        (F.size(F.filter("goals", lambda g: g["lead"] == 1)) == c("home_team_goal"))
        & (F.size(F.filter("goals", lambda g: g["lead"] == -1)) == c("away_team_goal")))
    winner = F.when(c("home_team_goal") > c("away_team_goal"), 1).otherwise(-1)
    behind = F.transform("goals", lambda now: -c("winner") * total(
        F.filter("goals", lambda g: g["minute"] <= now["minute"]), lambda g: g["lead"]))
    return (told.withColumn("winner", winner).withColumn("deficit", F.array_max(behind).cast("int"))
            .where("deficit > 0")
            .select("id", "league_id", "season", F.when(c("winner") == 1, home).otherwise(away).alias("team_api_id"),
                    "deficit"))


def run_match_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return load_match_incidents(new_store(spark, "incidents"), read_table(spark, folder, "match"))


def run_comeback_wins(spark: SparkSession, folder: str) -> DataFrame:
    return comeback_wins(read_table(spark, folder, "match"))
