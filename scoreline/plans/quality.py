"""Data quality: NULL profiles, key audits, dangling references, repeated
snapshots, league-season completeness, match validation and the non-empty gate.

Each table is scanned once per check: all of a table's counts are one
aggregate, unpivoted afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.dependencies import column_dependencies
from scoreline.plans.matches import lineup_rows, validation
from scoreline.plans.plays import artists_dim, songplays_fact, songs_dim, users_dim
from scoreline.schemas import ARTISTS, PLAYER_ATTRIBUTES, SOCCER_TABLES, SONGPLAYS, SONGS, USERS
from scoreline.sources.tables import read_plays, read_staged, read_table

PROFILED = ("country", "league", "team", "team_attributes", "player", "player_attributes",
            "match", "staging_songs", "staging_events")


def _stored_name(name: str) -> str:
    return "matches" if name == "match" else name


def _quoted(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: NULL count, row count and NULL share.

    One aggregate per table (non-NULL counts of every column), unpivoted after.
    Written as SQL expressions: for tables with a hundred columns this keeps
    planning cheap.
    """
    cols = df.columns
    counts = df.selectExpr("count(1) AS _rows",
                           *[f"count(`{c}`) AS `_n{i}`" for i, c in enumerate(cols)])
    pairs = ", ".join(f"{_quoted(c)}, _rows - `_n{i}`" for i, c in enumerate(cols))
    out = counts.selectExpr(f"{_quoted(table_name)} AS table_name", "_rows AS row_count",
                            f"stack({len(cols)}, {pairs}) AS (column_name, null_count)")
    return out.select("table_name", "column_name", F.col("null_count").cast("long"),
                      "row_count", F.try_divide("null_count", "row_count").alias("null_share"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL profile of every column of every table."""
    parts = [null_profile_of(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def key_violations(df: DataFrame, table: str, column: str, kind: str) -> DataFrame:
    """Values of ``column`` held by two or more rows; for a primary key also one row
    for NULLs."""
    c = F.col(column)
    dup = (df.where(c.isNotNull()).groupBy(c.cast("string").alias("value"))
           .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2))
    parts = [dup]
    if kind == "primary key":
        nulls = df.agg(F.count_if(c.isNull()).alias("occurrences")).where(
            F.col("occurrences") > 0).select(F.lit(None).cast("string").alias("value"),
                                             "occurrences")
        parts.append(nulls)
    out = reduce(DataFrame.unionByName, parts)
    return out.select(F.lit(table).alias("table_name"), F.lit(kind).alias("constraint_type"),
                      F.lit(column).alias("column_name"), "value", "occurrences")


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value breaking a declared primary-key or unique rule."""
    parts = []
    for name, df in tables.items():
        spec = SOCCER_TABLES[name]
        for col in spec.primary_key:
            parts.append(key_violations(df, _stored_name(name), col, "primary key"))
        for col in spec.unique:
            parts.append(key_violations(df, _stored_name(name), col, "unique"))
    return reduce(DataFrame.unionByName, parts)


def audit_star_schema(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every NULL and repeated key among the rows of the song-play tables that breaks a
    declared NOT NULL or primary-key rule."""
    tables = [(SONGPLAYS, songplays_fact(events, songs, check=False)),
              (USERS, users_dim(events, check=False)), (SONGS, songs_dim(songs, check=False)),
              (ARTISTS, artists_dim(songs, check=False))]
    parts = []
    for spec, df in tables:
        nulls = df.agg(*[F.count_if(F.col(n).isNull()).alias(n) for n in spec.not_null])
        listed = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("occurrences"))
                           for n in spec.not_null])
        parts.append(nulls.select(F.inline(listed)).where("occurrences > 0").select(
            F.lit(spec.name).alias("table_name"), F.lit("not null").alias("constraint_type"),
            "column_name", F.lit(None).cast("string").alias("value"), "occurrences"))
        parts += [key_violations(df, spec.name, n, "primary key").where("value IS NOT NULL")
                  for n in spec.primary_key]
    return reduce(DataFrame.unionByName, parts)


def dangling(refs: DataFrame, target: DataFrame, relation: str) -> DataFrame:
    """checked / missing / distinct_missing for one reference column ``ref``
    against the key column ``key`` of ``target``."""
    keys = target.where(F.col("key").isNotNull()).select("key").distinct().withColumn(
        "_hit", F.lit(True))
    r = refs.where(F.col("ref").isNotNull())
    j = r.join(keys, r["ref"] == keys["key"], "left")
    miss = F.col("_hit").isNull()
    return j.agg(F.count(F.lit(1)).alias("checked"), F.count_if(miss).alias("missing"),
                 F.count_distinct(F.when(miss, F.col("ref"))).alias("distinct_missing")
                 ).select(F.lit(relation).alias("relation"), "checked", "missing",
                          "distinct_missing")


def referential_integrity(t: dict[str, DataFrame]) -> DataFrame:
    """References that point at nothing, per relation."""
    m = t["match"]

    def ref(df, col):
        return df.select(F.col(col).alias("ref"))

    def key(df, col):
        return df.select(F.col(col).alias("key"))
    lineup = lineup_rows(m).select(F.col("player_api_id").alias("ref"))
    parts = [
        dangling(ref(m, "country_id"), key(t["country"], "id"), "matches.country_id"),
        dangling(ref(m, "league_id"), key(t["league"], "id"), "matches.league_id"),
        dangling(ref(t["league"], "country_id"), key(t["country"], "id"), "league.country_id"),
        dangling(ref(m, "home_team_api_id"), key(t["team"], "team_api_id"),
                 "matches.home_team_api_id"),
        dangling(ref(m, "away_team_api_id"), key(t["team"], "team_api_id"),
                 "matches.away_team_api_id"),
        dangling(ref(t["team_attributes"], "team_api_id"), key(t["team"], "team_api_id"),
                 "team_attributes.team_api_id"),
        dangling(lineup, key(t["player"], "player_api_id"), "matches.lineup"),
        dangling(ref(t["player_attributes"], "player_api_id"),
                 key(t["player"], "player_api_id"), "player_attributes.player_api_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_player_snapshots(attrs: DataFrame) -> DataFrame:
    """Snapshots filed more than once for one player and date, and whether they differ."""
    values = [c for c in PLAYER_ATTRIBUTES.names
              if c not in ("id", "player_fifa_api_id", "player_api_id", "date")]
    g = attrs.groupBy("player_api_id", "date").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_distinct(F.struct(*values)).alias("_variants"))
    return g.where(F.col("copies") >= 2).select(
        "player_api_id", "date", "copies", "min_id", "max_id",
        (F.col("_variants") > 1).alias("differing"))


def league_season_completeness(matches: DataFrame) -> DataFrame:
    """Clubs, stages and matches of each league-season against a double round robin."""
    c = F.col
    base = matches.groupBy("league_id", "season").agg(
        F.count_distinct("stage").alias("stages"), F.count(F.lit(1)).alias("matches"))
    clubs = (matches.select("league_id", "season", F.explode(F.array(
        "home_team_api_id", "away_team_api_id")).alias("club")).where(c("club").isNotNull())
        .groupBy("league_id", "season").agg(F.count_distinct("club").alias("clubs")))
    pairs = (matches.where(c("home_team_api_id").isNotNull() & c("away_team_api_id").isNotNull()
                           & (c("home_team_api_id") != c("away_team_api_id")))
             .groupBy("league_id", "season", "home_team_api_id", "away_team_api_id")
             .agg(F.count(F.lit(1)).alias("n"))
             .groupBy("league_id", "season").agg(F.count(F.lit(1)).alias("pairs_seen"),
                                                 F.count_if(c("n") > 1).alias("pairs_repeated")))
    k = ["league_id", "season"]
    j = base.join(clubs, k, "left").join(pairs, k, "left")
    n = F.coalesce(c("clubs"), F.lit(0))
    expected = n * (n - 1)
    return j.select(*k, n.cast("long").alias("clubs"), "stages", "matches",
                    expected.cast("long").alias("expected_matches"),
                    (expected - F.coalesce(c("pairs_seen"), F.lit(0))).cast("long")
                    .alias("pairs_missing"),
                    F.coalesce(c("pairs_repeated"), F.lit(0)).cast("long").alias("pairs_repeated"))


def row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame | None:
    """(table_name, row_count, passed) for each table, in list order."""
    if not tables:
        return None
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(i).alias("_order"))
        for i, (name, df) in enumerate(tables)]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "row_count", (F.col("row_count") >= 1).alias("passed"),
                      "_order")


def check_not_empty(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Count each listed table's rows; raise ``ValueError`` naming the first empty
    table in list order. An empty list passes with no rows."""
    counts = row_counts(tables)
    if counts is None:
        return spark.createDataFrame([], "table_name string, row_count bigint, passed boolean")
    # One small action: a row per listed table, collected to find the first failure.
    rows = counts.orderBy("_order").collect()
    for r in rows:
        if r["row_count"] < 1:
            raise ValueError(f"Data quality check failed: table {r['table_name']} has no rows")
    return spark.createDataFrame([(r["table_name"], r["row_count"], r["passed"]) for r in rows],
                                 "table_name string, row_count bigint, passed boolean")


def _soccer(spark, folder):
    return {name: read_table(spark, folder, name) for name in SOCCER_TABLES}


def run_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile({_stored_name(n): read_table(spark, folder, n) for n in PROFILED})


def run_audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return audit_constraints(_soccer(spark, folder))


def run_audit_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return audit_star_schema(read_plays(spark, folder), read_staged(spark, folder, "staging_songs"))


def run_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return referential_integrity(_soccer(spark, folder))


def run_duplicate_player_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_player_snapshots(read_table(spark, folder, "player_attributes"))


def run_league_season_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return league_season_completeness(read_table(spark, folder, "match"))


def run_match_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validation(read_table(spark, folder, "match"), read_table(spark, folder, "team"))


def run_column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and dependent columns of the song catalogue."""
    return column_dependencies(read_table(spark, folder, "staging_songs"))
