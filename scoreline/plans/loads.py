"""Table-building jobs: staging loads, fact and dimension loads, the full refresh,
the song-play star load, partitioned and bucketed storage, merges and
caller-supplied transforms.

Every replace goes through :class:`~scoreline.sources.store.TableStore`, which
writes new rows to a fresh folder and switches the table to it only after the
write succeeded, so readers never see an empty or partial table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.plans import plays as play_plans
from scoreline.plans.listening import latest_user_rows
from scoreline.plans.matches import invalid_matches, valid_matches
from scoreline.plans.quality import check_not_empty
from scoreline.plans.matches import validation
from scoreline.plans.standings import points_table, season_filter
from scoreline.schemas import (ARTISTS, POINTS, POINTS_BY_LEAGUE, SOCCER_TABLES, SONGPLAYS, SONGS,
                               STAGING_EVENTS, STAGING_SONGS, TIME, USERS, TableSpec)
from scoreline.session import fresh_path
from scoreline.sources.csv import stage_csv
from scoreline.sources.store import TableStore, conform, require_not_null
from scoreline.sources.tables import read_plays, read_staged, read_table


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A store in a fresh folder below the shared folder, with its own database."""
    root = fresh_path(spark, label)
    return TableStore(spark, root, database=f"{label}_{uuid.uuid4().hex[:10]}")


def create_tables(store: TableStore, specs: list[TableSpec]) -> None:
    """Create every missing table with its declared schema; existing ones are kept."""
    for spec in specs:
        store.create(spec)


def load_csv(store: TableStore, path: str, spec: TableSpec, name: str | None = None,
             header: bool = True, delimiter: str = ",", multiline: bool = True) -> DataFrame:
    """Replace a table's rows with a CSV file; on failure the old rows remain."""
    store.replace(name or spec.name, stage_csv(store.spark, path, spec, header, delimiter, multiline), spec)
    return store.read(name or spec.name)


def stage_all(store: TableStore, paths: dict[str, str], multiline: bool = True) -> DataFrame:
    """Load each soccer CSV into its table independently, then report row counts. Where
    no field holds a line break, ``multiline=False`` spares looking for them.

    A file that fails keeps its table's previous rows; the others still load, and
    the job raises afterwards naming every failed table.
    """
    failures = []
    for name, spec in SOCCER_TABLES.items():
        try:
            load_csv(store, paths[name], spec, multiline=multiline)
        except Exception as exc:  # collected and re-raised once all files are tried
            failures.append(f"{name}: {str(exc).splitlines()[0][:200]}")
    if failures:
        raise RuntimeError("staging failed for " + "; ".join(failures))
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in SOCCER_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replace_points(store: TableStore, matches: DataFrame, league: DataFrame, team: DataFrame,
                   season_prefix: str | None = "2015") -> DataFrame:
    """Compute the standings and switch table ``points`` to them; the checks run
    during the write, so a failing match leaves the previous table in place."""
    store.replace("points", points_table(matches, league, team, season_prefix), POINTS)
    return store.read("points")


def full_refresh(store: TableStore, paths: dict[str, str],
                 season_prefix: str | None = "2015", multiline: bool = True) -> DataFrame:
    """CSV files to a checked ``points`` table in one job."""
    create_tables(store, [*SOCCER_TABLES.values(), POINTS])
    stage_all(store, paths, multiline)
    points = replace_points(store, store.read("match"), store.read("league"),
                            store.read("team"), season_prefix)
    gate = ["country", "league", "match", "team", "team_attributes", "player",
            "player_attributes", "points"]
    check_not_empty(store.spark, [(n, store.read(n)) for n in gate])
    return points


def load_fact(store: TableStore, name: str, df: DataFrame, spec: TableSpec) -> DataFrame:
    """Clear the fact table and insert ``df`` (columns bound by position), failing on
    a NULL in a NOT NULL column; the switch happens only after a full write."""
    rows = require_not_null(conform(df, spec), spec.not_null, spec.name)
    store.replace(name, rows, spec)
    return store.read(name)


def load_dimension(store: TableStore, name: str, df: DataFrame, spec: TableSpec,
                   replace: bool = False) -> DataFrame:
    """Dimension load. By default the rows are appended without looking at the rows
    already there; with ``replace`` the table is cleared first (in one switch)."""
    rows = require_not_null(conform(df, spec), spec.not_null, spec.name)
    if replace or not store.exists(name):
        store.replace(name, rows, spec)
    else:
        store.append(name, rows)
    return store.read(name)


def songplay_star_load(store: TableStore, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Stage both inputs, load the fact, four dimensions and time, then gate."""
    store.replace("staging_events", events, STAGING_EVENTS)
    store.replace("staging_songs", songs, STAGING_SONGS)
    ev, so = store.read("staging_events"), store.read("staging_songs")
    load_fact(store, "songplays", play_plans.songplays_fact(ev, so, check=False), SONGPLAYS)
    load_dimension(store, "users", play_plans.users_dim(ev), USERS, replace=True)
    load_dimension(store, "songs", play_plans.songs_dim(so), SONGS, replace=True)
    load_dimension(store, "artists", play_plans.artists_dim(so), ARTISTS, replace=True)
    load_dimension(store, "time", play_plans.time_dim(store.read("songplays")), TIME,
                   replace=True)
    tables = ["songplays", "users", "songs", "artists", "time"]
    return check_not_empty(store.spark, [(n, store.read(n)) for n in tables]).select(
        "table_name", "row_count")


def merge_into(store: TableStore, name: str, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into table ``name`` by ``key``: matching rows are
    replaced, new keys added, others kept. Rerunning with the same rows changes
    nothing."""
    if not store.exists(name):
        store.replace(name, updates)
    else:
        current = store.read(name)
        kept = current.join(updates.select(key), key, "left_anti")
        store.replace(name, kept.unionByName(updates))
    return store.read(name)


def users_current(store: TableStore, events: DataFrame, name: str = "users_current"
                  ) -> DataFrame:
    """Merge the latest description of every user among plays into ``name``."""
    updates = latest_user_rows(events)
    return merge_into(store, name, updates, "userid")


def run_transform(store: TableStore, name: str,
                  step: str | Callable[[SparkSession], DataFrame]) -> DataFrame:
    """Run a caller's SQL statement or function and load its result into ``name``."""
    spark = store.spark
    df = spark.sql(step) if isinstance(step, str) else step(spark)
    store.replace(name, df)
    return store.read(name)


def write_partitioned(store: TableStore, name: str, df: DataFrame,
                      partition_by: tuple[str, ...]) -> DataFrame:
    """Store ``df`` partitioned by ``partition_by`` so filters on them skip files."""
    store.replace(name, df, partition_by=partition_by)
    return store.read(name)


def standings_of_all_seasons(matches: DataFrame, league: DataFrame, team: DataFrame) -> DataFrame:
    valid = valid_matches(matches, team).drop("day")
    return points_table(valid, league, team, None, keep_league_id=True)


def publish_standings(store: TableStore, matches: DataFrame, league: DataFrame, team: DataFrame) -> DataFrame:
    """Exchange the standings of all seasons at once: readers of ``standings`` see the old
    table or the new one, whatever happens while the new one is computed."""
    store.publish("standings", standings_of_all_seasons(matches, league, team), ("season",))
    return store.read("standings")


def write_bucketed(store: TableStore, name: str, df: DataFrame, column: str,
                   buckets: int) -> DataFrame:
    """Store ``df`` bucketed and sorted by ``column``: joins and windows on it read
    without a shuffle. Rows are brought together by bucket first, so each bucket is one file."""
    store.replace(name, df.repartition(buckets, column), bucket_by=(buckets, column), sort_by=(column,))
    return store.read(name)


def require_league(matches: DataFrame) -> None:
    """Fail on a match without a league: no league-season would show that it is missing."""
    if not matches.where(F.col("league_id").isNull()).isEmpty():
        raise ValueError("a match without a league cannot be placed in the standings")


def refresh_league_seasons(store: TableStore, name: str, matches: DataFrame,
                           league: DataFrame, team: DataFrame, changed: DataFrame,
                           season_prefix: str | None = "2015") -> DataFrame:
    """Recompute the standings of the ``changed`` (league_id, season) pairs from all
    their matches and overwrite only those partitions of table ``name``. A changed match
    without a league fails the job before anything is written."""
    require_league(season_filter(changed, season_prefix))
    touched = matches.join(changed.select("league_id", "season").distinct(),
                           ["league_id", "season"], "left_semi")
    fresh = points_table(touched, league, team, season_prefix, keep_league_id=True)
    store.overwrite_partitions(name, conform(fresh, POINTS_BY_LEAGUE))
    return store.read(name)


def quarantine(store: TableStore, matches: DataFrame, team: DataFrame,
               name: str = "match_quarantine") -> DataFrame:
    """Write the matches the standings cannot use, unchanged, to table ``name``."""
    store.replace(name, invalid_matches(matches, team))
    return store.read(name)


# Entry points reading the input tables of a folder.

def _soccer(spark, folder):
    return (read_table(spark, folder, "match"), read_table(spark, folder, "league"),
            read_table(spark, folder, "team"))


def run_points_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Standings of the 2015 seasons, stored as table ``points`` and read back."""
    store = new_store(spark, "points")
    return replace_points(store, *_soccer(spark, folder), season_prefix="2015")


def run_songplays_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table loaded (cleared, then inserted) and read back."""
    store = new_store(spark, "songplays")
    fact = play_plans.songplays_fact(read_plays(spark, folder),
                                     read_staged(spark, folder, "staging_songs"), check=False)
    return load_fact(store, "songplays", fact, SONGPLAYS)


def run_time_dim_load(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension, computed from the loaded fact table."""
    return play_plans.time_dim(run_songplays_load(spark, folder))


def run_songplay_star_load(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark, "star")
    return songplay_star_load(store, read_staged(spark, folder, "staging_events"),
                              read_staged(spark, folder, "staging_songs"))


def run_users_dim_latest(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark, "users")
    return users_current(store, read_plays(spark, folder))


def run_write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Standings of all seasons over valid matches, stored partitioned by season."""
    table = standings_of_all_seasons(*_soccer(spark, folder))
    store = new_store(spark, "standings")
    stored = write_partitioned(store, "standings_by_season", table, ("season",))
    return stored.select(*POINTS_BY_LEAGUE.names)


def run_write_bucketed(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Matches stored by league; choose ``buckets`` by the number of leagues."""
    store = new_store(spark, "matches")
    stored = write_bucketed(store, "matches_by_league", read_table(spark, folder, "match"),
                            "league_id", buckets)
    return stored.select("id", "league_id", "season", "stage", "date", "home_team_api_id",
                         "away_team_api_id", "home_team_goal", "away_team_goal")


# A caller-supplied statement: goals and results per league and season, over the
# input tables registered as temporary views.
GOALS_PER_LEAGUE_SQL = """
SELECT l.name AS league_name, m.season, COUNT(*) AS matches,
       SUM(m.home_team_goal + m.away_team_goal) AS goals,
       SUM(CASE WHEN m.home_team_goal > m.away_team_goal THEN 1 ELSE 0 END) AS home_wins
FROM matches m LEFT JOIN league l ON l.id = m.league_id
WHERE m.home_team_goal IS NOT NULL AND m.away_team_goal IS NOT NULL
GROUP BY l.name, m.season
"""


def run_custom_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Register the inputs as views and load a caller's statement into a table."""
    read_table(spark, folder, "match").createOrReplaceTempView("matches")
    read_table(spark, folder, "league").createOrReplaceTempView("league")
    store = new_store(spark, "custom")
    return run_transform(store, "league_goals", GOALS_PER_LEAGUE_SQL)


def run_match_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rules broken per match; the offending rows are written to a quarantine table."""
    matches, team = read_table(spark, folder, "match"), read_table(spark, folder, "team")
    quarantine(new_store(spark, "quarantine"), matches, team)
    return validation(matches, team)


def run_check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty gate over the soccer inputs and the standings."""
    names = ["country", "league", "match", "team", "team_attributes", "player",
             "player_attributes"]
    tables = [("matches" if n == "match" else n, read_table(spark, folder, n)) for n in names]
    tables.append(("points", points_table(*_soccer(spark, folder), season_prefix="2015")))
    return check_not_empty(spark, tables)




def load_new_batches(store: TableStore, batches: dict[str, DataFrame], songs: DataFrame,
                     fact: str = "songplays_log", ledger: str = "loaded_batches") -> DataFrame:
    """Append the fact rows of every batch not yet recorded as loaded.

    A batch's rows go to its own partition (``batch_id``), overwritten if a failed
    run left it behind, and only then is the batch recorded in the ledger. Readers
    see only recorded batches, so a failed run is invisible and a rerun skips
    what is done. Returns the visible fact rows.
    """
    spark = store.spark
    if not store.exists(ledger):
        store.replace(ledger, spark.createDataFrame([], "batch_id string"))
    done = {r["batch_id"] for r in store.read(ledger).collect()}  # one row per batch
    for batch_id, events in batches.items():
        if batch_id in done:
            continue
        rows = require_not_null(play_plans.songplays_fact(events, songs, check=False),
                                SONGPLAYS.not_null, "songplays")
        rows = rows.withColumn("batch_id", F.lit(batch_id))
        if store.exists(fact):
            store.overwrite_partitions(fact, rows)
        else:
            store.replace(fact, rows, partition_by=("batch_id",))
        store.append(ledger, spark.createDataFrame([(batch_id,)], "batch_id string"))
    return visible_batches(store, fact, ledger)


def visible_batches(store: TableStore, fact: str, ledger: str) -> DataFrame:
    """Fact rows of the batches recorded in the ledger."""
    rows = store.read(fact).join(store.read(ledger), "batch_id", "left_semi")
    return rows.select(*SONGPLAYS.names)


def clear_table(store: TableStore, name: str) -> DataFrame:
    """Remove all rows of ``name`` and keep its schema (an empty replace, so the
    switch is atomic like any other)."""
    current = store.read(name)
    store.replace(name, store.spark.createDataFrame([], current.schema))
    return store.read(name)


def insert_columns(store: TableStore, name: str, df: DataFrame, spec: TableSpec) -> DataFrame:
    """Insert ``df`` into ``name``, binding its columns to the table's by position
    and casting them to the declared types."""
    store.create(spec, name)
    store.append(name, conform(df, spec))
    return store.read(name)


def run_insert_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The play users, selected under their log names, inserted by position into a
    new users table."""
    plays_only = play_plans.plays(read_plays(spark, folder))
    rows = plays_only.select("userid", "firstname", "lastname", "gender", "level")
    return insert_columns(new_store(spark, "insert"), "users", rows, USERS)
