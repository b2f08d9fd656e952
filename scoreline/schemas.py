"""Declared table specs: column types in declared order, string widths and keys.

Column order matters: CSV fields bind to columns by position. String widths
are in UTF-8 bytes; a warehouse ``TEXT`` column is stored as 256 bytes wide.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
ODDS = T.DecimalType(18, 4)
WHOLE = T.DecimalType(18, 0)
TS = T.TimestampNTZType()

DEFAULT_WIDTH = 256


@dataclass(frozen=True)
class TableSpec:
    """A table's declared shape and rules."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    widths: dict[str, int | None] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def is_string(self, column: str) -> bool:
        return isinstance(dict(self.columns)[column], T.StringType)

    def width(self, column: str) -> int | None:
        """Byte width of a string column, None for unbounded text and other types."""
        if not self.is_string(column):
            return None
        return self.widths.get(column, DEFAULT_WIDTH)


def _cols(names: str, dtype: T.DataType) -> list[tuple[str, T.DataType]]:
    return [(n, dtype) for n in names.split()]


# The 33 skill ratings of a player snapshot, in declared order.
SKILL_COLUMNS = (
    "crossing finishing heading_accuracy short_passing volleys dribbling curve "
    "free_kick_accuracy long_passing ball_control acceleration sprint_speed agility "
    "reactions balance shot_power jumping stamina strength long_shots aggression "
    "interceptions positioning vision penalties marking standing_tackle sliding_tackle "
    "gk_diving gk_handling gk_kicking gk_positioning gk_reflexes"
).split()

# Bookmaker codes in declared order; each has home, draw and away odds columns.
BOOKMAKERS = ("B365", "BW", "IW", "LB", "PS", "WH", "SJ", "VC", "GB", "BS")

# Match incident text columns in declared order.
INCIDENT_COLUMNS = ("goal", "shoton", "shotoff", "foulcommit", "card", "cross_stat",
                    "corner", "possession")

SIDES = ("home", "away")
SLOTS = tuple(range(1, 12))

COUNTRY = TableSpec(
    "country", tuple(_cols("id", LONG) + _cols("name", STR)),
    primary_key=("id",), unique=("name",))

LEAGUE = TableSpec(
    "league", tuple(_cols("id country_id", LONG) + _cols("name", STR)),
    primary_key=("id",), unique=("name",))

PLAYER = TableSpec(
    "player",
    tuple(_cols("id player_api_id", LONG) + _cols("player_name", STR)
          + _cols("player_fifa_api_id", LONG) + _cols("birthday", STR)
          + _cols("height weight", ODDS)),
    primary_key=("id",), unique=("player_api_id", "player_fifa_api_id"))

PLAYER_ATTRIBUTES = TableSpec(
    "player_attributes",
    tuple(_cols("id player_fifa_api_id player_api_id", LONG) + _cols("date", STR)
          + _cols("overall_rating potential", INT)
          + _cols("preferred_foot attacking_work_rate defensive_work_rate", STR)
          + [(s, INT) for s in SKILL_COLUMNS]),
    primary_key=("id",))

TEAM = TableSpec(
    "team",
    tuple(_cols("id team_api_id team_fifa_api_id", LONG)
          + _cols("team_long_name team_short_name", STR)),
    primary_key=("id",), unique=("team_api_id",))

TEAM_ATTRIBUTES = TableSpec(
    "team_attributes",
    tuple(_cols("id team_fifa_api_id team_api_id", LONG) + _cols("date", STR)
          + _cols("buildUpPlaySpeed", INT) + _cols("buildUpPlaySpeedClass", STR)
          + _cols("buildUpPlayDribbling", INT) + _cols("buildUpPlayDribblingClass", STR)
          + _cols("buildUpPlayPassing", INT)
          + _cols("buildUpPlayPassingClass buildUpPlayPositioningClass", STR)
          + _cols("chanceCreationPassing", INT) + _cols("chanceCreationPassingClass", STR)
          + _cols("chanceCreationCrossing", INT) + _cols("chanceCreationCrossingClass", STR)
          + _cols("chanceCreationShooting", INT)
          + _cols("chanceCreationShootingClass chanceCreationPositioningClass", STR)
          + _cols("defencePressure", INT) + _cols("defencePressureClass", STR)
          + _cols("defenceAggression", INT) + _cols("defenceAggressionClass", STR)
          + _cols("defenceTeamWidth", INT)
          + _cols("defenceTeamWidthClass defenceDefenderLineClass", STR)),
    primary_key=("id",))


def _match_columns() -> list[tuple[str, T.DataType]]:
    cols = _cols("id country_id league_id", LONG) + _cols("season", STR) + _cols("stage", INT)
    cols += _cols("date", STR) + _cols("match_api_id home_team_api_id away_team_api_id", LONG)
    cols += _cols("home_team_goal away_team_goal", INT)
    for axis in ("X", "Y"):
        cols += [(f"{side}_player_{axis}{n}", INT) for side in SIDES for n in SLOTS]
    cols += [(f"{side}_player_{n}", LONG) for side in SIDES for n in SLOTS]
    cols += [(c, STR) for c in INCIDENT_COLUMNS]
    cols += [(f"{b}{o}", ODDS) for b in BOOKMAKERS for o in "HDA"]
    return cols


MATCH = TableSpec("match", tuple(_match_columns()), primary_key=("id",),
                  widths={c: None for c in INCIDENT_COLUMNS},
                  unique=("match_api_id",))

STAGING_EVENTS = TableSpec(
    "staging_events",
    tuple(_cols("artist auth firstname gender", STR) + _cols("iteminsession", INT)
          + _cols("lastname", STR) + _cols("length", DBL)
          + _cols("level location method page", STR) + _cols("registration", DBL)
          + _cols("sessionid", LONG) + _cols("song", STR) + _cols("status", INT)
          + _cols("ts", LONG) + _cols("useragent", STR) + _cols("userid", LONG)))

STAGING_SONGS = TableSpec(
    "staging_songs",
    tuple(_cols("num_songs", INT) + _cols("artist_id artist_name", STR)
          + _cols("artist_latitude artist_longitude", DBL)
          + _cols("artist_location song_id title", STR) + _cols("duration", DBL)
          + _cols("year", INT)))

SONGPLAYS = TableSpec(
    "songplays",
    tuple(_cols("playid", STR) + _cols("start_time", TS) + _cols("userid", LONG)
          + _cols("level songid artistid", STR) + _cols("sessionid", LONG)
          + _cols("location user_agent", STR)),
    primary_key=("playid",), not_null=("playid", "start_time", "userid"),
    widths={"playid": 32})

USERS = TableSpec(
    "users", tuple(_cols("userid", LONG) + _cols("first_name last_name gender level", STR)),
    primary_key=("userid",), not_null=("userid",))

SONGS = TableSpec(
    "songs", tuple(_cols("songid title artistid", STR) + _cols("year", INT)
                   + _cols("duration", WHOLE)),
    primary_key=("songid",), not_null=("songid",))

ARTISTS = TableSpec(
    "artists", tuple(_cols("artistid name location", STR) + _cols("lattitude longitude", WHOLE)),
    not_null=("artistid",))

TIME = TableSpec(
    "time", tuple(_cols("start_time", TS) + _cols("hour day week month year weekday", INT)))

POINTS = TableSpec(
    "points",
    tuple(_cols("league_name season", STR) + _cols("stage", INT)
          + _cols("table_position", LONG) + _cols("team_name_stats", STR)
          + _cols("W D L GF GA GD cum_points", LONG)))

POINTS_BY_LEAGUE = TableSpec(
    "points_by_league", tuple(_cols("league_id", LONG) + list(POINTS.columns)),
    partition_by=("league_id", "season"))

# The seven soccer input tables in load order, keyed by the name their files use.
SOCCER_TABLES = {
    "country": COUNTRY, "league": LEAGUE, "player": PLAYER,
    "player_attributes": PLAYER_ATTRIBUTES, "team": TEAM,
    "team_attributes": TEAM_ATTRIBUTES, "match": MATCH,
}

SONG_TABLES = {"staging_events": STAGING_EVENTS, "staging_songs": STAGING_SONGS}

ALL_SPECS = {s.name: s for s in [*SOCCER_TABLES.values(), STAGING_EVENTS, STAGING_SONGS,
                                 SONGPLAYS, USERS, SONGS, ARTISTS, TIME, POINTS]}
