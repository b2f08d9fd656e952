"""Column expressions and staging rules on small hand-made rows."""

import pytest
from pyspark.sql import functions as F

from scoreline.functions.dates import (age_on, calendar_parts, epoch_ms_to_timestamp,
                                      parse_day)
from scoreline.functions.incidents import count_incidents, possession_values
from scoreline.functions.scoring import match_outcome, points_earned, rank_score
from scoreline.functions.text import blank_as_null, stage_strings, truncate_utf8
from scoreline.schemas import MATCH


def test_truncate_on_character_boundary(spark):
    df = spark.createDataFrame([("aé€",), ("abcd",), ("abcde",), (None,)], "s string")
    got = [r[0] for r in df.select(truncate_utf8(F.col("s"), 4)).collect()]
    assert got == ["aé", "abcd", "abcd", None]


def test_blank_as_null(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), (" x ",), (None,)], "s string")
    got = [r[0] for r in df.select(blank_as_null(F.col("s"))).collect()]
    assert got == [None, None, None, " x ", None]


def test_parse_day_padding_optional(spark):
    df = spark.createDataFrame([("2015-8-8 00:00:00",), ("2015-08-08",), ("2015-13-01 00:00:00",),
                                ("junk",), (None,)], "d string")
    got = [str(r[0]) if r[0] else None for r in df.select(parse_day(F.col("d"))).collect()]
    assert got == ["2015-08-08", "2015-08-08", None, None, None]


def test_epoch_and_calendar_parts(spark):
    df = spark.createDataFrame([(1541903636796,), (1546214400000,), (1546214401999,)], "ts long")
    t = epoch_ms_to_timestamp(F.col("ts"))
    rows = df.select(t.cast("string").alias("t"), *calendar_parts(t)).collect()
    assert [r["t"] for r in rows] == ["2018-11-11 02:33:56", "2018-12-31 00:00:00",
                                      "2018-12-31 00:00:01"]
    assert (rows[0]["week"], rows[0]["weekday"]) == (45, 0)
    assert (rows[1]["week"], rows[1]["year"], rows[1]["weekday"]) == (1, 2018, 1)


def test_outcome_points_and_rank_score(spark):
    df = spark.createDataFrame([("A", "B", 2, 0, "A"), ("A", "B", 2, 0, "B"), ("A", "B", 1, 1, "A"),
                                ("A", "B", None, 1, "A")], "h string, a string, hg int, ag int, t string")
    o = match_outcome(F.col("h"), F.col("a"), F.col("hg"), F.col("ag"), F.col("t"))
    rows = df.select(o.alias("o"), points_earned(o).alias("p")).collect()
    assert [(r["o"], r["p"]) for r in rows] == [("W", 3), ("L", 0), ("D", 1), (None, 1)]
    s = spark.range(1).select(rank_score(F.lit(10), F.lit(0), F.lit(60)).alias("a"),
                              rank_score(F.lit(10), F.lit(1), F.lit(5)).alias("b")).first()
    assert (s["a"], s["b"]) == (100060, 100055)


def test_incident_text(spark):
    # Made-up incident text in the stored layout.
    text = ("<goal><incident><minute>5</minute><club>1</club></incident>"
            "<incident><minute>9</minute><club>2</club></incident></goal>")
    poss = ("<possession><value><minute>45</minute><homepos>55</homepos><awaypos>45</awaypos>"
            "</value><value><minute>90</minute><homepos>52</homepos><awaypos>48</awaypos>"
            "</value></possession>")
    df = spark.createDataFrame([(text, poss), ("", None)], "g string, p string")
    rows = df.select(count_incidents(F.col("g")).alias("n"),
                     F.array_max(possession_values(F.col("p"))).alias("last")).collect()
    assert rows[0]["n"] == 2 and rows[1]["n"] == 0
    assert (rows[0]["last"]["minute"], rows[0]["last"]["homepos"]) == (90, 52)


@pytest.mark.parametrize("width,text,want", [(1, "é", ""), (2, "é", "é"), (3, "€x", "€")])
def test_truncate_widths(spark, width, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(truncate_utf8(F.col("s"), width)).first()[0] == want


def test_age_on_birthdays(spark):
    rows = [("2015-03-01", "2000-02-29"), ("2015-02-28", "2000-02-29"),
            ("2016-02-29", "2000-02-29"), ("2015-06-14", "1990-06-15"),
            ("2015-06-15", "1990-06-15"), ("2015-01-01", "2014-12-31"), ("2015-01-01", None)]
    df = spark.createDataFrame(rows, "d string, b string")
    got = [r[0] for r in df.select(age_on(F.to_date("d"), F.to_date("b"))).collect()]
    assert got == [15, 14, 16, 24, 25, 0, None]


def test_goals_by_minute_bands(spark):
    from scoreline.plans.scoring import goals_by_minute

    def goal(minute, kind):
        m = "" if minute is None else f"<minute>{minute}</minute>"
        return f"<incident>{m}<club>1</club><kind>{kind}</kind></incident>"
    # Made-up incident text in the stored format.
    text = "<goal>" + "".join([goal(0, "n"), goal(15, "header"), goal(16, "penalty"),
                               goal(90, "owngoal"), goal(95, "n"), goal(None, "n"),
                               goal("x", "n")]) + "</goal>"
    df = spark.createDataFrame([(1, "2015/2016", text), (1, "2015/2016", None),
                                (1, "2015/2016", "")], "league_id long, season string, goal string")
    got = sorted(tuple(r)[2:] for r in goals_by_minute(df).collect())
    assert got == [(1, 2, 1, 0, 0), (16, 1, 0, 1, 0), (76, 1, 0, 0, 1), (91, 1, 0, 0, 0)]


def test_cards_per_league_kinds(spark):
    from scoreline.plans.scoring import cards_per_league

    def card(kind):
        k = "" if kind is None else f"<kind>{kind}</kind>"
        return f"<incident><minute>10</minute><club>1</club>{k}</incident>"
    # Made-up incident text in the stored format.
    first = "<card>" + card("y") + card("y") + card("y2") + card(None) + "</card>"
    second = "<card>" + card("r") + "</card>"
    df = spark.createDataFrame([(1, "2015/2016", first), (1, "2015/2016", second),
                                (1, "2015/2016", "<card />"), (1, "2015/2016", None)],
                               "league_id long, season string, card string")
    got = [tuple(r) for r in cards_per_league(df).collect()]
    assert got == [(1, "2015/2016", 3, 2, 2, 4 / 3)]


def test_rating_by_age_odd_rows(spark):
    from scoreline.plans.players import rating_by_age
    player = spark.createDataFrame(
        [(1, "1990-06-15 00:00:00"), (1, "1991-01-01 00:00:00"), (2, None), (None, "1990-01-01")],
        "player_api_id long, birthday string")
    attrs = spark.createDataFrame(
        [(1, 1, "2015-06-14 00:00:00", 70), (2, 1, "2015-06-15 00:00:00", 80),
         (3, 1, "2015-06-15 00:00:00", None), (4, 2, "2015-01-01 00:00:00", 60),
         (5, 1, "bad", 50)],
        "id long, player_api_id long, date string, overall_rating int")
    got = sorted(tuple(r) for r in rating_by_age(attrs, player).collect())
    assert got == [(2015, 24, 1, 1, 70.0), (2015, 25, 1, 1, 80.0)]


def test_top_scorers_ties_and_own_goals(spark):
    from scoreline.plans.scoring import top_scorers

    def goal(player, kind):
        p = "" if player is None else f"<player>{player}</player>"
        return f"<incident><minute>5</minute><club>1</club>{p}<kind>{kind}</kind></incident>"
    # Made-up incident text in the stored format.
    first = "<goal>" + goal(7, "n") + goal(7, "penalty") + goal(8, "header") + "</goal>"
    second = "<goal>" + goal(8, "n") + goal(9, "owngoal") + goal(None, "n") + "</goal>"
    matches = spark.createDataFrame([(1, "2015/2016", first), (1, "2015/2016", second)],
                                    "league_id long, season string, goal string")
    player = spark.createDataFrame([(7, "Zed"), (7, "Abe"), (8, "Bo")],
                                   "player_api_id long, player_name string")
    got = sorted(tuple(r) for r in top_scorers(matches, player, n=1).collect())
    assert got == [(1, "2015/2016", 7, "Abe", 2, 1, 0, 1), (1, "2015/2016", 8, "Bo", 2, 0, 1, 1)]


def test_cards_by_club_credits_the_named_club(spark):
    from scoreline.plans.scoring import cards_by_club

    def card(club, kind):
        return f"<incident><minute>10</minute><club>{club}</club><kind>{kind}</kind></incident>"
    # Made-up incident text in the stored format.
    first = "<card>" + card(1, "y") + card(1, "y2") + card(2, "y") + card(3, "r") + "</card>"
    df = spark.createDataFrame([(1, "2015/2016", 1, 2, first), (1, "2015/2016", 2, 1, "<card />"),
                                (1, "2015/2016", 1, 2, None)],
                               "league_id long, season string, home_team_api_id long, "
                               "away_team_api_id long, card string")
    got = sorted(tuple(r) for r in cards_by_club(df).collect())
    assert got == [(1, "2015/2016", 1, 2, 1, 1, 1.0), (1, "2015/2016", 2, 2, 1, 0, 0.5)]


def test_staging_keeps_incident_text_whole(spark):
    text = "<goal>" + "x" * 1000
    row = stage_strings(spark.createDataFrame([(text, "s" * 300)], "goal string, season string"), MATCH).first()
    assert (row.goal, len(row.season)) == (text, 256)


def test_match_stats_count_only_reported_texts(spark):
    from scoreline.plans.scoring import match_stats_by_club

    def text(*clubs):
        return "".join(f"<incident><club>{c}</club></incident>" for c in clubs)
    # Made-up incident text in the stored format; club 9 plays in neither match.
    rows = [(1, "s", 1, 2, text(1, 1, 2, 9), "", None, None, None), (1, "s", 1, 1, None, text(1), None, None, None),
            (1, "s", 3, 1, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "league_id long, season string, home_team_api_id long, away_team_api_id long, "
                                     "shoton string, shotoff string, foulcommit string, corner string, cross_stat string")
    got = sorted(tuple(r)[2:] for r in match_stats_by_club(df).collect())
    assert got == [(1, 2, 2, 1, None, None, None), (2, 1, 1, 0, None, None, None)]
