"""Goals and titles in small made-up seasons."""

from datetime import date

from scoreline.plans import clubs, incidents

MATCH = ("id long, league_id long, season string, stage int, date string, home_team_api_id long, away_team_api_id long, "
         "home_team_goal int, away_team_goal int, goal string")


def goals(*found):
    return "<goal>" + "".join(f"<incident><minute>{minute}</minute><club>{club}</club><kind>{kind}</kind></incident>"
                              for minute, club, kind in found) + "</goal>"


def test_comebacks_with_own_goals_and_shuffled_incidents(spark):
    cases = [((2, 1), goals((80, 1, "n"), (10, 2, "n"), (70, 1, "header"))),      # behind until 70
             ((2, 1), goals((80, 1, "n"), (10, 1, "owngoal"), (70, 2, "owngoal"))),  # own goals count for the other
             ((2, 1), goals((10, 2, "n"), (10, 1, "n"), (70, 1, "n"))),           # level again within the minute
             ((1, 3), goals((5, 1, "n"), (50, 2, "n"), (60, 2, "n"), (90, 2, "n"), (1, 9, "n"), ("", 1, "n"))),
             ((3, 2), goals((1, 2, "n"), (2, 2, "n"), (50, 1, "n"), (60, 1, "n"), (90, 1, "n"))),
             ((2, 1), goals((80, 1, "n"), (10, 2, "n"))),                         # doesn't give the score
             ((1, 1), goals((80, 1, "n"), (10, 2, "n"))), ((2, 1), None), ((1, 0), "")]
    matches = spark.createDataFrame([(i, 5, "2015/2016", 1, "2015-08-01", 1, 2, *score, text)
                                     for i, (score, text) in enumerate(cases)], MATCH)
    got = {r.id: (r.team_api_id, r.deficit) for r in incidents.comeback_wins(matches).collect()}
    assert got == {0: (1, 1), 1: (1, 1), 3: (2, 1), 4: (1, 2)}


def test_incident_fields_that_are_no_numbers(spark):
    text = ("<card><incident><minute>45+2</minute><club></club><player>7</player><kind> y </kind></incident>cut"
            "<incident><minute>9</minute><ref>99999999999999999999</ref><kind></kind></incident><incident>")
    row = (1, 5, "2015/2016", text, *[None] * 6)
    matches = spark.createDataFrame([row], "id long, league_id long, season string, card string, goal string, shoton string, "
                                    "shotoff string, foulcommit string, cross_stat string, corner string")
    got = [tuple(r)[3:] for r in incidents.match_incidents(matches).orderBy("position").collect()]
    assert got == [("card", 1, None, None, 7, " y ", None), ("card", 2, 9, None, None, None, None)]


def season(spark, results, league=1):
    rows = [(i, league, "2015/2016", 1, f"2015-08-{day:02}", home, away, *score, None)
            for i, (day, home, away, score) in enumerate(results)]
    team = spark.createDataFrame([(n, f"club {n}") for n in range(1, 4)], "team_api_id long, team_long_name string")
    return {r.team_api_id: (r.decided_on, r.matches_left) for r in
            clubs.title_decided(spark.createDataFrame(rows, MATCH), team).collect()}


def test_day_a_title_is_decided(spark):
    early = [(1, 1, 2, (1, 0)), (2, 1, 3, (2, 0)), (3, 2, 3, (0, 0)), (4, 3, 2, (1, 1)), (5, 2, 1, (0, 1)), (6, 3, 1, (0, 4))]
    # After day 4 club 1 has 6 points; clubs 2 and 3 can still reach 5.
    assert season(spark, early) == {1: (date(2015, 8, 4), 2)}
    level = [(1, 1, 2, (1, 0)), (2, 2, 1, (3, 0)), (3, 3, 1, (0, 0))]
    assert season(spark, level + [(4, 2, 3, (0, 3))]) == {3: (date(2015, 8, 4), 0)}
    assert season(spark, [(1, 1, 2, (1, 0)), (9, 2, 1, (1, 0))]) == {1: (date(2015, 8, 9), 0), 2: (date(2015, 8, 9), 0)}
