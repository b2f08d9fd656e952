"""Match result expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def result_code(home_goal: Column, away_goal: Column) -> Column:
    """'H', 'D' or 'A' from a score; NULL when a goal is NULL."""
    return (F.when(home_goal > away_goal, F.lit("H"))
            .when(home_goal < away_goal, F.lit("A"))
            .when(home_goal == away_goal, F.lit("D")))


def match_outcome(home: Column, away: Column, home_goal: Column, away_goal: Column,
                  target: Column) -> Column:
    """'W', 'D' or 'L' for the club ``target`` (compared by name).

    The winner is a name, so when both clubs carry the same one, both sides win.
    NULL without a score, and for a target that did not play.
    """
    winner = F.when(home_goal > away_goal, home).when(away_goal > home_goal, away)
    result = F.when(winner.isNull(), F.lit("D")).when(winner == target, F.lit("W")).otherwise(F.lit("L"))
    return F.when(home_goal.isNotNull() & away_goal.isNotNull() & target.isin(home, away), result)


def points_earned(outcome: Column, win: int = 3, draw: int = 1, loss: int = 0) -> Column:
    """Points for an outcome; anything that is neither 'W' nor 'L' earns ``draw``."""
    return (F.when(outcome == "W", F.lit(win)).when(outcome == "L", F.lit(loss))
            .otherwise(F.lit(draw)))


def rank_score(points: Column, gd: Column, gf: Column, w_points: int = 10000,
               w_gd: int = 50, w_gf: int = 1) -> Column:
    """Weighted ranking key ``points*10000 + GD*50 + GF`` (a weighted sum, not a
    three-level sort)."""
    return (points.cast("long") * w_points + gd.cast("long") * w_gd
            + gf.cast("long") * w_gf)
