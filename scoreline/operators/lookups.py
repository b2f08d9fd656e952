"""Dimension lookups: attach a descriptive value to a fact row by key.

The dimension is first reduced to one row per key (an aggregate with partial
map-side combine), so the join never multiplies fact rows. Join strategy is
left to Catalyst and adaptive execution: a reduced dimension that is small at
run time is broadcast, a large one is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.guards import fail_if


def keyed_values(dim: DataFrame, key: str, value: str, out_key: str, out_value: str,
                 with_count: bool = False) -> DataFrame:
    """One row per non-NULL key: the smallest value, and optionally how many rows hold it."""
    aggs = [F.min(value).alias(out_value)]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias(f"{out_value}__rows"))
    return dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(out_key)).agg(*aggs)


def lookup_first(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                 value: str, out_value: str) -> DataFrame:
    """Attach the smallest ``value`` among ``dim`` rows whose key equals ``fact_key``;
    NULL when there is none."""
    # The row count is carried although unused, so a strict and a plain lookup of
    # the same dimension share one reduced relation (and one exchange).
    reduced = keyed_values(dim, dim_key, value, f"{out_value}__key", out_value,
                           with_count=True)
    joined = fact.join(reduced, fact[fact_key] == reduced[f"{out_value}__key"], "left")
    return joined.drop(f"{out_value}__key", f"{out_value}__rows")


def lookup_strict(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                  value: str, out_value: str) -> DataFrame:
    """Like :func:`lookup_first`, but the job fails when a fact row's key is held
    by two or more dimension rows. Keys no fact row uses never fail."""
    reduced = keyed_values(dim, dim_key, value, f"{out_value}__key", out_value,
                           with_count=True)
    joined = fact.join(reduced, fact[fact_key] == reduced[f"{out_value}__key"], "left")
    rows = F.col(f"{out_value}__rows")
    checked = fail_if(joined, rows > 1,
                      F.concat(F.lit(f"{fact_key}: more than one row for key "),
                               F.col(fact_key).cast("string")))
    return checked.drop(f"{out_value}__key", f"{out_value}__rows")
