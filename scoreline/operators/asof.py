"""As-of join: attach to each left row the latest right row of the same key whose
day is on or before the left row's day.

No candidate pairs are formed. Both sides are stacked into one relation and a
running ``last(..., ignorenulls)`` over (key, time bucket) carries the latest
right row forward to the left rows. The latest right row of earlier buckets comes
from a per-(key, bucket) summary, so a key with many rows is still spread over
one task per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEAR_DAYS = 366


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_day: Column,
                right_day: Column, right_tiebreak: Column, payload: dict[str, Column],
                bucket_days: int = YEAR_DAYS) -> DataFrame:
    """Left rows with ``payload`` columns from the right row of the same ``key`` with
    the largest (day, tiebreak) whose day is on or before the left day.

    Payload columns are NULL when no right row qualifies or the left day is NULL.
    Right rows with a NULL day never qualify. ``key`` must name a column on both sides.
    """
    left_cols = left.columns
    pay = F.struct(*[v.alias(k) for k, v in payload.items()])

    def bucket(d: Column) -> Column:
        return F.floor(F.datediff(d, F.lit("1970-01-01").cast("date"))
                       / F.lit(bucket_days)).cast("long")

    lrows = left.select(
        F.col(key).alias("_k"), left_day.alias("_day"), F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_tb"), F.lit(None).cast(pay_type(right, pay))
        .alias("_pay"), F.struct(*left_cols).alias("_left"))
    rrows = right.where(F.col(key).isNotNull() & right_day.isNotNull()).select(
        F.col(key).alias("_k"), right_day.alias("_day"), F.lit(0).alias("_kind"),
        right_tiebreak.cast("long").alias("_tb"), pay.alias("_pay"),
        F.lit(None).cast(left.select(F.struct(*left_cols)).schema[0].dataType).alias("_left"))
    both = lrows.unionByName(rrows).withColumn("_b", bucket(F.col("_day")))
    order = Window.partitionBy("_k", "_b").orderBy("_day", "_kind", "_tb").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scanned = both.withColumn("_found", F.last("_pay", ignorenulls=True).over(order))
    # Latest right row of each (key, bucket), then the latest of all earlier buckets.
    # Every (key, bucket) with rows on either side appears, so left rows whose own
    # bucket holds no right row still find the carry from earlier buckets.
    right_row = F.when(F.col("_kind") == 0, F.struct("_day", "_tb", "_pay"))
    summary = both.groupBy("_k", "_b").agg(F.max(right_row)["_pay"].alias("_last"))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("_k", "_b", F.last("_last", ignorenulls=True).over(earlier)
                             .alias("_carry"))
    lefts = scanned.where(F.col("_kind") == 1)
    joined = lefts.join(summary, ["_k", "_b"], "left")
    found = F.when(F.col("_day").isNotNull(), F.coalesce(F.col("_found"), F.col("_carry")))
    out = joined.select("_left.*", found.alias("_match"))
    return out.select(*left_cols, *[F.col("_match")[k].alias(k) for k in payload])


def pay_type(df: DataFrame, pay: Column):
    """Data type of a struct expression over ``df``."""
    return df.select(pay.alias("p")).schema["p"].dataType
