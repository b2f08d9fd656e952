"""Checks that fail the job on rows that break a rule.

Each check is a filter whose condition raises: Catalyst keeps filters, while a
``raise_error`` inside a projected column can be pruned when the column is not
used downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_if(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Rows of ``df`` unchanged; the job fails on the first row where ``condition``
    is true (NULL counts as false)."""
    if isinstance(message, str):
        message = F.lit(message)
    return df.where(F.when(F.coalesce(condition, F.lit(False)),
                           F.raise_error(message)).isNull())
