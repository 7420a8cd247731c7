"""Keeping the newest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (give descending
    orders for "newest"). Rows tied on every order column are equal records,
    so any of them may be kept.

    Planned as ``row_number() == 1``, which Spark runs as a window group
    limit on both sides of the shuffle: every map task forwards only its best
    row per key, so a key with many versions costs one row of shuffle per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
