"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (the "latest" row when ``order`` is descending).

    ``order`` must break every tie that matters, since the result is one row per
    key.  Spark plans this as a top-1 window: a partial group limit keeps one
    row per key in each input partition *before* the shuffle, so a key that
    owns a large share of the rows ships at most one row per partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank_in_key", F.row_number().over(w))
            .where(F.col("_rank_in_key") == F.lit(1))
            .drop("_rank_in_key"))
