"""Period trends: measures per period, running totals and period-over-period change.

The windows here run over *aggregated* rows -- one row per period, or per
period and product -- never over order lines, so an unpartitioned running
window touches at most a few hundred rows.  Validity ranges are the exception:
they close over single versions, and say themselves how they cope with many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import trunc_div
from .joins import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_CONF
from .keys import assign_dense_key

INCREASE, DECREASE, NO_CHANGE = "Increase", "Decrease", "No change"


def change_label(diff: Column, up: str = INCREASE, down: str = DECREASE,
                 same: str = NO_CHANGE) -> Column:
    """Label a difference by its sign; zero and NULL are ``same``."""
    return F.when(diff > F.lit(0), F.lit(up)).when(diff < F.lit(0), F.lit(down)).otherwise(
        F.lit(same))


def running(df: DataFrame, period: str, total: str, mean: str,
            total_out: str, mean_out: str) -> DataFrame:
    """Add a running sum of ``total`` and a truncated running mean of ``mean``.

    The running mean is the sum of the non-NULL period values up to and
    including this period over their count, truncated toward zero.
    """
    w = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.withColumn(total_out, F.sum(total).over(w).cast("long"))
            .withColumn(mean_out, trunc_div(F.sum(mean).over(w), F.count(mean).over(w))))


def previous_present(df: DataFrame, order: str, value: str, out: str,
                     partition: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: ``value`` of the nearest earlier row present (gaps skipped)."""
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    return df.withColumn(out, F.lag(value, 1).over(w))


def close_validity_ranges(df: DataFrame, start: str, key: str, order: Sequence[Column], end: str,
                          hot_key_rows: int | None = None) -> DataFrame:
    """Add each version's ``end``: the next version's start date minus one day within ``key``.

    NULL for the last version.  ``order`` orders the versions of one key;
    ties in it decide which of two same-day versions closes first.

    A window brings all versions of a key to one task.  If some key, NULL
    included, has more than ``hot_key_rows`` of them, all rows are numbered
    across tasks instead, and each one finds the next by its number.
    """
    if hot_key_rows is None:
        hot_key_rows = int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    until = lambda following: F.date_sub(F.to_date(following), 1)
    most = df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if most <= hot_key_rows:
        return df.withColumn(end, until(F.lead(start, 1).over(Window.partitionBy(key).orderBy(*order))))
    numbered = assign_dense_key(df, [F.col(key).asc_nulls_first(), *order], "_row")
    following = numbered.select((F.col("_row") - 1).alias("_before"), F.col(key).alias("_next_key"),
                                F.col(start).alias("_next_start"))
    same_key = F.col(key).eqNullSafe(F.col("_next_key"))
    return numbered.join(following, F.col("_row") == F.col("_before"), "left").withColumn(
        end, until(F.when(same_key, F.col("_next_start")))).drop("_row", "_before", "_next_key", "_next_start")
