"""Monthly sales forecasts for each product category.

A category's average month of the last year is carried forward, shaped by the
season of the whole business over up to three years and by its growth from the
year before last to the last one.  Season and growth are steadier over all
sales than in a single category.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .trends import dated
from .reports import with_attributes
from .warehouse import Gold, warehouse_for

YEARS = 3

#: Growth from one year to the next that a forecast may carry on.
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0


def monthly_factors(totals: dict[int, float]) -> list[float]:
    """For the next twelve months, what to multiply an average month of the last year by.

    ``totals`` has all sales by how many months ago they were, from 0.
    """
    years = [[totals.get(12 * year + 11 - month, 0.0) for month in range(12)] for year in range(YEARS)]
    sums = [sum(year) for year in years]
    growth = min(MOST_GROWTH, max(LEAST_GROWTH, sums[0] / sums[1])) if sums[0] > 0 and sums[1] > 0 else 1.0
    full = [(year, total) for year, total in zip(years, sums) if total > 0]
    return [growth * sum(12 * year[month] / total for year, total in full) / len(full) if full else 1.0 for month in range(12)]


def forecast(gold: Gold, last_day: _dt.date) -> DataFrame:
    """Expected sales of each category in the twelve months after ``last_day``, the last day of a month.

    Only order lines up to that day count.  Categories without any have no forecast.
    """
    ago = (F.lit(12 * last_day.year + last_day.month) - 12 * F.year("order_date") - F.month("order_date")).alias("ago")
    sold = dated(gold.fact_sales).where(F.col("order_date") <= F.lit(last_day)).groupBy("product_key", ago).agg(
        F.sum("sales_amount").alias("sales"))
    months = with_attributes(sold, gold.dim_products, "product_key", ["category"], "left")
    recent = months.where(F.col("ago") < 12 * YEARS).groupBy("ago").agg(F.sum("sales").cast("double").alias("sales")).collect()
    factors = monthly_factors({r.ago: r.sales or 0.0 for r in recent})
    first = last_day + _dt.timedelta(days=1)
    ahead = F.array(*[F.struct(F.add_months(F.lit(first), n).alias("forecast_month"), F.lit(factor).alias("factor"))
                      for n, factor in enumerate(factors)])
    average = F.coalesce(F.sum(F.when(F.col("ago") < 12, F.col("sales"))), F.lit(0)).cast("double") / 12
    return months.groupBy("category").agg(average.alias("average")).select("category", "average", F.explode(ahead).alias("to")).select(
        "category", "to.forecast_month", F.greatest(F.lit(0.0), F.col("average") * F.col("to.factor")).alias("forecast_sales"))


def forecast_sales(spark: SparkSession, source_dir: str, last_day: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """Expected monthly sales of each category in the year after ``last_day``."""
    return forecast(warehouse_for(spark, source_dir).gold(), last_day)
