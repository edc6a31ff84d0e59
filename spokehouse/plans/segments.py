"""Customer and product segmentation.

Customers are segmented by behaviour over their order history: how long they
have been buying (months from first to last order) and how much they spent.
Products are segmented by unit cost.  Thresholds are parameters; the
defaults are the usual retail split of a year of history and 5,000 in
spending, and cost bands of 100, 500 and 1,000.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import months_between_boundaries
from .warehouse import warehouse_for

VIP, REGULAR, NEW = "VIP", "Regular", "New"


def customer_history(fact: DataFrame) -> DataFrame:
    """Per known customer: first and last order date, lifespan in months, total spending.

    One map-side-combined aggregate by customer key, so a customer with a
    large share of all lines never reaches one task as raw lines.
    """
    per_customer = (fact.where(F.col("customer_key").isNotNull())
                    .groupBy("customer_key").agg(
                        F.min("order_date").alias("first_order"),
                        F.max("order_date").alias("last_order"),
                        F.sum("sales_amount").cast("long").alias("total_spending")))
    return per_customer.withColumn(
        "lifespan_months", months_between_boundaries("first_order", "last_order"))


def customer_segment(lifespan: Column, spending: Column, min_months: int,
                     vip_spending: int) -> Column:
    """VIP, Regular or New from months of history and total spending."""
    loyal = lifespan >= F.lit(min_months)
    return (F.when(loyal & (spending > F.lit(vip_spending)), F.lit(VIP))
            .when(loyal, F.lit(REGULAR))
            .otherwise(F.lit(NEW)))


def segment_customers(fact: DataFrame, min_months: int = 12,
                      vip_spending: int = 5000) -> DataFrame:
    """Each ordering customer's segment: VIP, Regular or New."""
    hist = customer_history(fact)
    return hist.withColumn("customer_segment", customer_segment(
        F.coalesce(F.col("lifespan_months"), F.lit(0)),
        F.coalesce(F.col("total_spending"), F.lit(0)), min_months, vip_spending))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of ordering customers per behaviour segment."""
    fact = warehouse_for(spark, source_dir).gold().fact_sales
    return (segment_customers(fact).groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("total_customers"))
            .orderBy(F.desc("total_customers"), "customer_segment"))


def cost_band(cost: Column, bounds: Sequence[int]) -> Column:
    """Label a cost with its band: ``Below b0``, ``b0-b1``, ..., ``Above bn``."""
    expr = F.when(cost < F.lit(bounds[0]), F.lit(f"Below {bounds[0]}"))
    for lo, hi in zip(bounds, bounds[1:]):
        expr = expr.when(cost < F.lit(hi), F.lit(f"{lo}-{hi}"))
    return F.when(cost.isNull(), F.lit("n/a")).otherwise(
        expr.otherwise(F.lit(f"Above {bounds[-1]}")))


def product_segments(spark: SparkSession, source_dir: str,
                     bounds: Sequence[int] = (100, 500, 1000)) -> DataFrame:
    """Number of current products per cost band, with the sales of the band."""
    g = warehouse_for(spark, source_dir).gold()
    sales = g.fact_sales.groupBy("product_key").agg(F.sum("sales_amount").alias("sales"))
    banded = (g.dim_products.select("product_key", cost_band(F.col("cost"), bounds)
                                    .alias("cost_range"))
              .join(sales, "product_key", "left"))
    return (banded.groupBy("cost_range").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("total_sales"))
        .orderBy(F.desc("total_products"), "cost_range"))
