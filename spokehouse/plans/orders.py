"""Order analytics over the cleansed order lines: delivery, margin, baskets and retention.

Every job first collapses the lines to what its result needs -- days to ship
per month, sales per product and day, one basket per order, one row per
customer and month -- so that joins and windows never see raw lines of a
customer or product with a large share of all sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, months_between_boundaries
from ..operators.dedup import latest_per_key
from .gold import current_versions
from .warehouse import warehouse_for


def _silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return warehouse_for(spark, source_dir).silver(name)


def shipping_times(sales: DataFrame) -> DataFrame:
    """Per order month: shipped lines, mean and 90th percentile of days to ship, late lines.

    Lines that shipped before they were ordered are faults and don't count.
    The percentile is the smallest number of days that covers 90% of the lines.
    Lines are counted per (month, days) first, so it is exact without sorting them.
    """
    days = F.date_diff("sls_ship_dt", "sls_order_dt")
    counted = (sales.where(days >= 0)
               .groupBy(month_start("sls_order_dt").alias("order_month"), days.alias("days"))
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late")))
    month = Window.partitionBy("order_month")
    covered = F.sum("lines").over(month.orderBy("days"))
    enough = covered * 10 >= F.sum("lines").over(month) * 9
    return (counted.withColumn("enough", enough).groupBy("order_month").agg(
        F.sum("lines").alias("shipped_lines"),
        (F.sum(F.col("days") * F.col("lines")) / F.sum("lines")).alias("avg_days"),
        F.min(F.when(F.col("enough"), F.col("days"))).alias("p90_days"),
        F.sum("late").alias("late_lines")))


def gross_profit(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly sales, cost and gross profit per product line.

    Each line is costed at the product version valid on its order date; of
    several, the one with the highest id, cost and product line.  Lines
    without a valid version form the NULL product line and have no cost.
    """
    daily = (sales.where(F.col("sls_order_dt").isNotNull())
             .groupBy("sls_prd_key", "sls_order_dt")
             .agg(F.sum("sls_sales").alias("sales"), F.sum("sls_quantity").alias("units")))
    version = versions.select("prd_id", "prd_key", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt")
    valid = ((F.col("sls_prd_key") == F.col("prd_key"))
             & (F.col("prd_start_dt") <= F.col("sls_order_dt"))
             & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("sls_order_dt"))))
    costed = latest_per_key(daily.join(version, valid, "left"), ["sls_prd_key", "sls_order_dt"],
                            [F.col(c).desc_nulls_last() for c in ("prd_id", "prd_cost", "prd_line")])
    return (costed.groupBy(month_start("sls_order_dt").alias("order_month"),
                           F.col("prd_line").alias("product_line"))
            .agg(F.sum("sales").alias("total_sales"),
                 F.sum(F.col("units") * F.col("prd_cost")).alias("total_cost"))
            .withColumn("gross_profit", F.col("total_sales") - F.col("total_cost")))


def basket_pairs(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Pairs of current products found in one order, with their lift over chance.

    An order's basket is its set of products, at most the size of the
    catalogue.  Equal baskets are counted together before any pair is formed,
    so the pairs grow with the different baskets and not with the orders.
    """
    current = current_versions(versions).select(F.col("prd_key").alias("sls_prd_key")).distinct()
    baskets = (sales.where(F.col("sls_ord_num").isNotNull())
               .join(current, "sls_prd_key", "left_semi")
               .groupBy("sls_ord_num").agg(F.sort_array(F.collect_set("sls_prd_key")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("orders")))
    # Each product with itself counts its orders; with a later one, the orders of the pair.
    pairs = (baskets.select("orders", "basket", F.posexplode("basket").alias("at", "product_a"))
             .select("orders", "product_a",
                     F.explode(F.expr("slice(basket, at + 1, size(basket))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together")))
    single = pairs.where(F.col("product_a") == F.col("product_b"))
    all_orders = baskets.agg(F.sum("orders").cast("double")).scalar()
    return (pairs.where(F.col("product_a") != F.col("product_b"))
            .join(single.select("product_a", F.col("orders_together").alias("orders_a")), "product_a")
            .join(single.select("product_b", F.col("orders_together").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * all_orders
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def cohorts(fact: DataFrame) -> DataFrame:
    """How many customers of each first-order month still order later, and what they spend."""
    months = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_key", month_start("order_date").alias("month"))
              .agg(F.sum("sales_amount").alias("sales")))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    active = (months.withColumn("cohort_month", first)
              .groupBy("cohort_month", months_between_boundaries("cohort_month", "month").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("total_sales")))
    # Every customer of a cohort is active in month 0, the cohort's largest count.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers",
                         (F.col("active_customers") / size).alias("retention"), "total_sales")


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days to ship and lines shipped after they fell due, per order month."""
    return shipping_times(_silver(spark, source_dir, "crm_sales_details"))


def monthly_gross_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross profit per month and product line, at the cost valid on each order date."""
    return gross_profit(_silver(spark, source_dir, "crm_sales_details"),
                        _silver(spark, source_dir, "crm_prd_info"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that share orders, with the lift over chance."""
    return basket_pairs(_silver(spark, source_dir, "crm_sales_details"),
                        _silver(spark, source_dir, "crm_prd_info"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's new customers followed through their later months."""
    return cohorts(warehouse_for(spark, source_dir).gold().fact_sales)
