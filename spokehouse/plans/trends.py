"""Trend, cumulative and share analysis over the gold sales fact.

Period reports are built from stored months: sums, and the month's customers
as bitmaps over their dense keys.  Bitmaps of several months merge into the
exact number of distinct customers of a longer period, so a report on years
doesn't read the order lines again.  Running and period-over-period windows
run over the aggregated periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.arith import percent_text, trunc_div, trunc_mean
from ..functions.dates import month_label, month_start, year_start
from ..operators.periods import change_label, previous_present, running
from ..session import new_run_id
from .reports import per_key, regroup, with_attributes
from .warehouse import Warehouse, warehouse_for


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).gold().fact_sales


def dated(fact: DataFrame) -> DataFrame:
    """Fact rows with an order date."""
    return fact.where(F.col("order_date").isNotNull())


MEASURES, MONTHS = "measures", "months"
MONTHS_SCHEMA = "order_date date, customer_block bigint, sales bigint, quantity bigint, customers binary"


def monthly_measures(wh: Warehouse) -> DataFrame:
    """Stored measures of each month, made once for each published gold.

    A month has one row for each block of customer keys that ordered in it, with
    the block's customers as a bitmap; lines without a customer have a NULL block.
    """
    fact, run = wh.gold().fact_sales, wh.store.current("gold")["run_id"]
    stored = wh.store.current(MEASURES)
    if stored is None or stored["gold"] != run:
        months = dated(fact).groupBy(month_start("order_date").alias("order_date"),
                                     F.bitmap_bucket_number("customer_key").alias("customer_block")).agg(
            F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"),
            F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("customers"))
        run_id = new_run_id()
        wh.store.commit(MEASURES, run_id, [wh.store.write(MEASURES, MONTHS, months, run_id)], {"gold": run})
    return wh.store.read(MEASURES, MONTHS, MONTHS_SCHEMA)


def period_measures(months: DataFrame, keys: list[Column], customers: str) -> DataFrame:
    """Sales, distinct customers and quantity per period key, from stored months."""
    blocks = months.groupBy(*keys, "customer_block").agg(
        F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"), F.bitmap_or_agg("customers").alias("customers"))
    names = [c for c in blocks.columns if c not in ("customer_block", "sales", "quantity", "customers")]
    return blocks.groupBy(*names).agg(
        F.sum("sales").cast("long").alias("total_sales"),
        F.sum(F.bitmap_count("customers")).cast("long").alias(customers),
        F.sum("quantity").cast("long").alias("total_quantity"))


def sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, distinct customers and quantity per calendar year and month number."""
    out = period_measures(monthly_measures(warehouse_for(spark, source_dir)),
                          [F.year("order_date").alias("order_year"),
                           F.month("order_date").alias("order_month")], "total_customer")
    return out.select("order_year", "order_month", "total_sales", "total_customer",
                      "total_quantity").orderBy("order_year", "order_month")


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, distinct customers and quantity per calendar year."""
    out = period_measures(monthly_measures(warehouse_for(spark, source_dir)), [F.year("order_date").alias("order_year")],
                          "total_customer")
    return out.orderBy("order_year")


def sales_by_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, distinct customers and quantity per month, keyed by its first day."""
    out = period_measures(monthly_measures(warehouse_for(spark, source_dir)), [month_start("order_date").alias("order_date")],
                          "total_customers")
    return out.orderBy("order_date")


def sales_by_year_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, distinct customers and quantity per year, keyed by January 1."""
    out = period_measures(monthly_measures(warehouse_for(spark, source_dir)), [year_start("order_date").alias("order_date")],
                          "total_customers")
    return out.orderBy("order_date")


def sales_by_month_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures per month keyed by a ``2023-Feb`` label, sorted as text."""
    out = period_measures(monthly_measures(warehouse_for(spark, source_dir)), [month_label("order_date").alias("order_date")],
                          "total_customer")
    return out.orderBy("order_date")


def cumulative(fact: DataFrame, bucket: Column) -> DataFrame:
    """Per period of ``bucket``: sales, mean price, running total and running mean price."""
    per_period = dated(fact).groupBy(bucket.alias("order_date")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        trunc_mean("price").alias("avg_price"))
    return running(per_period, "order_date", "total_sales", "avg_price",
                   "running_total_sales", "moving_average_price").orderBy("order_date")


def cumulative_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a running total and a running mean of monthly mean prices."""
    return cumulative(_fact(spark, source_dir), month_start("order_date"))


def cumulative_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales with a running total and a running mean of yearly mean prices."""
    return cumulative(_fact(spark, source_dir), year_start("order_date"))


def monthly_sales_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sales against the nearest earlier month that had sales."""
    months = dated(_fact(spark, source_dir)).groupBy(
        month_start("order_date").alias("order_month")).agg(
        F.sum("sales_amount").cast("long").alias("current_sales"))
    out = previous_present(months, "order_month", "current_sales", "previous_sales")
    diff = (F.col("current_sales") - F.col("previous_sales")).cast("long")
    return (out.withColumn("diff_previous", diff)
            .withColumn("change", change_label(F.col("diff_previous")))
            .select("order_month", "current_sales", "previous_sales", "diff_previous", "change")
            .orderBy("order_month"))


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each product name's yearly sales against its own mean and its previous year with sales.

    Lines are first summed per (year, product key); names are attached to
    that much smaller set, and the per-name windows run over (name, year) rows.
    """
    by_key = dated(fact).groupBy(
        F.year("order_date").alias("order_year"), "product_key").agg(
        F.sum("sales_amount").alias("s"))
    named = with_attributes(by_key, products, "product_key", ["product_name"], "left")
    yearly = regroup(named, ["order_year", "product_name"],
                     current_sales=F.sum("s").cast("long"))
    per_name = Window.partitionBy("product_name")
    out = yearly.withColumn(
        "avg_sales", trunc_div(F.sum("current_sales").over(per_name),
                               F.count("current_sales").over(per_name)))
    out = previous_present(out, "order_year", "current_sales", "py_sales",
                           partition=["product_name"])
    return (out
            .withColumn("diff_avg", (F.col("current_sales") - F.col("avg_sales")).cast("long"))
            .withColumn("avg_change", change_label(F.col("diff_avg"), "Above avg", "below avg",
                                                   "SAME"))
            .withColumn("diff_py", (F.col("current_sales") - F.col("py_sales")).cast("long"))
            .withColumn("py_change", change_label(F.col("diff_py")))
            .select("order_year", "product_name", "current_sales", "avg_sales", "diff_avg",
                    "avg_change", "py_sales", "diff_py", "py_change")
            .orderBy(F.col("product_name").asc_nulls_first(), "order_year"))


def yearly_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per product name against its mean and its previous year with sales."""
    g = warehouse_for(spark, source_dir).gold()
    return product_performance(g.fact_sales, g.dim_products)


def category_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's monthly sales against its nearest earlier month with sales.

    Lines are summed per (month, product key) first; categories are attached
    to that set and the per-category window runs over (category, month) rows.
    """
    g = warehouse_for(spark, source_dir).gold()
    by_key = dated(g.fact_sales).groupBy(
        month_start("order_date").alias("order_month"), "product_key").agg(
        F.sum("sales_amount").alias("s"))
    cats = with_attributes(by_key, g.dim_products, "product_key", ["category"], "left")
    monthly = regroup(cats, ["category", "order_month"], current_sales=F.sum("s").cast("long"))
    out = previous_present(monthly, "order_month", "current_sales", "previous_sales",
                           partition=["category"])
    diff = (F.col("current_sales") - F.col("previous_sales")).cast("long")
    return (out.withColumn("diff_previous", diff)
            .withColumn("change", change_label(F.col("diff_previous")))
            .select("category", "order_month", "current_sales", "previous_sales",
                    "diff_previous", "change")
            .orderBy(F.col("category").asc_nulls_first(), "order_month"))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's sales and its share of overall sales as percentage text.

    The overall total is a window over one row per category.
    """
    g = warehouse_for(spark, source_dir).gold()
    by_key = per_key(g.fact_sales, "product_key", s=F.sum("sales_amount"))
    cats = with_attributes(by_key, g.dim_products, "product_key", ["category"], "left")
    totals = regroup(cats, ["category"], total_sales=F.sum("s").cast("long"))
    out = totals.withColumn("overall_sales",
                            F.sum("total_sales").over(Window.partitionBy()).cast("long"))
    return (out.withColumn("percentage_of_total",
                           percent_text(F.col("total_sales"), F.col("overall_sales")))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()))


#: Relative standard deviation of the approximate distinct count (HyperLogLog++).
APPROX_RSD = 0.01


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ordering customers per month, estimated with HyperLogLog++.

    Each task keeps a fixed-size sketch per month instead of the set of
    customers, so the shuffle carries sketches, not keys.  At 1% relative
    standard deviation the estimate stays well within 5% of the exact count.
    """
    fact = _fact(spark, source_dir)
    return (dated(fact).groupBy(month_start("order_date").alias("order_date"))
            .agg(F.approx_count_distinct("customer_key", rsd=APPROX_RSD).cast("double")
                 .alias("approx_customers"))
            .orderBy("order_date"))
