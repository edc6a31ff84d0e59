"""Per-customer and per-product reports, and sales by region.

Each report first aggregates the sales fact by one surrogate key -- a single
scan with map-side partial aggregation, so a customer or product owning a
large share of the lines never reaches one task as raw lines -- and then
attaches the dimension's attributes to that one-row-per-key result.

Periods are counted in calendar-month boundaries: ``lifespan`` runs from the
first to the last order, ``recency`` from the last order to the run instant.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arith import trunc_div
from ..functions.dates import months_between_boundaries
from .segments import customer_segment
from .warehouse import warehouse_for

#: Age bands of the customer report, by whole years at the run instant.
AGE_BANDS = ((20, "Under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"))
OLDEST_BAND = "50 and above"

#: Product revenue segments: lower bound of total sales, label; lowest band last.
PRODUCT_SEGMENTS = ((50000, "High-Performer"), (10000, "Mid-Range"))
LOWEST_PRODUCT_SEGMENT = "Low-Performer"


def _monthly(total: Column, lifespan: Column) -> Column:
    """Average per month of history; a single month (or none dated) gives the total."""
    return F.when(lifespan.isNull() | (lifespan == F.lit(0)), total.cast("long")).otherwise(
        trunc_div(total, lifespan))


def age_group(age: Column) -> Column:
    """Age band label: Under 20, 20-29, 30-39, 40-49, 50 and above, or n/a."""
    expr = F.when(age.isNull(), F.lit("n/a"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def _activity(fact: DataFrame, key: str, partner: str, partners: str) -> DataFrame:
    """Dates, distinct orders, sums and distinct ``partner`` keys of each ``key`` with a line.

    Lines are summed per order first and the partners counted on their own: two
    distinct counts in one aggregate would copy every line before the shuffle.
    """
    known = fact.where(F.col(key).isNotNull())
    orders = known.groupBy(key, "order_number").agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
        F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"))
    totals = orders.groupBy(key).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.count("order_number").cast("long").alias("total_orders"),
        F.sum("sales").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"))
    met = known.groupBy(key).agg(F.count_distinct(partner).cast("long").alias(partners))
    return totals.join(met, key)


def customer_scorecard(fact: DataFrame, customers: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One row per customer with at least one sales line."""
    run_date = F.lit(as_of.date())
    per_key = _activity(fact, "customer_key", "product_key", "total_products").withColumnsRenamed(
        {"first_date": "first_order_date", "last_date": "last_order_date"})
    lifespan = months_between_boundaries("first_order_date", "last_order_date")
    age = (F.lit(as_of.year) - F.year("birthdate")).cast("int")
    joined = per_key.join(customers.select("customer_key", "customer_number", "first_name",
                                           "last_name", "birthdate"), "customer_key", "inner")
    return joined.select(
        "customer_key", "customer_number",
        F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
        age.alias("age"),
        age_group(age).alias("age_group"),
        customer_segment(F.coalesce(lifespan, F.lit(0)),
                         F.coalesce(F.col("total_sales"), F.lit(0)), 12, 5000)
        .alias("customer_segment"),
        "last_order_date",
        months_between_boundaries("last_order_date", run_date).cast("int").alias("recency"),
        "total_orders", "total_sales", "total_quantity", "total_products",
        lifespan.cast("int").alias("lifespan"),
        trunc_div("total_sales", "total_orders").alias("avg_order_value"),
        _monthly(F.col("total_sales"), lifespan).alias("avg_monthly_spend"))


def product_segment(total_sales: Column) -> Column:
    """Revenue segment: High-Performer above 50,000, Mid-Range from 10,000, else Low-Performer."""
    expr = None
    for lower, label in PRODUCT_SEGMENTS:
        cond = total_sales > F.lit(lower) if lower == PRODUCT_SEGMENTS[0][0] else \
            total_sales >= F.lit(lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_PRODUCT_SEGMENT))


def product_scorecard(fact: DataFrame, products: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One row per product with at least one sales line."""
    run_date = F.lit(as_of.date())
    per_key = _activity(fact, "product_key", "customer_key", "total_customers").withColumnsRenamed(
        {"first_date": "first_sale_date", "last_date": "last_sale_date"})
    lifespan = months_between_boundaries("first_sale_date", "last_sale_date")
    joined = per_key.join(products.select("product_key", "product_name", "category",
                                          "subcategory", "cost"), "product_key", "inner")
    return joined.select(
        "product_key", "product_name", "category", "subcategory", "cost",
        "last_sale_date",
        months_between_boundaries("last_sale_date", run_date).cast("int").alias("recency"),
        product_segment(F.coalesce(F.col("total_sales"), F.lit(0))).alias("product_segment"),
        lifespan.cast("int").alias("lifespan"),
        "total_orders", "total_sales", "total_quantity", "total_customers",
        trunc_div("total_sales", "total_quantity").alias("avg_selling_price"),
        trunc_div("total_sales", "total_orders").alias("avg_order_revenue"),
        _monthly(F.col("total_sales"), lifespan).alias("avg_monthly_revenue"))


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ordering customer: age group, segment, recency, orders, sales, averages."""
    wh = warehouse_for(spark, source_dir)
    g = wh.gold()
    return customer_scorecard(g.fact_sales, g.dim_customers, wh.as_of).orderBy("customer_key")


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sold product: revenue segment, recency, orders, sales, customers, averages."""
    wh = warehouse_for(spark, source_dir)
    g = wh.gold()
    return product_scorecard(g.fact_sales, g.dim_products, wh.as_of).orderBy("product_key")


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity and distinct customers per customer country.

    Lines of unknown customers and of customers without a location form the
    NULL country.
    """
    g = warehouse_for(spark, source_dir).gold()
    per_key = g.fact_sales.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q"))
    located = per_key.join(g.dim_customers.select("customer_key", "country"), "customer_key",
                           "left")
    return (located.groupBy("country").agg(
        F.sum("s").cast("long").alias("total_sales"),
        F.sum("q").cast("long").alias("total_quantity"),
        F.count("customer_key").cast("long").alias("total_customers"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("country").asc_nulls_first()))
