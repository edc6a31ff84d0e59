"""Trend rules on hand-built fact rows, and invariants of the published warehouse."""

# Every customer, product and order row below is made up for the tests.

import datetime as dt
import os

from pyspark.sql import functions as F

from spokehouse.functions.dates import month_start
from spokehouse.plans import checks, trends
from spokehouse.plans.trends import cumulative, product_performance
from spokehouse.plans.warehouse import Warehouse, use_warehouse
from spokehouse.schemas import GOLD_SCHEMAS

from run_instant import AS_OF


def fact(spark, rows):
    """rows: (order_date, product_key, sales_amount, price)."""
    full = [("SO", pk, 1, d, None, None, s, 1, p) for d, pk, s, p in rows]
    return spark.createDataFrame(full, GOLD_SCHEMAS["fact_sales"])


def test_cumulative_mean_is_a_running_mean_of_period_means(spark):
    f = fact(spark, [(dt.date(2024, 1, 5), 1, 10, 1), (dt.date(2024, 1, 9), 1, 20, 2),
                     (dt.date(2024, 2, 1), 1, 5, 4), (None, 1, 100, 100)])
    rows = cumulative(f, month_start("order_date")).collect()
    assert [(r.order_date, r.total_sales, r.avg_price, r.running_total_sales,
             r.moving_average_price) for r in rows] == [
        (dt.date(2024, 1, 1), 30, 1, 30, 1), (dt.date(2024, 2, 1), 5, 4, 35, 2)]


def test_previous_year_skips_gaps_and_mean_truncates(spark):
    f = fact(spark, [(dt.date(2011, 3, 1), 1, 10, 10), (dt.date(2013, 3, 1), 1, 11, 11),
                     (dt.date(2012, 3, 1), 9, 7, 7)])
    products = spark.createDataFrame([(1, "Bike"), (2, "Bike")],
                                     "product_key long, product_name string")
    rows = {(r.order_year, r.product_name): r
            for r in product_performance(f, products).collect()}
    first, later = rows[(2011, "Bike")], rows[(2013, "Bike")]
    assert (first.avg_sales, first.avg_change, first.py_sales, first.py_change) == \
        (10, "SAME", None, "No change")
    assert (later.avg_sales, later.avg_change, later.py_sales, later.py_change) == \
        (10, "Above avg", 10, "Increase")
    unknown = rows[(2012, None)]                 # a key with no product row is its own name
    assert (unknown.current_sales, unknown.py_change) == (7, "No change")


def test_checks_fail_on_bronze_and_duplicated_input(spark, data_dir, scratch):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"), AS_OF,
                   root=os.path.join(scratch, "wh"))
    assert checks.customer_id_violations(wh.silver("crm_cust_info")).count() == 0
    assert checks.customer_id_violations(wh.bronze("crm_cust_info")).count() > 0
    doubled = wh.gold().dim_customers.unionByName(wh.gold().dim_customers.limit(3))
    assert checks.repeated_keys(doubled, "customer_key", "duplicate_count", False).count() == 3


def test_warehouse_invariants(spark, data_dir, scratch):
    wh = Warehouse(spark, os.path.join(data_dir, "odd"), AS_OF, root=os.path.join(scratch, "wh"))
    g = wh.gold()
    silver_sales = wh.silver("crm_sales_details")
    assert g.fact_sales.count() >= silver_sales.count()
    for dim, key in ((g.dim_customers, "customer_key"), (g.dim_products, "product_key")):
        stats = dim.agg(F.min(key), F.max(key), F.count_distinct(key), F.count(F.lit(1))).first()
        assert tuple(stats) == (1, stats[3], stats[3], stats[3])
    last = cumulative(g.fact_sales, month_start("order_date")).collect()[-1]
    dated_total = g.fact_sales.where(F.col("order_date").isNotNull()).agg(
        F.sum("sales_amount")).first()[0]
    assert last.running_total_sales == dated_total


def test_years_are_counted_from_stored_months(spark, data_dir, scratch):
    wh = use_warehouse(Warehouse(spark, os.path.join(data_dir, "sf0.001"), root=os.path.join(scratch, "wh")))
    years = trends.sales_by_year(spark, wh.source_dir)
    assert years.collect() and all("/measures/months/" in f for f in years.inputFiles())
    counted = {r[0]: r[1] for r in trends.dated(wh.gold().fact_sales).groupBy(F.year("order_date")).agg(
        F.count_distinct("customer_key")).collect()}
    assert {r.order_year: r.total_customer for r in years.collect()} == counted
    run = wh.store.current("measures")["run_id"]
    trends.sales_by_month_start(spark, wh.source_dir)
    assert wh.store.current("measures")["run_id"] == run
