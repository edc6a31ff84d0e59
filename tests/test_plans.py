"""Plans stay on the JVM and never pair rows up; the estimate stays within its bound."""

import os

import pytest

from spokehouse.plans import checks, reports, trends

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [reports.kpi_report, reports.top_customers, reports.items_by_country,
           reports.dense_ranked_products, trends.yearly_product_performance,
           trends.category_share, trends.cumulative_by_month, checks.check_fact_orphans,
           checks.silver_quality_report]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_pairing(spark, data_dir, query):
    df = query(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan


def test_filters_reach_the_scan(spark, data_dir):
    df = trends.cumulative_by_year(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date)]" in plan


def test_approx_customers_within_five_percent(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    approx = {r.order_date: r.approx_customers
              for r in trends.approx_monthly_customers(spark, src).collect()}
    exact = {r.order_date: r.total_customers
             for r in trends.sales_by_month_start(spark, src).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n
