"""Reports and checks on a small star schema, with each expected row written out.

Every customer, product and order line below is made up for the tests.
"""

import datetime as dt
import tempfile

import pytest

from spokehouse.plans import checks, reports, trends
from spokehouse.plans.scorecards import customer_scorecard, product_scorecard
from spokehouse.plans.warehouse import Gold, Layers, use_warehouse
from spokehouse.schemas import GOLD_SCHEMAS
from spokehouse.sources.store import TableStore

from run_instant import AS_OF

SOURCE = "made-up-star"


class Served:
    """Stands in for a warehouse that has published ``gold``."""

    def __init__(self, spark, gold):
        self.spark, self.source_dir, self.as_of, self._gold = spark, SOURCE, AS_OF, gold
        self.store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        self.store.commit("gold", "only", [])

    def gold(self):
        return self._gold

    def layers(self):
        return Layers(AS_OF, None, None, self.gold)


@pytest.fixture(scope="module")
def star(spark):
    start, day = dt.date(2020, 1, 1), dt.date
    products = spark.createDataFrame([
        (1, 10, "N1", "Alpha", "C1", "Bikes", "Road", "Yes", 5, "Road", start),
        (2, 11, "N2", "Beta", "C1", "Bikes", "Road", "Yes", 8, "Road", start),
        (3, 12, "N3", "Gamma", "C2", None, None, None, None, "Road", start),
        (4, 13, "N4", "Delta", "C3", "Parts", "Chains", "No", 3, "Road", start),
    ], GOLD_SCHEMAS["dim_products"])
    customers = spark.createDataFrame([
        (1, 100, "CU1", "Ann", "One", "Germany", "Single", "Female", day(1950, 6, 1), "2020-01-01"),
        (2, 101, "CU2", "Bob", "Two", None, "Married", "Male", day(1990, 12, 31), "2020-01-01"),
        (3, 102, "CU3", "Cid", "Three", "Germany", "Single", "Male", None, "2020-01-01"),
    ], GOLD_SCHEMAS["dim_customers"])
    fact = spark.createDataFrame([
        ("SO1", 1, 1, day(2023, 12, 30), None, None, 30, 3, 10),
        ("SO1", 2, 1, day(2023, 12, 30), None, None, 8, 1, 8),
        ("SO2", 1, 2, day(2024, 1, 2), None, None, 10, 1, 10),
        ("SO2", 1, 2, day(2024, 1, 2), None, None, 10, 1, 10),      # the same line again
        ("SO3", 3, None, day(2024, 1, 31), None, None, None, None, None),  # unknown customer
        ("SO4", None, 3, None, None, None, 7, 1, 8),                # unknown product, no date
        (None, 4, 1, day(2024, 3, 1), None, None, -3, 1, -3),
    ], GOLD_SCHEMAS["fact_sales"])
    use_warehouse(Served(spark, Gold(customers, products, fact, {
        "dim_customers": 3, "dim_products": 4, "fact_sales": 7})))
    return spark


def rows(report, spark):
    return [tuple(r) for r in report(spark, SOURCE).collect()]


def test_headline_measures(star):
    assert dict(rows(reports.kpi_report, star)) == {
        "Total Sales": 62, "Total Quantity": 8, "Average Price": 7, "Total Orders": 4,
        "Total Products": 4, "Total customers": 3}
    for report, value in (
            (reports.total_sales, 62), (reports.total_quantity, 8), (reports.average_price, 7),
            (reports.order_count, 4), (reports.order_line_count, 6), (reports.product_count, 4),
            (reports.customer_count, 3), (reports.distinct_customer_count, 3),
            (reports.ordering_customer_count, 3)):
        assert rows(report, star) == [(value,)], report.__name__


def test_dimension_listings_and_spans(star):
    assert rows(reports.distinct_countries, star) == [(None,), ("Germany",)]
    assert rows(reports.distinct_categories, star) == [(None,), ("Bikes",), ("Parts",)]
    assert sorted(rows(reports.product_hierarchy, star), key=str) == [
        ("Bikes", "Road", "Alpha"), ("Bikes", "Road", "Beta"), ("Parts", "Chains", "Delta"),
        (None, None, "Gamma")]
    assert len(rows(reports.order_dates, star)) == 7
    assert rows(reports.order_date_range, star) == [(dt.date(2023, 12, 30), dt.date(2024, 3, 1), 1, 3)]
    assert rows(reports.customer_age_range, star) == [
        (dt.date(1950, 6, 1), 76, dt.date(1990, 12, 31), 36)]


@pytest.mark.parametrize("report, want", [
    (reports.customers_by_country, [("Germany", 2), (None, 1)]),
    (reports.customers_by_gender, [("Male", 2), ("Female", 1)]),
    (reports.products_by_category, [("Bikes", 2), (None, 1), ("Parts", 1)]),
    (reports.products_by_subcategory, [("Bikes", "Road", 2), (None, None, 1), ("Parts", "Chains", 1)]),
    (reports.avg_cost_by_category, [("Bikes", 6), ("Parts", 3), (None, None)]),
    (reports.price_sum_by_category, [(None, None), ("Parts", -3), ("Bikes", 38)]),
    (reports.revenue_by_category, [(None, None), ("Parts", -3), ("Bikes", 58)]),
    (reports.price_sum_by_customer, [(2, "Bob", "Two", 20), (1, "Ann", "One", 15), (3, "Cid", "Three", 8)]),
    (reports.items_by_country, [("Germany", 6), (None, 2)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_magnitudes(star, report, want):
    assert rows(report, star) == want


def test_periods_skip_undated_lines_and_unknown_customers(star):
    assert rows(trends.sales_by_year_month, star) == [
        (2023, 12, 38, 1, 4), (2024, 1, 20, 1, 2), (2024, 3, -3, 1, 1)]
    assert rows(trends.sales_by_year, star) == [(2023, 38, 1, 4), (2024, 17, 2, 3)]
    assert rows(trends.sales_by_month_start, star) == [
        (dt.date(2023, 12, 1), 38, 1, 4), (dt.date(2024, 1, 1), 20, 1, 2), (dt.date(2024, 3, 1), -3, 1, 1)]
    assert rows(trends.sales_by_year_start, star) == [
        (dt.date(2023, 1, 1), 38, 1, 4), (dt.date(2024, 1, 1), 17, 2, 3)]
    assert rows(trends.sales_by_month_label, star) == [
        ("2023-Dec", 38, 1, 4), ("2024-Jan", 20, 1, 2), ("2024-Mar", -3, 1, 1)]
    assert rows(trends.cumulative_by_year, star) == [
        (dt.date(2023, 1, 1), 38, 9, 38, 9), (dt.date(2024, 1, 1), 17, 5, 55, 7)]


def test_orphans_keep_the_side_that_matched(star):
    found = {r.order_number: r for r in checks.check_fact_orphans(star, SOURCE).collect()}
    assert set(found) == {"SO3", "SO4"}
    assert (found["SO3"].dim_customer_key, found["SO3"].dim_product_key, found["SO3"].product_name) == (None, 3, "Gamma")
    assert (found["SO4"].dim_customer_key, found["SO4"].first_name, found["SO4"].dim_product_key) == (3, "Cid", None)


def test_scorecards_count_each_order_and_partner_once(star):
    wh = use_warehouse(Served(star, reports.warehouse_for(star, SOURCE).gold()))
    g = wh.gold()
    customers = customer_scorecard(g.fact_sales, g.dim_customers, AS_OF)
    assert {r.customer_key: (r.total_orders, r.total_sales, r.total_quantity, r.total_products, r.last_order_date)
            for r in customers.collect()} == {
        1: (1, 35, 5, 3, dt.date(2024, 3, 1)), 2: (1, 20, 2, 1, dt.date(2024, 1, 2)), 3: (1, 7, 1, 0, None)}
    products = product_scorecard(g.fact_sales, g.dim_products, AS_OF)
    assert {r.product_key: (r.total_orders, r.total_sales, r.total_quantity, r.total_customers)
            for r in products.collect()} == {1: (2, 50, 5, 2), 2: (1, 8, 1, 1), 3: (1, None, None, 0), 4: (0, -3, 1, 1)}
    for report in (customers, products):
        assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()


def test_silver_violations(spark):
    def found(check, values, schema, *args):
        return sorted((tuple(r) for r in check(spark.createDataFrame(values, schema), *args).collect()), key=str)

    day = dt.date
    assert found(checks.customer_id_violations, [(1,), (1,), (2,), (None,)], "cst_id long") == [(1, 2), (None, 1)]
    assert found(checks.product_id_violations, [(7,), (None,), (None,)], "prd_id long") == [(None, 2)]
    assert found(checks.customer_key_padding, [(" CU1",), ("CU2 ",), ("C 3",), (None,)], "cst_key string") == [
        (" CU1",), ("CU2 ",)]
    assert found(checks.product_name_padding, [("a ",), ("a ",), ("a",), (None,)], "prd_nm string") == [("a ",), ("a ",)]
    assert found(checks.product_cost_violations, [(-1,), (None,), (0,)], "prd_cost int") == [(-1,), (None,)]
    early, late = day(2024, 1, 1), day(2024, 1, 2)
    assert found(checks.product_date_order_violations, [(late, early), (early, early), (early, None)],
                 "prd_start_dt date, prd_end_dt date") == [(late, early)]
    assert found(checks.sales_date_order_violations,
                 [(late, early, None), (late, None, early), (early, early, early), (None, early, early)],
                 "sls_order_dt date, sls_ship_dt date, sls_due_dt date") == sorted(
                     [(late, early, None), (late, None, early)], key=str)
    births = [day(1923, 12, 31), day(1924, 1, 1), day(2026, 1, 1), day(2026, 1, 2), day(2026, 1, 2), None]
    assert found(checks.birthdate_range_violations, [(b,) for b in births], "bdate date", AS_OF) == [
        (day(1923, 12, 31),), (day(2026, 1, 2),)]
    assert found(checks.category_padding, [("a", "b ", "Yes"), ("a", None, None)],
                 "cat string, subcat string, maintenance string") == [("a", "b ", "Yes")]
