"""Rankings, ties and NULL totals on a hand-built star schema.

Every customer, product and sales row below is made up for the tests.
"""

import datetime as dt

import pytest

from spokehouse.plans import reports, trends
from spokehouse.plans.warehouse import Gold
from spokehouse.schemas import GOLD_SCHEMAS


class _Served:
    def __init__(self, gold):
        self._g = gold
        self.as_of = dt.datetime(2026, 1, 1)

    def gold(self):
        return self._g


@pytest.fixture()
def star(spark, monkeypatch):
    products = spark.createDataFrame([
        (1, 10, "N1", "Alpha", "C1", "Bikes", "Road", "Yes", 5, "Road", dt.date(2020, 1, 1)),
        (2, 11, "N2", "Beta", "C1", "Bikes", "Road", "Yes", 5, "Road", dt.date(2020, 1, 1)),
        (3, 12, "N3", "Gamma", "C2", None, None, None, 5, "Road", dt.date(2020, 1, 1)),
        (4, 13, "N4", "Alpha", "C2", None, None, None, 5, "Road", dt.date(2020, 1, 1)),
        (5, 14, "N5", "Delta", "C3", "Parts", "Chains", "No", 5, "Road", dt.date(2020, 1, 1)),
    ], GOLD_SCHEMAS["dim_products"])
    customers = spark.createDataFrame([
        (1, 100, "CU1", "Ann", "One", "Germany", "Single", "Female", None, "2020-01-01"),
        (2, 101, "CU2", "Bob", "Two", None, "Married", "Male", None, "2020-01-01"),
    ], GOLD_SCHEMAS["dim_customers"])
    d = dt.date(2024, 5, 1)
    fact = spark.createDataFrame([
        ("SO1", 1, 1, d, None, None, 30, 1, 30),      # Alpha (key 1) 30
        ("SO2", 4, 2, d, None, None, 20, 1, 20),      # Alpha (key 4) 20 -> Alpha 50
        ("SO3", 2, 1, d, None, None, 50, 1, 50),      # Beta 50, ties Alpha
        ("SO4", 3, None, d, None, None, 10, 1, 10),   # Gamma 10, unknown customer
        ("SO5", 5, None, d, None, None, None, 1, None),  # Delta: NULL total
        ("SO6", None, 2, d, None, None, 99, 1, 99),   # unknown product
    ], GOLD_SCHEMAS["fact_sales"])
    gold = Gold(customers, products, fact, {"dim_customers": 2, "dim_products": 5,
                                            "fact_sales": 6})
    served = _Served(gold)
    for module in (reports, trends):
        monkeypatch.setattr(module, "warehouse_for", lambda spark, source_dir: served)
    return spark


def test_top_products_break_ties_by_name_and_put_null_last(star):
    rows = reports.top_products(star, "unused", n=4).collect()
    assert [(r.product_name, r.total_revenue) for r in rows] == [
        ("Alpha", 50), ("Beta", 50), ("Gamma", 10), ("Delta", None)]
    ranked = reports.ranked_products(star, "unused", n=2).collect()
    assert [(r.product_name, r.rank_products) for r in ranked] == [("Alpha", 1), ("Beta", 2)]


def test_dense_rank_shares_ties_and_ranks_null_last(star):
    rows = {r.product_name: r.sales_rank
            for r in reports.dense_ranked_products(star, "unused").collect()}
    assert rows == {"Alpha": 1, "Beta": 1, "Gamma": 2, "Delta": 3}


def test_bottom_products_put_null_totals_first(star):
    rows = reports.bottom_products(star, "unused", n=2).collect()
    assert [(r.product_name, r.total_revenue) for r in rows] == [("Delta", None), ("Gamma", 10)]


def test_bottom_subcategories_group_missing_categories_under_null(star):
    rows = reports.bottom_subcategories(star, "unused").collect()
    assert [(r.subcategory, r.total_revenue) for r in rows] == [
        ("Chains", None), (None, 30), ("Road", 80)]


def test_unknown_customers_compete_as_one_group(star):
    rows = reports.top_customers(star, "unused").collect()
    assert [(r.customer_key, r.total_revenue) for r in rows] == [(2, 119), (1, 80), (None, 10)]
    fewest = reports.fewest_order_customers(star, "unused").collect()
    assert [(r.customer_key, r.total_orders) for r in fewest] == [(None, 2), (1, 2), (2, 2)]


def test_category_share_text_and_null_category(star):
    rows = {r.category: (r.total_sales, r.overall_sales, r.percentage_of_total)
            for r in trends.category_share(star, "unused").collect()}
    assert rows == {"Bikes": (80, 209, "38.28%"), None: (129, 209, "61.72%"),
                    "Parts": (None, 209, "%")}
