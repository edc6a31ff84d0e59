"""Recommendations equal a plain count over customers' baskets."""

import collections
import os

import pytest

from spokehouse.plans.recommend import recommend, recommend_products
from spokehouse.plans.warehouse import warehouse_for
from spokehouse.sources.scratch import Scratch


def expected(lines, current):
    baskets = collections.defaultdict(set)
    for customer, product in lines:
        if customer is not None and product in current:
            baskets[customer].add(product)
    both = collections.Counter((a, b) for basket in baskets.values() for a in basket for b in basket)
    near = collections.defaultdict(set)
    for a, b in both:
        near[a].add(b)
    advice = {}
    for customer, basket in baskets.items():
        scores = {q: sum(both[p, q] for p in basket) for p in basket for q in near[p] - basket}
        for at, (score, product) in enumerate(sorted((-s, q) for q, s in scores.items())[:5], 1):
            advice[customer, at] = product, -score
    return advice


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recommendations(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    warehouse = warehouse_for(spark, source)
    lines = [tuple(r) for r in warehouse.silver("crm_sales_details").select("sls_cust_id", "sls_prd_key").collect()]
    current = {r.prd_key for r in warehouse.silver("crm_prd_info").where("prd_end_dt IS NULL").collect()} - {None}
    found = recommend_products(spark, source).collect()
    assert {(r.customer_id, r.position): (r.product_number, r.score) for r in found} == expected(lines, current)
    assert len(found) == len({(r.customer_id, r.position) for r in found}) > 0


def test_ties_repeats_and_missing_customers(spark):
    # Made-up orders: customer 1 has P, of which the others bought A and B equally often.
    sales = spark.createDataFrame([(1, "P"), (2, "P"), (2, "B"), (2, "B"), (3, "P"), (3, "A"), (None, "B"), (4, "old"), (5, None),
                                   (6, "Q")], "sls_cust_id int, sls_prd_key string")
    versions = spark.createDataFrame([(p, None) for p in "PABQ"] + [("old", "2024-01-01"), (None, None)],
                                     "prd_key string, prd_end_dt string")
    with Scratch(spark) as scratch:
        found = sorted(map(tuple, recommend(sales, versions, scratch).collect()))
        assert recommend(sales.limit(0), versions, scratch).count() == 0
    assert found == [(1, 1, "A", 1), (1, 2, "B", 1), (2, 1, "A", 1), (3, 1, "B", 1)]


def test_small_catalogues_are_scored_without_a_shuffle_and_like_large_ones(spark):
    # Made-up orders; the names test that ties follow the bytes of the text.
    names = ["Z", "a", "é", "￮", "\U0001f6b2", "B 1", "B", "c"]
    sales = spark.createDataFrame([(i % 41, names[i * i * 7 % 31 % 8]) for i in range(90)], "sls_cust_id int, sls_prd_key string")
    versions = spark.createDataFrame([(p, None) for p in names], "prd_key string, prd_end_dt string")
    with Scratch(spark) as scratch:
        small = recommend(sales, versions, scratch, most=3)
        assert "Exchange" not in small._jdf.queryExecution().executedPlan().toString()
        small = sorted(map(tuple, small.collect()))
        assert small == sorted(map(tuple, recommend(sales, versions, scratch, most=3, table_products=7).collect()))
    assert len(small) > 41
