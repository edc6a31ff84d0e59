"""One id for each person, and forecasts that beat last year's sales."""

import collections
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from spokehouse.plans.forecast import forecast, forecast_sales, monthly_factors
from spokehouse.plans.people import unify_customers
from spokehouse.plans.warehouse import Gold, warehouse_for


def people(ids, contacts):
    """Person and number of customers by following shared details one by one."""
    holders = collections.defaultdict(set)
    for cust, kind, value in contacts:
        if cust in ids and kind in ("email", "phone") and value is not None:
            plain = re.sub("[A-Z]", lambda m: m[0].lower(), value.strip(" ")) if kind == "email" else re.sub("[^0-9]", "", value)
            if plain:
                holders[kind, plain].add(cust)
    near = collections.defaultdict(set)
    for group in holders.values():
        for cust in group:
            near[cust] |= group
    person = {}
    for cust in sorted(ids):
        todo = [] if cust in person else [cust]
        while todo:
            at = todo.pop()
            if at not in person:
                person[at] = cust
                todo += near[at]
    size = collections.Counter(person.values())
    return {c: (p, size[p]) for c, p in person.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customers_with_shared_details_are_one_person(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    ids = {r.cst_id for r in warehouse_for(spark, source).silver("crm_cust_info").collect()}
    contacts = list(map(tuple, spark.read.parquet(os.path.join(source, "crm_cust_contacts.parquet")).select(
        "cct_cust_id", "cct_kind", "cct_value").collect()))
    found = unify_customers(spark, source).collect()
    assert {r.cst_id: (r.person_id, r.person_customers) for r in found} == people(ids, contacts) and len(found) == len(ids)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_last_years_months(spark, data_dir, folder):
    gold = warehouse_for(spark, os.path.join(data_dir, folder)).gold()
    lines = gold.fact_sales.where("order_date IS NOT NULL").join(gold.dim_products, "product_key", "left")
    real = {(r[0], r[1]): r[2] or 0 for r in lines.groupBy("category", F.trunc("order_date", "month")).agg(F.sum("sales_amount")).collect()}
    found = forecast_sales(spark, os.path.join(data_dir, folder)).collect()
    wrong = sum(abs(r.forecast_sales - real.get((r.category, r.forecast_month), 0)) for r in found)
    guess = sum(abs(real.get((r.category, r.forecast_month.replace(year=2024)), 0) - real.get((r.category, r.forecast_month), 0)) for r in found)
    assert wrong <= 0.9 * guess and all(r.forecast_sales >= 0 for r in found)
    assert collections.Counter(r.category for r in found) == {c: 12 for c in {c for c, m in real if m < dt.date(2025, 1, 1)}}


def test_later_sales_change_nothing(spark, data_dir):
    gold, day = warehouse_for(spark, os.path.join(data_dir, "sf0.001")).gold(), dt.date(2022, 6, 30)
    before = Gold(gold.dim_customers, gold.dim_products, gold.fact_sales.where(F.col("order_date") <= F.lit(day)), {})
    assert sorted(forecast(gold, day).collect(), key=str) == sorted(forecast(before, day).collect(), key=str)
    assert forecast(gold, dt.date(2010, 1, 31)).count() == 0 and monthly_factors({}) == [1.0] * 12
