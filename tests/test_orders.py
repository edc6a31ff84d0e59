"""Order analytics, reconciliation and customer history on written-out rows."""

# Every customer, product and order row below is made up for the tests.

import datetime as dt
import os

from spokehouse.plans import orders, reconcile
from spokehouse.plans.silver import customer_versions
from spokehouse.plans.warehouse import Warehouse
from spokehouse.schemas import GOLD_SCHEMAS, RAW_SCHEMAS, SILVER_SCHEMAS

from run_instant import AS_OF


def day(month, number, year=2024):
    return dt.date(year, month, number)


def lines(spark, rows):
    """rows: (order, product, order date, ship date, due date, sales, quantity)."""
    return spark.createDataFrame([(o, p, 1, od, sd, dd, s, q, None, AS_OF) for o, p, od, sd, dd, s, q in rows],
                                 SILVER_SCHEMAS["crm_sales_details"])


def versions(spark, rows):
    """rows: (id, product, cost, line, start, end)."""
    return spark.createDataFrame([(i, "AC_HE", p, "Bike", c, ln, s, e, AS_OF) for i, p, c, ln, s, e in rows],
                                 SILVER_SCHEMAS["crm_prd_info"])


def found(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_shipping_times(spark):
    took = [0, 1, 1, 1, 1, 1, 1, 1, 2, 30]                  # 9 of 10 lines within 2 days
    rows = [("SO", "P", day(1, 1), day(1, 1 + n), day(1, 3), 1, 1) for n in took]
    rows += [("SO", "P", day(2, 9), day(2, 8), None, 1, 1),     # shipped before it was ordered
             ("SO", "P", day(3, 1), day(3, 5), None, 1, 1), ("SO", "P", day(3, 1), None, None, 1, 1),
             ("SO", "P", None, day(3, 5), None, 1, 1)]
    assert found(orders.shipping_times(lines(spark, rows)), "order_month") == [
        (day(1, 1), 10, 3.9, 2, 1), (day(3, 1), 1, 4.0, 4, 0)]


def test_gross_profit_uses_the_version_valid_on_the_order_date(spark):
    prd = versions(spark, [(1, "P", 5, "Road", day(1, 1), day(1, 31)), (2, "P", 7, "Touring", day(2, 1), None),
                           (3, "P", 9, "Touring", day(2, 20), None), (4, None, 1, "Road", day(1, 1), None)])
    rows = [("a", "P", day(1, 31), None, None, 20, 2), ("a", "P", day(1, 31), None, None, 20, 2),
            ("b", "P", day(2, 1), None, None, 10, 1), ("c", "P", day(2, 20), None, None, 10, 1),
            ("d", "Q", day(2, 1), None, None, 3, 1), ("e", None, day(2, 1), None, None, None, 1),
            ("f", "P", None, None, None, 99, 1)]
    assert found(orders.gross_profit(lines(spark, rows), prd), "order_month", "product_line") == [
        (day(1, 1), "Road", 40, 20, 20), (day(2, 1), None, 3, None, None), (day(2, 1), "Touring", 20, 16, 4)]


def test_basket_pairs(spark):
    prd = versions(spark, [(n, p, 1, "Road", day(1, 1), end) for n, (p, end) in enumerate(
        [("A", None), ("A", None), ("B", None), ("a", None), ("old", day(2, 1))])])
    baskets = {"1": ["A", "B", "B"], "2": ["B", "A"], "3": ["A"], "4": ["a", "B", "old"], "5": ["old"], None: ["A", "a"]}
    rows = [(o, p, None, None, None, 1, 1) for o, products in baskets.items() for p in products]
    assert found(orders.basket_pairs(lines(spark, rows), prd), "product_a", "product_b") == [
        ("A", "B", 2, 3, 3, 2 * 4 / 9), ("B", "a", 1, 3, 1, 4 / 3)]


def test_cohorts(spark):
    rows = [(1, day(12, 5, 2023), 10), (1, day(12, 6, 2023), None), (1, day(2, 1), 5), (1, day(2, 1), 5),
            (2, day(12, 9, 2023), 1), (3, day(2, 2), None), (None, day(1, 1), 7), (3, None, 7)]
    fact = spark.createDataFrame([("SO", 1, c, d, None, None, s, 1, 1) for c, d, s in rows], GOLD_SCHEMAS["fact_sales"])
    assert found(orders.cohorts(fact), "cohort_month", "months_since") == [
        (day(12, 1, 2023), 0, 2, 2, 1.0, 11), (day(12, 1, 2023), 2, 2, 1, 0.5, 10), (day(2, 1), 0, 1, 1, 1.0, None)]


def test_link_counts(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("a ",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "other string")
    assert found(reconcile.link_counts(left, "k", right, "other"), "rows_total") == [(5, 2, 2)]
    assert found(reconcile.link_counts(left.where("false"), "k", right, "other"), "rows_total") == [(0, 0, 0)]


def test_changes_by_stage(spark):
    two = spark.createDataFrame([(5,), (None,)], "amount int")
    none = spark.createDataFrame([(None,)], "amount int")
    stages = [("first", two, "amount"), ("second", two.unionByName(two), "amount"), ("third", none, "amount")]
    assert [tuple(r) for r in reconcile.changes_by_stage(stages).collect()] == [
        ("first", 2, 5, None, None), ("second", 4, 10, 2, 5), ("third", 1, None, -3, None)]


def test_customer_versions(spark):
    rows = [(1, "C1", " Ann", "X", "S", "F", "2024-01-01"), (1, "C1", "Bea", "X", "M", "F", "2024-01-01"),
            (1, "C1", "Cia", "X", "M", "F", "2023-5-1"), (1, "C1", "Dot", "X", None, None, None),
            (2, "C2", "Eve", "X", "S", "F", None), (None, "C3", "Fay", "X", "S", "F", "2024-01-01")]
    rows += rows[:1]                                        # sent twice
    out = customer_versions(spark.createDataFrame(rows, RAW_SCHEMAS["crm_cust_info"]))
    assert [(r.cst_id, r.cst_firstname, r.cst_marital_status, r.valid_from, r.valid_to, r.is_current)
            for r in out.orderBy("cst_id", "valid_from").collect()] == [
        (1, "Dot", "n/a", None, "2023-5-1", False), (1, "Cia", "Married", "2023-5-1", "2024-01-01", False),
        (1, "Ann", "Single", "2024-01-01", None, True), (2, "Eve", "Single", None, None, True)]


def test_current_versions_are_the_silver_customers(spark, data_dir, scratch):
    wh = Warehouse(spark, os.path.join(data_dir, "odd"), AS_OF, root=os.path.join(scratch, "wh"))
    current = customer_versions(wh.bronze("crm_cust_info")).where("is_current").drop("valid_to", "is_current")
    silver = wh.silver("crm_cust_info").drop("dwh_create_date")
    assert found(current, "cst_id") == found(silver, "cst_id")
