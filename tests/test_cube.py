"""The sales cube counts orders and customers once in every subtotal, from one pass over the order lines."""

import datetime as dt

from spokehouse.plans.cube import cube
from spokehouse.plans.warehouse import Gold


def test_subtotals_count_members_once_and_lines_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)
    day = dt.date
    lines = [("A", 1, 1, day(2024, 1, 5), 10, 1), ("A", 1, 2, day(2024, 1, 5), 20, 2), ("B", 1, 1, day(2024, 2, 5), 5, 1),
             ("C", 2, None, day(2025, 1, 1), None, None), (None, None, 1, day(2025, 1, 1), 7, 1), ("D", 2, 1, None, 99, 9)]

    def counted(row):
        read.add(1)
        return row

    fact = spark.createDataFrame(spark.sparkContext.parallelize(lines, 2).map(counted), "order_number string, customer_key long, "
                                 "product_key long, order_date date, sales_amount long, quantity int")
    customers = spark.createDataFrame([(1, "France"), (2, None)], "customer_key long, country string")
    products = spark.createDataFrame([(1, "Bikes"), (2, "Parts")], "product_key long, category string")
    rows = cube(Gold(customers, products, fact, {"dim_customers": 2, "dim_products": 2})).collect()
    assert read.value == len(lines)
    found = {tuple(r)[:7]: tuple(r)[7:] for r in rows}
    assert len(found) == len(rows)
    assert found["all", None, None, True, None, True, None] == (42, 5, 3, 2)
    assert found["year", 2024, None, False, "France", True, None] == (35, 4, 2, 1)
    assert found["month", 2024, 1, False, "France", False, "Parts"] == (20, 2, 1, 1)
    assert found["month", 2025, 1, False, None, False, None] == (None, None, 1, 1)
    assert found["year", 2025, None, False, None, False, "Bikes"] == (7, 1, 0, 0)
