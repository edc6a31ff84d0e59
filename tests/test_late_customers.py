"""Customers delivered after their orders get lasting keys and find their sales lines."""

# Every customer and order row below is made up for the test.

from spokehouse.plans.late_customers import KeyedCustomers
from spokehouse.schemas import RAW_SCHEMAS, SILVER_SCHEMAS

from run_instant import AS_OF


def test_late_customers_keep_keys_and_find_their_lines(spark, scratch):
    def customers(*rows):
        return spark.createDataFrame([(i, f"C{i}", name, "X", "S", "F", date) for i, name, date in rows],
                                     RAW_SCHEMAS["crm_cust_info"])
    sales = spark.createDataFrame([("SO", "P", c, None, None, None, 1, 1, 1, AS_OF) for c in
                                   (5, 5, 5, 7, 9, 9, None, 1)], SILVER_SCHEMAS["crm_sales_details"])
    keyed = KeyedCustomers(spark, scratch)

    def found():
        return [(r.customer_key, r.customer_id, r.first_name, r.order_lines)
                for r in keyed.order_lines().orderBy("customer_key").collect()]
    keyed.deliver(customers((7, "Ann", "2020"), (5, "Bea", None), (None, "Cia", "2020")), AS_OF, sales)
    assert found() == [(1, 5, "Bea", 3), (2, 7, "Ann", 1)]
    second = customers((9, "Dot", "2024"), (5, "Eve", "2024"), (6, "Fay", "2024"), (1, "Gia", "2024"))
    for _ in range(2):
        keyed.deliver(second, AS_OF)
        linked = keyed.store.current("keyed")["parts"]["linked_sales"]
        assert [spark.read.parquet(part).count() for part in linked] == [4, 3]    # only lines that gained a key
        assert found() == [(1, 5, "Eve", 3), (2, 7, "Ann", 1), (3, 1, "Gia", 1), (4, 6, "Fay", 0), (5, 9, "Dot", 2)]
        assert keyed.sales().count() == 8
    keyed.deliver(second.limit(0), AS_OF, sales.limit(3).union(sales.where("sls_cust_id IS NULL")))
    assert keyed.sales().count() == 12 and keyed.open_sales().count() == 2
