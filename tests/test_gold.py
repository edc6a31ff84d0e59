"""Gold star schema: dense keys, gender resolution and natural-key multiplication."""

# Every customer, product and order row below is made up for the tests.

import datetime as dt

from pyspark.sql import functions as F

from spokehouse.operators.keys import assign_dense_key
from spokehouse.plans import gold as G
from spokehouse.plans import silver as S
from spokehouse.schemas import RAW_SCHEMAS

from run_instant import AS_OF


def test_dense_key_is_1_to_n_at_any_partition_count(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("v"),
                                     (F.col("id") % 3).alias("w"))
    expected = sorted((r.v, r.w) for r in df.collect())
    for parts in (1, 3, 16):
        keyed = assign_dense_key(df.repartition(5), [F.col("v"), F.col("w")], "k", parts)
        rows = sorted(keyed.collect(), key=lambda r: r.k)
        assert [r.k for r in rows] == list(range(1, 5001))
        assert [(r.v, r.w) for r in rows] == expected


def test_dense_key_orders_nulls_first_and_keeps_duplicates(spark):
    df = spark.createDataFrame([(2,), (None,), (1,), (2,), (None,)], "v int")
    keyed = assign_dense_key(df, [F.col("v").asc_nulls_first()], "k", 2)
    assert [(r.k, r.v) for r in keyed.orderBy("k").collect()] == [
        (1, None), (2, None), (3, 1), (4, 2), (5, 2)]


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_customer_dimension_resolves_gender_and_repeats_erp_rows(spark):
    cust = S.crm_cust_info(raw(spark, "crm_cust_info", [
        (10, "AW1", "A", "One", "S", "M", "2024-01-01"),
        (11, "AW2", "B", "Two", "M", None, "2024-01-01"),
        (12, "AW3", "C", "Three", "M", None, "2024-01-01"),
    ]), AS_OF)
    demo = S.erp_cust_az12(raw(spark, "erp_cust_az12", [
        ("NASAW1", dt.datetime(1980, 5, 5), "Female"),
        ("AW2", dt.datetime(1990, 1, 1), "F"),
        ("AW2", dt.datetime(1991, 1, 1), "M"),      # a repeated ERP number repeats the customer
    ]), AS_OF)
    loc = S.erp_loc_a101(raw(spark, "erp_loc_a101", [("AW-1", "DE"), ("AW-2", "US")]), AS_OF)
    rows = G.dim_customers(cust, demo, loc).orderBy("customer_key").collect()
    assert [(r.customer_key, r.customer_id, r.gender, r.country) for r in rows] == [
        (1, 10, "Male", "Germany"), (2, 11, "Female", "United States"),
        (3, 11, "Male", "United States"), (4, 12, "n/a", None)]


def test_one_number_under_two_categories_gives_two_products_and_two_fact_rows(spark):
    prd = S.crm_prd_info(raw(spark, "crm_prd_info", [
        (1, "AA-01-X", "Bike", 10, "M", dt.datetime(2020, 1, 1), None),
        (2, "BB-01-X", "Bike", 10, "M", dt.datetime(2020, 1, 1), None),
    ]), AS_OF)
    cat = S.erp_px_cat_g1v2(raw(spark, "erp_px_cat_g1v2", [("AA_01", "Bikes", "Road", "Yes")]),
                            AS_OF)
    products = G.dim_products(prd, cat)
    assert [(r.product_key, r.category) for r in products.orderBy("product_key").collect()] == [
        (1, "Bikes"), (2, None)]
    sales = S.crm_sales_details(raw(spark, "crm_sales_details", [
        ("SO1", "X", 5, 20240101, 20240102, 20240103, 10, 1, 10),
        ("SO2", "Y", None, 20240101, 20240102, 20240103, 10, 1, 10),
    ]), AS_OF)
    customers = spark.createDataFrame([(1, 5)], "customer_key long, customer_id long")
    fact = G.fact_sales(sales, products, customers).collect()
    assert sorted((r.order_number, r.product_key, r.customer_key) for r in fact
                  if r.product_key) == [("SO1", 1, 1), ("SO1", 2, 1)]
    assert [(r.product_key, r.customer_key) for r in fact if r.order_number == "SO2"] == [
        (None, None)]


def test_dense_key_spreads_a_large_group_of_copies(spark):
    copies = spark.range(0, 3000).select(F.lit(5).alias("v"))
    others = spark.range(0, 6000).select((F.col("id") + 100).alias("v"))
    df = copies.unionByName(others)
    keyed = assign_dense_key(df, [F.col("v")], "k", 8)
    per_part = keyed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_part) < 3000
    rows = sorted(keyed.collect(), key=lambda r: r.k)
    assert [r.k for r in rows] == list(range(1, 9001))
    assert [r.v for r in rows] == sorted(r.v for r in df.collect())


def test_fact_files_hold_whole_months(spark, scratch):
    months = [None, *range(1, 13)]
    fact = spark.range(0, 130_000, numPartitions=6).select(
        "id", F.to_date(F.concat(F.lit("2024-"), F.get(F.array(*map(F.lit, months)), (F.col("id") % 13).cast("int")), F.lit("-15")),
                        "yyyy-M-dd").alias("order_date"))
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20KB")
    try:
        G.by_month(fact).write.parquet(f"{scratch}/fact")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    stored = spark.read.parquet(f"{scratch}/fact")
    places = stored.select(F.input_file_name().alias("file"), "order_date").distinct().collect()
    files = {r.file for r in places}
    assert stored.count() == 130_000 and len(files) > 3 and len(places) <= len(files) + len(months)
