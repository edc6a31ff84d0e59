"""Gold layer: the star schema of customers, products and sales.

Dimensions carry dense surrogate keys numbered 1..N in a fixed order; the
fact swaps natural keys for those surrogate keys.  Sales attach to the
*current* version of a product whatever the order date.  Repeated natural
keys are not silently collapsed: a customer number held twice by an ERP table
repeats the customer, and a product number filed under two categories gives
two current products -- the gold quality checks expose both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleanse import resolve_gender
from ..operators.joins import left_join_spreading_nulls, lookup, lookup_ordered_key
from ..operators.keys import assign_dense_key
from ..schemas import GOLD_SCHEMAS

CUSTOMER_COLUMNS = [f.name for f in GOLD_SCHEMAS["dim_customers"].fields]
PRODUCT_COLUMNS = [f.name for f in GOLD_SCHEMAS["dim_products"].fields]
FACT_COLUMNS = [f.name for f in GOLD_SCHEMAS["fact_sales"].fields]


def customer_rows(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP demographics and location (no key yet)."""
    demo = demo.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = loc.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = left_join_spreading_nulls(cust, demo, "cst_key", "_demo_cid")
    joined = left_join_spreading_nulls(joined, loc, "cst_key", "_loc_cid")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_gender("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..N by customer id, ties by the other columns."""
    rows = customer_rows(cust, demo, loc)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS[1:]]
    return assign_dense_key(rows, order, "customer_key").select(*CUSTOMER_COLUMNS)


def current_versions(prd: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Open-ended versions only: the current version of each product."""
    return prd.where(F.col(end).isNull())


def product_rows(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Current product versions with their ERP categories (no key yet)."""
    current = current_versions(prd)
    cat = cat.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = current.join(cat, current["cat_id"] == cat["_cat_id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))


def dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Product dimension keyed 1..N by start date, then product number, then the rest."""
    rows = product_rows(prd, cat)
    lead = ["start_date", "product_number"]
    rest = [c for c in PRODUCT_COLUMNS[1:] if c not in lead]
    order = [F.col(c).asc_nulls_first() for c in lead + rest]
    return assign_dense_key(rows, order, "product_key").select(*PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, *,
               product_rows_count: int | None = None,
               customer_rows_count: int | None = None) -> DataFrame:
    """Order lines keyed to both dimensions; unmatched keys stay as NULL.

    ``customers`` is numbered by customer id, as :func:`dim_customers` does.
    """
    with_product = lookup(sales, products, "sls_prd_key", "product_number",
                          [("product_key", "product_key")], dim_rows=product_rows_count)
    with_customer = lookup_ordered_key(with_product, customers, "sls_cust_id", "customer_id", "customer_key",
                                       dim_rows=customer_rows_count)
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


def by_month(fact: DataFrame) -> DataFrame:
    """Lay the fact out so that each order month fills files of its own or shares one with few others.

    A filter on the order date then skips the other files, and inside a file
    the other row groups.  Spark splits a month that is larger than a
    partition should be, lines without a date among them, and joins small ones.
    """
    return (fact.withColumn("_month", F.trunc("order_date", "month")).hint("rebalance", "_month")
            .sortWithinPartitions("order_date").drop("_month"))
