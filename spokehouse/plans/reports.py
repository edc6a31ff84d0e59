"""Exploration reports over the gold star schema: magnitudes, measures and rankings.

Reports that group order lines by a dimension attribute first aggregate the
fact by the dimension's surrogate key.  The fact is scanned once with a
map-side partial aggregate, so a customer owning a large share of all lines,
or the NULL key shared by unknown products and customers, collapses to one
row per task before any shuffle; the join to the dimension then touches one
row per key instead of one per order line.  Surrogate keys are unique, so
grouping by the key and then attaching its attributes gives the same groups
as joining first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.arith import trunc_mean
from ..functions.dates import months_between_boundaries, years_between
from .warehouse import Gold, warehouse_for


def _gold(spark: SparkSession, source_dir: str) -> Gold:
    return warehouse_for(spark, source_dir).gold()


# ------------------------------------------------------------------ building blocks
def per_key(fact: DataFrame, key: str, **measures: Column) -> DataFrame:
    """Aggregate order lines by one surrogate key (NULL keys form one group)."""
    return fact.groupBy(key).agg(*[c.alias(n) for n, c in measures.items()])


def with_attributes(per_key_rows: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str],
                    how: str) -> DataFrame:
    """Attach dimension attributes to rows aggregated by ``key``.

    ``how="inner"`` drops keys with no dimension row (including NULL);
    ``how="left"`` keeps them with NULL attributes.
    """
    return per_key_rows.join(dim.select(key, *attrs), key, how)


def regroup(df: DataFrame, keys: Sequence[str], **measures: Column) -> DataFrame:
    """Aggregate rows by ``keys`` with named measures."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])


def sales_by_product_name(g: Gold) -> DataFrame:
    """Sales amount per product name, over lines matched to a product."""
    by_key = per_key(g.fact_sales, "product_key", s=F.sum("sales_amount"))
    named = with_attributes(by_key, g.dim_products, "product_key", ["product_name"], "inner")
    return regroup(named, ["product_name"], total_revenue=F.sum("s"))


def sales_by_customer(g: Gold, how: str = "left", measure: str = "sales_amount") -> DataFrame:
    """Sum of ``measure`` per (customer_key, first_name, last_name)."""
    by_key = per_key(g.fact_sales, "customer_key", total_revenue=F.sum(measure))
    return with_attributes(by_key, g.dim_customers, "customer_key",
                           ["first_name", "last_name"], how).select(
        "customer_key", "first_name", "last_name", "total_revenue")


def sum_by_category(g: Gold, measure: str, how: str = "inner") -> DataFrame:
    """Sum of ``measure`` per product category over lines joined (``how``) to a product."""
    by_key = per_key(g.fact_sales, "product_key", s=F.sum(measure))
    cats = with_attributes(by_key, g.dim_products, "product_key", ["category"], how)
    return regroup(cats, ["category"], total_revenue=F.sum("s"))


# ------------------------------------------------------------------ dimensions
def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer countries, ascending (NULL: customers without a location)."""
    c = _gold(spark, source_dir).dim_customers
    return c.select("country").distinct().orderBy(F.col("country").asc_nulls_first())


def distinct_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product categories (NULL: products without a category row)."""
    p = _gold(spark, source_dir).dim_products
    return p.select("category").distinct().orderBy(F.col("category").asc_nulls_first())


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category, subcategory and name of every product row, duplicates kept."""
    return _gold(spark, source_dir).dim_products.select("category", "subcategory", "product_name")


def order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order date of every sales line, NULL included."""
    return _gold(spark, source_dir).fact_sales.select("order_date")


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order dates and the calendar years and months between them."""
    f = _gold(spark, source_dir).fact_sales
    span = f.agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"))
    return span.select(
        "first_order_date", "last_order_date",
        years_between("first_order_date", "last_order_date").cast("int").alias("order_range_year"),
        months_between_boundaries("first_order_date", "last_order_date").cast("int")
        .alias("order_range_month"))


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oldest and youngest birthdates with ages in calendar years at the run date."""
    wh = warehouse_for(spark, source_dir)
    c = wh.gold().dim_customers
    run_year = F.lit(wh.as_of.year)
    span = c.agg(F.min("birthdate").alias("oldest_birthdate"),
                 F.max("birthdate").alias("youngest_birthdate"))
    return span.select(
        "oldest_birthdate", (run_year - F.year("oldest_birthdate")).cast("int").alias("oldest_age"),
        "youngest_birthdate",
        (run_year - F.year("youngest_birthdate")).cast("int").alias("youngest_age"))


# ------------------------------------------------------------------ measures
def order_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines that carry an order number."""
    f = _gold(spark, source_dir).fact_sales
    return f.agg(F.count("order_number").cast("long").alias("order_line_count"))


def distinct_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct surrogate keys of the customer dimension."""
    c = _gold(spark, source_dir).dim_customers
    return c.agg(F.count_distinct("customer_key").cast("long").alias("distinct_customer_count"))


def ordering_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with at least one sales line (unknown customers excluded)."""
    f = _gold(spark, source_dir).fact_sales
    return f.agg(F.count_distinct("customer_key").cast("long").alias("ordering_customer_count"))


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of all sales amounts."""
    f = _gold(spark, source_dir).fact_sales
    return f.agg(F.sum("sales_amount").cast("long").alias("total_sales"))


def total_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of all quantities sold."""
    f = _gold(spark, source_dir).fact_sales
    return f.agg(F.sum("quantity").cast("long").alias("total_quantity"))


def average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean unit price over lines with a price, truncated toward zero."""
    f = _gold(spark, source_dir).fact_sales
    return f.agg(trunc_mean("price").alias("average_price"))


def order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order numbers."""
    f = _gold(spark, source_dir).fact_sales
    return f.agg(F.count_distinct("order_number").cast("long").alias("order_count"))


def product_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in the product dimension (distinct surrogate keys)."""
    p = _gold(spark, source_dir).dim_products
    return p.agg(F.count_distinct("product_key").cast("long").alias("product_count"))


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the customer dimension with a surrogate key."""
    c = _gold(spark, source_dir).dim_customers
    return c.agg(F.count("customer_key").cast("long").alias("customer_count"))


KPI_NAMES = ("Total Sales", "Total Quantity", "Average Price", "Total Orders",
             "Total Products", "Total customers")


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six headline measures as (measure_name, measure_value) rows.

    The fact is scanned once for its four measures; the two dimension counts
    are single aggregates over the (much smaller) dimensions.  The three
    one-row results are stacked into name/value rows and unioned.
    """
    g = _gold(spark, source_dir)
    fact = g.fact_sales.agg(
        F.sum("sales_amount").cast("long").alias("m0"),
        F.sum("quantity").cast("long").alias("m1"),
        trunc_mean("price").alias("m2"),
        F.count_distinct("order_number").cast("long").alias("m3"))
    products = g.dim_products.agg(F.count_distinct("product_key").cast("long").alias("m4"))
    customers = g.dim_customers.agg(F.count("customer_key").cast("long").alias("m5"))
    parts = [fact.selectExpr(
        "stack(4, " + ", ".join(f"'{KPI_NAMES[i]}', m{i}" for i in range(4))
        + ") AS (measure_name, measure_value)"),
        products.selectExpr(f"'{KPI_NAMES[4]}' AS measure_name", "m4 AS measure_value"),
        customers.selectExpr(f"'{KPI_NAMES[5]}' AS measure_name", "m5 AS measure_value")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------------ magnitudes
def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows per country, most first."""
    c = _gold(spark, source_dir).dim_customers
    return (c.groupBy("country").agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.desc("total_customers"), F.col("country").asc_nulls_first()))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows per resolved gender, most first."""
    c = _gold(spark, source_dir).dim_customers
    return (c.groupBy("gender").agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.desc("total_customers"), F.col("gender").asc_nulls_first()))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products per category, most first."""
    p = _gold(spark, source_dir).dim_products
    return (p.groupBy("category").agg(F.count("product_key").alias("total_product"))
            .orderBy(F.desc("total_product"), F.col("category").asc_nulls_first()))


def products_by_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products per category and subcategory, most first."""
    p = _gold(spark, source_dir).dim_products
    return (p.groupBy("category", "subcategory")
            .agg(F.count("product_key").alias("total_product"))
            .orderBy(F.desc("total_product"), F.col("category").asc_nulls_first(),
                     F.col("subcategory").asc_nulls_first()))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average product cost per category, truncated toward zero."""
    p = _gold(spark, source_dir).dim_products
    return (p.groupBy("category").agg(trunc_mean("cost").alias("avg_cost"))
            .orderBy(F.col("avg_cost").desc_nulls_last(), F.col("category").asc_nulls_first()))


def price_sum_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of unit prices per category, over lines matched to a product."""
    out = sum_by_category(_gold(spark, source_dir), "price")
    return out.orderBy(F.col("total_revenue").asc_nulls_first(), F.col("category").asc_nulls_first())


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of sales amounts per category, over lines matched to a product."""
    out = sum_by_category(_gold(spark, source_dir), "sales_amount")
    return out.orderBy(F.col("total_revenue").asc_nulls_first(), F.col("category").asc_nulls_first())


def price_sum_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of unit prices per customer, over lines matched to a customer."""
    out = sales_by_customer(_gold(spark, source_dir), how="inner", measure="price")
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_key"))


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per customer country; unknown customers fall in the NULL country."""
    g = _gold(spark, source_dir)
    by_key = per_key(g.fact_sales, "customer_key", q=F.sum("quantity"))
    located = with_attributes(by_key, g.dim_customers, "customer_key", ["country"], "left")
    return (regroup(located, ["country"], sold_items=F.sum("q").cast("long"))
            .orderBy(F.col("sold_items").desc_nulls_last(), F.col("country").asc_nulls_first()))


# ------------------------------------------------------------------ rankings
def _best_first() -> list[Column]:
    return [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()]


def top_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest sales amount."""
    g = _gold(spark, source_dir)
    return sales_by_product_name(g).orderBy(*_best_first()).limit(n)


def ranked_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best-selling product names numbered 1..n."""
    g = _gold(spark, source_dir)
    top = sales_by_product_name(g).orderBy(*_best_first()).limit(n)
    # The window numbers only the n rows left by the distributed top-n.
    return top.withColumn("rank_products",
                          F.row_number().over(Window.orderBy(*_best_first())))


def bottom_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest sales amount."""
    g = _gold(spark, source_dir)
    return (sales_by_product_name(g)
            .orderBy(F.col("total_revenue").asc_nulls_first(),
                     F.col("product_name").asc_nulls_first()).limit(n))


def bottom_subcategories(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` subcategories with the lowest sales amount."""
    g = _gold(spark, source_dir)
    by_key = per_key(g.fact_sales, "product_key", s=F.sum("sales_amount"))
    named = with_attributes(by_key, g.dim_products, "product_key", ["subcategory"], "inner")
    return (regroup(named, ["subcategory"], total_revenue=F.sum("s"))
            .orderBy(F.col("total_revenue").asc_nulls_first(),
                     F.col("subcategory").asc_nulls_first()).limit(n))


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest sales; unknown customers compete as one group."""
    out = sales_by_customer(_gold(spark, source_dir), how="left")
    return out.orderBy(F.col("total_revenue").desc_nulls_last(),
                       F.col("customer_key").asc_nulls_first()).limit(n)


def fewest_order_customers(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` ordering customers with the fewest distinct orders."""
    g = _gold(spark, source_dir)
    by_key = per_key(g.fact_sales, "customer_key",
                     total_orders=F.count_distinct("order_number").cast("long"))
    named = with_attributes(by_key, g.dim_customers, "customer_key",
                            ["first_name", "last_name"], "left")
    return (named.select("customer_key", "first_name", "last_name", "total_orders")
            .orderBy(F.col("total_orders").asc_nulls_first(),
                     F.col("customer_key").asc_nulls_first()).limit(n))


def dense_ranked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sold product name ranked by sales amount; equal totals share a rank, no gaps.

    The ranking window runs over one row per product name, a set bounded by
    the product catalogue rather than by the number of order lines.
    """
    g = _gold(spark, source_dir)
    ranked = sales_by_product_name(g).withColumn(
        "sales_rank", F.dense_rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())))
    return ranked.orderBy("sales_rank", F.col("product_name").asc_nulls_first())

