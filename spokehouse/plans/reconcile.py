"""Reconciliation: what each layer gained or lost, and how the sources link to each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .gold import current_versions
from .warehouse import warehouse_for


def link_counts(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left``, those without a partner in ``right`` and those with several.

    Both sides are counted per key before they meet, so a key's share of the
    rows doesn't matter.  A NULL key has no partner.
    """
    rows = left.groupBy(F.col(left_key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    partners = (right.where(F.col(right_key).isNotNull())
                .groupBy(F.col(right_key).alias("key")).agg(F.count(F.lit(1)).alias("partners")))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
    return rows.join(partners, "key", "left").agg(
        total(F.lit(True)).alias("rows_total"),
        total(F.col("partners").isNull()).alias("rows_unmatched"),
        total(F.col("partners") > 1).alias("rows_multiple"))


def check_source_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per link between the silver tables: rows, rows without a partner, rows with several."""
    silver = warehouse_for(spark, source_dir).silver
    customers, sales = silver("crm_cust_info"), silver("crm_sales_details")
    products = current_versions(silver("crm_prd_info"))
    links = {
        "sales_customer": (sales, "sls_cust_id", customers, "cst_id"),
        "sales_product": (sales, "sls_prd_key", products, "prd_key"),
        "customer_demographics": (customers, "cst_key", silver("erp_cust_az12"), "cid"),
        "customer_location": (customers, "cst_key", silver("erp_loc_a101"), "cid"),
        "product_category": (products, "cat_id", silver("erp_px_cat_g1v2"), "id"),
    }
    return reduce(DataFrame.unionByName, [
        link_counts(*sides).select(F.lit(name).alias("link_name"), "*") for name, sides in links.items()])


def changes_by_stage(stages: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows and total amount of each ``(stage, rows, amount column)``, and the change from the one before."""
    totals = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(amount).cast("long").alias("total_sales"))
        .select(F.lit(at).alias("at"), F.lit(stage).alias("stage"), "*")
        for at, (stage, df, amount) in enumerate(stages)])
    order = Window.orderBy("at")                     # one row per stage
    return totals.select(
        "at", "stage", "row_count", "total_sales",
        (F.col("row_count") - F.lag("row_count").over(order)).alias("rows_change"),
        (F.col("total_sales") - F.lag("total_sales").over(order)).alias("sales_change")
    ).orderBy("at").drop("at")


def reconcile_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and money from extract to gold: rejected, repaired and multiplied lines show as changes."""
    wh = warehouse_for(spark, source_dir)
    fact = wh.gold().fact_sales
    return changes_by_stage([
        ("extract", wh.raw("crm_sales_details"), "sls_sales"),
        ("bronze", wh.bronze("crm_sales_details"), "sls_sales"),
        ("silver", wh.silver("crm_sales_details"), "sls_sales"),
        ("gold", fact, "sales_amount")])
