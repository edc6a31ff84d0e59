"""Jobs over delivered files: loading them one by one, and what each did to the sales reported so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleanse import repaired_sales
from ..functions.dates import month_start, parse_yyyymmdd
from ..sources.deliveries import FILES, DeliveredFiles, parse_lines, read_lines
from ..sources.extracts import extract_path
from .warehouse import growing_folder, warehouse_for

SALES = "crm_sales_details"


def load_delivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivery not loaded yet into bronze, and return the ledger: one row per delivery.

    A second run loads nothing and returns the same ledger.
    """
    folder = growing_folder(warehouse_for(spark, source_dir), "delivered_files", extract_path(source_dir, FILES))
    delivered = DeliveredFiles(spark, folder)
    delivered.load(read_lines(spark, source_dir))
    return delivered.ledger().select("dlv_no", "dlv_file", "table_name", "action", "rows_added", "rows_removed", "rows_rejected")


def restatements(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """How each delivery of a sales file changed a month's sales, on top of the silver lines ``sales``.

    A file sent again takes the place of its earlier delivery: in each month it
    adds its own amounts and takes away those of the delivery before it.
    """
    lines = lines.where(F.col("dlv_file").startswith("sales_details_"))
    delivery = ["dlv_no", "dlv_file"]
    delivered = parse_lines(lines, SALES).where("reject_reason IS NULL").select(
        *delivery, parse_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"))
    month, amount = month_start("sls_order_dt").alias("order_month"), F.sum("sls_sales").alias("amount")
    known = lambda df: df.where("sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL")
    amounts = known(delivered).groupBy(*delivery, month).agg(amount)
    following = lines.select(*delivery).distinct().withColumn(
        "next_no", F.lead("dlv_no").over(Window.partitionBy("dlv_file").orderBy("dlv_no")))
    replaced = amounts.join(following, delivery).where("next_no IS NOT NULL").select(
        F.col("next_no").alias("dlv_no"), "dlv_file", "order_month", (-F.col("amount")).alias("amount"))
    changes = amounts.union(replaced).groupBy(*delivery, "order_month").agg(
        F.sum("amount").cast("bigint").alias("sales_change")).where("sales_change <> 0")
    first = known(sales).groupBy(month).agg(amount)
    so_far = F.sum("sales_change").over(Window.partitionBy("order_month").orderBy(*delivery)) + F.coalesce("amount", F.lit(0))
    return changes.join(first, "order_month", "left").withColumn("sales_after", so_far.cast("bigint")).select(
        *delivery, "order_month", (F.col("sales_after") - F.col("sales_change")).alias("sales_before"), "sales_after", "sales_change")


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered or corrected sales file with the months whose sales it changed, before and after."""
    wh = warehouse_for(spark, source_dir)
    return restatements(read_lines(spark, source_dir), wh.silver(SALES))
