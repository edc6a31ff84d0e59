"""Customers that arrive after their orders: surrogate keys that never change.

The customer dimension of a full refresh numbers every customer afresh.  Here
a customer keeps its key for good: each delivery numbers only the ids it
brings, after the last key given so far.  Sales lines whose customer isn't
known yet are kept apart, and only those are linked again, to the customers
that a delivery adds; linked lines are never read or written again.  Customers
and sales of one delivery are published together, and a repeated delivery
changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import lookup
from ..operators.keys import assign_dense_key
from ..schemas import SILVER_SCHEMAS
from ..session import join_path, new_run_id
from ..sources.store import TableStore, WrittenTable, unsorted_partitions
from ..streaming.customer_merge import CustomerMerge

LAYER, CUSTOMERS = "keyed", "customers"

#: Lines with their customer's key, and lines that had no known customer when they were loaded.
LINKED, OPEN = "linked_sales", "open_sales"


class KeyedCustomers:
    """Customers and sales under one root folder, linked by lasting keys."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)
        self.merge = CustomerMerge(spark, join_path(root, "merged"))

    def customers(self) -> DataFrame:
        """One row per known customer: key, id, number and names."""
        return self.store.read(LAYER, CUSTOMERS)

    def _parts(self, name: str) -> DataFrame:
        manifest = self.store.current(LAYER)
        schema = T.StructType([*SILVER_SCHEMAS["crm_sales_details"].fields, T.StructField("customer_key", T.LongType())])
        paths = manifest["parts"][name] if manifest else []
        return self.store.spark.read.schema(schema).parquet(*paths) if paths else self.store.spark.createDataFrame([], schema)

    def open_sales(self) -> DataFrame:
        """Sales lines whose customer isn't known yet."""
        known = self.customers().select(F.col("customer_id").alias("sls_cust_id"))
        lines = self._parts(OPEN)
        return lines.where("sls_cust_id IS NOT NULL").join(known, "sls_cust_id", "left_anti").select(*lines.columns).union(
            lines.where("sls_cust_id IS NULL"))

    def sales(self) -> DataFrame:
        """Every sales line with its customer's key, NULL while the customer is unknown."""
        return self._parts(LINKED).union(self.open_sales())

    def deliver(self, customers: DataFrame, as_of: _dt.datetime, sales: DataFrame | None = None) -> None:
        """Add raw customer rows, and cleansed ``sales`` lines that weren't delivered before."""
        self.merge.merge(customers, as_of)
        merged = self.merge.current().select(
            F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
            F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"))
        before, spark, run_id = self.store.current(LAYER), self.store.spark, new_run_id()
        last = before["tables"][CUSTOMERS]["row_count"] if before else 0     # keys have no gaps
        if before is None:
            keyed = assign_dense_key(merged, [F.col("customer_id")], "customer_key")
        else:
            given = self.customers().select("customer_key", "customer_id")
            new = assign_dense_key(merged.join(given, "customer_id", "left_anti"),
                                   [F.col("customer_id")], "customer_key")
            keyed = (given.join(merged, "customer_id").select(*new.columns)
                     .unionByName(new.withColumn("customer_key", F.col("customer_key") + last)))
        written = [self.store.write(LAYER, CUSTOMERS, keyed, run_id)]
        known = spark.read.parquet(written[0].path)
        linked = lambda lines, to, rows: lookup(lines.drop("customer_key"), to, "sls_cust_id", "customer_id",
                                                [("customer_key", "customer_key")], dim_rows=rows)
        if before and written[0].row_count > last:
            added = known.where(F.col("customer_key") > last)
            found = linked(self._parts(OPEN), added, written[0].row_count - last).where("customer_key IS NOT NULL")
            written.append(self.store.write(LAYER, LINKED, found, new_run_id()))
        if sales is not None:
            lines = linked(sales, known, written[0].row_count).withColumn("is_open", F.col("customer_key").isNull())
            with unsorted_partitions(spark):
                arrived = self.store.write(LAYER, "arrived_sales", lines, run_id, partition_by=["is_open"],
                                           metrics={"open": F.count_if("is_open")})
            count = {OPEN: arrived.metrics["open"], LINKED: arrived.row_count - arrived.metrics["open"]}
            written += [WrittenTable(LAYER, name, join_path(arrived.path, f"is_open={str(name == OPEN).lower()}"), count[name], 0.0)
                        for name in (OPEN, LINKED)]
        parts = {name: (before["parts"][name] if before else []) + [t.path for t in written if t.name == name and t.row_count]
                 for name in (LINKED, OPEN)}
        self.store.commit(LAYER, run_id, written[:1], {"parts": parts})

    def order_lines(self) -> DataFrame:
        """Every customer with the number of its sales lines."""
        lines = (self.sales().where(F.col("customer_key").isNotNull())
                 .groupBy("customer_key").agg(F.count(F.lit(1)).alias("order_lines")))
        return self.customers().join(lines, "customer_key", "left").select(
            "customer_key", "customer_id", "customer_number", "first_name", "last_name",
            F.coalesce("order_lines", F.lit(0)).alias("order_lines"))
