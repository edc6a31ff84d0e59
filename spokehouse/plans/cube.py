"""Sales by every mix of period, country and category, subtotals included.

Sums of a subtotal are sums of its finest cells.  Distinct counts are not, so
each order and each customer lists the cells it appears in, once, and counts
once in every subtotal above them.  The list is no longer than there are
cells, so an order or customer with very many lines stays one small row.

A cell is one number: its period, country and category in bits of their own.
Clearing some of them gives the subtotals that the cell belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup
from ..operators.keys import assign_dense_key
from ..sources.scratch import Scratch
from .trends import dated
from .warehouse import Gold, warehouse_for

#: Bits of a cell from the lowest: category, country, month, year.  Cleared bits stand for all values.
CATEGORY, COUNTRY, MONTH, YEAR = (0, 18), (18, 27), (45, 4), (49, 14)


def _all(*parts: tuple[int, int]) -> int:
    """What keeps every bit of a cell but those of ``parts``."""
    return ~sum((1 << bits) - 1 << at for at, bits in parts)


KEYS = ("period_level", "order_year", "order_month", "all_countries", "country", "all_categories", "category")

#: The twelve groupings of a cell, the finest first.
GROUPINGS = [_all(*period, *place, *kind) for period in ((), (MONTH,), (MONTH, YEAR))
             for place in ((), (COUNTRY,)) for kind in ((), (CATEGORY,))]


def _part(group: Column, part: tuple[int, int]) -> Column:
    return F.shiftright(group, part[0]).bitwiseAND(F.lit((1 << part[1]) - 1)).cast("int")


def _groups(cell: Column) -> Column:
    """The twelve groups that a finest cell belongs to, itself included."""
    return F.array(*[cell.bitwiseAND(F.lit(kept)) for kept in GROUPINGS])


def _numbered(dim: DataFrame, name: str) -> DataFrame:
    """The values of a dimension's column, numbered from 2; 1 stands for NULL."""
    values = dim.where(F.col(name).isNotNull()).select(name).distinct()
    return assign_dense_key(values, [F.col(name)], "number", 1).select(name, (F.col("number") + 1).alias("number"))


def _distinct(cells: DataFrame, member: str, name: str) -> DataFrame:
    """In how many different ``member`` values each group appears."""
    own = cells.where(F.col(member).isNotNull()).groupBy(member).agg(F.collect_set("cell").alias("cells"))
    groups = F.when(F.size("cells") == 1, _groups(F.get("cells", F.lit(0)))).otherwise(
        F.array_distinct(F.flatten(F.transform("cells", _groups))))
    return own.select(F.explode(groups).alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias(name))


def cube(gold: Gold) -> DataFrame:
    """Sales, quantity, orders and customers for all twelve groupings of the dated order lines."""
    lines, values = dated(gold.fact_sales), {}
    with Scratch(lines.sparkSession) as scratch:
        for dimension, key, name in ((gold.dim_customers, "customer_key", "country"), (gold.dim_products, "product_key", "category")):
            values[name] = scratch.keep(_numbered(dimension, name), name)
            numbered = lookup(dimension.select(key, name), values[name], name, name, [("number", f"{name}_number")])
            lines = lookup(lines, numbered, key, key, [(f"{name}_number", f"{name}_number")],
                           dim_rows=gold.row_counts.get(f"dim_{key[:-4]}s"))
        parts = ((F.year("order_date"), YEAR), (F.month("order_date"), MONTH),
                 (F.coalesce("country_number", F.lit(1)), COUNTRY), (F.coalesce("category_number", F.lit(1)), CATEGORY))
        cell = sum((F.shiftleft(value.cast("long"), at) for value, (at, _) in parts), F.lit(0))
        cells = scratch.keep(lines.select("order_number", "customer_key", "sales_amount", "quantity", cell.alias("cell")), "cells")
        sums = cells.groupBy("cell").agg(F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q")).select(
            F.explode(_groups(F.col("cell"))).alias("group"), "s", "q").groupBy("group").agg(
                F.sum("s").cast("bigint").alias("total_sales"), F.sum("q").cast("bigint").alias("total_quantity"))
        counts = [_distinct(cells, "order_number", "total_orders"), _distinct(cells, "customer_key", "total_customers")]
        every = sums.unionByName(counts[0], allowMissingColumns=True).unionByName(counts[1], allowMissingColumns=True)
        groups = every.groupBy("group").agg(
            F.max("total_sales").alias("total_sales"), F.max("total_quantity").alias("total_quantity"),
            F.coalesce(F.max("total_orders"), F.lit(0)).alias("total_orders"),
            F.coalesce(F.max("total_customers"), F.lit(0)).alias("total_customers"))
        year, month, country, category = (_part(F.col("group"), part) for part in (YEAR, MONTH, COUNTRY, CATEGORY))
        named = groups.select(
            F.when(month > 0, "month").when(year > 0, "year").otherwise("all").alias("period_level"),
            F.when(year > 0, year).alias("order_year"), F.when(month > 0, month).alias("order_month"),
            (country == 0).alias("all_countries"), country.cast("long").alias("country_number"),
            (category == 0).alias("all_categories"), category.cast("long").alias("category_number"),
            "total_sales", "total_quantity", "total_orders", "total_customers")
        for name in values:
            named = lookup(named, values[name], f"{name}_number", "number", [(name, name)])
        return scratch.result(named.select(*KEYS, "total_sales", "total_quantity", "total_orders", "total_customers"))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity, distinct orders and distinct customers by period, country and category, with all subtotals."""
    return cube(warehouse_for(spark, source_dir).gold())
