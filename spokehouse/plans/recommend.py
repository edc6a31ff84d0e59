"""Products that each customer may want next, judged by customers with the same purchases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup
from ..sources.scratch import Scratch
from .gold import current_versions
from .warehouse import warehouse_for

#: Largest catalogue whose table of products bought together every task gets: 32 MB of counts.
TABLE_PRODUCTS = 2048

#: Counts that are added up at a time.
_COUNTS = 1 << 22

ADVICE = "customer_id long, position int, product_number string, score long"


def _advise(table, most: int):
    """Score every product for each basket by the rows of its products in the table, and keep the best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, both = table.value
        names = pa.array(products)
        for batch in batches:
            baskets = batch.column("basket")
            bounds, bought = baskets.offsets.to_numpy(), baskets.values.to_numpy()
            at = 0
            while at < len(batch):
                stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _COUNTS // len(products), side="right")) - 1)
                own = bought[bounds[at]:bounds[stop]]
                scores = np.add.reduceat(both[own], bounds[at:stop] - bounds[at], axis=0)
                scores[np.repeat(np.arange(stop - at), np.diff(bounds[at:stop + 1])), own] = 0
                # Products are in order, so the first of the highest scores is the first by number.
                rows, every = [], np.arange(stop - at)
                for position in range(1, most + 1):
                    best = scores.argmax(axis=1)
                    score = scores[every, best]
                    found = np.flatnonzero(score > 0)
                    if not len(found):
                        break
                    rows.append((found, np.full(len(found), position, np.int32), best[found], score[found]))
                    scores[every, best] = 0
                if rows:
                    who, position, best, score = map(np.concatenate, zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("customer_id").take(pa.array(who + at)), pa.array(position), names.take(pa.array(best)),
                         pa.array(score)], names=["customer_id", "position", "product_number", "score"])
                at = stop
    return run


def recommend(sales: DataFrame, versions: DataFrame, scratch: Scratch, most: int = 5,
              table_products: int = TABLE_PRODUCTS) -> DataFrame:
    """The ``most`` best products that each customer hasn't bought, with ``position`` and ``score``.

    A product scores, for each product that the customer has bought, the number
    of customers who bought both.  Ties go to the first product number.  Only
    current products count, and lines without a customer don't.

    A catalogue of up to ``table_products`` products has a small table of how many
    customers bought each two of them.  Every task gets it, so that customers are
    scored where they lie.  For a larger catalogue the scores are joined and grouped.
    """
    current = current_versions(versions).select(F.col("prd_key").alias("sls_prd_key")).distinct()
    lines = (sales.where(F.col("sls_cust_id").isNotNull()).join(current, "sls_prd_key", "left_semi")
             .select(F.col("sls_cust_id").cast("long").alias("customer_id"), "sls_prd_key"))
    products = sorted((r[0] for r in current.where("sls_prd_key IS NOT NULL").limit(table_products + 1).collect()),
                      key=lambda product: product.encode())
    if len(products) > table_products:
        return _joined_scores(lines, scratch, most)
    if not products:
        return sales.sparkSession.createDataFrame([], ADVICE)
    numbered = sales.sparkSession.createDataFrame(list(enumerate(products)), "product int, sls_prd_key string")
    customers = scratch.keep(lines.join(F.broadcast(numbered), "sls_prd_key").groupBy("customer_id").agg(
        F.collect_set("product").alias("basket")), "customers")
    pairs = (customers.select("basket", F.explode("basket").alias("a")).select("a", F.explode("basket").alias("b"))
             .groupBy("a", "b").count().toArrow())
    both = np.zeros((len(products), len(products)), np.int64)
    both[pairs.column("a").to_numpy(), pairs.column("b").to_numpy()] = pairs.column("count").to_numpy()
    table = sales.sparkSession.sparkContext.broadcast((products, both))
    return customers.mapInArrow(_advise(table, most), ADVICE)


def _joined_scores(lines: DataFrame, scratch: Scratch, most: int) -> DataFrame:
    """Recommendations from a catalogue of any size.

    Customers who bought the same products get the same advice, so each
    different basket is scored once.  A basket is at most as long as the
    catalogue, however many lines its customer has.
    """
    customers = (lines.groupBy("customer_id")
                 .agg(F.sort_array(F.collect_set("sls_prd_key")).alias("basket"))
                 .withColumn("basket_key", F.sha2(F.to_json("basket"), 256)))
    customers = scratch.keep(customers, "customers")
    baskets = scratch.keep(customers.groupBy("basket_key").agg(
        F.any_value("basket").alias("basket"), F.count(F.lit(1)).alias("buyers")), "baskets")

    bought = baskets.select("basket_key", "buyers", "basket", F.explode("basket").alias("product"))
    # Pairs of a product with itself mark, further down, what a basket has already.
    together = scratch.keep(bought.select("buyers", "product", F.explode("basket").alias("product_number"))
                            .groupBy("product", "product_number").agg(F.sum("buyers").alias("both")), "together")
    scores = (lookup(bought.select("basket_key", "product"), together, "product", "product",
                     [("product_number", "product_number"), ("both", "both")])
              .groupBy("basket_key", "product_number")
              .agg(F.sum("both").alias("score"), F.bool_or(F.col("product") == F.col("product_number")).alias("owned"))
              .where(~F.col("owned")))
    best = Window.partitionBy("basket_key").orderBy(F.col("score").desc(), "product_number")
    advice = scratch.keep(scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
                          .drop("owned"), "advice")
    columns = ["position", "product_number", "score"]
    return lookup(customers.select("customer_id", "basket_key"), advice, "basket_key", "basket_key",
                  [(c, c) for c in columns]).where(F.col("position").isNotNull()).select("customer_id", *columns)


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products for each customer, from what customers with the same purchases bought."""
    warehouse = warehouse_for(spark, source_dir)
    with Scratch(spark) as scratch:
        return scratch.result(recommend(warehouse.silver("crm_sales_details"), warehouse.silver("crm_prd_info"), scratch))
