"""Incremental upsert of CRM customer batches into silver customers.

Customer extracts can arrive in batches, split any way and in any order.
The merged table must equal the silver customers computed over the union of
every batch: one row per customer id, the newest by the silver rule.  That
rule compares *raw* values (creation date as text, then the raw key, names
and codes), so the merge state keeps each id's winning raw row, with the load
instant of the run that wrote it; the silver view cleanses it on read.

The state is cut into buckets by customer id.  A merge reads the stored rows of
the buckets that its batch touches, ranks them together with the batch, and
writes only those buckets again.
When a batch row ties exactly with the stored row, the stored row wins, so
merging the same batch again changes nothing -- not even the load stamp.

Each merge writes a new version through the versioned table store and
publishes it atomically; a failed merge leaves the previous version current.
:func:`merge_stream` drives the same merge from a stream of batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import instant
from ..operators.dedup import latest_per_key
from ..plans.silver import customer_columns
from ..plans.warehouse import Warehouse
from ..schemas import RAW_SCHEMAS, SILVER_SCHEMAS
from ..session import join_path, new_run_id
from ..sources.store import TableStore

CUSTOMERS = "crm_cust_info"
RAW_COLUMNS = [f.name for f in RAW_SCHEMAS[CUSTOMERS].fields]
STATE_LAYER = "merge"
STATE_TABLE = "crm_cust_info_state"

#: Buckets of the merge state; a batch rewrites those that hold its customers.
BUCKETS = 16
BUCKET = "bucket"


def newest_first():
    """The silver rule's ranking: newest creation date as text, ties by raw values."""
    return [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in
        ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]


def cleanse_state(state: DataFrame) -> DataFrame:
    """Silver customers from merge state (one winning raw row per id)."""
    cols = [f.name for f in SILVER_SCHEMAS[CUSTOMERS].fields]
    return state.select(
        *customer_columns(), "cst_create_date",
        F.col("dwh_create_date").cast("timestamp_ntz").alias("dwh_create_date")).select(*cols)


class CustomerMerge:
    """Merge state of silver customers under one table-store root.

    ``buckets`` counts for a new state; an existing one keeps its own number.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.store = TableStore(spark, root)
        self._new_buckets = buckets

    def _stored(self) -> tuple[int, dict[str, dict]]:
        """The number of buckets, and path and row count of each one that has rows."""
        manifest = self.store.current(STATE_LAYER)
        return (manifest["buckets"], manifest["stored"]) if manifest else (self._new_buckets, {})

    def _read(self, stored: list[dict]) -> DataFrame:
        schema = T.StructType(RAW_SCHEMAS[CUSTOMERS].fields + [T.StructField("dwh_create_date", T.TimestampNTZType())])
        if not stored:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[b["path"] for b in stored])

    def state(self) -> DataFrame:
        """Current winning raw row per customer id, with its load stamp."""
        return self._read(list(self._stored()[1].values()))

    def current(self) -> DataFrame:
        """The merged silver customers."""
        return cleanse_state(self.state())

    def merge(self, batch: DataFrame, as_of: _dt.datetime) -> int:
        """Upsert one batch of raw customer rows; returns the merged row count."""
        buckets, stored = self._stored()
        bucket = F.pmod(F.xxhash64("cst_id"), F.lit(buckets)).cast("int")
        touched = [str(r[0]) for r in batch.where(F.col("cst_id").isNotNull()).select(bucket).distinct().collect()]
        state = self._read([stored[b] for b in touched if b in stored]).withColumn("_from_batch", F.lit(0))
        incoming = (batch.where(F.col("cst_id").isNotNull()).select(*RAW_COLUMNS)
                    .withColumn("dwh_create_date", instant(as_of))
                    .withColumn("_from_batch", F.lit(1)))
        merged = latest_per_key(state.unionByName(incoming), "cst_id",
                                newest_first() + [F.col("_from_batch").asc()]).drop("_from_batch")
        run_id = new_run_id()
        rows = {f"rows_{b}": F.count_if(F.col(BUCKET) == int(b)) for b in touched}
        written = self.store.write(STATE_LAYER, STATE_TABLE, merged.withColumn(BUCKET, bucket).repartition(BUCKET), run_id,
                                   partition_by=[BUCKET], metrics=rows)
        stored |= {b: {"path": join_path(written.path, f"{BUCKET}={b}"), "row_count": written.metrics[f"rows_{b}"]} for b in touched}
        self.store.commit(STATE_LAYER, run_id, [written], {"as_of": as_of.isoformat(), "buckets": buckets, "stored": stored})
        return sum(b["row_count"] for b in stored.values())

    def publish(self, wh: Warehouse, fingerprint: str) -> DataFrame:
        """Make the merged customers the warehouse's silver customers and return them.

        ``fingerprint`` is that of the customer extract whose rows were merged.
        """
        written = wh.store.write("silver", CUSTOMERS, self.current(), new_run_id())
        wh.replace_silver(written, fingerprint)
        return wh.silver(CUSTOMERS)


def merge_stream(batches: DataFrame, merge: CustomerMerge, checkpoint: str,
                 as_of: _dt.datetime, available_now: bool = False):
    """Merge every micro-batch of a stream of raw customer rows; returns the started query.

    Re-running a micro-batch after a failure merges the same rows again,
    which the merge absorbs without change.  With ``available_now`` the query
    merges what has arrived and stops.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge.merge(batch, as_of)
    writer = batches.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
