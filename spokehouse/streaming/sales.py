"""Streaming ingestion of CRM order lines.

Order lines arrive as files.  Each line is cleansed by exactly the silver
rules (the silver transform is a single projection, so the same function
serves batch and stream), and two sinks are kept:

* :func:`ingest_sales` appends cleansed lines to a silver sales table.  The
  file sink and its checkpoint record which input files each micro-batch
  consumed and which output files it committed, so a restart after a stop
  neither loses nor repeats a line.
* :func:`maintain_monthly_sales` keeps monthly totals current.  Each
  micro-batch is pre-aggregated to (month, customer) partial sums -- a
  customer with many lines collapses to one row per month before anything
  is stored -- and written under its batch id; a replayed batch is skipped
  once one attempt of it has finished, so nothing is counted twice.  The
  monthly view sums the partials and counts distinct customers exactly,
  without keeping a set of customers in any one task's state.  Finished
  batches are periodically rolled into a (month, customer) snapshot so that
  reads stay proportional to the data, not to the number of batches.

Late lines need no watermark: nothing is finalised, so a line dated months
back still lands in its own month.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..plans import silver as S
from ..plans.warehouse import growing_folder, warehouse_for
from ..schemas import RAW_SCHEMAS
from ..session import join_path, new_run_id
from ..sources.extracts import accepted_rows, extract_path
from ..sources.store import TableStore, WrittenTable, write_text

SALES = "crm_sales_details"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_stream(spark: SparkSession, source_dir: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the source folder as a stream, in file order.

    It may be a folder of part files (new files are picked up as they land) or
    a single file inside ``source_dir``.
    """
    path = extract_path(source_dir, name)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def sales_line_stream(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines as a stream, in file order, with the declared schema."""
    return table_stream(spark, source_dir, SALES, RAW_SCHEMAS[SALES], max_files_per_trigger)


def cleansed_sales_stream(spark: SparkSession, source_dir: str, as_of: _dt.datetime,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines within the text-length limit, cleansed by the silver rules."""
    raw = sales_line_stream(spark, source_dir, max_files_per_trigger)
    return S.crm_sales_details(accepted_rows(raw, SALES), as_of)


def ingest_sales(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                 as_of: _dt.datetime, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every available line to ``target`` and return the target table.

    Runs until the available input is consumed (``availableNow``); a later call
    with the same checkpoint continues where this one stopped.
    """
    stream = cleansed_sales_stream(spark, source_dir, as_of, max_files_per_trigger)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(target))
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(target)


def _hadoop(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


#: Suffix of the file that names a finished attempt, beside the attempt's folder.
FINISHED = ".finished"


def _completed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    """A finished attempt folder of one batch, or None."""
    p, fs = _hadoop(spark, batch_dir)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
    done = [n for n in names if n.endswith(FINISHED)]
    return join_path(batch_dir, done[0].removesuffix(FINISHED)) if done else None


def _write_partials(target: str):
    """foreachBatch sink: one attempt folder per try, skipped once a try has finished.

    Every try of a batch reads the same input files (the checkpoint logs
    them), so any finished attempt is the batch's result; a replay after a
    crash leaves unfinished attempts in place and they are never read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_dir = join_path(target, f"batch_id={batch_id}")
        if _completed_attempt(spark, batch_dir) is not None:
            return
        partial = (batch.where(F.col("sls_order_dt").isNotNull())
                   .groupBy(month_start("sls_order_dt").alias("month_start"),
                            F.col("sls_cust_id").alias("customer_id"))
                   .agg(F.sum("sls_sales").alias("sales"),
                        F.sum("sls_quantity").cast("long").alias("quantity")))
        attempt = join_path(batch_dir, f"attempt={uuid.uuid4().hex}")
        partial.write.mode("errorifexists").parquet(attempt)
        write_text(spark, attempt + FINISHED, "")
    return write


PARTIALS_SCHEMA = "month_start date, customer_id bigint, sales bigint, quantity bigint"
SNAPSHOT_LAYER, SNAPSHOT_TABLE = "compacted", "monthly_partials"

#: Finished batches beyond the snapshot that trigger a compaction.
COMPACT_AFTER_BATCHES = 32


def _finished_batches(spark: SparkSession, target: str, after: int) -> dict[int, str]:
    """Batch id -> its finished attempt folder, for finished batches with ids beyond ``after``."""
    p, fs = _hadoop(spark, target)
    done = {}
    if fs.exists(p):
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("batch_id=") and int(name.split("=", 1)[1]) > after:
                attempt = _completed_attempt(spark, status.getPath().toString())
                if attempt is not None:
                    done[int(name.split("=", 1)[1])] = attempt
    return done


def _snapshot(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    store = TableStore(spark, join_path(target, "_snapshots"))
    manifest = store.current(SNAPSHOT_LAYER)
    if manifest is None:
        return None, -1
    return (spark.read.schema(PARTIALS_SCHEMA).parquet(
        manifest["tables"][SNAPSHOT_TABLE]["path"]), int(manifest["through_batch"]))


def read_partials(spark: SparkSession, target: str) -> DataFrame:
    """Partial sums of every finished batch: the compacted snapshot plus newer batches."""
    snapshot, through = _snapshot(spark, target)
    paths = list(_finished_batches(spark, target, through).values())
    parts = [snapshot] if snapshot is not None else []
    if paths:
        parts.append(spark.read.schema(PARTIALS_SCHEMA).parquet(*paths))
    if not parts:
        return spark.createDataFrame([], PARTIALS_SCHEMA)
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def compact_partials(spark: SparkSession, target: str,
                     min_batches: int = COMPACT_AFTER_BATCHES) -> int:
    """Roll finished batches into a new (month, customer) snapshot; returns batches folded.

    The snapshot is one row per (month, customer) however many batches it
    covers, and it records the last batch id it includes.  It is written as a
    new version and published atomically; batch folders are kept, so a
    replayed batch is still recognised as finished.
    """
    snapshot, through = _snapshot(spark, target)
    newer = _finished_batches(spark, target, through)
    if len(newer) < min_batches:
        return 0
    last = max(newer)
    parts = [spark.read.schema(PARTIALS_SCHEMA).parquet(*newer.values())]
    if snapshot is not None:
        parts.append(snapshot)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    rolled = rows.groupBy("month_start", "customer_id").agg(
        F.sum("sales").cast("long").alias("sales"),
        F.sum("quantity").cast("long").alias("quantity"))
    store = TableStore(spark, join_path(target, "_snapshots"))
    run_id = new_run_id()
    written = store.write(SNAPSHOT_LAYER, SNAPSHOT_TABLE, rolled, run_id)
    store.commit(SNAPSHOT_LAYER, run_id, [written], {"through_batch": last})
    return len(newer)


def monthly_from_partials(partials: DataFrame) -> DataFrame:
    """Monthly totals from (month, customer) partial sums of any number of batches."""
    return (partials.groupBy("month_start").agg(
        F.sum("sales").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("customer_id").cast("long").alias("total_customers"))
        .orderBy("month_start"))


def maintain_monthly_sales(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                           as_of: _dt.datetime,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every available line into the monthly partials and return the monthly totals."""
    stream = cleansed_sales_stream(spark, source_dir, as_of, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(_write_partials(target))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    compact_partials(spark, target)
    return monthly_from_partials(read_partials(spark, target))


def streaming_sales_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order lines of ``source_dir`` into the silver sales table and return it.

    The streamed table takes the place of one loaded in bulk, so no line
    counts twice, and gold is built from it next time.
    """
    wh = warehouse_for(spark, source_dir)
    fingerprint = wh.source_fingerprint()[SALES]
    folder = growing_folder(wh, SALES, wh.extract_location(SALES))
    data = join_path(folder, "data")
    lines = ingest_sales(spark, source_dir, data, join_path(folder, "_checkpoint"), wh.as_of)
    wh.replace_silver(WrittenTable("silver", SALES, data, lines.count(), 0.0), fingerprint)
    return wh.silver(SALES)


def streaming_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, quantity and distinct customers, kept current from the line stream."""
    wh = warehouse_for(spark, source_dir)
    folder = growing_folder(wh, "monthly_sales", wh.extract_location(SALES))
    return maintain_monthly_sales(spark, source_dir, join_path(folder, "partials"),
                                  join_path(folder, "_checkpoint"), wh.as_of)
