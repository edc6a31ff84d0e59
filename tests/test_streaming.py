"""Streamed sales equal the batch silver table; restarts neither lose nor repeat lines."""

import collections
import os

from pyspark.sql import functions as F

from spokehouse.plans.warehouse import Warehouse, use_warehouse, warehouse_for
from spokehouse.schemas import RAW_SCHEMAS
from spokehouse.streaming.customer_merge import CustomerMerge
from spokehouse.streaming.sales import ingest_sales, maintain_monthly_sales, streaming_monthly_sales

from run_instant import AS_OF

RAW_SALES = RAW_SCHEMAS["crm_sales_details"]


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_ingest_equals_silver_and_restart_adds_nothing(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    target, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    first = _bag(ingest_sales(spark, src, target, cp, AS_OF))
    again = _bag(ingest_sales(spark, src, target, cp, AS_OF))
    batch = _bag(Warehouse(spark, src, AS_OF, root=os.path.join(scratch, "wh"))
                 .silver("crm_sales_details"))
    assert first == batch == again


def test_monthly_stream_equals_batch_and_survives_restart(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    target, cp = os.path.join(scratch, "partials"), os.path.join(scratch, "cp")
    first = maintain_monthly_sales(spark, src, target, cp, AS_OF).collect()
    again = maintain_monthly_sales(spark, src, target, cp, AS_OF).collect()
    sales = Warehouse(spark, src, AS_OF, root=os.path.join(scratch, "wh")).silver(
        "crm_sales_details").where(F.col("sls_order_dt").isNotNull())
    batch = (sales.groupBy(F.trunc("sls_order_dt", "month").alias("month_start"))
             .agg(F.sum("sls_sales").alias("s"), F.sum("sls_quantity").alias("q"),
                  F.count_distinct("sls_cust_id").alias("c")).orderBy("month_start").collect())
    assert [tuple(r) for r in first] == [tuple(r) for r in batch] == [tuple(r) for r in again]


def test_monthly_stream_needs_no_success_files(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    hadoop, name = spark._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    want = maintain_monthly_sales(spark, src, os.path.join(scratch, "a"), os.path.join(scratch, "acp"), AS_OF).collect()
    hadoop.set(name, "false")
    try:
        for _ in range(2):
            found = maintain_monthly_sales(spark, src, os.path.join(scratch, "b"), os.path.join(scratch, "bcp"), AS_OF)
            assert want and found.collect() == want
    finally:
        hadoop.unset(name)


def test_customer_merge_any_split_any_order_is_idempotent(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    wh = Warehouse(spark, src, AS_OF, root=os.path.join(scratch, "wh"))
    raw = wh.bronze("crm_cust_info")
    parts = raw.randomSplit([1.0, 2.0, 1.0], seed=7)
    want = _bag(wh.silver("crm_cust_info"))
    for order in ([0, 1, 2], [2, 0, 1]):
        merge = CustomerMerge(spark, os.path.join(scratch, f"merge-{order[0]}"))
        for i in order:
            merge.merge(parts[i], AS_OF)
        assert _bag(merge.current()) == want
        merge.merge(parts[order[0]], AS_OF)
        assert _bag(merge.current()) == want


def test_files_landing_between_runs_are_each_counted_once(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(os.path.join(src, "crm_sales_details.parquet"))
    landing = os.path.join(scratch, "landing")
    folder = os.path.join(landing, "crm_sales_details.parquet")
    first, second = lines.randomSplit([1.0, 1.0], seed=3)
    first.repartition(3).write.parquet(folder)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    parts, pcp = os.path.join(scratch, "partials"), os.path.join(scratch, "pcp")
    ingest_sales(spark, landing, out, cp, AS_OF, max_files_per_trigger=1)
    maintain_monthly_sales(spark, landing, parts, pcp, AS_OF, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(folder)
    ingested = ingest_sales(spark, landing, out, cp, AS_OF, max_files_per_trigger=1)
    monthly = maintain_monthly_sales(spark, landing, parts, pcp, AS_OF, max_files_per_trigger=1)

    wh = Warehouse(spark, src, AS_OF, root=os.path.join(scratch, "wh"))
    assert _bag(ingested) == _bag(wh.silver("crm_sales_details"))
    dated = wh.silver("crm_sales_details").where(F.col("sls_order_dt").isNotNull())
    batch = (dated.groupBy(F.trunc("sls_order_dt", "month").alias("month_start"))
             .agg(F.sum("sls_sales").alias("s"), F.sum("sls_quantity").alias("q"),
                  F.count_distinct("sls_cust_id").alias("c")).orderBy("month_start").collect())
    assert [tuple(r) for r in monthly.collect()] == [tuple(r) for r in batch]
    assert len(os.listdir(parts)) >= 5          # one folder per micro-batch


def test_customer_batches_merged_from_a_stream(spark, data_dir, scratch):
    from spokehouse.schemas import RAW_SCHEMAS
    from spokehouse.streaming.customer_merge import merge_stream

    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"), AS_OF,
                   root=os.path.join(scratch, "wh"))
    folder = os.path.join(scratch, "arrivals")
    wh.bronze("crm_cust_info").repartition(4).write.parquet(folder)
    stream = (spark.readStream.schema(RAW_SCHEMAS["crm_cust_info"])
              .option("maxFilesPerTrigger", "1").parquet(folder))
    merge = CustomerMerge(spark, os.path.join(scratch, "merge"))
    merge_stream(stream, merge, os.path.join(scratch, "cp"), AS_OF,
                 available_now=True).awaitTermination()
    assert _bag(merge.current()) == _bag(wh.silver("crm_cust_info"))
    commits = [n for n in os.listdir(os.path.join(scratch, "merge", "merge", "_commits"))
               if n.endswith(".json")]
    assert len(commits) >= 4                     # one merge per arriving file


def test_compacted_partials_give_the_same_months(spark, data_dir, scratch):
    from spokehouse.streaming.sales import compact_partials, monthly_from_partials, read_partials

    src = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(os.path.join(src, "crm_sales_details.parquet"))
    folder = os.path.join(scratch, "landing", "crm_sales_details.parquet")
    lines.repartition(4).write.parquet(folder)
    parts, cp = os.path.join(scratch, "partials"), os.path.join(scratch, "cp")
    before = maintain_monthly_sales(spark, os.path.join(scratch, "landing"), parts, cp, AS_OF,
                                    max_files_per_trigger=1).collect()
    assert compact_partials(spark, parts, min_batches=1) == 4
    assert compact_partials(spark, parts, min_batches=1) == 0
    after = monthly_from_partials(read_partials(spark, parts)).collect()
    assert [tuple(r) for r in after] == [tuple(r) for r in before]


def test_streamed_lines_become_the_silver_sales(spark, data_dir, scratch):
    from spokehouse.plans.warehouse import use_warehouse
    from spokehouse.schemas import EXTRACT_NAMES
    from spokehouse.streaming.sales import streaming_sales_ingest

    src, landing = os.path.join(data_dir, "odd"), os.path.join(scratch, "landing")
    for name in EXTRACT_NAMES:
        rows = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        rows.repartition(2).write.parquet(os.path.join(landing, f"{name}.parquet"))
    wh = use_warehouse(Warehouse(spark, landing, AS_OF, root=os.path.join(scratch, "wh")))
    wh.refresh()
    want = _bag(wh.silver("crm_sales_details"))
    assert _bag(streaming_sales_ingest(spark, landing)) == want      # loaded in bulk before, not twice
    streamed = wh.store.current("silver")["tables"]["crm_sales_details"]["path"]
    assert "stream" in streamed and _bag(spark.table("silver.crm_sales_details")) == want

    sales = os.path.join(landing, "crm_sales_details.parquet")
    more = spark.read.parquet(sales).limit(5).collect()
    spark.createDataFrame(more, spark.read.parquet(sales).schema).coalesce(1).write.mode("append").parquet(sales)
    again = streaming_sales_ingest(spark, landing)
    fresh = Warehouse(spark, landing, AS_OF, root=os.path.join(scratch, "fresh"))
    assert _bag(again) == _bag(fresh.silver("crm_sales_details")) != want
    current = wh.store.current("silver")["tables"]["crm_sales_details"]["path"]
    assert current == streamed                                       # only the new file was read
    assert _bag(wh.gold().fact_sales) == _bag(fresh.gold().fact_sales)

    spark.createDataFrame(more, RAW_SALES).write.mode("overwrite").parquet(sales)
    assert sum(_bag(streaming_sales_ingest(spark, landing)).values()) == len(more)


def test_merged_customers_become_the_silver_customers(spark, data_dir, scratch):
    wh = Warehouse(spark, os.path.join(data_dir, "odd"), AS_OF, root=os.path.join(scratch, "wh"))
    want = _bag(wh.silver("crm_cust_info"))
    merge = CustomerMerge(spark, os.path.join(scratch, "merge"))
    merge.merge(wh.bronze("crm_cust_info"), AS_OF)
    assert _bag(merge.publish(wh, wh.source_fingerprint()["crm_cust_info"])) == want
    assert _bag(spark.table("silver.crm_cust_info")) == want
    assert wh.silver("crm_cust_info").inputFiles()[0].count(wh.store.current("silver")["tables"]["crm_cust_info"]["path"])


def test_a_batch_rewrites_only_the_buckets_of_its_customers(spark, data_dir, scratch):
    rows = warehouse_for(spark, os.path.join(data_dir, "sf0.001")).bronze("crm_cust_info")
    merge = CustomerMerge(spark, scratch, buckets=5)
    count = merge.merge(rows, AS_OF)
    before = merge.store.current("merge")["stored"]
    one = rows.where("cst_id IS NOT NULL").limit(1).withColumn("cst_create_date", F.lit("2099-01-01"))
    assert merge.merge(one, AS_OF) == count == merge.state().count()
    after = merge.store.current("merge")["stored"]
    assert len(before) == 5 and sum(after[b] != before[b] for b in before) == 1
    assert merge.state().where("cst_create_date = '2099-01-01'").count() == 1
    assert merge.merge(rows.limit(0), AS_OF) == count


def test_monthly_totals_follow_a_replaced_extract(spark, data_dir, scratch):
    source, lines = os.path.join(scratch, "src"), spark.read.parquet(os.path.join(data_dir, "sf0.001", "crm_sales_details.parquet"))
    path = os.path.join(source, "crm_sales_details.parquet")
    use_warehouse(Warehouse(spark, source, root=os.path.join(scratch, "wh")))
    totals = []
    for part in (lines, lines.where("sls_cust_id = 110000")):
        part.coalesce(1).write.mode("overwrite").parquet(path)
        totals.append(sum(r.total_quantity or 0 for r in streaming_monthly_sales(spark, source).collect()))
    dated = lines.where("sls_cust_id = 110000 AND sls_order_dt BETWEEN 20190101 AND 20251231 AND length(sls_order_dt) = 8 AND "
                        "try_to_date(cast(sls_order_dt AS string), 'yyyyMMdd') IS NOT NULL")
    assert totals[1] == dated.agg(F.sum("sls_quantity")).first()[0] < totals[0]
