"""Loads publish all-or-nothing, rerun cleanly and quarantine over-long text."""

import os

import pytest
from pyspark.sql import functions as F

from spokehouse.plans.warehouse import LoadError, Warehouse
from spokehouse.schemas import EXTRACT_NAMES
from spokehouse.sources.store import OPEN_FILES_CONF, TableStore

from run_instant import AS_OF


def _copy_sources(spark, src, dst, broken=None):
    for name in EXTRACT_NAMES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name == broken:
            # Made-up corruption for the test: ids that are not numbers.
            df = df.withColumn("cst_id", F.concat(F.lit("id-"), F.col("cst_id").cast("string")))
        df.coalesce(1).write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_failed_load_keeps_previous_contents(spark, data_dir, scratch):
    good, bad, root = (os.path.join(scratch, d) for d in ("good", "bad", "wh"))
    _copy_sources(spark, os.path.join(data_dir, "sf0.001"), good)
    _copy_sources(spark, os.path.join(data_dir, "sf0.001"), bad, broken="crm_cust_info")
    first = Warehouse(spark, good, AS_OF, root=root)
    first.load_bronze()
    before = first.store.current("bronze")
    with pytest.raises(LoadError):
        Warehouse(spark, bad, AS_OF, root=root).load_bronze()
    assert first.store.current("bronze") == before
    assert first.loaded_bronze("crm_cust_info").count() == \
        before["tables"]["crm_cust_info"]["row_count"] - \
        before["tables"]["crm_cust_info"]["metrics"]["rows_rejected"]


def test_reload_gives_identical_tables_and_counts(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, src, AS_OF, root=os.path.join(scratch, "wh"))
    audit1 = wh.refresh()
    gold1 = {n: sorted(map(tuple, getattr(wh.gold(), n).collect()), key=repr)
             for n in ("dim_customers", "dim_products", "fact_sales")}
    audit2 = wh.refresh()
    gold2 = {n: sorted(map(tuple, getattr(wh.gold(), n).collect()), key=repr)
             for n in ("dim_customers", "dim_products", "fact_sales")}
    assert [(a[0], a[1], a[2], a[4]) for a in audit1] == [(a[0], a[1], a[2], a[4]) for a in audit2]
    assert len(audit1) == 15 and all(a[4] == "ok" and a[5] is None for a in audit1)
    assert gold1 == gold2
    assert spark.table("gold.fact_sales").count() == len(gold2["fact_sales"])
    assert spark.table("silver.crm_cust_info").count() == audit2[6][2]


def test_quarantine_counts_add_up(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    wh = Warehouse(spark, src, AS_OF, root=os.path.join(scratch, "wh"))
    written = {t.name: t for t in wh.load_bronze()}
    rejects = wh.rejects().groupBy("table_name").count().collect()
    for r in rejects:
        assert written[r.table_name].metrics["rows_rejected"] == r["count"]
    assert sum(t.metrics["rows_rejected"] for t in written.values()) == \
        sum(r["count"] for r in rejects) > 0


def test_run_ids_sort_in_creation_order():
    from spokehouse.session import new_run_id
    ids = [new_run_id() for _ in range(200)]
    assert ids == sorted(ids) and len(set(ids)) == 200


def test_published_gold_is_reused_only_for_unchanged_sources(spark, data_dir, scratch):
    src = os.path.join(scratch, "src")
    _copy_sources(spark, os.path.join(data_dir, "sf0.001"), src)
    root = os.path.join(scratch, "wh")
    first = Warehouse(spark, src, AS_OF, root=root)
    first.gold()
    published = first.store.current("gold")["run_id"]
    again = Warehouse(spark, src, AS_OF, root=root)
    again.gold()
    assert again.store.current("gold")["run_id"] == published
    later = Warehouse(spark, src, AS_OF.replace(year=2027), root=root)
    later.gold()
    assert later.store.current("gold")["run_id"] != published
    extra = spark.read.parquet(os.path.join(src, "crm_sales_details.parquet")).limit(1)
    extra.write.mode("append").parquet(os.path.join(src, "crm_sales_details.parquet"))
    changed = Warehouse(spark, src, AS_OF, root=root)
    before = changed.store.current("gold")["run_id"]
    assert changed.gold().fact_sales.count() == first.gold().fact_sales.count() + 1
    assert changed.store.current("gold")["run_id"] != before


def test_failed_refresh_raises_with_an_audit_of_the_failure(spark, data_dir, scratch):
    bad = os.path.join(scratch, "bad")
    _copy_sources(spark, os.path.join(data_dir, "sf0.001"), bad, broken="crm_cust_info")
    wh = Warehouse(spark, bad, AS_OF, root=os.path.join(scratch, "wh"))
    with pytest.raises(LoadError) as failure:
        wh.refresh()
    failed = [a for a in failure.value.audit if a[4] == "failed"]
    assert [(a[0], a[1]) for a in failed] == [("bronze", "crm_cust_info")]
    assert failed[0][5] and failed[0][2] is None
    assert wh.store.current("bronze") is None and wh.store.current("gold") is None


def test_changed_extracts_are_never_served_from_old_layers(spark, data_dir, scratch):
    source, root = os.path.join(scratch, "src"), os.path.join(scratch, "wh")
    _copy_sources(spark, os.path.join(data_dir, "sf0.001"), source)
    wh = Warehouse(spark, source, root=root)
    wh.refresh()
    path = os.path.join(source, "crm_sales_details.parquet")
    old = spark.read.parquet(path)
    spark.createDataFrame(old.limit(1000).collect(), old.schema).write.mode("overwrite").parquet(path)
    wh.publish_gold()
    fresh = Warehouse(spark, source, root=os.path.join(scratch, "other")).gold().fact_sales.count()
    for again in (wh, Warehouse(spark, source, root=root)):
        assert again.silver("crm_sales_details").count() <= 1000
        assert again.gold().fact_sales.count() == fresh


def test_a_new_session_refreshes_silver_from_published_bronze(spark, data_dir, scratch):
    source, root = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "wh")
    first = Warehouse(spark, source, root=root)
    first.load_bronze()
    before = first.store.current("bronze")
    Warehouse(spark, source, root=root).load_silver()
    assert first.store.current("bronze") == before


def test_a_missing_extract_is_audited(spark, data_dir, scratch):
    source = os.path.join(scratch, "src")
    _copy_sources(spark, os.path.join(data_dir, "sf0.001"), source)
    os.rename(os.path.join(source, "crm_prd_info.parquet"), os.path.join(source, "elsewhere.parquet"))
    with pytest.raises(LoadError) as error:
        Warehouse(spark, source, root=os.path.join(scratch, "wh")).refresh()
    assert [r[:2] for r in error.value.audit if r[4] == "failed"] == [("bronze", "crm_prd_info")]


def test_loads_write_kept_and_quarantined_rows_side_by_side(spark, data_dir, scratch, monkeypatch):
    open_files, write = [], TableStore.write
    setting = spark.conf.get(OPEN_FILES_CONF, None)
    monkeypatch.setattr(TableStore, "write", lambda self, *args, **kw: open_files.append(
        int(self.spark.conf.get(OPEN_FILES_CONF, "0"))) or write(self, *args, **kw))
    Warehouse(spark, os.path.join(data_dir, "sf0.001"), AS_OF, root=os.path.join(scratch, "wh")).load_bronze()
    assert len(open_files) == len(EXTRACT_NAMES) and min(open_files) > 1     # with one at a time, Spark sorts all rows
    assert spark.conf.get(OPEN_FILES_CONF, None) == setting
