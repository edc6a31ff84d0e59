"""Delivered files: parsed, loaded once each, streamed, and restated, against a plain loop over the deliveries."""

import collections
import os
import re

import pytest
from pyspark.sql import functions as F

from spokehouse.plans.deliveries import load_delivered_files, restatements
from spokehouse.plans.warehouse import warehouse_for
from spokehouse.schemas import RAW_SCHEMAS
from spokehouse.sources.deliveries import LINE_SCHEMA, DeliveredFiles, parse_lines, read_lines
from spokehouse.streaming.files import StreamedFiles, streaming_file_ingest

LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}


def plain(text, name):
    """Reason and values of one line."""
    fields, schema = (text or "").split(","), RAW_SCHEMAS[name].fields
    kinds = [f.dataType.simpleString() for f in schema]
    if len(fields) != len(schema):
        return "fields", None
    values = []
    for value, kind in zip(fields, kinds):
        if value and kind != "string":
            if not re.fullmatch("-?[0-9]+", value) or not -LIMITS[kind] <= int(value) < LIMITS[kind]:
                return "type", None
            value = int(value)
        values.append(None if value == "" else value)
    return ("length", None) if any(isinstance(v, str) and len(v) > 50 for v in values) else (None, tuple(values))


def table_of(file):
    return {"sales_details": "crm_sales_details", "cust_info": "crm_cust_info"}.get(re.sub("_[^_]*_[^_]*$", "", file))


def loaded(rows):
    """The ledger and the bronze rows after all deliveries, one after the other."""
    deliveries = collections.defaultdict(list)
    for no, file, line, text in rows:
        if table_of(file):
            deliveries[no, file].append((line, text))
    last, held, ledger = {}, {}, []
    for (no, file), lines in sorted(deliveries.items()):
        name, content = table_of(file), collections.Counter(lines)
        parsed = [plain(text, name) for _, text in lines]
        good = [values for reason, values in parsed if reason is None]
        if last.get(file) == content:
            ledger.append((no, file, name, "unchanged", 0, 0, 0))
        else:
            ledger.append((no, file, name, "changed" if file in last else "new", len(good), len(held.get(file, [])), len(parsed) - len(good)))
            held[file] = good
        last[file] = content
    bronze = collections.Counter((table_of(file), *row) for file, good in held.items() for row in good)
    return sorted(ledger), bronze


def stored(delivered):
    return collections.Counter((name, *row) for name in ("crm_sales_details", "crm_cust_info") for row in delivered.rows(name).collect())


def test_lines_are_typed_or_rejected_with_the_first_reason(spark):
    texts = ["SO1,P,1,2,3,4,5,6,7", "SO1, P ,,,,,,,", "", None, "a,b,c,d,e,f,g,h", "a,b,x,2,3,4,5,6,7", "é" * 50 + ",b,1,2,3,4,5,6,7",
             "é" * 51 + ",b,1,2,3,4,5,6,7", "é" * 51 + ",b,1.0,2,3,4,5,6,7", "a,b,-9223372036854775808,-1,007,4,5,6,2147483648",
             "a,b,1,2,3,4,5,6,7\n", "a,b,1,2,3,4,5, 6,7", "a,b,+1,2,3,4,5,6,7", 'a,"b,1,2,3,4,5,6,7', "a,b,-,2,3,4,5,6,7", "a,b,٣,2,3,4,5,6,7", ",,,,,,,,,"]
    rows = parse_lines(spark.createDataFrame([(1, "f", i, t) for i, t in enumerate(texts)], LINE_SCHEMA), "crm_sales_details").collect()
    for row in rows:
        reason, values = plain(texts[row.dlv_line], "crm_sales_details")
        assert (row.reject_reason, tuple(row)[5:]) == (reason, values or (None,) * 9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_and_rows_equal_a_plain_loop(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    ledger, _ = loaded(map(tuple, read_lines(spark, source).collect()))
    for _ in range(2):
        assert sorted(map(tuple, load_delivered_files(spark, source).collect())) == ledger


def test_a_file_sent_again_replaces_only_its_own_rows(spark, data_dir, scratch):
    lines = read_lines(spark, os.path.join(data_dir, "sf0.001"))
    rows, delivered = list(map(tuple, lines.collect())), DeliveredFiles(spark, scratch)
    for upto in (9, 15, 15, 40):
        before = set(delivered._parts("crm_sales_details"))
        delivered.load(lines.where(F.col("dlv_no") <= upto))
        ledger, bronze = loaded(r for r in rows if r[0] <= upto)
        assert sorted(tuple(r)[:7] for r in delivered.ledger().collect()) == ledger and stored(delivered) == bronze
        assert before <= set(delivered._parts("crm_sales_details"))
    assert delivered.load(lines) == 0 and delivered.quarantined("crm_sales_details").where("reject_reason IS NULL").count() == 0


def test_a_stopped_load_leaves_nothing_half_loaded(spark, data_dir, scratch, monkeypatch):
    lines, delivered = read_lines(spark, os.path.join(data_dir, "sf0.001")), DeliveredFiles(spark, scratch)
    delivered.load(lines.where("dlv_no <= 9"))
    before = stored(delivered), delivered.ledger().count()
    with monkeypatch.context() as broken:
        broken.setattr(delivered.store, "commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            delivered.load(lines)
    assert (stored(delivered), delivered.ledger().count()) == before
    delivered.load(lines)
    assert stored(delivered) == loaded(map(tuple, lines.collect()))[1]


def test_streamed_lines_are_kept_or_rejected_once(spark, data_dir, scratch):
    lines = read_lines(spark, os.path.join(data_dir, "odd"))
    landing, streamed = os.path.join(scratch, "crm_files.parquet"), StreamedFiles(spark, os.path.join(scratch, "out"))
    for part in (0, 1, 2):
        if part < 2:
            lines.where(F.col("dlv_no") % 2 == part).repartition(2).write.mode("append").parquet(landing)
        streamed.ingest(scratch, max_files_per_trigger=1)
    want = collections.Counter((r[:3], *plain(r[3], "crm_sales_details")) for r in map(tuple, lines.collect()) if r[1].startswith("sales_details_"))
    got = collections.Counter((tuple(r)[:3], None, tuple(r)[3:]) for r in streamed.sales().collect())
    got.update((tuple(r)[:3], r.reject_reason, None) for r in streamed.rejects().collect())
    assert got == want
    every = streaming_file_ingest(spark, os.path.join(data_dir, "odd")).collect()
    assert collections.Counter((tuple(r)[:3], r.reject_reason, None if r.reject_reason else tuple(r)[4:]) for r in every) == want


def test_restatements_equal_sums_after_each_delivery(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    lines, sales = read_lines(spark, source), warehouse_for(spark, source).silver("crm_sales_details")
    from spokehouse.plans.silver import crm_sales_details
    from run_instant import AS_OF

    def months(df):
        return {r[0]: r[1] for r in df.where("sls_order_dt IS NOT NULL").groupBy(F.trunc("sls_order_dt", "month")).agg(
            F.sum("sls_sales")).collect() if r[1]}

    sent = collections.defaultdict(set)
    for row in lines.collect():
        sent[row.dlv_file].add(row.dlv_no)
    again = sorted(f for f in sent if f.startswith("sales_details_") and len(sent[f]) > 1)[:2]
    lines = lines.where(F.col("dlv_file").isin(again))
    deliveries = sorted((no, file) for file in again for no in sent[file])
    first, held, now, want = months(sales), {}, None, []
    for no, file in deliveries:
        own = parse_lines(lines.where((F.col("dlv_no") == no) & (F.col("dlv_file") == file)), "crm_sales_details")
        now = now or first
        held[file] = months(crm_sales_details(own.where("reject_reason IS NULL"), AS_OF))
        after = collections.Counter(first)
        for amounts in held.values():
            for month, amount in amounts.items():
                after[month] += amount
        want += [(no, file, m, now.get(m, 0), after.get(m, 0), after.get(m, 0) - now.get(m, 0))
                 for m in set(now) | set(after) if after.get(m, 0) != now.get(m, 0)]
        now = dict(after)
    got = restatements(lines, sales)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
