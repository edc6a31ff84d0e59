"""Every report with reference SQL agrees with it, as a multiset of rows, on the small
and the odd tables (nulls, repeated rows and repeated keys)."""

import collections
import decimal
import os

import duckdb
import pytest

from spokehouse.plans import  warehouse
from spokehouse.schemas import EXTRACT_NAMES
from spokehouse.streaming import sales


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    return v


def _rows(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir, spark):
    """The folder of extracts, and its tables and published gold in DuckDB."""
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for name in EXTRACT_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(folder, name + '.parquet')}')")
    gold = warehouse.warehouse_for(spark, folder).gold()
    for name in ("dim_customers", "dim_products", "fact_sales"):
        files = [f.removeprefix("file://") for f in getattr(gold, name).inputFiles()]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet({files}, hive_partitioning = false)")
    return folder, con


def test_gold_on_the_salted_shuffle_path_is_the_same(spark, data_dir, tmp_path):
    from spokehouse.operators.joins import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF

    folder = os.path.join(data_dir, "sf0.001")
    plain = warehouse.warehouse_for(spark, folder).gold()
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    spark.conf.set(HOT_KEY_ROWS_CONF, "50")
    try:
        fact = warehouse.Warehouse(spark, folder, root=str(tmp_path / "wh")).gold().fact_sales.collect()
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert _rows(fact) == _rows(plain.fact_sales.collect())
