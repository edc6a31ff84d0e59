"""Stored tables are compressed well, as every refresh writes all of them again."""

import os

from spokehouse.sources.store import TableStore


def test_tables_are_written_with_a_dense_codec(spark, scratch):
    written = TableStore(spark, scratch).write("silver", "numbers", spark.range(100), "1")
    files = [f for f in os.listdir(written.path) if f.startswith("part-")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    assert written.row_count == 100 == spark.read.parquet(written.path).count()
