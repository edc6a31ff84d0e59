"""The skew-aware lookup equals a plain left join on every path it can take."""

import collections

from pyspark.sql import functions as F

from spokehouse.operators.joins import BROADCAST_ROWS_CONF, hot_keys, lookup, lookup_ordered_key


def _fact_and_dim(spark):
    # One hot key (7) with most rows, NULL keys, unmatched keys and a key held twice by the dim.
    fact = spark.range(0, 3000).select(
        F.col("id").alias("line"),
        F.when(F.col("id") % 10 < 6, F.lit(7))
         .when(F.col("id") % 10 == 6, F.lit(None))
         .otherwise(F.col("id") % 50).cast("long").alias("k"))
    dim = spark.createDataFrame([(7, "hot"), (1, "a"), (2, "b"), (2, "b2"), (49, "z")],
                                "key long, label string")
    return fact, dim


def _expected(fact, dim):
    joined = fact.join(dim, fact["k"] == dim["key"], "left").select("line", "k", "label")
    return collections.Counter(tuple(r) for r in joined.collect())


def test_broadcast_path(spark):
    fact, dim = _fact_and_dim(spark)
    got = lookup(fact, dim, "k", "key", [("label", "label")], broadcast_rows=100)
    assert collections.Counter(tuple(r) for r in got.select("line", "k", "label").collect()) == \
        _expected(fact, dim)


def test_hot_key_split_path(spark):
    fact, dim = _fact_and_dim(spark)
    got = lookup(fact, dim, "k", "key", [("label", "label")], broadcast_rows=3, hot_key_rows=100)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "explode" in plan and "SortMergeJoin" in plan
    assert collections.Counter(tuple(r) for r in got.select("line", "k", "label").collect()) == \
        _expected(fact, dim)


def test_many_hot_keys_and_null_keys_are_spread(spark):
    """12,000 hot keys: all of them, and the NULL key, are on several tasks without adaptive help."""
    fact = spark.range(0, 40_000).select("id", F.when(F.col("id") >= 4000, F.col("id") % 12_000).alias("k"))
    dim = spark.range(0, 12_000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("label"))
    assert hot_keys(fact, "k", 1).count() == 12_000
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = lookup(fact, dim, "k", "key", [("label", "label")], broadcast_rows=0, hot_key_rows=1) \
            .withColumn("task", F.spark_partition_id())
        tasks = dict(got.groupBy("k").agg(F.count_distinct("task")).collect())
        rows = collections.Counter(tuple(r) for r in got.select("id", "k", "label").collect())
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert tasks[None] > 1 and sum(n > 1 for n in tasks.values()) > 0.5 * len(tasks)
    assert rows == collections.Counter((i, i % 12_000, i % 12_000 * 2) if i >= 4000 else (i, None, None)
                                       for i in range(40_000))


def test_broadcast_path_scans_the_fact_once(spark, tmp_path):
    fact, dim = _fact_and_dim(spark)
    path = str(tmp_path / "fact")
    fact.write.parquet(path)
    got = lookup(spark.read.parquet(path), dim, "k", "key", [("label", "label")], broadcast_rows=100)
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_shuffle_path_without_hot_keys(spark):
    fact, dim = _fact_and_dim(spark)
    got = lookup(fact, dim, "k", "key", [("label", "label")], broadcast_rows=0,
                 hot_key_rows=10 ** 9)
    assert collections.Counter(tuple(r) for r in got.select("line", "k", "label").collect()) == \
        _expected(fact, dim)


def test_ordered_keys_are_found_without_shuffling_lines(spark):
    """Negative, repeated, missing and far ids; ids 7 and 300 are held two and four times."""
    held = sorted([*range(-70, 600, 3), 7, 7, 300, 300, 300, 10**15, 255, 256])
    dim = spark.createDataFrame([(k, i) for k, i in enumerate([None, *held], 1)], "key long, id long")
    fact = spark.range(-80, 700).select(F.when(F.col("id") != 650, F.col("id")).alias("k")).union(
        spark.createDataFrame([(10**15,), (10**15 + 1,), (None,)], "k long"))
    spark.conf.set(BROADCAST_ROWS_CONF, "50")
    try:
        got = lookup_ordered_key(fact, dim, "k", "id", "key")
        plan = got._jdf.queryExecution().executedPlan().toString()
        rows = collections.Counter(tuple(r) for r in got.collect())
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
    assert "_word0" in plan and "SortMergeJoin" not in plan
    assert rows == collections.Counter(tuple(r) for r in fact.join(dim, fact["k"] == dim["id"], "left").select("k", "key").collect())
