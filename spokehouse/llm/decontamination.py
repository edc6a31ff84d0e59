"""Benchmark decontamination: a prefix-filtered join of item windows with documents.

A document contains a window of an item only if it contains the window's rarest
word.  So the words of all documents are joined with just those words, which are
few and seldom met; bounds on the position drop windows that would not fit, and
the rest are compared word by word.  Texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.session import join_path

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Runs of ASCII characters that aren't digits or letters, after lower-casing A-Z.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: The same before lower-casing.
_RAW_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Most rows of a table of item words or windows that every task gets whole.
BROADCAST_ROWS = 500_000


def item_words(text: str) -> Column:
    """The words of a text column; null has none."""
    lowered = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _GAPS), "")


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def find_items(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Documents that contain ``size`` consecutive words of an item, or a shorter item whole.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``items``.  Returns only documents with a hit: ``doc_id``, ``n_hit`` words
    inside any such passage, and the ``item_ids``, sorted as strings.  Texts that
    are null or have no words hit nothing, nor do rows with a null id.
    """
    windows = items.where("item_id is not null").select("item_id", item_words("text").alias("words")).where(
        F.size("words") > 0).withColumn("size", F.least(F.lit(size), F.size("words"))).select(
            "item_id", F.explode(F.transform(
                F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
                lambda at: F.slice("words", at, F.col("size")))).alias("window")).distinct()
    n_windows = windows.count()
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    # The outer generators spare a second split of each text, for a filter on empty arrays.
    docs = docs.where("doc_id is not null").select("doc_id", item_words("text").alias("words"))
    seen = docs.select(F.explode_outer("words").alias("word")).join(
        _small(vocabulary, n_windows * size), "word", "left_semi").groupBy("word").count()
    rarest = windows.select("window").distinct().select("window", F.posexplode("window").alias("place", "word")).join(
        seen, "word").groupBy("window").agg(
            F.min(F.struct("count", "word", "place")).alias("least"), F.count("*").alias("found"))
    prefix = rarest.where(F.col("found") == F.size("window")).select(
        "window", F.col("least.word").alias("word"), F.col("least.place").alias("place"))
    start = F.col("at") - F.col("place")
    passages = docs.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word")).join(
        _small(prefix, n_windows), "word").where(
            (start >= 0) & (start + F.size("window") <= F.size("words"))
            & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))).select(
                "doc_id", start.alias("start"), (start + F.size("window")).alias("stop"), "window")
    return passages.join(_small(windows, n_windows), "window").groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"),
        F.collect_set(F.col("item_id").cast("string")).alias("item_ids")).select(
            "doc_id", _covered("spans").alias("n_hit"), F.array_sort("item_ids").alias("item_ids"))


def _covered(spans: str) -> Column:
    """Words inside any of the spans of a column."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), zero, lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(done["end"], s["start"]))).alias("n"),
        F.greatest(done["end"], s["stop"]).alias("end")), lambda done: done["n"])


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """For every one of ``documents``: its words, those inside passages of ``benchmark``, and the items."""
    docs = spark.read.parquet(join_path(tables, "documents.parquet")).select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(join_path(tables, "benchmark.parquet")))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), _RAW_GAPS), "")
    return docs.select("doc_id", F.size(words).cast("long").alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
