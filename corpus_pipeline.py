"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, as a table, and
returns them with the same columns; the last returns token ids.  Rows that share
a doc_id count as one document where near-duplicates and benchmark leaks are
dropped: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import quality_classifier
from spokehouse.llm.decontamination import find_items
from spokehouse.llm.jaccard_join import jaccard_components
from spokehouse.llm.piece_tokenizer import default_model, encode
from spokehouse.sources.scratch import Scratch
from spokehouse.llm.secret_scan import masked, new_ledger, scan_versions
from spokehouse.llm.training_rows import held_out
from spokehouse.session import join_path


def _folded(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no column an operator adds can replace them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def _unfolded(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select("doc_id", "text", "others.*").select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, empty ones among them."""
    labels = spark.read.parquet(join_path(tables, "labels.parquet")).where(~held_out())
    scored = quality_classifier.score(_folded(docs), quality_classifier.fit(docs, labels))
    return _unfolded(scored.where("score >= 0.7"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest doc_id."""
    others = jaccard_components(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    leaks = find_items(docs, spark.read.parquet(join_path(tables, "benchmark.parquet"))).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    found = scan_versions(_folded(docs), new_ledger(spark)).withColumn("text", masked("text", "secrets"))
    return _unfolded(found, docs.columns).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The piece ids of each text, with its doc_id, language and source."""
    return encode(docs.select("doc_id", "lang", "source", "text"), default_model()).drop("text")


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing a table between each two."""
    docs = spark.read.parquet(join_path(tables, "documents.parquet"))
    with Scratch(spark) as scratch:
        for name, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, tables), name.replace(" ", "-"))
        return scratch.result(STAGES[-1][1](spark, docs, tables))
