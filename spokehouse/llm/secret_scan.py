"""Secret scans over an incremental ledger of text versions.

Every version of a text is addressed by its content, as a blob.  The ledger lists
which blob was scanned under which version of the rules, and what was found.  A
run scans only pairs of blob and rule version that the ledger lacks, adds them,
and joins the findings back to every path that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.session import checkpoint_root, join_path, new_run_id

#: Changes whenever a rule does, so that blobs are scanned anew.
RULES_VERSION = 2

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "pem", "github")

#: Most blobs with findings that every task gets whole.
BROADCAST_ROWS = 100_000

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PEM = re.compile(r"-----BEGIN ([A-Z ]{0,40}PRIVATE KEY)-----")
#: Header lines and base64 lines of a key without an end; line breaks may be written as \\n.
_BREAK = r"(?:[\x20\t]*+(?:\r?\n|\\r|\\n))++[\x20\t]*+"
_KEY = re.compile(rf"(?:{_BREAK}[A-Za-z-]+:\x20[^\r\n\\]*)*(?:(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+={{0,2}}(?![^\s\"'\\]))+"
                  rf"(?:{_BREAK}[A-Za-z0-9+/]++={{0,2}}(?=\s*(?:[\r\n\"'\\]|\Z)))?)?")
_GITHUB = re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}")

FINDING = "array<struct<kind:string,start:int,stop:int>>"


def find_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each secret, in code points."""
    low = text.lower()
    if any(name in low for name in _NAMES):
        yield from (("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20)
    yield from (("hex", *m.span()) for m in _HEX.finditer(text))
    if "PRIVATE KEY-----" in text:
        yield from (("pem", m.start(), _key_end(text, m)) for m in _PEM.finditer(text))
    if "gh" in text and "_" in text:
        yield from (("github", *m.span()) for m in _GITHUB.finditer(text))


def _key_end(text: str, begin: re.Match) -> int:
    """Where a private key ends: after its END line, or without one after its last line."""
    following = text.find("-----BEGIN ", begin.end())
    end = f"-----END {begin[1]}-----"
    at = text.find(end, begin.end(), following if following >= 0 else len(text))
    return at + len(end) if at >= 0 else _KEY.match(text, begin.end()).end()


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"blob": frame["blob"], "found": [
            [{"kind": kind, "start": start, "stop": stop} for kind, start, stop in
             sorted(find_secrets(text), key=lambda s: (s[1], KINDS.index(s[0])))] for text in frame["text"]]})


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """Find secrets in every text version, scanning only what the ledger lacks.

    ``ledger`` is a folder of Parquet files; a run adds to it and never rewrites
    it.  All columns of ``versions`` are kept but for those named ``blob`` and
    ``secrets``, which are set: the content address of ``text`` and its findings
    by position.  A null text is an empty one.  Equal texts are scanned once,
    however many rows hold them.
    """
    spark = versions.sparkSession
    schema = f"blob string, found {FINDING}, rules int"
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = versions.drop("blob", "secrets").withColumn("blob", F.sha2(content, 256))
    seen = ledger_table(spark, ledger, schema)
    fresh = own.select("blob", content.alias("text"))
    if seen is not None:
        fresh = fresh.join(seen.where(F.col("rules") == RULES_VERSION).select("blob"), "blob", "left_anti")
    fresh.groupBy("blob").agg(F.first("text").alias("text")).mapInPandas(
        _scan, f"blob string, found {FINDING}").withColumn("rules", F.lit(RULES_VERSION)).write.mode(
            "append").parquet(ledger)
    found = spark.read.schema(schema).parquet(ledger).where(
        (F.col("rules") == RULES_VERSION) & (F.size("found") > 0)).groupBy("blob").agg(
            F.first("found").alias("secrets"))
    if found.count() <= BROADCAST_ROWS:  # few blobs have secrets, so the texts needn't be shuffled again
        found = F.broadcast(found)
    return own.join(found, "blob", "left").withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(FINDING)))


def ledger_table(spark: SparkSession, ledger: str, schema: str) -> DataFrame | None:
    """The ledger so far, or None before its first run."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    there = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)
    return spark.read.schema(schema).parquet(ledger) if there else None


def new_ledger(spark: SparkSession) -> str:
    """A folder for a ledger of its own, shared by all executors."""
    return join_path(checkpoint_root(spark), "llm", new_run_id(), "ledger")


def span_list(found: str, *kinds: str):
    """Column: ``kind:start:end`` of the findings of some kinds, comma-joined."""
    own = F.filter(found, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def masked(text: str, found: str) -> Column:
    """Column: the text with each run of overlapping findings replaced by ``[SECRET]``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("stop"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), done["stop"] + 1, F.greatest(F.lit(0), s["start"] - done["stop"]))
        return F.struct(
            F.when((s["start"] >= done["stop"]), F.concat(done["text"], gap, F.lit("[SECRET]"))).otherwise(
                done["text"]).alias("text"), F.greatest(done["stop"], s["stop"]).alias("stop"))

    return F.when(F.size(found) == 0, F.col(text)).otherwise(F.aggregate(
        found, start, step, lambda done: F.concat(
            done["text"], F.substring(F.col(text), done["stop"] + 1, F.length(text)))))


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts by kind, positions and their digest."""
    docs = spark.read.parquet(join_path(tables, "documents.parquet")).select("doc_id", "text")
    found = scan_versions(docs, new_ledger(spark))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_list("secrets", "assign", "access", "hex"), 256).alias("base_sha256"),
        span_list("secrets", *KINDS).alias("spans"))
