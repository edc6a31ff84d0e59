"""Delivered text files: parsing their lines, and keeping bronze at each file's last delivery.

Branches deliver files of order lines and customers, and sometimes send one
again: unchanged, corrected or cut short.  :class:`DeliveredFiles` keeps a
ledger with one row per delivery, so a delivery is loaded once, a new file
loads alone, and a file sent again replaces only its own rows.  Stored rows
are never rewritten: each run adds a part with the lines of the deliveries it
loaded, and the ledger tells which delivery of a file counts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MAX_TEXT_LENGTH, RAW_SCHEMAS
from ..session import join_path, new_run_id
from .store import TableStore

#: The table of delivered lines, and its columns.
FILES = "crm_files"
LINE_SCHEMA = "dlv_no bigint, dlv_file string, dlv_line bigint, dlv_text string"
LINE_KEY = ("dlv_no", "dlv_file", "dlv_line")

#: Which bronze table a file's lines belong to, by the start of its name.
FILE_TABLES = {"sales_details_": "crm_sales_details", "cust_info_": "crm_cust_info"}

LEDGER = "ledger"
LEDGER_SCHEMA = ("dlv_no bigint, dlv_file string, table_name string, action string, rows_added bigint, "
                 "rows_removed bigint, rows_rejected bigint, good_lines bigint, content string")
LAYER = "delivered"


def table_of_file(file: str) -> Column:
    """The bronze table that a file loads into, NULL for files that don't load."""
    return F.coalesce(*[F.when(F.col(file).startswith(start), F.lit(name)) for start, name in FILE_TABLES.items()])


def parse_lines(lines: DataFrame, name: str) -> DataFrame:
    """Delivered lines as typed rows of table ``name``, each bad line with its reason and NULL values.

    Fields are separated by commas; quotes and spaces are ordinary characters
    and an empty field is NULL.  ``reject_reason`` is the first that applies:
    ``fields`` (another number of fields), ``type`` (a number that isn't plain
    digits with at most a minus sign, or too large) or ``length`` (a text beyond
    the length limit).  It is NULL for a good line.
    """
    schema = RAW_SCHEMAS[name].fields
    # A look-ahead for the very end, since a plain $ also matches before a last line break.
    number = r"^-?[0-9]+(?![\s\S])"
    split = lines.withColumn("_fields", F.split(F.coalesce("dlv_text", F.lit("")), ",", -1))
    raw = {f.name: F.nullif(F.get("_fields", F.lit(i)), F.lit("")) for i, f in enumerate(schema)}
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    bad_number = [raw[f.name].isNotNull() & (~raw[f.name].rlike(number) | raw[f.name].try_cast(f.dataType).isNull())
                  for f in schema if f.name not in texts]
    too_long = [F.coalesce(F.char_length(raw[c]) > MAX_TEXT_LENGTH, F.lit(False)) for c in texts]
    reason = (F.when(F.size("_fields") != len(schema), F.lit("fields")).when(reduce(or_, bad_number), F.lit("type"))
              .when(reduce(or_, too_long), F.lit("length")))
    return split.withColumn("reject_reason", reason).select(
        *[c for c in lines.columns], "reject_reason",
        *[F.when(F.col("reject_reason").isNull(), raw[f.name].try_cast(f.dataType)).alias(f.name) for f in schema])


def _content(line: str, text: str) -> Column:
    """A digest of a group's lines that doesn't depend on their order; repeats count."""
    digest = F.sha2(F.to_json(F.struct(line, text)), 256)
    part = lambda at: F.sum(F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(38,0)")).cast("string")
    return F.concat_ws("-", F.count(F.lit(1)).cast("string"), part(1), part(16), part(31))


class DeliveredFiles:
    """Bronze rows of delivered files under one root folder, and the ledger of deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def _parts(self, name: str) -> list[str]:
        manifest = self.store.current(LAYER)
        return manifest["parts"].get(name, []) if manifest else []

    def ledger(self) -> DataFrame:
        """One row per delivery loaded so far."""
        parts = self._parts(LEDGER)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*parts) if parts else self.spark.createDataFrame([], LEDGER_SCHEMA)

    def _lines(self, name: str) -> DataFrame:
        """Stored lines of the deliveries that count: each file's last one with new content."""
        schema = T.StructType(T._parse_datatype_string(f"{LINE_SCHEMA}, reject_reason string").fields + RAW_SCHEMAS[name].fields)
        parts = self._parts(name)
        if not parts:
            return self.spark.createDataFrame([], schema)
        counts = self.ledger().where("action <> 'unchanged'").groupBy("dlv_file").agg(F.max("dlv_no").alias("dlv_no"))
        return self.spark.read.schema(schema).parquet(*parts).join(counts, ["dlv_file", "dlv_no"], "left_semi").select(*schema.names)

    def rows(self, name: str) -> DataFrame:
        """Bronze rows of table ``name``: the good lines of each file's last delivery."""
        return self._lines(name).where("reject_reason IS NULL").select(*RAW_SCHEMAS[name].names)

    def quarantined(self, name: str) -> DataFrame:
        """Bad lines of each file's last delivery, with file, line number and reason."""
        return self._lines(name).where("reject_reason IS NOT NULL").select(*LINE_KEY, "dlv_text", "reject_reason")

    def load(self, lines: DataFrame) -> int:
        """Load the deliveries that the ledger lacks, in order of ``dlv_no``; returns how many there were.

        Rows, quarantine and ledger become visible together, so a stop leaves
        no delivery half loaded.  Other files' stored rows stay untouched.
        """
        lines = lines.withColumn("table_name", table_of_file("dlv_file")).where("table_name IS NOT NULL").join(
            self.ledger().select("dlv_no", "dlv_file"), ["dlv_no", "dlv_file"], "left_anti")
        good = F.count_if(F.col("reject_reason").isNull())
        seen = reduce(DataFrame.union, [
            parse_lines(lines.where(F.col("table_name") == name), name).groupBy("dlv_no", "dlv_file", "table_name").agg(
                good.alias("good_lines"), (F.count(F.lit(1)) - good).alias("bad_lines"),
                _content("dlv_line", "dlv_text").alias("content")) for name in FILE_TABLES.values()])
        known = self.ledger().select("dlv_no", "dlv_file", "table_name", "good_lines", F.lit(None).cast("bigint").alias("bad_lines"), "content")
        before = Window.partitionBy("dlv_file").orderBy("dlv_no")
        last, removed = F.lag("content").over(before), F.lag("good_lines").over(before)
        action = F.when(last.isNull(), "new").when(last == F.col("content"), "unchanged").otherwise("changed")
        entries = known.union(seen).withColumn("action", action).withColumn("removed", removed).where("bad_lines IS NOT NULL")
        unless = lambda same, count: F.when(F.col("action").isin(*same), F.lit(0)).otherwise(F.col(count)).cast("bigint")
        entries = entries.select("dlv_no", "dlv_file", "table_name", "action", unless(["unchanged"], "good_lines").alias("rows_added"),
                                 unless(["new", "unchanged"], "removed").alias("rows_removed"),
                                 unless(["unchanged"], "bad_lines").alias("rows_rejected"), "good_lines", "content")
        run_id = new_run_id()
        ledger = self.store.write(LAYER, LEDGER, entries, run_id)
        if not ledger.row_count:
            return 0
        counts = self.spark.read.schema(LEDGER_SCHEMA).parquet(ledger.path).where("action <> 'unchanged'").groupBy("dlv_file").agg(
            F.max("dlv_no").alias("dlv_no"))
        loaded = lines.join(counts, ["dlv_file", "dlv_no"], "left_semi")
        written = [ledger] + [self.store.write(
            LAYER, name, parse_lines(loaded.where(F.col("table_name") == name), name).drop("table_name"), run_id)
            for name in FILE_TABLES.values()]
        self.store.commit(LAYER, run_id, written, {"parts": {
            t.name: self._parts(t.name) + ([t.path] if t.row_count else []) for t in written}})
        return ledger.row_count


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered lines of a source folder."""
    return spark.read.schema(LINE_SCHEMA).parquet(join_path(source_dir, f"{FILES}.parquet"))
