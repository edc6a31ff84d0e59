"""Delivered sales files as a stream: good lines become bronze rows, bad ones go to quarantine.

Both outputs come from one write, so a restart can neither lose nor repeat a
line in either: the file sink publishes a micro-batch's good and rejected
lines together, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.warehouse import LOAD_STATUS, LOADED, QUARANTINED, growing_folder, warehouse_for
from ..schemas import RAW_SCHEMAS
from ..session import join_path
from ..sources.deliveries import FILES, LINE_KEY, LINE_SCHEMA, parse_lines
from ..sources.extracts import extract_path
from .sales import SALES, table_stream

SALES_FILES = "sales_details_"


class StreamedFiles:
    """The two tables that a stream of delivered sales files fills, and the stream's progress."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.data, self.checkpoint = join_path(folder, "data"), join_path(folder, "_checkpoint")

    def ingest(self, source_dir: str, max_files_per_trigger: int | None = None) -> None:
        """Take in every line that has arrived since the last call."""
        lines = table_stream(self.spark, source_dir, FILES, LINE_SCHEMA, max_files_per_trigger)
        parsed = parse_lines(lines.where(F.col("dlv_file").startswith(SALES_FILES)), SALES)
        status = F.when(F.col("reject_reason").isNull(), F.lit(LOADED)).otherwise(F.lit(QUARANTINED))
        tagged = parsed.withColumn(LOAD_STATUS, status)
        self.schema = tagged.schema
        query = (tagged.writeStream.format("parquet").outputMode("append")
                 .partitionBy(LOAD_STATUS).option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start(self.data))
        query.awaitTermination()

    def lines(self) -> DataFrame:
        """All lines taken in, good or not."""
        return self.spark.read.schema(self.schema).parquet(self.data)

    def sales(self) -> DataFrame:
        """The bronze sales table: good lines as typed rows, with where they came from."""
        return self.lines().where(F.col(LOAD_STATUS) == LOADED).select(*LINE_KEY, *RAW_SCHEMAS[SALES].names)

    def rejects(self) -> DataFrame:
        """The quarantine: rejected lines as they were sent, with the reason."""
        return self.lines().where(F.col(LOAD_STATUS) == QUARANTINED).select(*LINE_KEY, "dlv_text", "reject_reason")


def streaming_file_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered sales files; one row per line with its values, or the reason it was rejected."""
    streamed = StreamedFiles(spark, growing_folder(warehouse_for(spark, source_dir), "sales_files", extract_path(source_dir, FILES)))
    streamed.ingest(source_dir)
    return streamed.lines().select(*LINE_KEY, "reject_reason", *RAW_SCHEMAS[SALES].names)
