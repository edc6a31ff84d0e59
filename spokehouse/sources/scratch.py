"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root, join_path, new_run_id


class Scratch:
    """Parquet tables of one run; those not needed by the result go when the run ends.

    ``keep`` cuts the lineage of a DataFrame: a lost executor costs a new read,
    not a new computation.  ``result`` writes what the run returns.  Leaving the
    ``with`` block deletes the tables made by ``keep``, and nothing else.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = join_path(checkpoint_root(spark), "scratch", new_run_id())
        self._made: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for path in self._made:
            self._delete(path)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = join_path(self.root, f"{len(self._made)}-{name}")
        self._made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        path = join_path(self.root, "result")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *frames: DataFrame) -> None:
        """Delete kept tables that no later step reads."""
        for frame in frames:
            for path in [p for p in self._made if any(f"/{p.rsplit('/', 1)[1]}/" in f for f in frame.inputFiles())]:
                self._delete(path)
                self._made.remove(path)

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        where = jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
