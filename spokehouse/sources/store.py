"""Versioned Parquet table store with all-or-nothing publication.

Every load writes each table to a fresh folder ``<root>/<layer>/<table>/run=<id>``
and only then drops a commit marker ``<root>/<layer>/_commits/<id>.json``
listing the tables and their row counts.  Readers follow the newest marker.
So a failed or interrupted load leaves the previous contents in place (a
plain ``INSERT OVERWRITE`` would already have emptied the table), a rerun
after a stop simply writes a new run, and all tables of one run become
visible together.  Nothing is ever deleted: superseded runs stay readable
until an operator removes them.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import join_path, new_run_id


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all."""
    p, fs = _hadoop_path(spark, path)
    tmp, _ = _hadoop_path(spark, path + ".inprogress")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    p, fs = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def file_details(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every data file under ``path``, from one listing.

    Markers such as ``_SUCCESS``, which each write renews, hold no data.
    """
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return [f"{path}|missing"]
    details, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        if status.getPath().getName()[0] not in "_.":
            details.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return sorted(details)


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the details of the files under ``path``."""
    return hashlib.sha256("\n".join(file_details(spark, path)).encode("utf-8")).hexdigest()


#: Codec of the stored tables.
COMPRESSION = "zstd"

#: How many files of different partitions a task may keep open.
OPEN_FILES_CONF, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 8


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Let tasks write a few partitions side by side, instead of sorting all their rows by partition first."""
    before = spark.conf.get(OPEN_FILES_CONF, None)
    spark.conf.set(OPEN_FILES_CONF, str(max(OPEN_FILES, int(before or 0))))
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_CONF) if before is None else spark.conf.set(OPEN_FILES_CONF, before)


@dataclass
class WrittenTable:
    """One table written by a run: where it lives and what the write observed."""

    layer: str
    name: str
    path: str
    row_count: int
    seconds: float
    metrics: dict = field(default_factory=dict)


#: Folder of the markers that publish several layers together.
JOINT = "joint"


def _manifest(run_id: str, tables: list[WrittenTable], extra: dict | None) -> dict:
    return {"run_id": run_id, "tables": {t.name: {"path": t.path, "row_count": t.row_count, "metrics": t.metrics}
                                         for t in tables}, **(extra or {})}


class TableStore:
    """Folders of versioned tables under one root, grouped by layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table_path(self, layer: str, name: str, run_id: str) -> str:
        return join_path(self.root, layer, name, f"run={run_id}")

    def _commit_dir(self, layer: str) -> str:
        return join_path(self.root, layer, "_commits")

    def write(self, layer: str, name: str, df: DataFrame, run_id: str, *,
              partition_by: list[str] | None = None, metrics: dict | None = None) -> WrittenTable:
        """Write ``df`` as this run's version of ``layer.name``; not yet visible.

        Row counts come from an observation on the write itself, so the data
        is read once.  ``metrics`` adds further named aggregate columns to the
        same observation.
        """
        path = self.table_path(layer, name, run_id)
        obs = Observation(f"write_{layer}_{name}_{run_id}".replace("-", "_"))
        exprs = [F.count(F.lit(1)).alias("row_count")]
        exprs += [col.alias(key) for key, col in (metrics or {}).items()]
        started = time.monotonic()
        writer = df.observe(obs, *exprs).write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        seconds = time.monotonic() - started
        observed = dict(obs.get)
        rows = int(observed.pop("row_count"))
        return WrittenTable(layer, name, path, rows, seconds,
                            {k: (int(v) if v is not None else 0) for k, v in observed.items()})

    def commit(self, layer: str, run_id: str, tables: list[WrittenTable],
               extra: dict | None = None) -> None:
        """Make every table of ``run_id`` in ``layer`` visible at once."""
        write_text(self.spark, join_path(self._commit_dir(layer), f"{run_id}.json"),
                   json.dumps(_manifest(run_id, tables, extra), sort_keys=True))

    def commit_layers(self, run_id: str, layers: dict[str, list[WrittenTable]], extra: dict | None = None) -> None:
        """Make the tables of several layers visible at once, by one marker for all of them."""
        name = f"{run_id}.{'+'.join(layers)}.json"
        write_text(self.spark, join_path(self._commit_dir(JOINT), name), json.dumps(
            {layer: _manifest(run_id, tables, extra) for layer, tables in layers.items()}, sort_keys=True))

    def current(self, layer: str) -> dict | None:
        """Manifest of the newest committed run of ``layer``, or None."""
        own = [n for n in _list_names(self.spark, self._commit_dir(layer)) if n.endswith(".json")]
        joint = [n for n in _list_names(self.spark, self._commit_dir(JOINT))
                 if n.endswith(".json") and layer in n.split(".")[1].split("+")]
        if not own and not joint:
            return None
        if max(joint, default="") > max(own, default=""):
            return json.loads(_read_text(self.spark, join_path(self._commit_dir(JOINT), max(joint))))[layer]
        return json.loads(_read_text(self.spark, join_path(self._commit_dir(layer), max(own))))

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        manifest = self.current(layer)
        if manifest is None or name not in manifest["tables"]:
            raise LookupError(f"no committed {layer}.{name} under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(manifest["tables"][name]["path"])


__all__ = ["TableStore", "WrittenTable", "file_details", "files_fingerprint", "new_run_id",
           "path_exists", "unsorted_partitions", "write_text"]
