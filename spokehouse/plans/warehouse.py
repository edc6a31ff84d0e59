"""The warehouse: raw extracts to bronze, silver and gold, with load audits.

:class:`Warehouse` binds one folder of raw extracts to one versioned table
store.  Layers can be used lazily (``silver(name)`` is a DataFrame computed
from the extracts on demand) or loaded (``load_bronze``, ``load_silver``,
``publish_gold``, ``refresh``), in which case every table is written to a new
run folder and published all at once.  Gold is always materialised: its
surrogate keys come from a distributed numbering that must be computed once,
and every report reads the same keyed relations.

The job functions at the bottom take ``(spark, source_dir)`` and return the
audit DataFrames that a scheduler would record.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import time
import threading
import traceback
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import (EXTRACT_NAMES, GOLD_DESCRIPTIONS, GOLD_NAMES, GOLD_SCHEMAS, RAW_SCHEMAS,
                       SILVER_SCHEMAS)
from ..session import build_identity, join_path, new_run_id, resolve_as_of, work_root
from ..sources.extracts import (SOURCE_FILES, accepted_rows, extract_path, first_overlong_column,
                                read_extract, rejected_rows)
from ..sources.store import TableStore, WrittenTable, file_details, files_fingerprint, path_exists, unsorted_partitions
from . import gold as G
from . import silver as S

LAYERS = ("bronze", "silver", "gold")

#: Where refreshes that checks stopped are recorded.
HELD = "held"

LAYER_SCHEMAS = {"bronze": RAW_SCHEMAS, "silver": SILVER_SCHEMAS, "gold": GOLD_SCHEMAS}

#: Partition column of a bronze load folder: kept rows and quarantined rows.
LOAD_STATUS = "load_status"
LOADED, QUARANTINED = "loaded", "quarantined"
REJECT_COLUMN = "reject_column"
REJECT_FILE = "reject_file"

AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()), T.StructField("error", T.StringType())])


class LoadError(RuntimeError):
    """A table load failed; earlier published contents are untouched.

    ``audit`` holds the audit rows recorded up to and including the failure.
    """

    def __init__(self, message: str, audit: list[tuple]):
        super().__init__(message)
        self.audit = audit


@dataclass
class Gold:
    """The published star schema of one run."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    row_counts: dict


@dataclass
class Layers:
    """One state of the warehouse's layers, published or not, for checks to read."""

    as_of: _dt.datetime
    bronze: Callable[[str], DataFrame]
    silver: Callable[[str], DataFrame]
    gold: Callable[[], Gold]


@dataclass
class Candidate:
    """Silver and gold tables that are written but not published."""

    run_id: str
    silver: list[WrittenTable]
    gold: list[WrittenTable]
    layers: Layers


class Warehouse:
    """One source folder of raw extracts and the warehouse built from it.

    ``files`` maps extract names to paths inside the folder, for extracts that
    are not there under their own names.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of=None, root: str | None = None,
                 source_format: str = "parquet", files: dict[str, str] | None = None):
        unknown = set(files or {}) - set(EXTRACT_NAMES)
        if unknown:
            raise ValueError(f"unknown extracts {sorted(unknown)}; expected some of {EXTRACT_NAMES}")
        self.spark = spark
        self.source_dir = source_dir
        self.as_of: _dt.datetime = resolve_as_of(spark, as_of)
        self.source_format = source_format
        self.files = dict(files or {})
        self.root = root or default_root(spark, source_dir, self.as_of)
        self.store = TableStore(spark, self.root)
        self._gold: Gold | None = None
        self._loaded: set[str] = set()
        self._audit: list[tuple] | None = None
        self._audit_lock = threading.Lock()

    # ----------------------------------------------------------------- lazy layers
    def raw(self, name: str) -> DataFrame:
        """A raw extract with its declared schema."""
        return read_extract(self.spark, self.source_dir, name, self.source_format, self.files.get(name))

    def _needs_load(self) -> bool:
        # Delimited text parses only the columns a query reads, so a malformed
        # field is caught reliably only by the bronze load, which reads them all.
        return self.source_format != "parquet" and "bronze" not in self._loaded

    def bronze(self, name: str) -> DataFrame:
        """Bronze rows: the raw rows that parsed and fit the text-length limit."""
        if self._needs_load():
            self.load_bronze()
        if "bronze" in self._loaded:
            return self.loaded_bronze(name)
        return accepted_rows(self.raw(name), name)

    def rejects(self) -> DataFrame:
        """Quarantined raw rows of all six extracts, with the offending column and value."""
        if self._needs_load():
            self.load_bronze()
        if "bronze" in self._loaded:
            parts = [rejected_rows(self.quarantined(n), n) for n in EXTRACT_NAMES]
        else:
            parts = [rejected_rows(self.raw(n), n) for n in EXTRACT_NAMES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def silver(self, name: str) -> DataFrame:
        """A silver table: the published one if it is current, else computed lazily."""
        self._check_layers()
        return self._silver(name)

    def _silver(self, name: str) -> DataFrame:
        if "silver" in self._loaded:
            return self.store.read("silver", name, SILVER_SCHEMAS[name])
        return S.TRANSFORMS[name](self.bronze(name), self.as_of)

    def extract_location(self, name: str) -> str:
        """Where one extract lies: a file or a folder of part files."""
        if name in self.files:
            return join_path(self.source_dir, self.files[name])
        return extract_path(self.source_dir, name, self.source_format)

    def source_fingerprint(self) -> dict[str, str]:
        """Digest of each extract's files (names, sizes, modification times)."""
        return {n: files_fingerprint(self.spark, self.extract_location(n)) for n in EXTRACT_NAMES}

    def _provenance(self, fingerprint: dict[str, str] | None = None) -> dict:
        """What a layer was built from: run instant, extract files and library build."""
        return {"as_of": self.as_of.isoformat(),
                "source": fingerprint or self.source_fingerprint(),
                "build": build_identity()}

    def _matches(self, manifest: dict | None, fingerprint: dict[str, str] | None = None) -> bool:
        if manifest is None:
            return False
        wanted = self._provenance(fingerprint)
        return all(manifest.get(k) == v for k, v in wanted.items())

    def _check_layers(self) -> None:
        """Use published layers made from the extract files as they are now, and no others."""
        fingerprint = self.source_fingerprint()
        for layer in ("bronze", "silver"):
            manifest = self.store.current(layer)
            if self._matches(manifest, fingerprint) or layer == "silver" and self._kept(manifest, fingerprint):
                self._loaded.add(layer)
            else:
                self._loaded.discard(layer)

    def _kept(self, manifest: dict | None, fingerprint: dict[str, str] | None = None) -> bool:
        """Whether these tables stay in use because checks stopped the refresh that would replace them."""
        held = self.store.current(HELD) if manifest else None
        return held is not None and held["run_id"] > manifest["run_id"] and self._matches(held, fingerprint)

    def _built_from(self, layer: str) -> dict[str, str]:
        """The extract files behind a published layer."""
        return self.store.current(layer)["source"]

    def layers(self) -> Layers:
        """The layers as they are now, for several reads; the extracts' files are listed once."""
        self._check_layers()
        return Layers(self.as_of, self.bronze, self._silver, cache(self.gold))

    def is_current(self) -> bool:
        """True when every layer is published from these extract files, run instant and build."""
        fingerprint = self.source_fingerprint()
        return all(self._matches(self.store.current(layer), fingerprint) for layer in LAYERS)

    def gold(self) -> Gold:
        """The star schema: the published one if this library build made it from these
        very extract files with the same run instant, else published now."""
        manifest = self.store.current("gold")
        fingerprint = self.source_fingerprint()
        current = self._matches(manifest, fingerprint) or self._kept(manifest, fingerprint)
        if self._gold is None or not current:
            if current:
                tables = manifest["tables"]
                read = self.spark.read.parquet
                self._gold = Gold(read(tables["dim_customers"]["path"]),
                                  read(tables["dim_products"]["path"]),
                                  read(tables["fact_sales"]["path"]),
                                  {n: t["row_count"] for n, t in tables.items()})
                self._register("gold", [WrittenTable("gold", n, t["path"], t["row_count"], 0.0)
                                        for n, t in tables.items()])
            else:
                self.publish_gold()
        return self._gold

    # ---------------------------------------------------------------- loaded layers
    def loaded_bronze(self, name: str) -> DataFrame:
        manifest = self.store.current("bronze")
        if manifest is None:
            raise LookupError(f"bronze has not been loaded under {self.root}")
        path = join_path(manifest["tables"][name]["path"], f"{LOAD_STATUS}={LOADED}")
        cols = [f.name for f in RAW_SCHEMAS[name].fields]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], RAW_SCHEMAS[name])
        return self.spark.read.parquet(path).select(*cols)

    def quarantined(self, name: str) -> DataFrame:
        """Raw rows that the bronze load rejected, with the reason and their file."""
        manifest = self.store.current("bronze")
        path = join_path(manifest["tables"][name]["path"], f"{LOAD_STATUS}={QUARANTINED}")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], RAW_SCHEMAS[name])
        return self.spark.read.parquet(path)

    def load_bronze(self) -> list[WrittenTable]:
        """Load all six extracts as a full refresh, quarantining over-long rows.

        Each extract is scanned once: kept and quarantined rows go to the two
        partitions of one write, and the counts come from that write.
        """
        run_id = new_run_id()
        fingerprint = self.source_fingerprint()   # before reading: a later change makes this load stale

        def tagged(name: str) -> DataFrame:
            raw = self.raw(name)
            reject = first_overlong_column(name, raw.columns)
            return raw.select(
                "*", reject.alias(REJECT_COLUMN),
                F.when(reject.isNotNull(), F.input_file_name()).alias(REJECT_FILE),
                F.when(reject.isNull(), F.lit(LOADED)).otherwise(F.lit(QUARANTINED))
                .alias(LOAD_STATUS))
        with unsorted_partitions(self.spark):
            written = self._write_all("bronze", {n: (lambda n=n: tagged(n)) for n in EXTRACT_NAMES},
                                      run_id, partition_by=[LOAD_STATUS],
                                      metrics={"rows_rejected": F.count(F.col(REJECT_COLUMN))})
        self.store.commit("bronze", run_id, written, self._provenance(fingerprint))
        self._loaded.add("bronze")
        self._register("bronze", written)
        return written

    def load_silver(self) -> list[WrittenTable]:
        """Refresh the six silver tables from published bronze, loading it first if it is stale."""
        self._check_layers()
        if "bronze" not in self._loaded:
            self.load_bronze()
        run_id = new_run_id()
        written = self._write_silver(run_id)
        self.store.commit("silver", run_id, written, self._provenance(self._built_from("bronze")))
        self._loaded.add("silver")
        self._register("silver", written)
        return written

    def _write_silver(self, run_id: str) -> list[WrittenTable]:
        return self._write_all("silver", {n: (lambda n=n: S.TRANSFORMS[n](self.loaded_bronze(n), self.as_of))
                                          for n in EXTRACT_NAMES}, run_id)

    def replace_silver(self, table: WrittenTable, fingerprint: str) -> None:
        """Publish ``table`` in place of the silver table of its name; the other five stay.

        For tables that a stream or a merge keeps up to date.  ``fingerprint``
        is that of the extract's files, taken before they were read, so that
        silver counts as current only while it covers them all.
        """
        manifest = self.store.current("silver")
        if not self._matches(manifest, (manifest or {}).get("source")):    # none yet, or by other rules
            self.load_silver()
            manifest = self.store.current("silver")
        others = [WrittenTable("silver", n, t["path"], t["row_count"], 0.0)
                  for n, t in manifest["tables"].items() if n != table.name]
        self.store.commit("silver", new_run_id(), [*others, table],
                          self._provenance({**manifest["source"], table.name: fingerprint}))
        self._register("silver", [table])

    def publish_gold(self) -> list[WrittenTable]:
        """Build the dimensions and the fact from one silver state and publish them together."""
        self._check_layers()
        run_id = new_run_id()
        fingerprint = self._built_from("silver") if "silver" in self._loaded else self.source_fingerprint()
        written = self._write_gold(run_id, self._silver)
        self.store.commit("gold", run_id, written, self._provenance(fingerprint))
        self._gold = self._as_gold(written)
        self._register("gold", written)
        return written

    def _write_gold(self, run_id: str, silver: Callable[[str], DataFrame]) -> list[WrittenTable]:
        wc, wp = self._write_all("gold", {
            "dim_customers": lambda: G.dim_customers(silver("crm_cust_info"), silver("erp_cust_az12"), silver("erp_loc_a101")),
            "dim_products": lambda: G.dim_products(silver("crm_prd_info"), silver("erp_px_cat_g1v2")),
        }, run_id)
        customers, products = self.spark.read.parquet(wc.path), self.spark.read.parquet(wp.path)
        wf = self._write_step("gold", "fact_sales", lambda: G.by_month(G.fact_sales(
            silver("crm_sales_details"), products, customers,
            product_rows_count=wp.row_count, customer_rows_count=wc.row_count)), run_id)
        return [wc, wp, wf]

    def _as_gold(self, written: list[WrittenTable]) -> Gold:
        return Gold(*(self.spark.read.parquet(t.path) for t in written), {t.name: t.row_count for t in written})

    def write_candidate(self) -> Candidate:
        """Load bronze, then write silver and gold without publishing them."""
        self.load_bronze()
        run_id = new_run_id()
        silver = self._write_silver(run_id)
        paths = {t.name: t.path for t in silver}
        read = lambda name: self.spark.read.schema(SILVER_SCHEMAS[name]).parquet(paths[name])
        gold = self._write_gold(run_id, read)
        return Candidate(run_id, silver, gold, Layers(self.as_of, self.loaded_bronze, read, cache(lambda: self._as_gold(gold))))

    def publish(self, candidate: Candidate, checks: dict[str, int]) -> None:
        """Publish a candidate's silver and gold together; ``checks`` holds what its checks returned."""
        self.store.commit_layers(candidate.run_id, {"silver": candidate.silver, "gold": candidate.gold},
                                 {**self._provenance(self._built_from("bronze")), "checks": checks})
        self._loaded.add("silver")
        self._gold = candidate.layers.gold()
        self._register("silver", candidate.silver)
        self._register("gold", candidate.gold)

    def hold_back(self, candidate: Candidate, checks: dict[str, int], stopped_by: list[str]) -> None:
        """Record why a candidate isn't published.

        While the extracts stay as they are, the tables published before it
        remain in use, and nothing builds silver or gold around the checks.
        """
        self.store.commit(HELD, candidate.run_id, [], {
            **self._provenance(self._built_from("bronze")), "checks": checks, "stopped_by": stopped_by})
        self._gold = None

    def refresh(self) -> list[tuple]:
        """Bronze, then silver, then gold; one audit row per table written.

        A failing step raises :class:`LoadError` (carrying the audit so far)
        and leaves every earlier published table as it was.
        """
        self._audit = []
        try:
            self.load_bronze()
            self.load_silver()
            self.publish_gold()
            return sorted(self._audit, key=_audit_order)
        finally:
            self._audit = None

    # ---------------------------------------------------------------- bookkeeping
    def _write_all(self, layer: str, builders: dict, run_id: str, **kw) -> list[WrittenTable]:
        """Write independent tables of one layer as concurrent Spark jobs.

        The jobs share the executors, so small tables do not leave the cluster
        idle while a large one finishes.  Every job runs to its end; the first
        failure (in table order) is then raised and nothing is committed.
        """
        names = list(builders)
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            futures = {n: pool.submit(lambda n=n: self._write_step(layer, n, builders[n],
                                                                   run_id, **kw))
                       for n in names}
        errors = [futures[n].exception() for n in names if futures[n].exception() is not None]
        if errors:
            raise errors[0]
        return [futures[n].result() for n in names]

    def _write_step(self, layer: str, name: str, build: Callable[[], DataFrame], run_id: str,
                    **kw) -> WrittenTable:
        """Build and write one table; failures of either are audited, and so is the time of both."""
        audit = getattr(self, "_audit", None)
        lock = self._audit_lock
        started = time.monotonic()
        try:
            written = self.store.write(layer, name, build(), run_id, **kw)
        except Exception as exc:
            if audit is not None:
                with lock:
                    audit.append((layer, name, None, time.monotonic() - started, "failed",
                                  "".join(traceback.format_exception_only(exc)).strip()))
            raise LoadError(f"loading {layer}.{name} failed: {exc}", list(audit or [])) from exc
        if audit is not None:
            loaded = written.row_count - written.metrics.get("rows_rejected", 0)
            with lock:
                audit.append((layer, name, loaded, time.monotonic() - started, "ok", None))
        return written

    def _register(self, layer: str, written: list[WrittenTable]) -> None:
        """Make the layer queryable by name: tables for bronze and silver, views for gold.

        Declared schemas are passed explicitly, so registering reads no files
        and an empty table registers like any other.
        """
        spark = self.spark
        location = join_path(self.root, "_catalog", f"{layer}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}'")
        for t in written:
            schema = LAYER_SCHEMAS[layer][t.name]
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            path = t.path
            if layer == "bronze":
                path = join_path(path, f"{LOAD_STATUS}={LOADED}")
            if layer == "gold":
                names = ", ".join(f"`{f.name}`" for f in schema.fields)
                source = (f"SELECT {names} FROM parquet.`{path}`" if t.row_count else
                          "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) "
                                                f"AS `{f.name}`" for f in schema.fields)
                          + " WHERE false")
                described = ", ".join(f"`{f.name}` COMMENT '{GOLD_DESCRIPTIONS[t.name][f.name]}'"
                                      for f in schema.fields)
                spark.sql(f"CREATE OR REPLACE VIEW {layer}.{t.name} ({described}) AS {source}")
            else:
                spark.sql(f"DROP TABLE IF EXISTS {layer}.{t.name}")
                spark.sql(f"CREATE TABLE {layer}.{t.name} ({cols}) USING parquet "
                          f"LOCATION '{path}'")


def _audit_order(row: tuple) -> tuple:
    layer, name = row[0], row[1]
    names = GOLD_NAMES if layer == "gold" else EXTRACT_NAMES
    return (LAYERS.index(layer), names.index(name))


def default_root(spark: SparkSession, source_dir: str, as_of: _dt.datetime) -> str:
    """Warehouse folder for a source folder and run instant, under the shared work root."""
    ident = f"{os.path.abspath(source_dir) if '://' not in source_dir else source_dir}|{as_of}"
    digest = hashlib.sha1(ident.encode("utf-8")).hexdigest()[:16]
    return join_path(work_root(spark), f"warehouse-{digest}")


_WAREHOUSES: dict[tuple, Warehouse] = {}


def warehouse_for(spark: SparkSession, source_dir: str, as_of=None) -> Warehouse:
    """The session's warehouse for ``source_dir``: built once, then shared by all reports."""
    resolved = resolve_as_of(spark, as_of)
    key = (spark.sparkContext.applicationId, source_dir, resolved)
    wh = _WAREHOUSES.get(key)
    if wh is None:
        wh = _WAREHOUSES[key] = Warehouse(spark, source_dir, resolved)
    return wh


def use_warehouse(wh: Warehouse) -> Warehouse:
    """Make ``wh`` the warehouse that reports on ``wh.source_dir`` use in this session."""
    key = (wh.spark.sparkContext.applicationId, wh.source_dir, wh.as_of)
    _WAREHOUSES[key] = wh
    return wh


def growing_folder(wh: Warehouse, name: str, location: str) -> str:
    """The folder of a table kept up to date from files at ``location`` that are only ever added to.

    If a file already taken in was changed or removed, or the rules or the run
    instant are others, the stored rows no longer hold and a new folder starts
    from the first file.  The record is written before the files are read, so a
    stopped run is continued.
    """
    store = TableStore(wh.spark, join_path(wh.root, "stream"))
    files = file_details(wh.spark, location)
    rules = {"as_of": wh.as_of.isoformat(), "build": build_identity()}
    last, run_id = store.current(name), new_run_id()
    if last and set(last["files"]) <= set(files) and all(last[k] == v for k, v in rules.items()):
        folder = last["folder"]
    else:
        folder = store.table_path(name, "lines", run_id)
    store.commit(name, run_id, [], {"folder": folder, "files": files, **rules})
    return folder


# -------------------------------------------------------------------- job functions
def _audit_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six extracts into bronze; one row per extract with read, kept and rejected counts."""
    wh = warehouse_for(spark, source_dir)
    written = wh.load_bronze()
    rows = [(t.name, t.row_count, t.row_count - t.metrics["rows_rejected"],
             t.metrics["rows_rejected"]) for t in written]
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


def load_source_files(spark: SparkSession, source_root: str) -> DataFrame:
    """Load bronze from the source systems' text files where they lie; one row per file.

    Lines with a wrong number of fields, a value of another type or an
    over-long text are quarantined with their file and the reason.
    """
    wh = use_warehouse(Warehouse(spark, source_root, source_format="csv", files=SOURCE_FILES))
    rows = [(SOURCE_FILES[t.name], t.name, t.row_count, t.row_count - t.metrics["rows_rejected"],
             t.metrics["rows_rejected"]) for t in wh.load_bronze()]
    return spark.createDataFrame(rows, "file_path string, table_name string, rows_read bigint, "
                                       "rows_loaded bigint, rows_rejected bigint")


def bronze_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw rows that the bronze load quarantines, with the first offending column."""
    return warehouse_for(spark, source_dir).rejects()


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver from bronze; one row per silver table with the rows written."""
    wh = warehouse_for(spark, source_dir)
    written = wh.load_silver()
    return spark.createDataFrame([(f"silver.{t.name}", t.row_count) for t in written],
                                 "table_name string, row_count bigint")


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema; one row per gold relation with its row count."""
    wh = warehouse_for(spark, source_dir)
    written = wh.publish_gold()
    return spark.createDataFrame([(f"gold.{t.name}", t.row_count) for t in written],
                                 "relation_name string, row_count bigint")


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run bronze, silver and gold in order and return the load audit (15 rows)."""
    wh = warehouse_for(spark, source_dir)
    return _audit_frame(spark, wh.refresh())


# -------------------------------------------------------------------- layer jobs
def silver_crm_cust_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed CRM customers: one current row per customer id."""
    return warehouse_for(spark, source_dir).silver("crm_cust_info")


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each CRM customer with its validity range."""
    wh = warehouse_for(spark, source_dir)
    return S.customer_versions(wh.bronze("crm_cust_info"))


def silver_crm_prd_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed CRM product history with validity ranges."""
    return warehouse_for(spark, source_dir).silver("crm_prd_info")


def silver_crm_sales_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed CRM order lines with real dates and repaired amounts."""
    return warehouse_for(spark, source_dir).silver("crm_sales_details")


def silver_erp_cust_az12(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP demographics."""
    return warehouse_for(spark, source_dir).silver("erp_cust_az12")


def silver_erp_loc_a101(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP locations."""
    return warehouse_for(spark, source_dir).silver("erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP product categories, unchanged apart from the load stamp."""
    return warehouse_for(spark, source_dir).silver("erp_px_cat_g1v2")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published customer dimension."""
    return warehouse_for(spark, source_dir).gold().dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published product dimension."""
    return warehouse_for(spark, source_dir).gold().dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published sales fact."""
    return warehouse_for(spark, source_dir).gold().fact_sales
