"""Session helpers: building a session, the shared work folder and the run instant."""

from __future__ import annotations

import datetime as _dt
import hashlib
import itertools
import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

#: Session setting that fixes the run instant (``as_of``) for every job.
AS_OF_CONF = "spokehouse.as_of"

#: Reporting cut-off used when neither the caller nor the session names one.
#: Loads stamp it on silver rows and treat later birthdates as unknown.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)

#: Session setting that overrides where materialised layers are written.
WORK_ROOT_CONF = "spokehouse.work_root"


def build_session(app_name: str = "spokehouse", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the warehouse relies on.

    Adaptive execution stays on so that shuffle partitions coalesce and
    skewed join partitions split at run time; the session time zone is UTC
    so that timestamp literals mean the same thing on every executor.
    Checkpoints that this session writes are cleaned up once nothing refers
    to them; the dimensions they served are already published by then.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def resolve_as_of(spark: SparkSession, as_of=None) -> _dt.datetime:
    """The run instant: the argument, else the session setting, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None)
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day)
    return _dt.datetime.fromisoformat(str(as_of))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh temporary folder, since a
    single machine is the whole cluster there.  A cluster session without one
    is an error: lineage cuts and materialised layers must survive the loss of
    any executor, so they need shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="spokehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession) -> str:
    """Folder under which materialised warehouse layers are written."""
    root = spark.conf.get(WORK_ROOT_CONF, None)
    if root:
        return root
    return _join(checkpoint_root(spark), "spokehouse")


_RUN_SEQUENCE = itertools.count()
_RUN_LOCK = threading.Lock()


def new_run_id() -> str:
    """A unique name for one run's output folders that sorts in creation order.

    Microsecond UTC time, then a per-process sequence number (so two runs in
    the same microsecond still sort in order), then a random suffix that keeps
    names from different drivers apart.
    """
    with _RUN_LOCK:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        seq = next(_RUN_SEQUENCE)
    return f"{stamp}-{seq:06d}-{uuid.uuid4().hex[:8]}"


#: Files and folders of this library that decide what the three layers hold.
LAYER_CODE = ("schemas.py", "functions", "operators", "sources", "plans/silver.py", "plans/gold.py", "plans/warehouse.py")


def build_identity() -> str:
    """Digest of the code that makes the layers; published layers record the build that made them."""
    global _BUILD_IDENTITY
    if _BUILD_IDENTITY is None:
        package = os.path.dirname(os.path.abspath(__file__))
        digest = hashlib.sha256()
        for part in LAYER_CODE:
            path = os.path.join(package, part)
            names = [path] if path.endswith(".py") else sorted(
                os.path.join(path, n) for n in os.listdir(path) if n.endswith(".py"))
            for name in names:
                digest.update(os.path.relpath(name, package).encode("utf-8"))
                with open(name, "rb") as fh:
                    digest.update(fh.read())
        _BUILD_IDENTITY = digest.hexdigest()
    return _BUILD_IDENTITY


_BUILD_IDENTITY: str | None = None


def _join(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts]) if "://" in base else os.path.join(base, *parts)


join_path = _join
