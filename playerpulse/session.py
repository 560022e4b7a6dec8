"""Spark session settings and the shared working folder.

Jobs that stage tables, save models or keep streaming checkpoints write
below the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors, so staged data survives the loss of
any one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "playerpulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Timestamps are wall-clock values without zone, so the session zone is
    pinned to UTC; adaptive execution coalesces small shuffles and splits
    skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory when one was set with
    ``setCheckpointDir``. Raises when neither exists: on a cluster a
    machine-local fallback would silently lose data when an executor goes
    away.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set.

    For local runs and tests only; clusters name their shared folder in
    ``spark.checkpoint.dir``.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for tables that several jobs read in turn; a lost executor then
    re-reads the checkpoint instead of recomputing the plan. The shuffle
    files that led to it are no longer needed and are freed at once.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(FREE_SHUFFLES_CONF, "false")
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        # A new query, since a query keeps the setting it was made under.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(FREE_SHUFFLES_CONF, before)


def limit_batches(spark: SparkSession, rows: int) -> None:
    """Hand Python workers at most so many rows at once from now on in this session, for tables with long texts."""
    now = int(spark.conf.get(BATCH_ROWS_CONF))
    if now <= 0 or now > rows:
        spark.conf.set(BATCH_ROWS_CONF, str(rows))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/playerpulse/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path pieces for local paths and URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def read_if_written(spark: SparkSession, path: str, schema: str):
    """The Parquet table at ``path``, or None where nothing was written yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)


_SHIPPED: set[tuple[int, str]] = set()


def ship_packages(spark: SparkSession, *package_dirs: str) -> None:
    """Make local Python packages importable on executors (like ``--py-files``).

    Each package folder is zipped on the driver's machine and handed to
    Spark, which copies it to every executor; clusters that install the
    package on every executor do not need this.
    """
    sc = spark.sparkContext
    for pkg in map(os.path.abspath, package_dirs):
        if (id(sc), pkg) in _SHIPPED:
            continue
        target = tempfile.mkdtemp(prefix="playerpulse-code-")
        archive = os.path.join(target, os.path.basename(pkg) + ".zip")
        base = os.path.dirname(pkg)
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, base))
        sc.addPyFile(archive)
        _SHIPPED.add((id(sc), pkg))
