"""Versioned folders: replace a table without deleting the old one.

Each write goes to a fresh folder ``<path>/v-<millis>-<id>``; once it is
complete, one row naming it is appended to ``<path>/_versions``. Readers
take the newest committed version. Nothing is ever removed, so a job that
fails half-way leaves the current version intact, and a rerun simply
commits a newer one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.session import join_path, read_if_written

LOG = "_versions"
LOG_SCHEMA = "committed_ms long, folder string"


def new_version(path: str) -> str:
    """A fresh, unused folder for the next version of ``path``."""
    return join_path(path, f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}")


def commit_version(spark: SparkSession, path: str, folder: str) -> None:
    """Record ``folder`` as the current version of ``path``."""
    row = spark.range(1).select(F.lit(int(time.time() * 1000)).cast("long").alias("committed_ms"),
                                F.lit(folder).alias("folder"))
    row.write.mode("append").parquet(join_path(path, LOG))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder of ``path``, or None."""
    log = read_if_written(spark, join_path(path, LOG), LOG_SCHEMA)
    if log is None:
        return None
    row = log.orderBy(F.desc("committed_ms"), F.desc("folder")).select("folder").first()
    return None if row is None else row["folder"]


def write_version(df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of ``path`` and commit it; returns the folder."""
    folder = new_version(path)
    writer = df.write.format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(folder)
    commit_version(df.sparkSession, path, folder)
    return folder
