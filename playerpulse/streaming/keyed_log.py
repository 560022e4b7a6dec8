"""An idempotent sink for update-mode streaming aggregates.

In update mode a streaming aggregation emits, for each micro-batch, the
current value of every key the batch touched; the values come from Spark's
fault-tolerant state store. This sink appends those rows to
``<path>/batch_id=<n>``. A batch re-run after a failure produces the same
rows again, which is harmless: reading the table takes, per key, a row of
the highest batch id -- the same table a MERGE by key would hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.session import join_path, read_if_written
from playerpulse.sources.versions import latest_version, write_version

BATCH_COLUMN = "batch_id"
# Folder of compacted base versions; the leading underscore keeps it out of
# the batch folders Spark discovers under the log path.
BASE = "_base"


def batch_writer(path: str):
    """``foreachBatch`` function writing each micro-batch's updated rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def _latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values, F.col(BATCH_COLUMN).alias("_b")), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], F.col("v._b").alias(BATCH_COLUMN))


def _rows(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, int]:
    """Compacted base (if any) plus the batches after it, and the base's last batch id."""
    base_folder = latest_version(spark, join_path(path, BASE))
    typed = f"{schema}, {BATCH_COLUMN} long"
    base, upto = None, -1
    if base_folder is not None:
        base = spark.read.schema(typed).parquet(base_folder)
        upto = base.agg(F.max(BATCH_COLUMN)).first()[0]
        upto = -1 if upto is None else upto
    written = read_if_written(spark, path, typed)
    batches = spark.createDataFrame([], typed) if written is None else written.where(F.col(BATCH_COLUMN) > upto)
    return (batches if base is None else base.unionByName(batches)), upto


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Current value of every key: its row from the latest batch that touched it.

    ``schema`` describes the written rows (keys and values), so an empty log
    reads as an empty table. Batches folded into a compacted base are not
    read again.
    """
    values = [f.name for f in spark.createDataFrame([], schema).schema.fields if f.name not in keys]
    rows, _ = _rows(spark, path, schema)
    return _latest_per_key(rows, keys, values).drop(BATCH_COLUMN)


def compact(spark: SparkSession, path: str, keys: list[str], schema: str) -> int:
    """Fold every batch written so far into a new base version; returns its last batch id.

    Later reads start from the base and only read newer batches. Batch
    folders are kept (nothing is deleted); run this between streaming runs
    or from a separate job, since it reads what the sink has committed.
    """
    values = [f.name for f in spark.createDataFrame([], schema).schema.fields if f.name not in keys]
    rows, upto = _rows(spark, path, schema)
    latest = _latest_per_key(rows, keys, values)
    newest = latest.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None or newest <= upto:
        return upto
    write_version(latest.withColumn(BATCH_COLUMN, F.lit(newest).cast("long")), join_path(path, BASE))
    return newest
