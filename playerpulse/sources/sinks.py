"""Writers: staged Parquet tables and comma-separated exports.

Staging and exporting write a new version of the target (see
``versions``): the new version replaces the previous one for readers,
and nothing already on disk is deleted. Exports are written by the
executors in parallel, one file per partition, each with its own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerpulse.sources.versions import latest_version, write_version

# ISO timestamps with microseconds, so exported times read back unchanged.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Nulls are written as nothing and empty strings as two quotes. The reader gives
# this name to the former, so that it tells them apart.
UNQUOTED_EMPTY = "\x00null"


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new current version of the table at ``path`` and read it back."""
    folder = write_version(df, path)
    return df.sparkSession.read.parquet(folder)


def read_staged(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a staged table, or None when none was written."""
    folder = latest_version(spark, path)
    return None if folder is None else spark.read.parquet(folder)


def export_csv(df: DataFrame, path: str) -> str:
    """Write every row and column of ``df`` as UTF-8 CSV files with a header.

    Timestamps are ISO formatted. The files form a new version of the
    export at ``path``; returns the folder holding them.
    """
    return write_version(df, path, "csv", header=True, encoding="UTF-8", escape='"',
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                         timestampNTZFormat=ISO_TIMESTAMP, timestampFormat=ISO_TIMESTAMP)


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by ``export_csv`` back with the original column types, line breaks in texts included."""
    return (spark.read.schema(schema)
            .option("multiLine", True)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("escape", '"')
            .option("nullValue", UNQUOTED_EMPTY)
            .option("timestampNTZFormat", ISO_TIMESTAMP)
            .option("timestampFormat", ISO_TIMESTAMP)
            .option("mode", "FAILFAST")
            .csv(path))
