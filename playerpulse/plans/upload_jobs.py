"""Jobs over the table of raw uploaded lines (file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerpulse.sources import uploads
from playerpulse.sources.tables import upload_lines


def run_route_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.route_upload_files(upload_lines(spark, folder))


def run_normalize_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.normalize_file_headers(upload_lines(spark, folder))


def run_detect_file_kind(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.detect_file_kind(uploads.normalize_file_headers(upload_lines(spark, folder)))


def run_parse_upload_timestamps(spark: SparkSession, folder: str, day_first: bool = False) -> DataFrame:
    lines = upload_lines(spark, folder)
    return uploads.parse_upload_timestamps(lines, uploads.normalize_file_headers(lines), day_first)


def run_upload_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per uploaded game CSV file: read, rejected, kept, dropped."""
    lines = upload_lines(spark, folder)
    routed = uploads.route_upload_files(lines).where("kind = 'game' AND reader = 'csv'").select("file_name")
    return uploads.upload_line_report(lines.join(routed, "file_name", "left_semi"), "game")
