"""Ingest uploaded files from a landing folder into the plays and wallet tables.

Files are routed by name before any content is read: only CSV files of
the wanted kind are opened. Every file of a kind is ingested in one Spark
job, aligned by its own header, then the rows are written as one table.
Files without a player id column and lines with too many fields are
written to report tables beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators import kpis
from playerpulse.session import join_path, materialize
from playerpulse.sources.exports import read_ticket_exports
from playerpulse.sources.sinks import stage_table
from playerpulse.sources.uploads import ingest_lines, ingest_rows, read_upload_files, route_upload_files, row_headers
from playerpulse.sources.workbooks import sheets_as_sources, try_scan_workbooks

ROW_SCHEMAS = {
    "game": ("file_name string, timestamp timestamp_ntz, player_id string, stake decimal(18,2), "
             "prize decimal(18,2), ticket_status string, access_channel string, game string"),
    "wallet": ("file_name string, timestamp timestamp_ntz, channel string, player_id string, "
               "amount decimal(18,2), action string"),
}
TABLE_NAMES = {"game": "plays", "wallet": "wallet"}


def list_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, file_name) of every file in the landing folder; contents are not read."""
    return (spark.read.format("binaryFile").load(folder)
            .select("path", F.col("_metadata.file_name").alias("file_name")))


def route_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Routing decision for every file in the landing folder, with its path."""
    files = list_upload_files(spark, folder)
    return files.join(route_upload_files(files), "file_name")


def ingest_kind(spark: SparkSession, routing: DataFrame, kind: str, out_dir: str,
                day_first: bool = False) -> dict[str, DataFrame]:
    """Ingest all routed CSV files of ``kind`` and write the table and its reports."""
    paths = [r["path"] for r in routing.where((F.col("kind") == kind) & (F.col("reader") == "csv"))
             .select("path").collect()]
    table = join_path(out_dir, TABLE_NAMES[kind])
    reports = join_path(out_dir, "reports", kind)
    if not paths:
        empty = spark.createDataFrame([], ROW_SCHEMAS[kind])
        return {"rows": stage_table(empty, table),
                "failed_files": spark.createDataFrame([], "file_name string, reason string"),
                "rejected_lines": spark.createDataFrame([], "file_name string, line_no bigint, line string")}
    result = ingest_lines(read_upload_files(spark, paths), kind, day_first)
    empty_files = routing.where((F.col("kind") == kind) & (F.col("reader") == "csv")).select("file_name").join(
        result["loaded_files"].unionByName(result["failed_files"].select("file_name")), "file_name", "left_anti")
    result["failed_files"] = result["failed_files"].unionByName(empty_files.withColumn("reason", F.lit("empty file")))
    return {
        "rows": stage_table(result["rows"], table),
        "failed_files": stage_table(result["failed_files"], join_path(reports, "failed_files")),
        "rejected_lines": stage_table(result["rejected_lines"], join_path(reports, "rejected_lines")),
    }


def ingest_upload_folder(spark: SparkSession, folder: str, kind: str, out_dir: str,
                         day_first: bool = False) -> dict[str, DataFrame]:
    """Route the landing folder, then ingest the files of one kind.

    Also writes the routing decisions, so unrecognised and unsupported files
    are reported.
    """
    routing = stage_table(route_folder(spark, folder), join_path(out_dir, "reports", "routing"))
    return ingest_kind(spark, routing, kind, out_dir, day_first)


def load_ticket_exports(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load every ticket export below ``folder`` and write the plays table, replacing the previous one."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path").collect()
    return stage_table(read_ticket_exports(spark, sorted(f["path"] for f in files)), join_path(out_dir, TABLE_NAMES["game"]))


KPI_TABLES = {
    "game_distribution": lambda p, w: kpis.game_distribution(p),
    "wallet_amount_histogram": lambda p, w: kpis.wallet_amount_histogram(w),
    "daily_active_players": lambda p, w: kpis.daily_active_players(p),
    "wallet_by_action_channel": lambda p, w: kpis.wallet_by_action_channel(w),
    "game_summary": lambda p, w: kpis.game_summary(p),
    "daily_stake_prize": lambda p, w: kpis.daily_stake_prize(p),
    "hour_channel_matrix": lambda p, w: kpis.hour_channel_matrix(p),
    "channel_share": lambda p, w: kpis.channel_share(p),
    "top_games_by_revenue": lambda p, w: kpis.top_games_by_revenue(p),
    "top_games_by_plays": lambda p, w: kpis.top_games_by_plays(p),
}


def upload_clean_kpis(spark: SparkSession, folder: str, out_dir: str, day_first: bool = False) -> DataFrame:
    """From a landing folder of uploads to every dashboard KPI table.

    Ingests plays and wallet rows, writes both tables, writes each KPI
    table under ``<out_dir>/kpis`` and returns the headline totals row.
    An empty kind gives an empty table and zero totals.
    """
    routing = stage_table(route_folder(spark, folder), join_path(out_dir, "reports", "routing"))
    plays = ingest_kind(spark, routing, "game", out_dir, day_first)["rows"]
    wallet = ingest_kind(spark, routing, "wallet", out_dir, day_first)["rows"]
    return write_kpis(plays, wallet, out_dir)


def write_kpis(plays: DataFrame, wallet: DataFrame, out_dir: str) -> DataFrame:
    """Write every KPI table below ``<out_dir>/kpis``; returns the headline totals."""
    for name, build in KPI_TABLES.items():
        stage_table(build(plays, wallet), join_path(out_dir, "kpis", name))
    return stage_table(kpis.kpi_totals(plays, wallet), join_path(out_dir, "kpis", "kpi_totals"))


def _ingest_formats(spark: SparkSession, routing: DataFrame, kind: str, day_first: bool) -> tuple[DataFrame, DataFrame]:
    """(typed rows, names of loaded files) of every CSV file and workbook of one kind."""
    paths = {r["reader"]: r["paths"] for r in routing.where(F.col("kind") == kind).groupBy("reader").agg(F.collect_list("path").alias("paths")).collect()}
    rows, loaded = spark.createDataFrame([], ROW_SCHEMAS[kind]), spark.createDataFrame([], "file_name string")
    if "csv" in paths:
        found = ingest_lines(read_upload_files(spark, paths["csv"]), kind, day_first)
        rows, loaded = rows.unionByName(found["rows"]), loaded.unionByName(found["loaded_files"])
    if "excel" in paths:
        # Sheets are sources of their own, under the name of their book and sheet.
        sheets = materialize(try_scan_workbooks(spark, paths["excel"]).where("error IS NULL"))
        sources = sheets_as_sources(sheets)
        found = ingest_rows(sources, row_headers(sources), kind, day_first)
        books = sheets.select(F.concat_ws("!", "file_name", "sheet_name").alias("source"), F.col("file_name").alias("book")).distinct()

        def by_book(table: DataFrame) -> DataFrame:
            return table.withColumnRenamed("file_name", "source").join(books, "source").drop("source").withColumnRenamed("book", "file_name")

        rows, loaded = rows.unionByName(by_book(found["rows"])), loaded.unionByName(by_book(found["loaded_files"]).distinct())
    return rows, loaded


def ingest_mixed_folder(spark: SparkSession, folder: str, out_dir: str, day_first: bool = False) -> DataFrame:
    """Load a folder of CSV files and workbooks into the plays, wallet and KPI tables; returns what became of each file.

    A file that cannot be read, or has no player id column, is reported as
    ``failed`` and stops no other.
    """
    routing = materialize(route_folder(spark, folder))
    tables, loaded, amounts = {}, [], []
    for kind, amount in (("game", "stake"), ("wallet", "amount")):
        rows, files = _ingest_formats(spark, routing, kind, day_first)
        tables[kind] = stage_table(rows, join_path(out_dir, TABLE_NAMES[kind]))
        loaded.append(files)
        amounts.append(tables[kind].groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded"), F.sum(amount).alias("total_amount")))
    write_kpis(tables["game"], tables["wallet"], out_dir)
    files = routing.join(loaded[0].unionByName(loaded[1]).withColumn("loaded", F.lit(True)), "file_name", "left").join(
        amounts[0].unionByName(amounts[1]), "file_name", "left")
    status = F.when(F.col("kind") == "unrecognised", "unrecognised").when(F.col("reader") == "unsupported", "unsupported") \
        .when(F.col("loaded"), "loaded").otherwise("failed")
    return stage_table(files.select(
        "file_name", "kind", "reader", status.alias("status"), F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(28,2)").alias("total_amount")), join_path(out_dir, "reports", "files"))
