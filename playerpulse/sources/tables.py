"""Readers for the export tables kept as Parquet, one file or folder each.

Only the columns a job selects are read: Parquet column pruning and
predicate pushdown happen in the scan because nothing here materialises
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playerpulse.session import join_path

# Export tables as delivered by the game, payment and account systems.
GAME_TICKETS = "game_tickets"
WALLET_TXNS = "wallet_txns"
UPLOAD_LINES = "upload_lines"
PLAYER_PROFILES = "player_profiles"
ACCOUNT_CLOSURES = "account_closures"
DRAWS = "draws"

GAME_TICKETS_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("stake", T.DecimalType(18, 2)),
    T.StructField("prize", T.DecimalType(18, 2)),
    T.StructField("ticket_status", T.StringType()),
    T.StructField("access_channel", T.StringType()),
    T.StructField("game", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

WALLET_TXNS_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("action", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one export table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def game_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GAME_TICKETS)


def wallet_txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WALLET_TXNS)


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, UPLOAD_LINES)


def player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PLAYER_PROFILES)


def account_closures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCOUNT_CLOSURES)


def draws(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DRAWS)
