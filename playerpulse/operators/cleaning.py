"""Clean exported game tickets and wallet transactions into typed fact tables.

Cleaning is one projection and one filter per table: no shuffle, and the
null checks on the raw columns are pushed into the Parquet scan. Repeated
input rows stay repeated, since a re-sent line is still a sold ticket in
the export and totals must agree with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.text import UNICODE_WHITESPACE_SQL as WS, clean_game, clean_player_id

PLAYS_COLUMNS = ["timestamp", "player_id", "stake", "prize", "ticket_status", "access_channel", "game"]
WALLET_COLUMNS = ["timestamp", "channel", "player_id", "amount", "action"]


def clean_plays(tickets: DataFrame, *kept: str) -> DataFrame:
    """Typed plays from exported game tickets; ``kept`` names further columns to carry along.

    Keeps rows whose event time, stake, prize, status and channel are all
    present. Player ids lose surrounding whitespace (an id with nothing
    left becomes null, and such rows still count in totals); games are
    stripped and upper-cased. Status and channel are copied as they are.
    """
    required = ["event_time", "stake", "prize", "ticket_status", "access_channel"]
    cond = None
    for name in required:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return tickets.where(cond).select(
        F.col("event_time").alias("timestamp"),
        clean_player_id("player_id").alias("player_id"),
        "stake",
        "prize",
        "ticket_status",
        "access_channel",
        clean_game("game").alias("game"),
        *kept,
    )


def clean_wallet(txns: DataFrame) -> DataFrame:
    """Typed wallet rows from exported wallet transactions.

    Keeps rows whose event time, channel, amount and action are present;
    zero, negative and very large amounts stay. Only the player id is
    normalised; channel and action keep their spelling.
    """
    required = ["event_time", "channel", "amount", "action"]
    cond = None
    for name in required:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return txns.where(cond).select(
        F.col("event_time").alias("timestamp"),
        "channel",
        clean_player_id("player_id").alias("player_id"),
        "amount",
        "action",
    )


# Cleaned plays over the game_tickets export, as a DuckDB common table expression.
CLEAN_PLAYS_SQL = r"""
plays AS (
  SELECT event_time AS "timestamp",
         NULLIF(trim(player_id, """ + WS + r"""), '') AS player_id,
         stake, prize, ticket_status, access_channel,
         CASE WHEN game IS NULL OR game = '' THEN 'NAN'
              ELSE upper(trim(game, """ + WS + r""")) END AS game
  FROM game_tickets
  WHERE event_time IS NOT NULL AND stake IS NOT NULL AND prize IS NOT NULL
    AND ticket_status IS NOT NULL AND access_channel IS NOT NULL
)"""

# Cleaned wallet rows over the wallet_txns export, as a DuckDB common table expression.
CLEAN_WALLET_SQL = r"""
wallet AS (
  SELECT event_time AS "timestamp", channel,
         NULLIF(trim(player_id, """ + WS + r"""), '') AS player_id,
         amount, action
  FROM wallet_txns
  WHERE event_time IS NOT NULL AND channel IS NOT NULL AND amount IS NOT NULL AND action IS NOT NULL
)"""

CLEAN_GAME_TICKETS_SQL = "WITH " + CLEAN_PLAYS_SQL + "\nSELECT * FROM plays"
CLEAN_WALLET_TXNS_SQL = "WITH " + CLEAN_WALLET_SQL + "\nSELECT * FROM wallet"
