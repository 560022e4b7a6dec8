"""Running totals per player over time, and the balances that a player's money adds up to.

A running total needs a player's events in time order, which one task makes for
all events of a player. One account can hold a large share of all events, so for
the few busiest players the order is only made within an hour; what came before
is added from sums per hour, which fold in every map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.operators.activity import known_players
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL, CLEAN_WALLET_SQL
from playerpulse.operators.recency import NET_REVENUE_TYPE
from playerpulse.operators.wallet import action_key
from playerpulse.functions.text import UNICODE_WHITESPACE_SQL as WS


# A task orders that many events of one player within a megabyte.
BUSY_EVENTS = 10_000
# Busy players looked for, per shuffle partition. Any other player has less than a tenth of an average partition.
BUSY_PER_PARTITION = 10


def _hour() -> Column:
    return F.date_trunc("hour", "timestamp").cast("timestamp_ntz")


def busy_players(events: DataFrame) -> DataFrame:
    """Players with more events than one task should order: a short list, however many events there are."""
    most = BUSY_PER_PARTITION * int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = events.groupBy("player_id").agg(F.count(F.lit(1)).alias("events")).where(F.col("events") > BUSY_EVENTS)
    return counts.orderBy(F.desc("events"), "player_id").limit(most).select("player_id")


def running_totals(events: DataFrame, columns: list[str]) -> DataFrame:
    """``events`` with each of ``columns`` replaced by its sum over the player's events up to and including that instant.

    Needs player_id and timestamp, neither of them null. Events of one instant get the same totals.
    """
    busy = F.broadcast(busy_players(events).withColumn("busy", F.lit(True)))
    # Without an hour, all events of a player are ordered together.
    timed = events.join(busy, "player_id", "left").withColumn("hour", F.when(F.col("busy"), _hour()))
    earlier = Window.partitionBy("player_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = timed.where("busy").groupBy("player_id", "hour").agg(*[F.sum(c).alias(c) for c in columns]).select(
        "player_id", "hour", *[F.sum(c).over(earlier).alias(f"{c}_before") for c in columns])
    # The window's default range takes in all events of an instant.
    within = Window.partitionBy("player_id", "hour").orderBy("timestamp")
    ordered = timed.withColumns({c: F.coalesce(F.sum(c).over(within), F.lit(0)) for c in columns})
    totals = {c: F.col(c) + F.coalesce(f"{c}_before", F.lit(0)) for c in columns}
    return ordered.join(before, ["player_id", "hour"], "left").withColumns(totals).select(*events.columns)


def player_balances(plays: DataFrame, wallet: DataFrame) -> DataFrame:
    """Per player: the balance after all entries, the lowest one with its time, and the first time below 0.

    A play adds its prize less its stake. A withdrawal takes its amount away; any other wallet row adds it.
    """
    moved = F.when(action_key() == "withdrawal", -F.col("amount")).otherwise(F.col("amount"))
    entries = known_players(plays).select("player_id", "timestamp", (F.col("prize") - F.col("stake")).alias("balance")).unionByName(
        known_players(wallet).select("player_id", "timestamp", moved.alias("balance")))
    balances = running_totals(entries, ["balance"]).withColumn("balance", F.col("balance").cast(NET_REVENUE_TYPE))
    found = balances.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("entries"), F.max(F.struct("timestamp", "balance")).alias("closing"),
        F.min(F.struct("balance", "timestamp")).alias("lowest"), F.min(F.when(F.col("balance") < 0, F.col("timestamp"))).alias("overdrawn_at"))
    return found.select("player_id", "entries", F.col("closing.balance").alias("closing_balance"), F.col("lowest.balance").alias("lowest_balance"),
                        F.col("lowest.timestamp").alias("lowest_at"), "overdrawn_at")


# Reference SQL (DuckDB): every player's entries in one time order.
PLAYER_BALANCES_SQL = "WITH " + CLEAN_PLAYS_SQL + "," + CLEAN_WALLET_SQL + """,
e AS (SELECT player_id, "timestamp" AS t, prize - stake AS v FROM plays WHERE player_id IS NOT NULL
      UNION ALL
      SELECT player_id, "timestamp", CASE WHEN lower(trim(action, """ + WS + """)) = 'withdrawal' THEN -amount ELSE amount END
      FROM wallet WHERE player_id IS NOT NULL),
b AS (SELECT player_id, t, sum(v) OVER (PARTITION BY player_id ORDER BY t) AS b FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY b, t) AS low, row_number() OVER (PARTITION BY player_id ORDER BY t DESC) AS late FROM b)
SELECT player_id, count(*) AS entries, CAST(max(b) FILTER (late = 1) AS DECIMAL(29,2)) AS closing_balance,
       CAST(min(b) AS DECIMAL(29,2)) AS lowest_balance, max(t) FILTER (low = 1) AS lowest_at, min(t) FILTER (b < 0) AS overdrawn_at
FROM r GROUP BY player_id"""
