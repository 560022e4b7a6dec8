"""Dashboard KPI tables over cleaned plays and wallet rows.

Each chart of the dashboard is the table behind it. All of them are
grouped aggregates with partial aggregation; table-wide totals are scalar
subqueries; top-k lists use Spark's take-ordered operator, which keeps only
k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.money import money_label
from playerpulse.operators.activity import MONEY_SUM
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL, CLEAN_WALLET_SQL

# Equal-width bins of the wallet amount histogram.
HISTOGRAM_BINS = 30
# Channels shown first in the hour-by-channel matrix, in this order; the
# rest follow in ascending order.
LEADING_CHANNELS = ("Web", "USSD")
TOP_GAMES = 10
PREVIEW_ROWS = 10
# Relative standard deviation of the approximate distinct counts.
APPROX_RSD = 0.01


def kpi_totals(plays: DataFrame, wallet: DataFrame) -> DataFrame:
    """Players, plays and total wallet amount with its display label, as one row."""
    wallet_total = wallet.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM)).scalar()
    totals = plays.agg(F.count_distinct("player_id").alias("total_players"),
                       F.count("stake").alias("total_plays"))
    return totals.select("total_players", "total_plays", wallet_total.alias("total_wallet_amount")).withColumn(
        "total_wallet_label", money_label(F.col("total_wallet_amount")))


def game_distribution(plays: DataFrame) -> DataFrame:
    """Plays per cleaned game value."""
    return plays.groupBy("game").agg(F.count(F.lit(1)).alias("plays"))


def wallet_amount_histogram(wallet: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Wallet amounts in ``bins`` equal-width bins between the smallest and largest.

    The bin index is an exact integer division of decimals, so values on a
    bin edge never drift into the neighbouring bin; the largest amount goes
    to the last bin, and a constant column is all in bin 1.
    """
    bounds = wallet.agg(F.struct(F.min("amount").alias("lo"), F.max("amount").alias("hi"))).scalar()
    idx = F.when(F.col("hi_") == F.col("lo_"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.lit(1) + F.expr(f"((amount - lo_) * {bins}) div (hi_ - lo_)")))
    binned = (wallet.select("amount", bounds.alias("_bounds"))
              .select("amount", F.col("_bounds.lo").alias("lo_"), F.col("_bounds.hi").alias("hi_"))
              .select(idx.cast("int").alias("bin"), "lo_", "hi_"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("txn_count"),
                                       F.first("lo_").alias("lo_"), F.first("hi_").alias("hi_"))
    lo_d, width = F.col("lo_").cast("double"), (F.col("hi_").cast("double") - F.col("lo_").cast("double"))
    return counts.select(
        "bin",
        (lo_d + (F.col("bin") - 1) * width / bins).alias("bin_start"),
        (lo_d + F.col("bin") * width / bins).alias("bin_end"),
        "txn_count",
    )


def daily_active_players(plays: DataFrame) -> DataFrame:
    """Distinct players with a play on each calendar date."""
    return plays.groupBy(F.to_date("timestamp").alias("play_date")).agg(
        F.count_distinct("player_id").alias("active_players"))


def wallet_by_action_channel(wallet: DataFrame) -> DataFrame:
    """Total wallet amount per (action, channel), both compared exactly."""
    return wallet.groupBy("action", "channel").agg(F.sum("amount").cast(MONEY_SUM).alias("total_amount"))


def game_summary(plays: DataFrame) -> DataFrame:
    """Per game: total stake, total prize, plays and net revenue."""
    agg = plays.groupBy("game").agg(
        F.sum("stake").cast(MONEY_SUM).alias("total_stake"),
        F.sum("prize").cast(MONEY_SUM).alias("total_prize"),
        F.count(F.lit(1)).alias("num_plays"),
    )
    return agg.withColumn("net_revenue", (F.col("total_stake") - F.col("total_prize")).cast("decimal(29,2)"))


def daily_stake_prize(plays: DataFrame) -> DataFrame:
    """Total stake and prize per calendar date."""
    return plays.groupBy(F.to_date("timestamp").alias("play_date")).agg(
        F.sum("stake").cast(MONEY_SUM).alias("total_stake"),
        F.sum("prize").cast(MONEY_SUM).alias("total_prize"))


def hour_channel_matrix(plays: DataFrame) -> DataFrame:
    """Plays per (hour of day, channel), zero-filled over observed hours.

    ``column_order`` puts the leading channels first, then the rest in
    ascending order. Plays are counted in one grouped pass; after that there
    is one row per channel, with at most 24 counts.
    """
    counts = plays.groupBy("access_channel", F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    channels = counts.groupBy("access_channel").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"), F.expr("bit_or(shiftleft(1, hour))").alias("hours"))
    lead = F.coalesce(*[F.when(F.col("access_channel") == c, i) for i, c in enumerate(LEADING_CHANNELS)], F.lit(len(LEADING_CHANNELS)))
    ordered = channels.withColumn("column_order", F.row_number().over(Window.orderBy(lead, "access_channel")))
    seen = ordered.withColumn("hours", F.bit_or("hours").over(Window.partitionBy()))
    hours = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit("hours", h) == 1)
    cells = seen.select(F.explode(hours).alias("hour"), "access_channel", "by_hour", "column_order")
    return cells.select("hour", "access_channel", F.coalesce(F.try_element_at("by_hour", F.col("hour")), F.lit(0)).cast("long").alias("plays"), "column_order")


def channel_share(plays: DataFrame) -> DataFrame:
    """Plays per access channel and their share of all plays.

    The total is summed over the per-channel rows (one per channel), so
    plays are scanned once.
    """
    counts = plays.groupBy("access_channel").agg(F.count(F.lit(1)).alias("plays"))
    total = F.sum("plays").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", F.col("plays").cast("double") / total.cast("double"))


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with their 1-based rank.

    The limit runs first as a take-ordered operator, so the rank window
    sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_games_by_revenue(plays: DataFrame, n: int = TOP_GAMES) -> DataFrame:
    """The ``n`` games with the largest net revenue, ties by game name."""
    top = _ranked(game_summary(plays), [F.desc("net_revenue"), F.asc("game")], n)
    return top.select("rank", "game", "total_stake", "total_prize", "num_plays", "net_revenue")


def top_games_by_plays(plays: DataFrame, n: int = TOP_GAMES) -> DataFrame:
    """The ``n`` games with the most plays, ties by game name."""
    top = _ranked(game_summary(plays), [F.desc("num_plays"), F.asc("game")], n)
    return top.select("rank", "game", "total_stake", "total_prize", "num_plays", "net_revenue")


def preview_rows(plays: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` cleaned plays in time order, as shown before the dashboard."""
    order = [F.asc("timestamp"), F.asc_nulls_first("player_id"), F.asc("game"), F.asc("stake"),
             F.asc("prize"), F.asc("ticket_status"), F.asc("access_channel")]
    top = _ranked(plays, order, n)
    return top.select("rank", "timestamp", "player_id", "stake", "prize", "ticket_status",
                      "access_channel", "game")


def preview_wallet_rows(wallet: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` cleaned wallet rows in time order, as shown before the dashboard."""
    order = [F.asc("timestamp"), F.asc_nulls_first("player_id"), F.asc("channel"), F.asc("action"), F.asc("amount")]
    return _ranked(wallet, order, n).select("rank", "timestamp", "channel", "player_id", "amount", "action")


def approx_distinct_players(plays: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Distinct players estimated with HyperLogLog++, within a few percent."""
    return plays.agg(F.approx_count_distinct("player_id", rsd).alias("approx_players"))


def approx_daily_active_players(plays: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Distinct active players per date, estimated with HyperLogLog++."""
    return plays.groupBy(F.to_date("timestamp").alias("play_date")).agg(
        F.approx_count_distinct("player_id", rsd).alias("approx_active_players"))


# Reference SQL (DuckDB) for the KPI tables.
_P = "WITH " + CLEAN_PLAYS_SQL + "\n"
_W = "WITH " + CLEAN_WALLET_SQL + "\n"

KPI_TOTALS_SQL = "WITH " + CLEAN_PLAYS_SQL + ",\n" + CLEAN_WALLET_SQL + """,
t AS (SELECT (SELECT count(DISTINCT player_id) FROM plays) AS total_players,
             (SELECT count(stake) FROM plays) AS total_plays,
             CAST(coalesce((SELECT sum(amount) FROM wallet), 0) AS DECIMAL(28,2)) AS total_wallet_amount)
SELECT total_players, total_plays, total_wallet_amount,
       '₦' || format('{:,.2f}', total_wallet_amount) AS total_wallet_label FROM t"""

GAME_DISTRIBUTION_SQL = _P + "SELECT game, count(*) AS plays FROM plays GROUP BY game"

WALLET_AMOUNT_HISTOGRAM_SQL = _W + """,
b AS (SELECT min(amount) AS lo, max(amount) AS hi FROM wallet),
x AS (SELECT CASE WHEN hi = lo THEN 1
                  ELSE least(30, 1 + (CAST((amount - lo) * 100 AS HUGEINT) * 30) // CAST((hi - lo) * 100 AS HUGEINT))
             END AS bin, lo, hi
      FROM wallet, b)
SELECT CAST(bin AS INTEGER) AS bin,
       CAST(lo AS DOUBLE) + (bin - 1) * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 30 AS bin_start,
       CAST(lo AS DOUBLE) + bin * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 30 AS bin_end,
       count(*) AS txn_count
FROM x GROUP BY bin, lo, hi"""

DAILY_ACTIVE_PLAYERS_SQL = _P + """
SELECT CAST("timestamp" AS DATE) AS play_date, count(DISTINCT player_id) AS active_players FROM plays GROUP BY 1"""

WALLET_BY_ACTION_CHANNEL_SQL = _W + """
SELECT action, channel, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM wallet GROUP BY 1, 2"""

GAME_SUMMARY_SQL = _P + """
SELECT game, CAST(sum(stake) AS DECIMAL(28,2)) AS total_stake, CAST(sum(prize) AS DECIMAL(28,2)) AS total_prize,
       count(*) AS num_plays, CAST(sum(stake) - sum(prize) AS DECIMAL(29,2)) AS net_revenue
FROM plays GROUP BY game"""

DAILY_STAKE_PRIZE_SQL = _P + """
SELECT CAST("timestamp" AS DATE) AS play_date, CAST(sum(stake) AS DECIMAL(28,2)) AS total_stake,
       CAST(sum(prize) AS DECIMAL(28,2)) AS total_prize
FROM plays GROUP BY 1"""

HOUR_CHANNEL_MATRIX_SQL = _P + """,
h AS (SELECT DISTINCT CAST(hour("timestamp") AS INTEGER) AS hour FROM plays),
c AS (SELECT access_channel,
             CAST(row_number() OVER (ORDER BY CASE access_channel WHEN 'Web' THEN 0 WHEN 'USSD' THEN 1 ELSE 2 END,
                                              access_channel) AS INTEGER) AS column_order
      FROM (SELECT DISTINCT access_channel FROM plays)),
n AS (SELECT CAST(hour("timestamp") AS INTEGER) AS hour, access_channel, count(*) AS plays FROM plays GROUP BY 1, 2)
SELECT h.hour, c.access_channel, coalesce(n.plays, 0) AS plays, c.column_order
FROM h CROSS JOIN c LEFT JOIN n ON n.hour = h.hour AND n.access_channel = c.access_channel"""

CHANNEL_SHARE_SQL = _P + """
SELECT access_channel, count(*) AS plays, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM plays) AS share
FROM plays GROUP BY access_channel"""

_GAME_SUMMARY_CTE = """,
g AS (SELECT game, CAST(sum(stake) AS DECIMAL(28,2)) AS total_stake,
             CAST(sum(prize) AS DECIMAL(28,2)) AS total_prize, count(*) AS num_plays,
             CAST(sum(stake) - sum(prize) AS DECIMAL(29,2)) AS net_revenue FROM plays GROUP BY game)"""

TOP_GAMES_BY_REVENUE_SQL = _P + _GAME_SUMMARY_CTE + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, game) AS INTEGER) AS rank,
                      game, total_stake, total_prize, num_plays, net_revenue FROM g) WHERE rank <= 10"""

TOP_GAMES_BY_PLAYS_SQL = _P + _GAME_SUMMARY_CTE + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY num_plays DESC, game) AS INTEGER) AS rank,
                      game, total_stake, total_prize, num_plays, net_revenue FROM g) WHERE rank <= 10"""

PREVIEW_ROWS_SQL = _P + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "timestamp", player_id NULLS FIRST, game, stake, prize,
                                          ticket_status, access_channel) AS INTEGER) AS rank,
         "timestamp", player_id, stake, prize, ticket_status, access_channel, game
  FROM plays) WHERE rank <= 10"""


PREVIEW_WALLET_ROWS_SQL = "WITH " + CLEAN_WALLET_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "timestamp", player_id NULLS FIRST, channel, action, amount) AS INTEGER) AS rank,
         "timestamp", channel, player_id, amount, action
  FROM wallet) WHERE rank <= 10"""
