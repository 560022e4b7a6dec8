"""When players left and came back, and how the churn rule would have done against real closures.

Both questions turn on the gaps between a player's plays. A gap of more than a
week never lies within one calendar day, so plays are first folded to one row
per player and day, in every map task. Even the busiest account is then a few
rows, and no task sorts its plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.money import safe_ratio
from playerpulse.functions.text import UNICODE_WHITESPACE_SQL as WS, clean_player_id
from playerpulse.functions.timefn import week_monday, whole_days
from playerpulse.operators.activity import known_players
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL
from playerpulse.operators.recency import CHURN_IDLE_DAYS, NET_REVENUE_TYPE, as_of_time

# A closure within so many days after a Monday counts for that Monday.
CLOSURE_DAYS = 28


def player_lapses(plays: DataFrame) -> DataFrame:
    """One row per lapse: over a week without a play, up to the next play or the end of the data."""
    days = known_players(plays).groupBy("player_id", F.to_date("timestamp").alias("day")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("plays"),
        (F.sum("stake") - F.sum("prize")).alias("net"))
    in_order = Window.partitionBy("player_id").orderBy("day")
    so_far = days.withColumn("end", as_of_time(plays)).select(
        "player_id", F.col("last").alias("left_at"), F.lead("first").over(in_order).alias("returned_at"), "end",
        F.sum("net").over(in_order).cast(NET_REVENUE_TYPE).alias("net_revenue_before"), F.sum("plays").over(in_order).alias("plays_before"),
        F.sum("plays").over(Window.partitionBy("player_id")).alias("all_plays"))
    lapses = so_far.withColumn("days_away", whole_days("left_at", F.coalesce("returned_at", "end"))).where(F.col("days_away") > CHURN_IDLE_DAYS)
    by_time = Window.partitionBy("player_id").orderBy("left_at")
    until = F.coalesce(F.lead("plays_before").over(by_time), "all_plays")
    return lapses.select("player_id", F.row_number().over(by_time).alias("lapse_no"), "left_at", "returned_at", "days_away",
                         "net_revenue_before", (until - F.col("plays_before")).alias("plays_after"))


def churn_rule_backtest(plays: DataFrame, closures: DataFrame) -> DataFrame:
    """Per Monday: open accounts, those the seven-day rule flags, those really closed in the four weeks after, and both.

    Only plays and closures before a Monday settle who is flagged then.
    """
    closed = closures.where("closed_at IS NOT NULL").groupBy(clean_player_id("player_id").alias("player_id")).agg(F.min("closed_at").alias("closed_at"))
    bounds = plays.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    first, last = F.date_add(week_monday(F.to_date("first")), 7), week_monday(F.to_date(F.expr(f"last - INTERVAL {CLOSURE_DAYS} DAYS")))
    mondays = bounds.where(first <= last).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("as_of"))

    # A player's latest play of a week is their latest play on every Monday up to the one that starts the next week with a play.
    weeks = known_players(plays).groupBy("player_id", week_monday(F.to_date("timestamp")).alias("week")).agg(F.max("timestamp").alias("last_play"))
    following = F.lead("week").over(Window.partitionBy("player_id").orderBy("week"))
    states = weeks.withColumn("until", F.coalesce(following, week_monday(F.to_date(as_of_time(plays)))))
    states = states.where("until > week").select("player_id", "last_play", F.explode(F.sequence(F.date_add("week", 7), "until", F.expr("INTERVAL 7 DAYS"))).alias("as_of"))
    monday = F.col("as_of").cast("timestamp_ntz")
    open_accounts = states.join(closed, "player_id", "left").where(F.col("closed_at").isNull() | (F.col("closed_at") >= monday))
    flagged = whole_days("last_play", monday) > CHURN_IDLE_DAYS
    closes = F.coalesce(F.col("closed_at") < F.date_add("as_of", CLOSURE_DAYS).cast("timestamp_ntz"), F.lit(False))
    counts = open_accounts.groupBy("as_of").agg(F.count(F.lit(1)).alias("players"), F.count_if(flagged).alias("flagged"),
                                                F.count_if(closes).alias("closed"), F.count_if(flagged & closes).alias("flagged_closed"))
    return mondays.join(counts, "as_of", "left").na.fill(0).select(
        "as_of", "players", "flagged", "closed", "flagged_closed", safe_ratio(F.col("flagged_closed"), F.col("flagged")).alias("flag_precision"),
        safe_ratio(F.col("flagged_closed"), F.col("closed")).alias("flag_recall"))


_PLAYS = "WITH " + CLEAN_PLAYS_SQL + """, known AS (SELECT * FROM plays WHERE player_id IS NOT NULL)"""

# Reference SQL (DuckDB): every play with the one after it.
PLAYER_LAPSES_SQL = _PLAYS + """,
p AS (SELECT player_id, "timestamp" AS t, lead("timestamp") OVER w AS r, (SELECT max("timestamp") FROM plays) AS e,
             sum(stake - prize) OVER w AS net, row_number() OVER w AS k, count(*) OVER (PARTITION BY player_id) AS n
      FROM known WINDOW w AS (PARTITION BY player_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING)),
l AS (SELECT *, (epoch_us(coalesce(r, e)) - epoch_us(t)) // 86400000000 AS d FROM p)
SELECT player_id, CAST(row_number() OVER v AS INTEGER) AS lapse_no, t AS left_at, r AS returned_at, CAST(d AS BIGINT) AS days_away,
       CAST(net AS DECIMAL(29,2)) AS net_revenue_before, coalesce(lead(k) OVER v, n) - k AS plays_after
FROM l WHERE d > 7 WINDOW v AS (PARTITION BY player_id ORDER BY t)"""

# Reference SQL (DuckDB): every player on every Monday.
CHURN_RULE_BACKTEST_SQL = _PLAYS + """,
m AS (SELECT CAST(u.d AS TIMESTAMP) AS as_of
      FROM unnest(range((SELECT CAST(min("timestamp") AS DATE) FROM plays), (SELECT CAST(max("timestamp") AS DATE) + 1 FROM plays), INTERVAL 1 DAY)) AS u(d)
      WHERE isodow(u.d) = 1 AND u.d > (SELECT min("timestamp") FROM plays) AND u.d + INTERVAL 28 DAY <= (SELECT max("timestamp") FROM plays)),
c AS (SELECT trim(player_id, """ + WS + """) AS player_id, closed_at FROM account_closures WHERE closed_at IS NOT NULL),
s AS (SELECT as_of, player_id, (epoch_us(as_of) - epoch_us(max("timestamp"))) // 86400000000 > 7 AS f
      FROM m JOIN known ON "timestamp" < as_of GROUP BY as_of, player_id),
o AS (SELECT s.*, EXISTS (SELECT 1 FROM c WHERE c.player_id = s.player_id AND closed_at >= as_of AND closed_at < as_of + INTERVAL 28 DAY) AS x
      FROM s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.player_id = s.player_id AND closed_at < as_of)),
g AS (SELECT as_of, count(*) AS players, count(*) FILTER (f) AS flagged, count(*) FILTER (x) AS closed, count(*) FILTER (f AND x) AS flagged_closed
      FROM o GROUP BY as_of)
SELECT CAST(m.as_of AS DATE) AS as_of, coalesce(players, 0) AS players, coalesce(flagged, 0) AS flagged, coalesce(closed, 0) AS closed,
       coalesce(flagged_closed, 0) AS flagged_closed, coalesce(flagged_closed, 0) / CAST(greatest(coalesce(flagged, 0), 1) AS DOUBLE) AS flag_precision,
       coalesce(flagged_closed, 0) / CAST(greatest(coalesce(closed, 0), 1) AS DOUBLE) AS flag_recall
FROM m LEFT JOIN g USING (as_of)"""
