"""Every player's features as they stood each Monday, with whether they had churned two weeks later.

Plays and deposits are folded once, to one row per player and week. A player's
features on a Monday are the sums over all weeks before it, so no snapshot reads
the plays again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.text import UNICODE_WHITESPACE_SQL as WS
from playerpulse.functions.timefn import week_monday, whole_days
from playerpulse.operators.activity import MONEY_SUM, known_players
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL, CLEAN_WALLET_SQL
from playerpulse.operators.recency import churn_label
from playerpulse.operators.wallet import action_key

# Weeks from a snapshot to its churn label.
LABEL_WEEKS = 2


def player_history_snapshots(plays: DataFrame, wallet: DataFrame) -> DataFrame:
    """One row per Monday and player with a play before it.

    Mondays run from the first after the earliest play to the last one that has
    two weeks of plays after it. Only ``churned_later`` looks beyond the Monday.
    """
    week = week_monday(F.to_date("timestamp")).alias("week")
    known = known_players(plays).select("*", week)
    weekly = known.groupBy("player_id", "week").agg(
        F.count(F.lit(1)).alias("num_plays"), F.sum("stake").alias("total_stake"), F.sum("prize").alias("total_prize"),
        F.size(F.collect_set(F.to_date("timestamp"))).alias("total_days_active"), F.max("timestamp").alias("last_play"))
    games = known.groupBy("player_id", "game").agg(F.min("week").alias("week")).groupBy("player_id", "week").agg(
        F.count(F.lit(1)).alias("distinct_games_played"))
    deposits = known_players(wallet).where(action_key() == "deposit").groupBy("player_id", week).agg(
        F.sum("amount").alias("total_amount_deposit"), F.count(F.lit(1)).alias("txn_count_deposit"))
    changes = weekly.unionByName(games, allowMissingColumns=True).unionByName(deposits, allowMissingColumns=True)

    money = ["total_stake", "total_prize", "total_amount_deposit"]
    counts = ["num_plays", "total_days_active", "distinct_games_played", "txn_count_deposit"]
    merged = changes.groupBy("player_id", "week").agg(*[F.sum(c).alias(c) for c in money + counts], F.max("last_play").alias("last_play"))
    in_order = Window.partitionBy("player_id").orderBy("week")
    totals = [F.coalesce(F.sum(c).over(in_order), F.lit(0)).cast(MONEY_SUM if c in money else "long").alias(c) for c in money + counts]
    latest = plays.agg(F.date_add(week_monday(F.to_date(F.max("timestamp") - F.expr(f"INTERVAL {7 * LABEL_WEEKS} DAYS"))), 7 * LABEL_WEEKS)).scalar()
    states = merged.withColumn("end", latest).select(
        "player_id", "week", "end", *totals, F.max("last_play").over(in_order).alias("last_play"),
        F.least(F.coalesce(F.lead("week").over(in_order), "end"), "end").alias("until"))
    # A state holds on every Monday up to the one that starts the next week with a change.
    mondays = F.explode(F.sequence(F.date_add("week", 7), "until", F.expr("INTERVAL 7 DAYS"))).alias("snapshot")
    dated = states.where("num_plays > 0 AND until > week").select("*", mondays)
    later = F.lead("last_play", LABEL_WEEKS).over(Window.partitionBy("player_id").orderBy("snapshot"))
    idle = lambda last, weeks: whole_days(last, F.date_add("snapshot", 7 * weeks).cast("timestamp_ntz"))
    labelled = dated.withColumn("churned_later", churn_label(idle(later, LABEL_WEEKS))).where(F.col("snapshot") <= F.date_sub("end", 7 * LABEL_WEEKS))
    return labelled.select("snapshot", "player_id", "num_plays", "total_stake", "total_prize", "total_days_active", "distinct_games_played",
                           "total_amount_deposit", "txn_count_deposit", idle(F.col("last_play"), 0).alias("days_since_last_play"), "churned_later")


# Reference SQL (DuckDB): every player's rows read again for every Monday.
PLAYER_HISTORY_SNAPSHOTS_SQL = "WITH " + CLEAN_PLAYS_SQL + "," + CLEAN_WALLET_SQL + """,
known AS (SELECT * FROM plays WHERE player_id IS NOT NULL),
m AS (SELECT CAST(u.d AS TIMESTAMP) AS s
      FROM unnest(range((SELECT CAST(min("timestamp") AS DATE) FROM plays), (SELECT CAST(max("timestamp") AS DATE) + 1 FROM plays), INTERVAL 1 DAY)) AS u(d)
      WHERE isodow(u.d) = 1 AND u.d > (SELECT min("timestamp") FROM plays) AND u.d + INTERVAL 14 DAY <= (SELECT max("timestamp") FROM plays)),
p AS (SELECT s, player_id, count(*) AS n, sum(stake) AS st, sum(prize) AS pr, count(DISTINCT CAST("timestamp" AS DATE)) AS d,
             count(DISTINCT game) AS g, max("timestamp") AS l FROM m JOIN known ON "timestamp" < s GROUP BY ALL),
w AS (SELECT s, player_id, sum(amount) AS a, count(*) AS c FROM m JOIN wallet ON "timestamp" < s
      WHERE lower(trim(action, """ + WS + """)) = 'deposit' GROUP BY ALL),
x AS (SELECT s, player_id, max("timestamp") AS l2 FROM m JOIN known ON "timestamp" < s + INTERVAL 14 DAY GROUP BY ALL)
SELECT CAST(s AS DATE) AS snapshot, player_id, n AS num_plays, CAST(st AS DECIMAL(28,2)) AS total_stake, CAST(pr AS DECIMAL(28,2)) AS total_prize,
       d AS total_days_active, g AS distinct_games_played, CAST(coalesce(a, 0) AS DECIMAL(28,2)) AS total_amount_deposit,
       coalesce(c, 0) AS txn_count_deposit, CAST((epoch_us(s) - epoch_us(l)) // 86400000000 AS BIGINT) AS days_since_last_play,
       CAST((epoch_us(s + INTERVAL 14 DAY) - epoch_us(l2)) // 86400000000 > 7 AS INTEGER) AS churned_later
FROM p LEFT JOIN w USING (s, player_id) JOIN x USING (s, player_id)"""
