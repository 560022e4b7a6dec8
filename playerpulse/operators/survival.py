"""How long accounts last until they are closed, per access channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.text import UNICODE_WHITESPACE_SQL as WS, clean_player_id
from playerpulse.functions.timefn import whole_days
from playerpulse.operators.activity import MOST_USED_CHANNEL_SQL, player_summary
from playerpulse.operators.recency import as_of_time


def closure_times(closures: DataFrame) -> DataFrame:
    """player_id and closed_at of closures carried out, with ids spelled as in plays."""
    return closures.where("closed_at IS NOT NULL").select(clean_player_id("player_id").alias("player_id"), "closed_at")


def account_survival(plays: DataFrame, closures: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per access channel: the share of accounts still open after so many days.

    An account starts with its first play and ends with the first closure from then on. Accounts
    still open at the latest play count as at risk up to then. Days without a closure have no row.
    """
    players = player_summary(plays).select("player_id", F.col("most_used_channel").alias("access_channel"), "first_play_date")
    players = players.withColumn("latest", as_of_time(plays))
    ends = closure_times(closures).join(players, "player_id").where("closed_at BETWEEN first_play_date AND latest")
    ends = ends.groupBy("player_id").agg(F.min("closed_at").alias("closed_at"))
    days = whole_days(F.col("first_play_date"), F.coalesce("closed_at", "latest")).alias("day")
    ended = players.join(ends, "player_id", "left").groupBy("access_channel", days).agg(
        F.count(F.lit(1)).alias("accounts"), F.count("closed_at").alias("closed"))
    # From here on there is one row per channel and day.
    by_day = Window.partitionBy("access_channel").orderBy("day")
    lasting = by_day.rowsBetween(0, Window.unboundedFollowing)
    at_risk = ended.withColumn("at_risk", F.sum("accounts").over(lasting)).where("closed > 0")
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_day)
    return at_risk.select("access_channel", "day", "at_risk", "closed", survival.alias("survival"))


# Reference SQL (DuckDB): accounts at risk counted anew for every day with a closure.
ACCOUNT_SURVIVAL_SQL = MOST_USED_CHANNEL_SQL.replace("SELECT player_id, access_channel AS", ", ch AS (SELECT player_id, access_channel AS") + """),
f AS (SELECT player_id, min("timestamp") AS f, (SELECT max("timestamp") FROM plays) AS t FROM known GROUP BY player_id),
c AS (SELECT f.player_id, min(closed_at) AS c FROM f JOIN account_closures a
      ON trim(a.player_id, """ + WS + """) = f.player_id AND closed_at >= f AND closed_at <= t GROUP BY f.player_id),
d AS (SELECT most_used_channel AS access_channel, c IS NOT NULL AS x, (epoch_us(coalesce(c, t)) - epoch_us(f)) // 86400000000 AS d
      FROM f JOIN ch USING (player_id) LEFT JOIN c USING (player_id)),
k AS (SELECT access_channel, d AS day, count(*) AS closed FROM d WHERE x GROUP BY ALL),
r AS (SELECT k.*, (SELECT count(*) FROM d WHERE d.access_channel = k.access_channel AND d.d >= k.day) AS at_risk FROM k)
SELECT access_channel, CAST(day AS BIGINT) AS day, at_risk, closed,
       product(1 - closed / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY access_channel ORDER BY day) AS survival
FROM r"""
