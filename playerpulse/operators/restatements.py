"""How each day's figures went on changing as late tickets arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.operators.activity import MONEY_SUM
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL


def kpi_restatements(plays: DataFrame) -> DataFrame:
    """Each play date's players, plays, stake and prize as they stood after every date on which plays of it arrived.

    ``plays`` carries its ``ingested_at``. Players are counted on the date their first play of the
    day became known, so that the counts add up over time and no set of players is kept.
    """
    cells = plays.groupBy(F.to_date("timestamp").alias("play_date"), "player_id", F.to_date("ingested_at").alias("known_on")).agg(
        F.count(F.lit(1)).alias("new_plays"), F.sum("stake").alias("stake"), F.sum("prize").alias("prize"))
    first = F.min("known_on").over(Window.partitionBy("play_date", "player_id"))
    seen = cells.withColumn("is_new", F.col("player_id").isNotNull() & (F.col("known_on") == first))
    arrived = seen.groupBy("play_date", "known_on").agg(
        F.sum("new_plays").alias("new_plays"), F.count_if("is_new").alias("players"), F.sum("stake").alias("stake"), F.sum("prize").alias("prize"))
    date = Window.partitionBy("play_date")
    so_far = date.orderBy("known_on")
    plays_so_far = F.sum("new_plays").over(so_far)
    return arrived.select(
        "play_date", "known_on", "new_plays", F.sum("players").over(so_far).alias("active_players"), plays_so_far.alias("plays"),
        F.sum("stake").over(so_far).cast(MONEY_SUM).alias("total_stake"), F.sum("prize").over(so_far).cast(MONEY_SUM).alias("total_prize"),
        (100 * plays_so_far.cast("double") / F.sum("new_plays").over(date)).alias("complete_pct"))


# Reference SQL (DuckDB): every date's plays counted anew for each date of arrival.
KPI_RESTATEMENTS_SQL = "WITH " + CLEAN_PLAYS_SQL.replace("access_channel,\n", "access_channel, CAST(ingested_at AS DATE) AS known_on,\n", 1) + """,
p AS (SELECT *, CAST("timestamp" AS DATE) AS play_date FROM plays),
k AS (SELECT play_date, known_on, count(*) AS new_plays FROM p GROUP BY ALL)
SELECT k.play_date, k.known_on, any_value(new_plays) AS new_plays, count(DISTINCT player_id) AS active_players, count(*) AS plays,
       CAST(sum(stake) AS DECIMAL(28,2)) AS total_stake, CAST(sum(prize) AS DECIMAL(28,2)) AS total_prize,
       100.0 * count(*) / (SELECT count(*) FROM p AS a WHERE a.play_date = k.play_date) AS complete_pct
FROM k JOIN p ON p.play_date = k.play_date AND p.known_on <= k.known_on GROUP BY k.play_date, k.known_on"""
