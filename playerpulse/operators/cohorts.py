"""Weekly retention cohorts: how many players of each first-play week come back.

Plays fold first to distinct (player, week) rows -- at most one per player
and week, so a hot account is a few dozen rows -- and every later step works
on those rows or on per-week counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.timefn import week_monday
from playerpulse.operators.activity import known_players
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL


def retention_cohorts(plays: DataFrame) -> DataFrame:
    """Per first-play week (Monday) and weeks since: cohort size, players active, share active."""
    weeks = known_players(plays).select(
        "player_id", week_monday(F.to_date("timestamp")).alias("week")).distinct()
    first = weeks.groupBy("player_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_players"))
    offset = (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    active = (weeks.join(first, "player_id")
              .groupBy("cohort_week", offset.alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active_players")))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_players", "active_players",
        (F.col("active_players").cast("double") / F.col("cohort_players")).alias("retention"))


# Reference SQL (DuckDB) for the retention cohorts.
RETENTION_COHORTS_SQL = "WITH " + CLEAN_PLAYS_SQL + """,
w AS (SELECT DISTINCT player_id, CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) AS week
      FROM plays WHERE player_id IS NOT NULL),
f AS (SELECT player_id, min(week) AS cohort_week FROM w GROUP BY player_id),
s AS (SELECT cohort_week, count(*) AS cohort_players FROM f GROUP BY cohort_week),
a AS (SELECT f.cohort_week, CAST(date_diff('day', f.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
             count(*) AS active_players
      FROM w JOIN f USING (player_id) GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, s.cohort_players, a.active_players,
       CAST(a.active_players AS DOUBLE) / s.cohort_players AS retention
FROM a JOIN s USING (cohort_week)"""
