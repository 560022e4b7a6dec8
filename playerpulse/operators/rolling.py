"""Players active within a week or four weeks, from one small summary per day.

A summary is a mergeable sketch of the day's players. Once written, any span of
days is the union of its summaries, so the plays are read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = (1, 7, 28)
# 2^14 registers: a standard error below 1%, in at most 16 kB a day.
SKETCH_BITS = 14


def daily_summaries(plays: DataFrame) -> DataFrame:
    """play_date and a sketch of its players; null where no play of the date has a player."""
    return plays.groupBy(F.to_date("timestamp").alias("play_date")).agg(F.hll_sketch_agg("player_id", SKETCH_BITS).alias("players"))


def rolling_active_players(summaries: DataFrame) -> DataFrame:
    """Estimated distinct players on each summarised date, and in the 7 and 28 calendar dates that end with it."""
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(SPANS) - 1))).alias("ago")
    parts = summaries.select("play_date", "players", ago).select(F.date_add("play_date", F.col("ago")).alias("play_date"), "ago", "players")
    spans = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("players")))), F.lit(0)).alias(f"active_{days}")
             for days in SPANS]
    # Every date that has a summary of its own has a part from no days ago.
    return parts.groupBy("play_date").agg(*spans, F.min("ago").alias("nearest")).where("nearest = 0").drop("nearest")
