"""Players worth winning back, and row numbers for tables too large for one sorted task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.text import clean_player_id
from playerpulse.session import materialize

# monotonically_increasing_id() keeps a row's partition above so many bits.
ROW_BITS = 33


def numbered(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with rows numbered from 1 in the given order, which must leave no ties.

    Tasks sort a range of values each; only the sizes of the ranges are added up in one place.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ranges.withColumn("_row", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_row", ROW_BITS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size")).select(
        "_range", (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(starts, "_range").select((F.col("_row") + F.col("_shift")).cast("int").alias(name), *df.columns)


def retention_contact_list(scored: DataFrame, closures: DataFrame) -> DataFrame:
    """Players predicted to churn, most valuable first, without anyone who closed their account or asked to."""
    gone = closures.select(clean_player_id("player_id").alias("player_id")).distinct()
    listed = scored.where("prediction = 1").join(gone, "player_id", "left_anti").select(
        "player_id", "prediction_proba", "last_play_date", F.col("net_revenue").cast("decimal(29,2)").alias("net_revenue"),
        "most_played_game", "most_used_channel")
    return numbered(listed, [F.desc("net_revenue"), F.desc("prediction_proba"), F.asc("player_id")])
