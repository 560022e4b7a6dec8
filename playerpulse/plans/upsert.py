"""Totals per player that grow day by day.

Every batch of plays, such as one day of arrivals, is folded to one row per
player and written to a partition of its own. The totals table is the sum over
all batches, so a day's work is in proportion to that day. A batch that is
processed again writes a newer attempt; readers take the newest attempt of each
batch, so the totals stay as they were. Nothing is deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators.activity import MONEY_SUM, known_players
from playerpulse.session import read_if_written

TOTALS_SCHEMA = ("player_id string, first_play_date timestamp_ntz, last_play_date timestamp_ntz, "
                 "num_plays bigint, total_stake decimal(28,2), total_prize decimal(28,2)")

PARTITIONS_CONF = "spark.sql.shuffle.partitions"
PLAYS_PER_TASK = 1_000_000


def add_batches(plays: DataFrame, root: str, batch: str = "batch") -> None:
    """Fold cleaned plays to totals per batch and player; the ``batch`` column names each play's batch.

    A task sorts its totals by batch before it writes them, so the number of tasks grows with the plays.
    """
    spark = plays.sparkSession
    totals = known_players(plays).groupBy(F.col(batch).cast("string").alias("batch"), "player_id").agg(
        F.min("timestamp").alias("first_play_date"), F.max("timestamp").alias("last_play_date"), F.count(F.lit(1)).alias("num_plays"),
        F.sum("stake").cast(MONEY_SUM).alias("total_stake"), F.sum("prize").cast(MONEY_SUM).alias("total_prize"))
    before = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, str(max(int(before), plays.count() // PLAYS_PER_TASK + 1)))
    try:
        totals.withColumn("attempt", F.lit(time.time_ns())).write.partitionBy("batch", "attempt").mode("append").parquet(root)
    finally:
        spark.conf.set(PARTITIONS_CONF, before)


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per player over the newest attempt of every batch."""
    written = read_if_written(spark, root, f"{TOTALS_SCHEMA}, batch string, attempt long")
    if written is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    # Partition values only: no file is read for these.
    newest = written.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return written.join(newest, ["batch", "attempt"], "left_semi").groupBy("player_id").agg(
        F.min("first_play_date").alias("first_play_date"), F.max("last_play_date").alias("last_play_date"), F.sum("num_plays").alias("num_plays"),
        F.sum("total_stake").cast(MONEY_SUM).alias("total_stake"), F.sum("total_prize").cast(MONEY_SUM).alias("total_prize"))
