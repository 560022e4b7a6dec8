"""Streaming ingestion and live KPIs over game tickets as they arrive.

Tickets land as Parquet files in a folder; each job reads them with the
file stream source, cleans every row exactly as the batch cleaner does, and
keeps its output current. Progress lives in a checkpoint folder, so a job
can be stopped after any micro-batch and restarted: the source resumes at
the first unprocessed file, and sinks either commit atomically (the
Parquet file sink) or rewrite a batch's rows idempotently (``keyed_log``).

No watermark is set: a late ticket, however late, still updates its date,
hour or player. The state kept is one row per key -- date, (hour, game),
(date, player) or player -- spread over the state store partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playerpulse.functions.timefn import whole_days
from playerpulse.operators.activity import MONEY_SUM
from playerpulse.operators.cleaning import clean_plays
from playerpulse.operators.recency import churn_label, with_scalar
from playerpulse.session import join_path
from playerpulse.sources.tables import GAME_TICKETS_SCHEMA
from playerpulse.streaming.keyed_log import batch_writer, read_latest


def ticket_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned plays from ticket files arriving in ``landing``."""
    reader = spark.readStream.schema(GAME_TICKETS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return clean_plays(reader.parquet(landing))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_plays(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append cleaned plays to the Parquet table at ``table``.

    The file sink records each committed batch in the table's metadata log,
    so a restart neither loses nor repeats rows; repeated input rows stay
    repeated.
    """
    stream = ticket_stream(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", table).outputMode("append")
    return _run(writer, checkpoint, available_now)


def read_plays_table(spark: SparkSession, table: str) -> DataFrame:
    """Committed rows of the streamed plays table."""
    return spark.read.parquet(table)


DAILY_TOTALS_SCHEMA = "play_date date, plays bigint, total_stake decimal(28,2), total_prize decimal(28,2)"
DAILY_PLAYERS_SCHEMA = "play_date date, active_players bigint"


def update_daily_kpis(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Keep plays, stake and prize per date, and distinct players per date, current.

    Two stateful queries share the source: one sums per date, the other
    drops repeated (date, player) pairs -- state keyed by the pair -- and
    counts first sightings per date.
    """
    plays = ticket_stream(spark, landing, max_files_per_trigger).withColumn(
        "play_date", F.to_date("timestamp"))
    totals = plays.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("stake").cast(MONEY_SUM).alias("total_stake"),
        F.sum("prize").cast(MONEY_SUM).alias("total_prize"))
    players = (plays.where(F.col("player_id").isNotNull()).select("play_date", "player_id")
               .dropDuplicates(["play_date", "player_id"])
               .groupBy("play_date").agg(F.count(F.lit(1)).alias("active_players")))
    queries = []
    for name, agg in (("totals", totals), ("players", players)):
        writer = agg.writeStream.outputMode("update").foreachBatch(batch_writer(join_path(out, name)))
        queries.append(_run(writer, join_path(checkpoint, name), available_now))
    return queries


def read_daily_kpis(spark: SparkSession, out: str) -> DataFrame:
    """Current daily table: active players, plays, stake and prize per date."""
    totals = read_latest(spark, join_path(out, "totals"), ["play_date"], DAILY_TOTALS_SCHEMA)
    players = read_latest(spark, join_path(out, "players"), ["play_date"], DAILY_PLAYERS_SCHEMA)
    joined = totals.join(players, "play_date", "left")
    return joined.select("play_date", F.coalesce("active_players", F.lit(0)).alias("active_players"),
                         "plays", "total_stake", "total_prize")


HOURLY_SCHEMA = ("window_start timestamp_ntz, game string, plays bigint, "
                 "total_stake decimal(28,2), total_prize decimal(28,2)")


def update_hourly_game_totals(spark: SparkSession, landing: str, out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep plays, stake and prize per (hour window of play time, game) current."""
    plays = ticket_stream(spark, landing, max_files_per_trigger)
    agg = plays.groupBy(F.window("timestamp", "1 hour").alias("w"), "game").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("stake").cast(MONEY_SUM).alias("total_stake"),
        F.sum("prize").cast(MONEY_SUM).alias("total_prize"))
    rows = agg.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "game", "plays",
                      "total_stake", "total_prize")
    writer = rows.writeStream.outputMode("update").foreachBatch(batch_writer(out))
    return _run(writer, checkpoint, available_now)


def read_hourly_game_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["window_start", "game"], HOURLY_SCHEMA)


LAST_PLAY_SCHEMA = "player_id string, last_play_date timestamp_ntz"


def update_player_recency(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep each player's latest play current.

    Plays without a player id form their own (null) key, so the latest
    play overall -- the as-of time for days idle -- is the maximum over all
    keys.
    """
    plays = ticket_stream(spark, landing, max_files_per_trigger)
    agg = plays.groupBy("player_id").agg(F.max("timestamp").alias("last_play_date"))
    writer = agg.writeStream.outputMode("update").foreachBatch(batch_writer(out))
    return _run(writer, checkpoint, available_now)


def read_player_recency(spark: SparkSession, out: str) -> DataFrame:
    """Per player: last play, whole days idle to the latest play overall, churn flag."""
    latest = read_latest(spark, out, ["player_id"], LAST_PLAY_SCHEMA)
    latest = with_scalar(latest, "_as_of", latest.agg(F.max("last_play_date")).scalar())
    days = whole_days(F.col("last_play_date"), F.col("_as_of"))
    return latest.where(F.col("player_id").isNotNull()).select(
        "player_id", "last_play_date", days.alias("days_since_last_play"), churn_label(days).alias("churned"))
