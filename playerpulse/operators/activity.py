"""Per-player aggregates over cleaned plays.

Every aggregate groups by ``player_id`` and relies on Spark's partial
(map-side) aggregation, so a hot account that holds a large share of all
tickets is folded to one partial row per map task before the shuffle.
Plays without a player id count in table-wide totals but belong to no
player, so they are filtered out here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL

MONEY_SUM = "decimal(28,2)"


def known_players(plays: DataFrame) -> DataFrame:
    """Plays that belong to a player."""
    return plays.where(F.col("player_id").isNotNull())


def player_activity(plays: DataFrame) -> DataFrame:
    """First and last play time and number of distinct play dates per player."""
    return known_players(plays).groupBy("player_id").agg(
        F.min("timestamp").alias("first_play_date"),
        F.max("timestamp").alias("last_play_date"),
        F.count_distinct(F.to_date("timestamp")).alias("total_days_active"),
    )


def player_spend(plays: DataFrame) -> DataFrame:
    """Number of plays, total and mean stake and prize per player."""
    agg = known_players(plays).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("num_plays"),
        F.sum("stake").cast(MONEY_SUM).alias("total_stake"),
        F.sum("prize").cast(MONEY_SUM).alias("total_prize"),
    )
    return agg.select(
        "player_id", "num_plays", "total_stake", "total_prize",
        (F.col("total_stake").cast("double") / F.col("num_plays")).alias("avg_stake"),
        (F.col("total_prize").cast("double") / F.col("num_plays")).alias("avg_prize"),
    )


def player_variety(plays: DataFrame) -> DataFrame:
    """Distinct games and distinct access channels per player.

    Each distinct count is taken from its own (player, value) aggregate, so
    no row-multiplying expand is needed for two distinct counts.
    """
    p = known_players(plays)
    games = p.select("player_id", "game").distinct().groupBy("player_id").agg(
        F.count(F.lit(1)).alias("distinct_games_played"))
    channels = p.select("player_id", "access_channel").distinct().groupBy("player_id").agg(
        F.count(F.lit(1)).alias("channel_count"))
    return games.join(channels, "player_id")


def _top_value(plays: DataFrame, column: str) -> DataFrame:
    """Most frequent value of ``column`` per player, with its count.

    Ties go to the value played first by that player, then to the smaller
    value, so the answer does not depend on row order or partitioning.
    """
    counts = known_players(plays).groupBy("player_id", column).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_seen"))
    best = counts.groupBy("player_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "first_seen", F.col(column).alias("value"))).alias("best"))
    return best.select("player_id", F.col("best.value").alias("value"), (-F.col("best.neg_n")).alias("n"))


def most_played_game(plays: DataFrame) -> DataFrame:
    """Most played game per player and how often it was played."""
    top = _top_value(plays, "game")
    return top.select("player_id", F.col("value").alias("most_played_game"),
                      F.col("n").alias("most_played_game_count"))


def most_used_channel(plays: DataFrame) -> DataFrame:
    """Most used access channel per player, compared exactly."""
    top = _top_value(plays, "access_channel")
    return top.select("player_id", F.col("value").alias("most_used_channel"))


def first_win(plays: DataFrame) -> DataFrame:
    """Time of each player's first play with a prize above 0."""
    return (known_players(plays).where(F.col("prize") > 0)
            .groupBy("player_id").agg(F.min("timestamp").alias("first_win_date")))


def plays_after_first_win(plays: DataFrame) -> DataFrame:
    """Plays strictly after the first win, per player who won.

    Days after the win add up from counts per (player, date). Single times are
    compared only on the day of the win, joined on (player, date), so no task
    holds all plays of a very active player.
    """
    wins = first_win(plays).withColumn("day", F.to_date("first_win_date"))
    dated = known_players(plays).select("player_id", "timestamp", F.to_date("timestamp").alias("day"))
    per_day = dated.groupBy("player_id", "day").agg(F.count(F.lit(1)).alias("n"))
    later_days = per_day.join(wins.withColumnRenamed("day", "win_day"), "player_id").where("day > win_day").select("player_id", "n")
    same_day = dated.join(wins, ["player_id", "day"]).where("timestamp > first_win_date").select("player_id", F.lit(1).cast("long").alias("n"))
    return later_days.unionByName(same_day).groupBy("player_id").agg(F.sum("n").alias("plays_after_win_count"))


def reactivation_flag(plays: DataFrame) -> DataFrame:
    """Whether each player played again after their first win.

    A play after the first win exists exactly when the last play is later
    than the first win, so no join is needed.
    """
    agg = known_players(plays).groupBy("player_id").agg(
        F.max("timestamp").alias("last_ts"),
        F.min(F.when(F.col("prize") > 0, F.col("timestamp"))).alias("win_ts"))
    return agg.select("player_id",
                      F.coalesce(F.col("last_ts") > F.col("win_ts"), F.lit(False)).alias("reactivated"))


def player_summary(plays: DataFrame) -> DataFrame:
    """All per-player play aggregates of the feature table in one pass.

    1. Plays are pre-aggregated to one row per (player, date, game,
       channel); a hot account collapses to at most days x games x
       channels rows before anything moves to a single task.
    2. Those cells move once to a player partitioning.
    3. Per-(player, game) and per-(player, channel) totals are unordered
       windows on that partitioning -- no further shuffle -- and feed the
       favourite game and channel.
    4. One per-player aggregate finishes everything. Distinct dates, games
       and channels are sets bounded by the calendar and the game and
       channel lists, never by the number of plays.
    """
    cells = (known_players(plays)
             .groupBy("player_id", F.to_date("timestamp").alias("play_date"), "game", "access_channel")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("stake").alias("stake"),
                  F.sum("prize").alias("prize"),
                  F.min("timestamp").alias("first_ts"),
                  F.max("timestamp").alias("last_ts"),
                  F.min(F.when(F.col("prize") > 0, F.col("timestamp"))).alias("win_ts"))
             .repartition("player_id"))
    by_game = Window.partitionBy("player_id", "game")
    by_channel = Window.partitionBy("player_id", "access_channel")
    annotated = cells.select(
        "*",
        F.sum("n").over(by_game).alias("game_n"), F.min("first_ts").over(by_game).alias("game_first"),
        F.sum("n").over(by_channel).alias("channel_n"), F.min("first_ts").over(by_channel).alias("channel_first"))
    agg = annotated.groupBy("player_id").agg(
        F.min("first_ts").alias("first_play_date"),
        F.max("last_ts").alias("last_play_date"),
        F.size(F.collect_set("play_date")).cast("long").alias("total_days_active"),
        F.sum("n").alias("num_plays"),
        F.sum("stake").cast(MONEY_SUM).alias("total_stake"),
        F.sum("prize").cast(MONEY_SUM).alias("total_prize"),
        F.size(F.collect_set("game")).cast("long").alias("distinct_games_played"),
        F.min(F.struct((-F.col("game_n")).alias("neg_n"), F.col("game_first").alias("first_seen"),
                       F.col("game").alias("value"))).alias("top_game"),
        F.size(F.collect_set("access_channel")).cast("long").alias("channel_count"),
        F.min(F.struct((-F.col("channel_n")).alias("neg_n"), F.col("channel_first").alias("first_seen"),
                       F.col("access_channel").alias("value"))).alias("top_channel"),
        F.min("win_ts").alias("first_win_date"),
    )
    return agg.select(
        "player_id", "first_play_date", "last_play_date", "total_days_active",
        "num_plays", "total_stake", "total_prize",
        (F.col("total_stake").cast("double") / F.col("num_plays")).alias("avg_stake"),
        (F.col("total_prize").cast("double") / F.col("num_plays")).alias("avg_prize"),
        "distinct_games_played",
        F.col("top_game.value").alias("most_played_game"),
        (-F.col("top_game.neg_n")).alias("most_played_game_count"),
        F.col("top_channel.value").alias("most_used_channel"),
        "channel_count", "first_win_date",
        F.coalesce(F.col("last_play_date") > F.col("first_win_date"), F.lit(False)).alias("reactivated"),
    )


# Reference SQL (DuckDB, over the raw export views) for the queries above.
_P = "WITH " + CLEAN_PLAYS_SQL + ",\nknown AS (SELECT * FROM plays WHERE player_id IS NOT NULL)\n"

PLAYER_ACTIVITY_SQL = _P + """
SELECT player_id, min("timestamp") AS first_play_date, max("timestamp") AS last_play_date,
       count(DISTINCT CAST("timestamp" AS DATE)) AS total_days_active
FROM known GROUP BY player_id"""

PLAYER_SPEND_SQL = _P + """
SELECT player_id, count(*) AS num_plays,
       CAST(sum(stake) AS DECIMAL(28,2)) AS total_stake, CAST(sum(prize) AS DECIMAL(28,2)) AS total_prize,
       CAST(sum(stake) AS DOUBLE) / count(*) AS avg_stake, CAST(sum(prize) AS DOUBLE) / count(*) AS avg_prize
FROM known GROUP BY player_id"""

PLAYER_VARIETY_SQL = _P + """
SELECT player_id, count(DISTINCT game) AS distinct_games_played,
       count(DISTINCT access_channel) AS channel_count
FROM known GROUP BY player_id"""

MOST_PLAYED_GAME_SQL = _P + """,
counts AS (SELECT player_id, game, count(*) AS n, min("timestamp") AS f FROM known GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY n DESC, f, game) AS r FROM counts)
SELECT player_id, game AS most_played_game, n AS most_played_game_count FROM ranked WHERE r = 1"""

MOST_USED_CHANNEL_SQL = _P + """,
counts AS (SELECT player_id, access_channel, count(*) AS n, min("timestamp") AS f FROM known GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY n DESC, f, access_channel) AS r
           FROM counts)
SELECT player_id, access_channel AS most_used_channel FROM ranked WHERE r = 1"""

FIRST_WIN_SQL = _P + """
SELECT player_id, min("timestamp") AS first_win_date FROM known WHERE prize > 0 GROUP BY player_id"""

PLAYS_AFTER_FIRST_WIN_SQL = _P + """,
wins AS (SELECT player_id, min("timestamp") AS w FROM known WHERE prize > 0 GROUP BY player_id)
SELECT k.player_id, count(*) AS plays_after_win_count
FROM known k JOIN wins USING (player_id) WHERE k."timestamp" > wins.w GROUP BY k.player_id"""

REACTIVATION_FLAG_SQL = _P + """
SELECT player_id,
       coalesce(max("timestamp") > min(CASE WHEN prize > 0 THEN "timestamp" END), false) AS reactivated
FROM known GROUP BY player_id"""
