"""Recency, churn label, tenure and revenue metrics per player.

Table-wide scalars (the latest play time, the most idle player, the lowest
net revenue) are scalar subqueries: Spark computes each as a one-row
aggregate with partial aggregation and inlines the value, so no join or
broadcast of a growing table is involved. A scalar is bound to a column
once (``with_scalar``), since each appearance in a plan runs it again; a
scalar over a per-player table reads that table from a checkpoint.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.money import safe_ratio
from playerpulse.functions.timefn import whole_days
from playerpulse.operators.activity import MONEY_SUM, known_players
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL
from playerpulse.session import materialize

# A player is churned when idle for more than this many whole days.
CHURN_IDLE_DAYS = 7
# A churn likelihood score strictly above this flags the player.
LIKELY_TO_CHURN_CUT = 0.6
NET_REVENUE_TYPE = "decimal(29,2)"
MONETARY_ADJUSTED_TYPE = "decimal(38,2)"


def as_of_time(plays: DataFrame) -> Column:
    """Latest play time over all plays, including plays without a player id."""
    return plays.agg(F.max("timestamp")).scalar()


def with_scalar(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Bind a scalar subquery to a column once.

    A scalar subquery runs once for every place it appears in a plan, so
    expressions that need it several times read this column instead.
    """
    return df.withColumn(name, value)


def churn_label(days: Column) -> Column:
    return (days > CHURN_IDLE_DAYS).cast("int")


def recency_churn(plays: DataFrame) -> DataFrame:
    """Last play, whole days idle up to the latest play in the data, and the churn label."""
    last = known_players(plays).groupBy("player_id").agg(F.max("timestamp").alias("last_play_date"))
    last = with_scalar(last, "_as_of", as_of_time(plays))
    days = whole_days(F.col("last_play_date"), F.col("_as_of"))
    return last.select("player_id", "last_play_date", days.alias("days_since_last_play"),
                       churn_label(days).alias("churned"))


def active_players(plays: DataFrame, latest: datetime.datetime | None) -> DataFrame:
    """The players whom ``recency_churn`` does not call churned, given the latest play time.

    Only plays of the last days are read, since any of them keeps a player from being churned.
    """
    idle_since = None if latest is None else latest - datetime.timedelta(days=CHURN_IDLE_DAYS + 1)
    return known_players(plays).where(F.col("timestamp") > F.lit(idle_since).cast("timestamp_ntz")).select("player_id").distinct()


def tenure_days(plays: DataFrame) -> DataFrame:
    """Whole 24-hour periods from a player's first to last play."""
    span = known_players(plays).groupBy("player_id").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return span.select("player_id", whole_days(F.col("first_ts"), F.col("last_ts")).alias("Tenure_Days"))


def with_revenue_metrics(df: DataFrame) -> DataFrame:
    """Add net revenue and its ratios to a table with spend and activity columns.

    A divisor equal to 0 is replaced by 1, so a free-play account keeps a
    finite ratio instead of a null.
    """
    net = (F.col("total_stake") - F.col("total_prize")).cast(NET_REVENUE_TYPE)
    return df.withColumn("net_revenue", net).withColumns({
        "loss_ratio": safe_ratio(F.col("net_revenue"), F.col("total_stake")),
        "win_loss_ratio": safe_ratio(F.col("total_prize"), F.col("total_stake")),
        "net_revenue_per_play": safe_ratio(F.col("net_revenue"), F.col("num_plays")),
        "ltv": safe_ratio(F.col("net_revenue"), F.col("total_days_active")),
    })


def revenue_metrics(plays: DataFrame) -> DataFrame:
    """Net revenue to the operator per player and the ratios derived from it."""
    agg = known_players(plays).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("num_plays"),
        F.sum("stake").cast(MONEY_SUM).alias("total_stake"),
        F.sum("prize").cast(MONEY_SUM).alias("total_prize"),
        F.count_distinct(F.to_date("timestamp")).alias("total_days_active"),
    )
    return with_revenue_metrics(agg).select(
        "player_id", "net_revenue", "loss_ratio", "win_loss_ratio", "net_revenue_per_play", "ltv")


def churn_likelihood_columns(days: Column, max_days: Column) -> dict[str, Column]:
    """Score = days idle / days idle of the most idle player (0 when that is 0)."""
    score = F.when(max_days == 0, F.lit(0.0)).otherwise(days.cast("double") / max_days.cast("double"))
    return {"churn_likelihood_score": score,
            "likely_to_churn": (score > LIKELY_TO_CHURN_CUT).cast("int")}


def churn_likelihood(plays: DataFrame) -> DataFrame:
    """Rule-based churn likelihood score and flag per player."""
    rec = materialize(recency_churn(plays))
    rec = with_scalar(rec, "_max_days", rec.agg(F.max("days_since_last_play")).scalar())
    cols = churn_likelihood_columns(F.col("days_since_last_play"), F.col("_max_days"))
    return rec.select("player_id", cols["churn_likelihood_score"].alias("churn_likelihood_score"),
                      cols["likely_to_churn"].alias("likely_to_churn"))


def monetary_adjusted_column(net: Column, min_net: Column, max_net: Column) -> Column:
    """Net revenue shifted so its minimum becomes 1, when it has 2+ values and min <= 0."""
    shift = (min_net < max_net) & (min_net <= 0)
    return F.when(shift, net + F.abs(min_net) + 1).otherwise(net).cast(MONETARY_ADJUSTED_TYPE)


def monetary_adjusted(plays: DataFrame) -> DataFrame:
    """Per player net revenue, shifted for scoring when needed."""
    spend = materialize(known_players(plays).groupBy("player_id").agg(
        (F.sum("stake") - F.sum("prize")).cast(NET_REVENUE_TYPE).alias("net_revenue")))
    bounds = spend.agg(F.struct(F.min("net_revenue").alias("lo"), F.max("net_revenue").alias("hi"))).scalar()
    spend = with_scalar(spend, "_bounds", bounds)
    adjusted = monetary_adjusted_column(F.col("net_revenue"), F.col("_bounds.lo"), F.col("_bounds.hi"))
    return spend.select("player_id", adjusted.alias("Monetary_Adjusted"))


def churned_player_value(plays: DataFrame) -> DataFrame:
    """Which players have churned, and what they were worth.

    Activity span, spend, days idle, churn label and net revenue in one
    per-player aggregate.
    """
    agg = known_players(plays).groupBy("player_id").agg(
        F.min("timestamp").alias("first_play_date"),
        F.max("timestamp").alias("last_play_date"),
        F.count(F.lit(1)).alias("num_plays"),
        F.sum("stake").cast(MONEY_SUM).alias("total_stake"),
        F.sum("prize").cast(MONEY_SUM).alias("total_prize"),
    )
    agg = with_scalar(agg, "_as_of", as_of_time(plays))
    days = whole_days(F.col("last_play_date"), F.col("_as_of"))
    return agg.select(
        "player_id", "first_play_date", "last_play_date", "num_plays", "total_stake", "total_prize",
        days.alias("days_since_last_play"), churn_label(days).alias("churned"),
        (F.col("total_stake") - F.col("total_prize")).cast(NET_REVENUE_TYPE).alias("net_revenue"),
    )


# Reference SQL (DuckDB) for the queries above. Whole days are counted from
# epoch microseconds, since date_diff counts calendar boundaries instead.
_P = "WITH " + CLEAN_PLAYS_SQL + """,
known AS (SELECT * FROM plays WHERE player_id IS NOT NULL),
latest AS (SELECT max("timestamp") AS t FROM plays)
"""

RECENCY_CHURN_SQL = _P + """,
r AS (SELECT player_id, max("timestamp") AS last_play_date,
             (epoch_us((SELECT t FROM latest)) - epoch_us(max("timestamp"))) // 86400000000 AS d
      FROM known GROUP BY player_id)
SELECT player_id, last_play_date, CAST(d AS BIGINT) AS days_since_last_play,
       CAST(d > 7 AS INTEGER) AS churned FROM r"""

TENURE_DAYS_SQL = _P + """
SELECT player_id, CAST((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 86400000000 AS BIGINT)
       AS "Tenure_Days"
FROM known GROUP BY player_id"""

REVENUE_METRICS_SQL = _P + """,
s AS (SELECT player_id, count(*) AS n, sum(stake) AS st, sum(prize) AS pr,
             count(DISTINCT CAST("timestamp" AS DATE)) AS days
      FROM known GROUP BY player_id)
SELECT player_id, CAST(st - pr AS DECIMAL(29,2)) AS net_revenue,
       CAST(st - pr AS DOUBLE) / CASE WHEN st = 0 THEN 1 ELSE CAST(st AS DOUBLE) END AS loss_ratio,
       CAST(pr AS DOUBLE) / CASE WHEN st = 0 THEN 1 ELSE CAST(st AS DOUBLE) END AS win_loss_ratio,
       CAST(st - pr AS DOUBLE) / n AS net_revenue_per_play,
       CAST(st - pr AS DOUBLE) / days AS ltv
FROM s"""

CHURN_LIKELIHOOD_SQL = _P + """,
r AS (SELECT player_id, (epoch_us((SELECT t FROM latest)) - epoch_us(max("timestamp"))) // 86400000000 AS d
      FROM known GROUP BY player_id),
m AS (SELECT max(d) AS md FROM r),
s AS (SELECT player_id, CASE WHEN md = 0 THEN 0.0 ELSE CAST(d AS DOUBLE) / CAST(md AS DOUBLE) END AS score
      FROM r, m)
SELECT player_id, score AS churn_likelihood_score, CAST(score > 0.6 AS INTEGER) AS likely_to_churn FROM s"""

MONETARY_ADJUSTED_SQL = _P + """,
s AS (SELECT player_id, sum(stake) - sum(prize) AS net FROM known GROUP BY player_id),
b AS (SELECT min(net) AS lo, max(net) AS hi FROM s)
SELECT player_id,
       CAST(CASE WHEN lo < hi AND lo <= 0 THEN net + abs(lo) + 1 ELSE net END AS DECIMAL(38,2))
       AS "Monetary_Adjusted"
FROM s, b"""

CHURNED_PLAYER_VALUE_SQL = _P + """,
s AS (SELECT player_id, min("timestamp") AS first_play_date, max("timestamp") AS last_play_date,
             count(*) AS num_plays, sum(stake) AS st, sum(prize) AS pr FROM known GROUP BY player_id),
r AS (SELECT *, (epoch_us((SELECT t FROM latest)) - epoch_us(last_play_date)) // 86400000000 AS d FROM s)
SELECT player_id, first_play_date, last_play_date, num_plays,
       CAST(st AS DECIMAL(28,2)) AS total_stake, CAST(pr AS DECIMAL(28,2)) AS total_prize,
       CAST(d AS BIGINT) AS days_since_last_play, CAST(d > 7 AS INTEGER) AS churned,
       CAST(st - pr AS DECIMAL(29,2)) AS net_revenue
FROM r"""
