"""The per-player feature table and the score tables built on it.

Shape of the feature plan:

1. plays are pre-aggregated per (player, date, game, channel) and moved
   once to a player partitioning; activity, spend, variety and favourite
   game and channel roll up from there without further shuffles;
2. wallet totals are one grouped pass over wallet rows, left-joined by
   player id (both sides are one row per player);
3. days idle, churn label, tenure and revenue ratios are narrow
   projections, with the latest play time as a scalar subquery;
4. the table is checkpointed, then the few table-wide scalars and the RFM
   quantile thresholds are read from it, and one final projection applies
   them as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.text import quoted
from playerpulse.functions.timefn import whole_days
from playerpulse.operators.binning import quantile_bin_sql
from playerpulse.operators.cleaning import CLEAN_PLAYS_SQL
from playerpulse.operators.activity import known_players, player_summary
from playerpulse.operators.recency import (
    as_of_time, churn_label, churn_likelihood_columns, monetary_adjusted_column, recency_churn,
    with_revenue_metrics, with_scalar,
)
from playerpulse.operators.segments import rfm_rules, rfm_scores, rfm_segment, score, value_segment_column
from playerpulse.operators.wallet import attach_wallet_totals, pivot_columns, wallet_actions, wallet_pivot
from playerpulse.session import materialize

FEATURE_HEAD = [
    "player_id", "first_play_date", "last_play_date", "total_days_active",
    "num_plays", "total_stake", "total_prize", "avg_stake", "avg_prize",
    "distinct_games_played", "most_played_game", "most_played_game_count",
    "most_used_channel", "channel_count",
]
FEATURE_TAIL = [
    "days_since_last_play", "churned", "Tenure_Days",
    "net_revenue", "loss_ratio", "win_loss_ratio", "net_revenue_per_play", "ltv",
    "churn_likelihood_score", "likely_to_churn", "reactivated",
    "R_score", "F_score", "Monetary_Adjusted", "M_score", "RFM_Segment",
]


def feature_columns(actions: list[str]) -> list[str]:
    """Feature table columns in output order for the given wallet actions."""
    return FEATURE_HEAD + pivot_columns(actions) + FEATURE_TAIL


def player_base(plays: DataFrame, wallet: DataFrame, actions: list[str] | None = None,
                as_of: Column | None = None) -> DataFrame:
    """Feature columns that need no table-wide statistic beyond the as-of time.

    ``as_of`` defaults to the latest play in ``plays``; recency is measured
    to it.
    """
    actions = list(actions) if actions is not None else wallet_actions(wallet)
    summary = player_summary(plays)
    joined = attach_wallet_totals(summary, wallet_pivot(wallet, actions))
    joined = with_scalar(joined, "_as_of", as_of if as_of is not None else as_of_time(plays))
    days = whole_days(F.col("last_play_date"), F.col("_as_of"))
    joined = joined.withColumns({
        "days_since_last_play": days,
        "churned": churn_label(days),
        "Tenure_Days": whole_days(F.col("first_play_date"), F.col("last_play_date")),
    })
    return with_revenue_metrics(joined.drop("_as_of"))


def player_features(plays: DataFrame, wallet: DataFrame, actions: list[str] | None = None) -> DataFrame:
    """The full per-player feature table: one row per player with plays.

    Activity, spend, variety, wallet totals per action, recency and churn
    label, tenure, revenue ratios, rule-based churn likelihood,
    reactivation, and R/F/M scores with the RFM segment.
    """
    actions = list(actions) if actions is not None else wallet_actions(wallet)
    base = materialize(player_base(plays, wallet, actions))

    # The rules' order statistics include each column's extremes, so the
    # most idle player and the net revenue bounds need no extra job.
    rules = rfm_rules(base)
    max_days = rules["days_since_last_play"].highest
    likelihood = churn_likelihood_columns(F.col("days_since_last_play"), F.lit(max_days if max_days is not None else 0))
    net = rules["net_revenue"]
    adjusted = monetary_adjusted_column(
        F.col("net_revenue"), F.lit(net.lowest).cast("decimal(29,2)"), F.lit(net.highest).cast("decimal(29,2)"))

    out = base.withColumns({
        **likelihood,
        **rfm_scores(base, rules=rules),
        "Monetary_Adjusted": adjusted,
    }).withColumn("RFM_Segment", rfm_segment(F.col("R_score"), F.col("F_score"), F.col("M_score")))
    return out.select(*map(quoted, feature_columns(actions)))


def recency_score(plays: DataFrame) -> DataFrame:
    """R_score per player: quantile bins of days idle, recent players high."""
    rec = materialize(recency_churn(plays))
    return rec.select("player_id", score(rec, "days_since_last_play", reverse=True).alias("R_score"))


def frequency_score(plays: DataFrame) -> DataFrame:
    """F_score per player: quantile bins of the number of plays."""
    counts = materialize(known_players(plays).groupBy("player_id").agg(F.count(F.lit(1)).alias("num_plays")))
    return counts.select("player_id", score(counts, "num_plays").alias("F_score"))


def rfm_values(plays: DataFrame) -> DataFrame:
    """Days idle, number of plays and net revenue per player, from one aggregate."""
    agg = known_players(plays).groupBy("player_id").agg(
        F.max("timestamp").alias("last_play_date"),
        F.count(F.lit(1)).alias("num_plays"),
        (F.sum("stake") - F.sum("prize")).cast("decimal(29,2)").alias("net_revenue"))
    agg = with_scalar(agg, "_as_of", as_of_time(plays))
    days = whole_days(F.col("last_play_date"), F.col("_as_of"))
    return agg.select("player_id", days.alias("days_since_last_play"), "num_plays", "net_revenue")


def monetary_score(plays: DataFrame) -> DataFrame:
    """M_score per player: quantile bins of net revenue.

    The shift applied for ``Monetary_Adjusted`` moves every value by the
    same amount, so binning the unshifted net revenue gives the same bins.
    """
    rev = materialize(rfm_values(plays).select("player_id", "net_revenue"))
    return rev.select("player_id", score(rev, "net_revenue").alias("M_score"))


def rfm_table(plays: DataFrame) -> DataFrame:
    """Days idle, plays and net revenue per player, materialised for scoring."""
    return materialize(rfm_values(plays))


def rfm_segments(plays: DataFrame) -> DataFrame:
    """R, F and M scores per player and the RFM segment they fall into."""
    t = rfm_table(plays)
    scores = rfm_scores(t)
    out = t.select("player_id", *[scores[c].alias(c) for c in ("R_score", "F_score", "M_score")])
    return out.withColumn("RFM_Segment", rfm_segment(F.col("R_score"), F.col("F_score"), F.col("M_score")))


def value_segment(plays: DataFrame) -> DataFrame:
    """Value segment per player from quartile bins of net revenue."""
    rev = materialize(rfm_values(plays).select("player_id", "net_revenue"))
    return rev.select("player_id", value_segment_column(rev).alias("value_segment"))


# Reference SQL (DuckDB) for the score queries: the per-player values, then
# the same quantile rule written over a sorted list of them.
_VALUES = "WITH " + CLEAN_PLAYS_SQL + """,
known AS (SELECT * FROM plays WHERE player_id IS NOT NULL),
latest AS (SELECT max("timestamp") AS t FROM plays)
"""
_RECENCY_VALUES = _VALUES + """SELECT player_id,
  (epoch_us((SELECT t FROM latest)) - epoch_us(max("timestamp"))) // 86400000000 AS v
FROM known GROUP BY player_id"""
_FREQUENCY_VALUES = _VALUES + "SELECT player_id, count(*) AS v FROM known GROUP BY player_id"
_MONETARY_VALUES = _VALUES + "SELECT player_id, sum(stake) - sum(prize) AS v FROM known GROUP BY player_id"

RECENCY_SCORE_SQL = ('SELECT player_id, bin AS "R_score" FROM ('
                     + quantile_bin_sql(_RECENCY_VALUES, 5, "3", high_is_low=True) + ")")
FREQUENCY_SCORE_SQL = ('SELECT player_id, bin AS "F_score" FROM ('
                       + quantile_bin_sql(_FREQUENCY_VALUES, 5, "3") + ")")
MONETARY_SCORE_SQL = ('SELECT player_id, bin AS "M_score" FROM ('
                      + quantile_bin_sql(_MONETARY_VALUES, 5, "3") + ")")
VALUE_SEGMENT_SQL = ("SELECT player_id, CASE WHEN bin IS NULL THEN 'Medium' "
                     "ELSE ['Low', 'Medium', 'High', 'Very High'][bin] END AS value_segment FROM ("
                     + quantile_bin_sql(_MONETARY_VALUES, 4, "NULL") + ")")
RFM_SEGMENTS_SQL = """
WITH r AS (""" + RECENCY_SCORE_SQL + """),
f AS (""" + FREQUENCY_SCORE_SQL + """),
m AS (""" + MONETARY_SCORE_SQL + """),
s AS (SELECT player_id, "R_score" AS r, "F_score" AS f, "M_score" AS m
      FROM r JOIN f USING (player_id) JOIN m USING (player_id))
SELECT player_id, r AS "R_score", f AS "F_score", m AS "M_score",
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 3 AND f >= 4 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f >= 2 AND m >= 2 THEN 'Potential Loyalists'
            WHEN r = 5 AND f = 1 AND m = 1 THEN 'New Customers'
            WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Hibernating'
            ELSE 'Others' END AS "RFM_Segment"
FROM s"""
