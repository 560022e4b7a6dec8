"""Churn reports over a scored player table.

The scored table has one row per player: the feature columns plus
``prediction`` (1 = predicted to churn) and ``prediction_proba``. Reports
split by ``prediction``, never by the ``churned`` label. Each report is one
grouped pass; the score thresholds of the value segment and the quartiles of
the box plots are the only values computed up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.timefn import week_label
from playerpulse.operators.boxplots import approx_box_stats, box_stats
from playerpulse.operators.segments import RFM_SEGMENTS, value_segment_column
from playerpulse.session import materialize


def churn_distribution(scored: DataFrame) -> DataFrame:
    """Players per predicted class."""
    return scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("players"))


def top_game_by_churn(scored: DataFrame) -> DataFrame:
    """Players per (most played game, predicted class)."""
    return scored.groupBy("most_played_game", "prediction").agg(F.count(F.lit(1)).alias("players"))


def stake_vs_prize(scored: DataFrame) -> DataFrame:
    """One point per player: total stake, total prize and predicted class."""
    return scored.select("player_id", "total_stake", "total_prize", "prediction")


def recency_histogram(scored: DataFrame) -> DataFrame:
    """Days idle in one-day bins, as a percentage within each predicted class.

    The class totals come from a window over the binned counts (one row per
    class and day), never over players.
    """
    counts = scored.groupBy("prediction", "days_since_last_play").agg(F.count(F.lit(1)).alias("players"))
    total = F.sum("players").over(Window.partitionBy("prediction"))
    return counts.withColumn("percent", 100.0 * F.col("players") / total)


def tenure_box(scored: DataFrame) -> DataFrame:
    """Box statistics of tenure in days per predicted class."""
    return box_stats(scored, ["prediction"], "Tenure_Days")


def net_revenue_box(scored: DataFrame) -> DataFrame:
    """Box statistics of net revenue per predicted class."""
    return box_stats(scored, ["prediction"], "net_revenue")


def approx_net_revenue_box(scored: DataFrame) -> DataFrame:
    """Net revenue box statistics per predicted class with approximate quartiles."""
    return approx_box_stats(scored, ["prediction"], "net_revenue")


def with_value_segment(scored: DataFrame) -> DataFrame:
    """Add the value segment, whose quartile bins use all players of ``scored``."""
    return scored.withColumn("value_segment", value_segment_column(scored, "net_revenue"))


def value_segment_box(scored: DataFrame) -> DataFrame:
    """Box statistics of net revenue per (value segment, predicted class)."""
    segmented = materialize(with_value_segment(scored).select("value_segment", "prediction", "net_revenue"))
    return box_stats(segmented, ["value_segment", "prediction"], "net_revenue")


def weekly_churn_rate(scored: DataFrame) -> DataFrame:
    """Per Monday-to-Sunday week of the last play: stayers, churners, total, rate."""
    agg = scored.groupBy(week_label(F.to_date("last_play_date")).alias("week")).agg(
        F.count_if(F.col("prediction") == 0).alias("not_churned"),
        F.count_if(F.col("prediction") == 1).alias("churned"))
    total = F.col("not_churned") + F.col("churned")
    return agg.select("week", "not_churned", "churned", total.alias("total_players"),
                      (100.0 * F.col("churned") / total).alias("churn_rate_pct"))


def reactivation_counts(scored: DataFrame) -> DataFrame:
    """Players who played again after their first win, and those who did not."""
    status = F.when(F.col("reactivated"), "Reactivated").otherwise("Not Reactivated")
    return scored.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("players"))


def rfm_churn_rate(scored: DataFrame) -> DataFrame:
    """Percentage predicted to churn in each RFM segment, all seven segments always.

    Segments are a fixed list of seven, so the per-segment rates are
    aggregated first and mapped onto the list with conditional aggregates.
    """
    rates = scored.groupBy("RFM_Segment").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("prediction")).alias("churners"))
    stats = rates.agg(*[
        F.max(F.when(F.col("RFM_Segment") == name,
                     100.0 * F.col("churners") / F.col("n"))).alias(f"s{i}")
        for i, name in enumerate(RFM_SEGMENTS)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("segment_order"), F.lit(name).alias("RFM_Segment"),
                              F.coalesce(F.col(f"s{i}"), F.lit(0.0)).alias("churn_rate_pct"))
                     for i, name in enumerate(RFM_SEGMENTS)])
    return stats.select(F.inline(rows))
