"""Recency-frequency-monetary scores, RFM segments and value segments.

Scores come from the exact quantile rule in ``binning``; the rule's
thresholds are a handful of values, so applying them is a narrow
projection with literals and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.operators.binning import BinRule, quantile_rule, quantile_rules

# Bins per score and the score every player gets when the bins collapse.
SCORE_BINS = 5
SCORE_FALLBACK = 3
# Value segments: quartile bins on net revenue, labelled in this order.
VALUE_BINS = 4
VALUE_LABELS = ("Low", "Medium", "High", "Very High")
VALUE_FALLBACK = "Medium"

# RFM segment names in the order their rules are tried.
RFM_SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "New Customers",
    "At Risk",
    "Hibernating",
    "Others",
)


def score(values: DataFrame, column: str, reverse: bool = False,
          bins: int = SCORE_BINS, fallback: int = SCORE_FALLBACK) -> Column:
    """Quantile score of ``column`` (1..k), or ``k + 1 - bin`` when ``reverse``.

    Runs the small jobs that fix the bin thresholds, then returns a column
    expression over ``column`` with those thresholds as literals.
    """
    rule = quantile_rule(values, column, bins)
    b = rule.bin_column(F.col(column))
    if b is None:
        return F.lit(fallback).cast("int")
    return ((F.lit(rule.k + 1) - b) if reverse else b).cast("int")


def score_from_rule(rule: BinRule, column: str, reverse: bool = False,
                    fallback: int = SCORE_FALLBACK) -> Column:
    """Score column for an already computed quantile rule."""
    b = rule.bin_column(F.col(column))
    if b is None:
        return F.lit(fallback).cast("int")
    return ((F.lit(rule.k + 1) - b) if reverse else b).cast("int")


def rfm_rules(players: DataFrame, recency_col: str = "days_since_last_play",
              frequency_col: str = "num_plays", monetary_col: str = "net_revenue") -> dict[str, BinRule]:
    """Quantile rules of the three RFM inputs, found together in one pass.

    Each rule also carries the column's lowest and highest value.
    ``players`` is read a few times, so pass a materialised table.
    """
    return quantile_rules(players, [recency_col, frequency_col, monetary_col], SCORE_BINS)


def rfm_scores(players: DataFrame, recency_col: str = "days_since_last_play",
               frequency_col: str = "num_plays", monetary_col: str = "net_revenue",
               rules: dict[str, BinRule] | None = None) -> dict[str, Column]:
    """R_score, F_score and M_score columns, their thresholds found in one pass."""
    rules = rules or rfm_rules(players, recency_col, frequency_col, monetary_col)
    return {"R_score": score_from_rule(rules[recency_col], recency_col, reverse=True),
            "F_score": score_from_rule(rules[frequency_col], frequency_col),
            "M_score": score_from_rule(rules[monetary_col], monetary_col)}


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """The first RFM rule that holds, as a segment name."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 4) & (m >= 3), "Loyal Customers")
            .when((r >= 4) & (f >= 2) & (m >= 2), "Potential Loyalists")
            .when((r == 5) & (f == 1) & (m == 1), "New Customers")
            .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
            .when((r <= 2) & (f <= 2) & (m <= 2), "Hibernating")
            .otherwise("Others"))


def value_segment_column(values: DataFrame, column: str = "net_revenue") -> Column:
    """Value segment label from quartile bins of ``column``."""
    rule = quantile_rule(values, column, VALUE_BINS)
    b = rule.bin_column(F.col(column))
    if b is None:
        return F.lit(VALUE_FALLBACK)
    return F.element_at(F.array(*[F.lit(x) for x in VALUE_LABELS]), b)


def with_rfm(players: DataFrame, recency_col: str = "days_since_last_play",
             frequency_col: str = "num_plays", monetary_col: str = "net_revenue") -> DataFrame:
    """Add R_score, F_score, M_score and RFM_Segment to a per-player table.

    ``players`` is read several times while thresholds are worked out, so
    pass a materialised table.
    """
    out = players.withColumns(rfm_scores(players, recency_col, frequency_col, monetary_col))
    return out.withColumn("RFM_Segment", rfm_segment(F.col("R_score"), F.col("F_score"), F.col("M_score")))
