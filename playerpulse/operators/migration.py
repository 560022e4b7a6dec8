"""How players move between RFM segments from one month to the next.

Plays are read once and folded to one row per player and month. Running sums
over a player's months give their state as each month begins, so no snapshot
reads the plays again and a busy account is never more than one row a month. The
score bins of all snapshots are found together, as groups of one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.timefn import whole_days
from playerpulse.operators.binning import join_groups, ranked_values, rule_columns, rule_ranks
from playerpulse.operators.segments import SCORE_BINS, SCORE_FALLBACK, rfm_segment
from playerpulse.session import materialize

METRICS = ("days_since_last_play", "num_plays", "net_revenue")


def monthly_states(plays: DataFrame) -> DataFrame:
    """snapshot, player_id and the RFM inputs of every player with a play before that first day of a month.

    Snapshots lie after the earliest play and not after the latest; days idle are
    counted to the latest play before the snapshot, of any player or none.
    """
    months = materialize(plays.groupBy("player_id", F.trunc("timestamp", "month").alias("month")).agg(
        F.max("timestamp").alias("last_play"), F.count(F.lit(1)).alias("plays"), (F.sum("stake") - F.sum("prize")).alias("net")))
    latest = months.agg(F.max("month")).scalar()
    in_order = Window.partitionBy("player_id").orderBy("month")
    # A state holds from the next first of a month up to that of the player's next month with a play.
    until = F.coalesce(F.lead("month").over(in_order), latest)
    states = months.select(
        "player_id", "month", "last_play", F.sum("plays").over(in_order).alias("num_plays"),
        F.sum("net").over(in_order).cast("decimal(29,2)").alias("net_revenue"), until.alias("until")).where("until > month")
    states = materialize(states.withColumn("snapshot", F.explode(F.expr("sequence(add_months(month, 1), until, interval 1 month)")))
                         .select("snapshot", "player_id", "last_play", "num_plays", "net_revenue"))
    as_of = states.groupBy("snapshot").agg(F.max("last_play").alias("as_of"))
    return states.where("player_id IS NOT NULL").join(as_of, "snapshot").select(
        "snapshot", "player_id", whole_days("last_play", "as_of").alias("days_since_last_play"), "num_plays", "net_revenue")


def monthly_segments(plays: DataFrame) -> DataFrame:
    """snapshot, player_id and RFM_Segment, with score bins taken anew at every snapshot."""
    states = materialize(monthly_states(plays))
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(38,2)").alias("value")) for m in METRICS])
    ranked = ranked_values(states.select("snapshot", F.inline(cells)), ["snapshot", "metric"], "value", lambda n: rule_ranks(n, SCORE_BINS))
    k, thresholds = rule_columns(F.col("n"), F.col("ranked"), SCORE_BINS)
    rules = ranked.select("snapshot", "metric", F.struct(k.alias("k"), thresholds.alias("above")).alias("rule")).groupBy("snapshot").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("rule"))).alias(f"{m}_rule") for m in METRICS])

    def score(metric: str, reverse: bool = False) -> Column:
        rule = F.col(f"{metric}_rule")
        bin_number = 1 + F.size(F.filter(rule["above"], lambda t: t < F.col(metric)))
        return F.when(rule["above"].isNull(), SCORE_FALLBACK).otherwise(rule["k"] + 1 - bin_number if reverse else bin_number)

    # One row per month, however long the plays go back.
    scored = join_groups(states, rules, ["snapshot"], small=True).select(
        "snapshot", "player_id", score(METRICS[0], reverse=True).alias("r"), score(METRICS[1]).alias("f"), score(METRICS[2]).alias("m"))
    return scored.select("snapshot", "player_id", rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("RFM_Segment"))


def rfm_segment_migration(plays: DataFrame) -> DataFrame:
    """Players per snapshot, segment at the snapshot before (null for new players) and segment now, with their share of the former."""
    # A player once seen is in every later snapshot, so the row before is the snapshot before.
    before = F.lag("RFM_Segment").over(Window.partitionBy("player_id").orderBy("snapshot"))
    moves = monthly_segments(plays).select("snapshot", before.alias("from_segment"), F.col("RFM_Segment").alias("to_segment"))
    counts = moves.groupBy("snapshot", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("players"))
    return counts.withColumn("share_pct", 100 * F.col("players") / F.sum("players").over(Window.partitionBy("snapshot", "from_segment")))
