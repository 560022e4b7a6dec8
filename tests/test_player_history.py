"""Draws, lapses, closures and rolling counts on plays made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from playerpulse.operators import draws, lapses, rolling
from playerpulse.plans import batch
from tests.conftest import data_root

START = dt.datetime(2025, 3, 3)  # a Monday


def _plays(spark, rows):
    """(hours after START, player, game) rows as plays that cost 2 and won 1."""
    return spark.createDataFrame([(START + dt.timedelta(hours=h), p, Decimal(2), Decimal(1), g) for h, p, g in rows],
                                 "timestamp timestamp_ntz, player_id string, stake decimal(18,2), prize decimal(18,2), game string")


def test_plays_take_the_next_draw_of_their_game(spark):
    at = lambda h: START + dt.timedelta(hours=h)
    table = spark.createDataFrame([(1, "a ", at(5)), (2, "A", at(5)), (3, "A", at(50.5)), (4, "B", None), (5, None, at(9)), (6, "C", at(1))],
                                  "draw_id long, game string, sales_close_at timestamp_ntz")
    plays = _plays(spark, [(0, "p", "A"), (4.9, "p", "A"), (5, "q", "A"), (5.01, "q", "A"), (30, None, "A"), (50.5, "q", "A"), (50.6, "q", "A"),
                           (1, "q", "B"), (1, "q", "NAN")])
    found = {r["draw_id"]: (r["num_plays"], r["num_players"], r["payout_ratio"]) for r in draws.draw_payouts(plays, table).collect()}
    assert found == {1: (3, 2, 0.5), 2: (0, 0, 0.0), 3: (3, 1, 0.5), 4: (0, 0, 0.0), 5: (0, 0, 0.0), 6: (0, 0, 0.0), None: (3, 1, 0.5)}


def test_a_busy_hour_takes_time_in_proportion_to_its_plays(spark):
    plays = spark.range(200_000).select(
        (F.lit(START) + F.make_dt_interval(secs=F.col("id") / 100)).cast("timestamp_ntz").alias("timestamp"), F.col("id").cast("string").alias("player_id"),
        F.lit(2).cast("decimal(18,2)").alias("stake"), F.lit(1).cast("decimal(18,2)").alias("prize"), F.lit("A").alias("game"))
    table = spark.createDataFrame([(1, "A", START + dt.timedelta(hours=9))], "draw_id long, game string, sales_close_at timestamp_ntz")
    begun = time.monotonic()
    row, = draws.draw_payouts(plays, table).collect()
    assert (row["draw_id"], row["num_plays"], row["num_players"]) == (1, 200_000, 200_000)
    # Comparing each play with all later ones of its hour would take minutes.
    assert time.monotonic() - begun < 60


def test_a_very_active_player_is_folded_before_gaps_are_sought(spark):
    # Two plays an hour for ten days, then nothing for nine days, then one more play.
    busy = [(h / 2, "busy", "A") for h in range(480)] + [(239.5 + 24 * 9, "busy", "A")]
    row, = lapses.player_lapses(_plays(spark, busy)).collect()
    assert (row["days_away"], row["net_revenue_before"], row["plays_after"]) == (9, 480, 1)


def test_later_plays_never_change_who_was_flagged(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plays, closures = batch.plays_from(spark, folder), spark.read.parquet(f"{folder}/account_closures.parquet")
    cut = dt.datetime(2025, 5, 20)
    early = {r["as_of"]: r["flagged"] for r in lapses.churn_rule_backtest(plays.where(F.col("timestamp") < cut), closures).collect()}
    late = {r["as_of"]: r["flagged"] for r in lapses.churn_rule_backtest(plays, closures).collect()}
    assert early and early.items() <= late.items() and len(late) > len(early)


def test_rolling_counts_are_close_to_exact_ones(spark):
    plays = batch.plays_from(spark, os.path.join(data_root(), "sf0.01"))
    seen = {}
    for r in plays.select("player_id", F.to_date("timestamp").alias("d")).distinct().collect():
        seen.setdefault(r["d"], set()).add(r["player_id"])
    rows = rolling.rolling_active_players(rolling.daily_summaries(plays)).collect()
    assert {r["play_date"] for r in rows} == set(seen)
    for r in rows:
        for span in rolling.SPANS:
            days = [seen.get(r["play_date"] - dt.timedelta(days=i), set()) for i in range(span)]
            exact = len(set().union(*days) - {None})
            assert abs(r[f"active_{span}"] - exact) <= 0.05 * exact
    gap = rolling.rolling_active_players(rolling.daily_summaries(_plays(spark, [(0, "a", "A"), (24 * 9, None, "A")]))).collect()
    assert sorted(tuple(r)[1:] for r in gap) == [(0, 0, 1), (1, 1, 1)]
