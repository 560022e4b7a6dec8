"""Consistency properties: results do not depend on partitioning, and totals reconcile."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playerpulse.operators import activity, kpis, recency
from playerpulse.plans import batch
from tests.conftest import data_root


@pytest.fixture(scope="module")
def plays(spark):
    return batch.plays_from(spark, os.path.join(data_root(), "odd")).cache()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_summary_does_not_depend_on_partitioning(plays):
    one = activity.player_summary(plays.repartition(1))
    many = activity.player_summary(plays.repartition(7, "game"))
    assert _rows(one) == _rows(many)


def test_summary_agrees_with_single_purpose_aggregates(plays):
    s = activity.player_summary(plays)
    top = activity.most_played_game(plays)
    joined = s.join(top, "player_id").where(
        (s.most_played_game != top.most_played_game) | (s.most_played_game_count != top.most_played_game_count))
    assert joined.count() == 0
    days = activity.player_activity(plays).select("player_id", "total_days_active")
    assert _rows(s.select("player_id", "total_days_active")) == _rows(days)
    react = activity.reactivation_flag(plays)
    assert _rows(s.select("player_id", "reactivated")) == _rows(react)


def test_reactivation_agrees_with_plays_after_first_win(plays):
    flags = {r["player_id"]: r["reactivated"] for r in activity.reactivation_flag(plays).collect()}
    after = {r["player_id"] for r in activity.plays_after_first_win(plays).collect()}
    assert {p for p, f in flags.items() if f} == after


def test_totals_reconcile(plays):
    spend = activity.player_spend(plays).agg(F.sum("num_plays"), F.sum("total_stake")).first()
    unknown = plays.where(F.col("player_id").isNull()).agg(F.count(F.lit(1)), F.sum("stake")).first()
    games = kpis.game_summary(plays).agg(F.sum("num_plays"), F.sum("total_stake")).first()
    daily = kpis.daily_stake_prize(plays).agg(F.sum("total_stake")).first()
    assert spend[0] + unknown[0] == games[0]
    assert spend[1] + (unknown[1] or 0) == games[1] == daily[0]
    share = kpis.channel_share(plays).agg(F.sum("share")).first()[0]
    assert share == pytest.approx(1.0)


def test_churn_label_follows_days_idle(plays):
    rows = recency.recency_churn(plays).collect()
    assert all(r["churned"] == (1 if r["days_since_last_play"] > 7 else 0) for r in rows)
    assert min(r["days_since_last_play"] for r in rows) >= 0


def test_exact_deciles_match_brute_force(plays):
    import numpy as np
    from playerpulse.operators.boxplots import exact_quantiles
    players = activity.player_summary(plays).select(
        "most_used_channel", (F.col("total_stake") - F.col("total_prize")).cast("double").alias("v"))
    fractions = [i / 10 for i in range(1, 10)]
    got = {(r["most_used_channel"], r["fraction"]): r["value"]
           for r in exact_quantiles(players, ["most_used_channel"], "v", fractions).collect()}
    groups = {}
    for r in players.collect():
        groups.setdefault(r["most_used_channel"], []).append(r["v"])
    for ch, vs in groups.items():
        for p in fractions:
            assert got[(ch, p)] == pytest.approx(float(np.quantile(sorted(vs), p)), rel=1e-12, abs=1e-9)
