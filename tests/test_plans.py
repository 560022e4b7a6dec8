"""Physical plans: pushdown, pruning, no Python in table jobs, no cross joins."""

from __future__ import annotations

import os

import pytest

from playerpulse.plans import batch
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("job", [
    batch.run_player_activity, batch.run_most_played_game, batch.run_recency_churn, batch.run_kpi_totals,
    batch.run_game_summary, batch.run_hour_channel_matrix, batch.run_wallet_pivot,
    batch.run_plays_after_first_win, batch.run_churned_player_value,
])
def test_table_jobs_stay_in_the_jvm(spark, folder, job):
    plan = _plan(job(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    for cross in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert cross not in plan


def test_clean_plays_scan_is_pruned_and_filtered(spark, folder):
    plan = _plan(batch.run_player_activity(spark, folder))
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(stake)" in plan
    assert "ReadSchema: struct<event_time:timestamp_ntz,player_id:string,stake" in plan
    assert "game:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_feature_summary_shuffles_preaggregated_cells(spark, folder):
    from playerpulse.operators.activity import player_summary
    plan = _plan(player_summary(batch.plays_from(spark, folder)))
    assert "HashAggregate" in plan and "partial_count" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_player_summary_is_one_pass(spark, folder):
    from playerpulse.operators.activity import player_summary
    plan = _plan(player_summary(batch.plays_from(spark, folder)))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
