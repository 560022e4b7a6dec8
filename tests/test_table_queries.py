"""Table-level queries agree with their reference SQL run by DuckDB.

Each job is run over the sf0.01 tables and over the small dirty copy
("odd": nulls, repeated rows, repeated keys), and compared row by row,
ignoring order.
"""

from __future__ import annotations

import os

import pytest

from playerpulse.operators import (
    activity, balances, bonuses, cleaning, cohorts, draws, kpis, lapses, recency, restatements, snapshots, survival, wallet,
)
from playerpulse.plans import batch, features
from tests.conftest import assert_same_rows, data_root, duck_frame

CASES = [
    ("clean_game_tickets", batch.run_clean_game_tickets, cleaning.CLEAN_GAME_TICKETS_SQL),
    ("clean_wallet_txns", batch.run_clean_wallet_txns, cleaning.CLEAN_WALLET_TXNS_SQL),
    ("player_activity", batch.run_player_activity, activity.PLAYER_ACTIVITY_SQL),
    ("player_spend", batch.run_player_spend, activity.PLAYER_SPEND_SQL),
    ("player_variety", batch.run_player_variety, activity.PLAYER_VARIETY_SQL),
    ("most_played_game", batch.run_most_played_game, activity.MOST_PLAYED_GAME_SQL),
    ("most_used_channel", batch.run_most_used_channel, activity.MOST_USED_CHANNEL_SQL),
    ("first_win", batch.run_first_win, activity.FIRST_WIN_SQL),
    ("plays_after_first_win", batch.run_plays_after_first_win, activity.PLAYS_AFTER_FIRST_WIN_SQL),
    ("reactivation_flag", batch.run_reactivation_flag, activity.REACTIVATION_FLAG_SQL),
    ("recency_churn", batch.run_recency_churn, recency.RECENCY_CHURN_SQL),
    ("tenure_days", batch.run_tenure_days, recency.TENURE_DAYS_SQL),
    ("revenue_metrics", batch.run_revenue_metrics, recency.REVENUE_METRICS_SQL),
    ("churn_likelihood", batch.run_churn_likelihood, recency.CHURN_LIKELIHOOD_SQL),
    ("monetary_adjusted", batch.run_monetary_adjusted, recency.MONETARY_ADJUSTED_SQL),
    ("churned_player_value", batch.run_churned_player_value, recency.CHURNED_PLAYER_VALUE_SQL),
    ("recency_score", batch.run_recency_score, features.RECENCY_SCORE_SQL),
    ("frequency_score", batch.run_frequency_score, features.FREQUENCY_SCORE_SQL),
    ("monetary_score", batch.run_monetary_score, features.MONETARY_SCORE_SQL),
    ("rfm_segments", batch.run_rfm_segments, features.RFM_SEGMENTS_SQL),
    ("value_segment", batch.run_value_segment, features.VALUE_SEGMENT_SQL),
    ("wallet_pivot", batch.run_wallet_pivot, wallet.WALLET_PIVOT_SQL),
    ("player_wallet_totals", batch.run_player_wallet_totals, wallet.PLAYER_WALLET_TOTALS_SQL),
    ("kpi_totals", batch.run_kpi_totals, kpis.KPI_TOTALS_SQL),
    ("game_distribution", batch.run_game_distribution, kpis.GAME_DISTRIBUTION_SQL),
    ("wallet_amount_histogram", batch.run_wallet_amount_histogram, kpis.WALLET_AMOUNT_HISTOGRAM_SQL),
    ("daily_active_players", batch.run_daily_active_players, kpis.DAILY_ACTIVE_PLAYERS_SQL),
    ("wallet_by_action_channel", batch.run_wallet_by_action_channel, kpis.WALLET_BY_ACTION_CHANNEL_SQL),
    ("game_summary", batch.run_game_summary, kpis.GAME_SUMMARY_SQL),
    ("daily_stake_prize", batch.run_daily_stake_prize, kpis.DAILY_STAKE_PRIZE_SQL),
    ("hour_channel_matrix", batch.run_hour_channel_matrix, kpis.HOUR_CHANNEL_MATRIX_SQL),
    ("channel_share", batch.run_channel_share, kpis.CHANNEL_SHARE_SQL),
    ("top_games_by_revenue", batch.run_top_games_by_revenue, kpis.TOP_GAMES_BY_REVENUE_SQL),
    ("top_games_by_plays", batch.run_top_games_by_plays, kpis.TOP_GAMES_BY_PLAYS_SQL),
    ("preview_rows", batch.run_preview_rows, kpis.PREVIEW_ROWS_SQL),
    ("preview_wallet_rows", batch.run_preview_wallet_rows, kpis.PREVIEW_WALLET_ROWS_SQL),
    ("draw_payouts", batch.run_draw_payouts, draws.DRAW_PAYOUTS_SQL),
    ("player_lapses", batch.run_player_lapses, lapses.PLAYER_LAPSES_SQL),
    ("churn_rule_backtest", batch.run_churn_rule_backtest, lapses.CHURN_RULE_BACKTEST_SQL),
    ("retention_cohorts", batch.run_retention_cohorts, cohorts.RETENTION_COHORTS_SQL),
    ("player_balances", batch.run_player_balances, balances.PLAYER_BALANCES_SQL),
    ("bonus_response", batch.run_bonus_response, bonuses.BONUS_RESPONSE_SQL),
    ("account_survival", batch.run_account_survival, survival.ACCOUNT_SURVIVAL_SQL),
    ("kpi_restatements", batch.run_kpi_restatements, restatements.KPI_RESTATEMENTS_SQL),
    ("player_history_snapshots", batch.run_player_history_snapshots, snapshots.PLAYER_HISTORY_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, table_set, name, job, sql):
    folder = os.path.join(data_root(), table_set)
    assert_same_rows(job(spark, folder), duck_frame(folder, sql))
