"""Batch jobs over the export tables in a folder.

Each job takes a session and the folder holding the export tables, reads
only what it needs and returns a lazy DataFrame. Jobs that stage tables
write them below the shared checkpoint folder (``spark.checkpoint.dir``),
replacing the previous copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators import (
    activity, balances, bonuses, cohorts, draws as draw_ops, kpis, lapses, migration, recency, restatements, rolling, snapshots, survival,
    wallet as wallet_ops,
)
from playerpulse.operators.cleaning import clean_plays, clean_wallet
from playerpulse.plans import features
from playerpulse.operators.boxplots import exact_quantiles
from playerpulse.session import checkpoint_root, join_path, materialize
from playerpulse.sources.sinks import stage_table
from playerpulse.sources.tables import account_closures, draws, game_tickets, wallet_txns


def tables_dir(spark: SparkSession) -> str:
    """Where staged tables live: ``<checkpoint dir>/playerpulse/tables``."""
    return join_path(checkpoint_root(spark), "playerpulse", "tables")


def plays_from(spark: SparkSession, folder: str) -> DataFrame:
    return clean_plays(game_tickets(spark, folder))


def wallet_from(spark: SparkSession, folder: str) -> DataFrame:
    return clean_wallet(wallet_txns(spark, folder))


def run_clean_game_tickets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean exported tickets and write the plays table, replacing the previous one."""
    return stage_table(plays_from(spark, folder), join_path(out_dir or tables_dir(spark), "plays"))


def run_clean_wallet_txns(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean exported wallet transactions and write the wallet table."""
    return stage_table(wallet_from(spark, folder), join_path(out_dir or tables_dir(spark), "wallet"))


def run_player_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.player_activity(plays_from(spark, folder))


def run_player_spend(spark: SparkSession, folder: str) -> DataFrame:
    return activity.player_spend(plays_from(spark, folder))


def run_player_variety(spark: SparkSession, folder: str) -> DataFrame:
    return activity.player_variety(plays_from(spark, folder))


def run_most_played_game(spark: SparkSession, folder: str) -> DataFrame:
    return activity.most_played_game(plays_from(spark, folder))


def run_most_used_channel(spark: SparkSession, folder: str) -> DataFrame:
    return activity.most_used_channel(plays_from(spark, folder))


def run_first_win(spark: SparkSession, folder: str) -> DataFrame:
    return activity.first_win(plays_from(spark, folder))


def run_plays_after_first_win(spark: SparkSession, folder: str) -> DataFrame:
    return activity.plays_after_first_win(plays_from(spark, folder))


def run_reactivation_flag(spark: SparkSession, folder: str) -> DataFrame:
    return activity.reactivation_flag(plays_from(spark, folder))


def run_recency_churn(spark: SparkSession, folder: str) -> DataFrame:
    return recency.recency_churn(plays_from(spark, folder))


def run_tenure_days(spark: SparkSession, folder: str) -> DataFrame:
    return recency.tenure_days(plays_from(spark, folder))


def run_revenue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return recency.revenue_metrics(plays_from(spark, folder))


def run_churn_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    return recency.churn_likelihood(plays_from(spark, folder))


def run_monetary_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    return recency.monetary_adjusted(plays_from(spark, folder))


def run_churned_player_value(spark: SparkSession, folder: str) -> DataFrame:
    return recency.churned_player_value(plays_from(spark, folder))


def run_recency_score(spark: SparkSession, folder: str) -> DataFrame:
    return features.recency_score(plays_from(spark, folder))


def run_frequency_score(spark: SparkSession, folder: str) -> DataFrame:
    return features.frequency_score(plays_from(spark, folder))


def run_monetary_score(spark: SparkSession, folder: str) -> DataFrame:
    return features.monetary_score(plays_from(spark, folder))


def run_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return features.rfm_segments(plays_from(spark, folder))


def run_value_segment(spark: SparkSession, folder: str) -> DataFrame:
    return features.value_segment(plays_from(spark, folder))


def run_wallet_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return wallet_ops.wallet_pivot(wallet_from(spark, folder))


def run_player_wallet_totals(spark: SparkSession, folder: str) -> DataFrame:
    return wallet_ops.player_wallet_totals(plays_from(spark, folder), wallet_from(spark, folder))


def run_player_features(spark: SparkSession, folder: str) -> DataFrame:
    """The full per-player feature table over all plays and wallet rows."""
    return features.player_features(plays_from(spark, folder), wallet_from(spark, folder))


def run_kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_totals(plays_from(spark, folder), wallet_from(spark, folder))


def run_game_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.game_distribution(plays_from(spark, folder))


def run_wallet_amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.wallet_amount_histogram(wallet_from(spark, folder))


def run_daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_active_players(plays_from(spark, folder))


def run_wallet_by_action_channel(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.wallet_by_action_channel(wallet_from(spark, folder))


def run_game_summary(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.game_summary(plays_from(spark, folder))


def run_daily_stake_prize(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_stake_prize(plays_from(spark, folder))


def run_hour_channel_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.hour_channel_matrix(plays_from(spark, folder))


def run_channel_share(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.channel_share(plays_from(spark, folder))


def run_top_games_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_games_by_revenue(plays_from(spark, folder))


def run_top_games_by_plays(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_games_by_plays(plays_from(spark, folder))


def run_preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.preview_rows(plays_from(spark, folder))


def run_approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.approx_distinct_players(plays_from(spark, folder))


def run_approx_daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.approx_daily_active_players(plays_from(spark, folder))


def run_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.retention_cohorts(plays_from(spark, folder))


DECILES = [i / 10 for i in range(1, 10)]


def run_player_value_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue deciles of players, per the access channel each player uses most."""
    plays = plays_from(spark, folder)
    players = materialize(activity.player_summary(plays).select(
        "most_used_channel", (F.col("total_stake") - F.col("total_prize")).alias("net_revenue")))
    return exact_quantiles(players, ["most_used_channel"], "net_revenue", DECILES).withColumnRenamed(
        "value", "net_revenue")


def run_rfm_segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Players moving between RFM segments, month by month."""
    return migration.rfm_segment_migration(plays_from(spark, folder))


def run_draw_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, prizes and payout ratio of every draw."""
    return draw_ops.draw_payouts(plays_from(spark, folder), draws(spark, folder))


def run_player_lapses(spark: SparkSession, folder: str) -> DataFrame:
    """Every time a player stayed away for over a week."""
    return lapses.player_lapses(plays_from(spark, folder))


def run_churn_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-day churn rule against real account closures, Monday by Monday."""
    return lapses.churn_rule_backtest(plays_from(spark, folder), account_closures(spark, folder))


def run_rolling_active_players(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one summary of players per date, then estimate the active players of each date, week and four weeks from them."""
    summaries = stage_table(rolling.daily_summaries(plays_from(spark, folder)), join_path(out_dir or tables_dir(spark), "daily_players"))
    return rolling.rolling_active_players(summaries)


def run_preview_wallet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.preview_wallet_rows(wallet_from(spark, folder))


def run_player_balances(spark: SparkSession, folder: str) -> DataFrame:
    """When each player's recorded money no longer covered their play."""
    return balances.player_balances(plays_from(spark, folder), wallet_from(spark, folder))


def run_bonus_response(spark: SparkSession, folder: str) -> DataFrame:
    """Play before and after bonuses, by week and kind of player."""
    return bonuses.bonus_response(plays_from(spark, folder), wallet_from(spark, folder))


def run_account_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of accounts still open after so many days, per access channel."""
    return survival.account_survival(plays_from(spark, folder), account_closures(spark, folder))


def run_kpi_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures as they stood after each date of arrival."""
    return restatements.kpi_restatements(clean_plays(game_tickets(spark, folder), "ingested_at"))


def run_player_history_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Player features on every Monday, with a later churn label."""
    return snapshots.player_history_snapshots(plays_from(spark, folder), wallet_from(spark, folder))
