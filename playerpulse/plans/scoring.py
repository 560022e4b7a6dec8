"""Jobs that train, load and apply the churn model, and the reports on its scores.

Models and staged tables live below the shared checkpoint folder, keyed by
the data folder they were built from, so a scoring job finds the model the
training job saved for the same data.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.text import clean_player_id
from playerpulse.operators import reports
from playerpulse.operators.contacts import retention_contact_list
from playerpulse.operators.paging import prediction_page
from playerpulse.plans import closure_model, model as churn_model
from playerpulse.plans.batch import plays_from, wallet_from
from playerpulse.plans.features import player_features
from playerpulse.session import checkpoint_root, join_path
from playerpulse.sources.sinks import export_csv, read_exported_csv, stage_table
from playerpulse.sources.tables import account_closures, player_profiles

log = logging.getLogger(__name__)

# Columns of the predict-and-export result; the export itself has them all.
EXPORT_CHECK_COLUMNS = ["player_id", "num_plays", "churned", "RFM_Segment", "prediction", "prediction_proba"]


def data_home(spark: SparkSession, folder: str) -> str:
    """Working folder for jobs over the tables in ``folder``."""
    key = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return join_path(checkpoint_root(spark), "playerpulse", "data", key)


def model_path(spark: SparkSession, folder: str) -> str:
    return join_path(data_home(spark, folder), "models", "churn_model")


def run_train_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the churn model on cutoff features, save it, and score held-out players."""
    plays, wallet = plays_from(spark, folder), wallet_from(spark, folder)
    held = churn_model.train_churn_model(spark, plays, wallet, model_path(spark, folder))
    return stage_table(held, join_path(data_home(spark, folder), "held_out_scores"))


def load_or_train(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved model for ``folder``, training it first when none is saved yet."""
    path = model_path(spark, folder)
    saved = churn_model.load_model(spark, path)
    if saved is None:
        log.info("no saved churn model at %s; training one", path)
        run_train_churn_model(spark, folder)
        saved = churn_model.load_model(spark, path)
    return saved


def scored_players(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table over all plays and wallet rows, scored and written as a table."""
    model = load_or_train(spark, folder)
    home = data_home(spark, folder)
    feats = stage_table(player_features(plays_from(spark, folder), wallet_from(spark, folder)),
                        join_path(home, "player_features"))
    scored, missing = churn_model.score(feats, model)
    if missing:
        log.warning("scored with zero-filled features: %s", ", ".join(missing))
    return stage_table(scored, join_path(home, "scored_players"))


def run_score_players(spark: SparkSession, folder: str) -> DataFrame:
    """Score every player's current features with the saved model."""
    return scored_players(spark, folder).select("player_id", "prediction", "prediction_proba")


def run_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model's features with their importance, least important first."""
    return churn_model.feature_importance(spark, load_or_train(spark, folder))


def run_score_profile_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Score a profile export with a foreign schema, zero-filling missing model features.

    Each model feature is read from the profile column of the same name;
    ``missing_features`` lists the features no column provides.
    """
    model = load_or_train(spark, folder)
    profiles = player_profiles(spark, folder).withColumn("player_id", clean_player_id("player_id"))
    scored, missing = churn_model.score(profiles, model)
    missing_arr = F.array(*[F.lit(n) for n in sorted(missing)]).cast("array<string>")
    return scored.select("player_id", "prediction", "prediction_proba", missing_arr.alias("missing_features"))


def run_predict_and_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, build features, score with the saved model, store and export as CSV.

    Writes the plays, wallet, feature and scored tables and a CSV export of
    every scored row and column; returns the export read back.
    """
    home = data_home(spark, folder)
    model = load_or_train(spark, folder)
    plays = stage_table(plays_from(spark, folder), join_path(home, "plays"))
    wallet = stage_table(wallet_from(spark, folder), join_path(home, "wallet"))
    feats = stage_table(player_features(plays, wallet), join_path(home, "player_features"))
    scored, _ = churn_model.score(feats, model)
    scored = stage_table(scored, join_path(home, "scored_players"))
    folder = export_csv(scored, join_path(home, "exports", "churn_predictions"))
    return read_exported_csv(spark, folder, scored.schema).select(*EXPORT_CHECK_COLUMNS)


def write_churn_reports(spark: SparkSession, scored: DataFrame, out_dir: str,
                        model: PipelineModel | None = None) -> DataFrame:
    """Write all eleven churn reports under ``out_dir``; returns (report, rows).

    Reports whose input columns are missing from ``scored`` are skipped and
    logged; the feature importance report needs the model.
    """
    builders = {
        "churn_distribution": (reports.churn_distribution, {"prediction"}),
        "top_game_by_churn": (reports.top_game_by_churn, {"prediction", "most_played_game"}),
        "stake_vs_prize": (reports.stake_vs_prize, {"prediction", "total_stake", "total_prize"}),
        "recency_histogram": (reports.recency_histogram, {"prediction", "days_since_last_play"}),
        "tenure_box": (reports.tenure_box, {"prediction", "Tenure_Days"}),
        "net_revenue_box": (reports.net_revenue_box, {"prediction", "net_revenue"}),
        "value_segment_box": (reports.value_segment_box, {"prediction", "net_revenue"}),
        "weekly_churn_rate": (reports.weekly_churn_rate, {"prediction", "last_play_date"}),
        "reactivation_counts": (reports.reactivation_counts, {"reactivated"}),
        "rfm_churn_rate": (reports.rfm_churn_rate, {"prediction", "RFM_Segment"}),
    }
    written = []
    for name, (build, needs) in builders.items():
        absent = needs - set(scored.columns)
        if absent:
            log.warning("skipping report %s: missing columns %s", name, ", ".join(sorted(absent)))
            continue
        table = stage_table(build(scored), join_path(out_dir, name))
        written.append((name, table.count()))
    if model is not None:
        table = stage_table(churn_model.feature_importance(spark, model), join_path(out_dir, "feature_importance"))
        written.append(("feature_importance", table.count()))
    return spark.createDataFrame(written, "report string, rows long")


def run_churn_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """From the scored player table to all eleven churn reports, written as tables."""
    scored = scored_players(spark, folder)
    return write_churn_reports(spark, scored, join_path(data_home(spark, folder), "reports"),
                               load_or_train(spark, folder))


def run_prediction_page(spark: SparkSession, folder: str) -> DataFrame:
    """First review page: players predicted to churn, most likely first."""
    scored = scored_players(spark, folder)
    return prediction_page(scored, where=F.col("prediction") == 1, order_by=[F.desc("prediction_proba")])


def run_retention_contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """Score every player, then list and export those worth winning back, most valuable first."""
    contacts = retention_contact_list(scored_players(spark, folder), account_closures(spark, folder))
    exported = export_csv(contacts, join_path(data_home(spark, folder), "exports", "retention_contacts"))
    return read_exported_csv(spark, exported, contacts.schema)


def run_closure_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from real closures who will close their account, save the model and test it on a later period."""
    risks = closure_model.closure_risk(spark, plays_from(spark, folder), wallet_from(spark, folder), account_closures(spark, folder),
                                       join_path(data_home(spark, folder), "models", "closure_model"))
    return stage_table(risks, join_path(data_home(spark, folder), "closure_risks"))
