"""Churn model: training on cutoff features, saving, loading and scoring.

Training avoids label leakage: features are computed only from plays and
wallet rows at or before a cutoff ``C`` (default: latest play minus 14
days), with recency measured to ``C``, while the label is the churn flag
over all plays. Players are split into training and held-out sets by a
fixed hash of the player id, so a refit never moves a player between sets.

The model is an MLlib pipeline (vector assembler + random forest) fitted
with Spark's distributed tree learner and saved to a shared folder; its
feature names are the assembler's input columns, in order.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.functions.text import quoted
from playerpulse.operators.recency import active_players
from playerpulse.operators.wallet import pivot_columns, wallet_actions
from playerpulse.plans.features import player_base
from playerpulse.session import join_path, materialize
from playerpulse.sources.versions import commit_version, latest_version, new_version

log = logging.getLogger(__name__)

# Days between the training cutoff and the latest play.
CUTOFF_DAYS = 14
# Percent of players (by id hash) used for training; the rest are held out.
TRAIN_PERCENT = 80
MODEL_SEED = 42

# Numeric feature columns the model is trained on, before wallet columns.
BASE_FEATURES = [
    "total_days_active", "num_plays", "total_stake", "total_prize", "avg_stake", "avg_prize",
    "distinct_games_played", "most_played_game_count", "channel_count",
    "days_since_last_play", "Tenure_Days", "net_revenue", "loss_ratio", "win_loss_ratio",
    "net_revenue_per_play", "ltv", "reactivated",
]


def model_features(actions: list[str]) -> list[str]:
    return BASE_FEATURES + pivot_columns(actions)


def is_training_player(player_id: Column) -> Column:
    """Fixed split by a hash of the player id: about TRAIN_PERCENT% train."""
    return F.pmod(F.xxhash64(player_id), F.lit(100)) < TRAIN_PERCENT


def feature_values(df: DataFrame, names: list[str]) -> tuple[list[Column], list[str]]:
    """One double expression per model feature, and the names missing from ``df``.

    A feature missing from ``df``, a null, NaN or text that is not a number
    counts as 0; booleans count as 0 and 1; times as epoch microseconds.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n in names if n not in types]
    values = []
    for n in names:
        if n not in types:
            values.append(F.lit(0.0))
            continue
        c, t = F.col(quoted(n)), types[n]
        if isinstance(t, T.BooleanType):
            v = c.cast("int").cast("double")
        elif isinstance(t, T.StringType):
            v = c.try_cast("double")
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            v = F.unix_micros(c.cast("timestamp")).cast("double")
        else:
            v = c.cast("double")
        values.append(F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0)))
    if missing:
        log.warning("model features missing from the table, filled with 0: %s", ", ".join(missing))
    return values, missing


def align_features(df: DataFrame, names: list[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with each model feature replaced by its aligned double value."""
    values, missing = feature_values(df, names)
    return df.withColumns(dict(zip(names, values))), missing


def cutoff_training_set(plays: DataFrame, wallet: DataFrame, cutoff: datetime.datetime | None = None,
                        actions: list[str] | None = None) -> DataFrame:
    """Features as of the cutoff for players with a play by then, plus the later label.

    The cutoff defaults to the latest play minus CUTOFF_DAYS. Both times are
    literals, so the time filters reach the scans.
    """
    actions = list(actions) if actions is not None else wallet_actions(wallet)
    latest = plays.agg(F.max("timestamp")).first()[0]
    if cutoff is None and latest is not None:
        cutoff = latest - datetime.timedelta(days=CUTOFF_DAYS)
    c = F.lit(cutoff).cast("timestamp_ntz")
    early_plays = plays.where(F.col("timestamp") <= c)
    early_wallet = wallet.where(F.col("timestamp") <= c)
    feats = player_base(early_plays, early_wallet, actions, as_of=c)
    active = active_players(plays, latest).withColumn("label", F.lit(0))
    return feats.join(active, "player_id", "left").withColumn("label", F.coalesce("label", F.lit(1)))


def fit_churn_model(training: DataFrame, names: list[str]) -> PipelineModel:
    """Fit the assembler + random forest pipeline on rows with a ``label`` column."""
    assembler = VectorAssembler(inputCols=[quoted(n) if "." in n else n for n in names], outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=8,
                                    minInstancesPerNode=5, seed=MODEL_SEED)
    return Pipeline(stages=[assembler, forest]).fit(training)


def feature_names(model: PipelineModel) -> list[str]:
    """The model's feature names, in the order it was trained on."""
    return [n[1:-1].replace("``", "`") if n.startswith("`") else n for n in model.stages[0].getInputCols()]


def score(df: DataFrame, model: PipelineModel) -> tuple[DataFrame, list[str]]:
    """Append ``prediction`` (1 = churn) and ``prediction_proba`` (class-1 probability).

    The model reads aligned copies of its features, so the table's own
    columns are returned unchanged. ``prediction`` is 1 exactly when the
    probability is above 0.5. Also returns the feature names that were
    missing and filled with 0.
    """
    names = feature_names(model)
    base = df.drop("prediction", "prediction_proba")
    values, missing = feature_values(base, names)
    slots = [f"__feature_{i}" for i in range(len(names))]
    staged = base.select("*", *[v.alias(s) for v, s in zip(values, slots)])
    vectors = VectorAssembler(inputCols=slots, outputCol="__features", handleInvalid="keep").transform(staged)
    forest = model.stages[-1]
    scored = forest.transform(vectors, {forest.featuresCol: "__features",
                                        forest.rawPredictionCol: "__raw",
                                        forest.probabilityCol: "__probability",
                                        forest.predictionCol: "__prediction"})
    # A model that saw no churned player has no class 1.
    proba = F.coalesce(F.get(vector_to_array(F.col("__probability")), F.lit(1)), F.lit(0.0))
    own = [quoted(c) for c in base.columns]
    out = scored.select(*own, proba.alias("prediction_proba"))
    out = out.withColumn("prediction", (F.col("prediction_proba") > 0.5).cast("int"))
    return out.select(*own, "prediction", "prediction_proba"), missing


def train_churn_model(spark: SparkSession, plays: DataFrame, wallet: DataFrame, model_path: str,
                      cutoff: datetime.datetime | None = None) -> DataFrame:
    """Fit on cutoff features, save the model, and score the held-out players.

    Returns one row per held-out player: player_id, churned (the label),
    prediction and prediction_proba.
    """
    actions = wallet_actions(wallet)
    names = model_features(actions)
    # Without the favourite channel and other columns that the model does not read, Spark leaves out the work behind them.
    data = materialize(cutoff_training_set(plays, wallet, cutoff, actions).select("player_id", "label", *map(quoted, names)))
    aligned, _ = align_features(data, names)
    train = aligned.where(is_training_player(F.col("player_id")))
    model = fit_churn_model(train, names)
    folder = new_version(model_path)
    model.write().save(folder)
    commit_version(spark, model_path, folder)
    held = data.where(~is_training_player(F.col("player_id")))
    scored, _ = score(held, PipelineModel.load(folder))
    return scored.select("player_id", F.col("label").cast("int").alias("churned"), "prediction", "prediction_proba")


def load_model(spark: SparkSession, model_path: str) -> PipelineModel | None:
    """The newest saved version of the model at ``model_path``, or None."""
    folder = latest_version(spark, model_path)
    return None if folder is None else PipelineModel.load(folder)


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Model features with their importance, least important first (rank 1)."""
    names = feature_names(model)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    ordered = sorted(zip(names, imp), key=lambda x: (x[1], x[0]))
    rows = [(n, float(v), i + 1) for i, (n, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def model_path_for(root: str, name: str = "churn_model") -> str:
    return join_path(root, "models", name)
