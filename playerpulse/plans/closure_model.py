"""Which players will close their account within four weeks, learned from real closures.

The model learns from players as they stood eight weeks before the latest play
and is judged on them as they stood four weeks later, so no closure that it is
tested on, and nothing played since, could be known when it was fitted.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators.survival import closure_times
from playerpulse.plans.features import player_base
from playerpulse.sources.versions import commit_version, new_version

HORIZON = datetime.timedelta(days=28)
# Closures follow the last play by days or weeks, so the risk neither rises nor falls steadily with idle days.
IDLE_BANDS = [float("-inf"), 1.0, 3.0, 5.0, 8.0, 11.0, 15.0, 22.0, 29.0, 43.0, 64.0, float("inf")]
# Amounts and counts spread over several powers of ten; the model reads their logarithms.
SCALED = ["num_plays", "total_days_active", "total_stake", "total_prize", "distinct_games_played", "channel_count", "Tenure_Days",
          "total_amount_deposit", "txn_count_deposit", "total_amount_withdrawal", "txn_count_withdrawal"]


def candidates(plays: DataFrame, wallet: DataFrame, closures: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Players with a play and no closure before ``cutoff``: their features then, and ``closed`` for a closure in the four weeks after."""
    at = F.lit(cutoff).cast("timestamp_ntz")
    players = player_base(plays.where(F.col("timestamp") < at), wallet.where(F.col("timestamp") < at), ["deposit", "withdrawal"], as_of=at)
    ends = closure_times(closures).groupBy("player_id").agg(F.min("closed_at").alias("closed_at"))
    open_then = players.join(ends, "player_id", "left").where(F.col("closed_at").isNull() | (F.col("closed_at") >= at))
    closed = F.coalesce(F.col("closed_at") < F.lit(cutoff + HORIZON).cast("timestamp_ntz"), F.lit(False)).cast("int")
    logs = [(F.signum(F.col(c).cast("double")) * F.log1p(F.abs(F.col(c).cast("double")))).alias(c) for c in SCALED]
    return open_then.select("player_id", closed.alias("closed"), F.col("days_since_last_play").cast("double").alias("idle_days"), *logs)


def fit_closure_model(training: DataFrame) -> PipelineModel:
    """Logistic regression on bands of idle days and the logarithms of amounts and counts."""
    return Pipeline(stages=[
        Bucketizer(splits=IDLE_BANDS, inputCol="idle_days", outputCol="idle_band"),
        OneHotEncoder(inputCol="idle_band", outputCol="idle", handleInvalid="keep"),
        VectorAssembler(inputCols=["idle", *SCALED], outputCol="features"),
        LogisticRegression(labelCol="closed", featuresCol="features", regParam=0.01),
    ]).fit(training)


def closure_risk(spark: SparkSession, plays: DataFrame, wallet: DataFrame, closures: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the model, then score every open account as of four weeks before the latest play.

    Returns player_id, closed (what then happened) and closure_risk. Needs plays from over eight weeks.
    """
    latest = plays.agg(F.max("timestamp")).first()[0]
    training = None if latest is None else candidates(plays, wallet, closures, latest - 2 * HORIZON)
    if training is None or training.isEmpty():
        raise ValueError("no account has plays from over eight weeks before the latest play")
    folder = new_version(model_path)
    fit_closure_model(training).write().save(folder)
    commit_version(spark, model_path, folder)
    scored = PipelineModel.load(folder).transform(candidates(plays, wallet, closures, latest - HORIZON))
    return scored.select("player_id", "closed", vector_to_array("probability")[1].alias("closure_risk"))
