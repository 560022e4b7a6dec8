"""The list of players to win back, and the model of account closures. Ids and amounts are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from playerpulse.operators.contacts import numbered, retention_contact_list
from playerpulse.plans import batch, closure_model
from tests.conftest import data_root


def test_rows_are_numbered_across_many_ranges(spark):
    values = random.Random(3).sample(range(100_000), 5000)
    table = spark.createDataFrame([(v, v % 7) for v in values], "v int, w int").repartition(5)
    got = {r["v"]: r["rank"] for r in numbered(table, [F.desc("w"), F.asc("v")]).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values, key=lambda v: (-(v % 7), v)))}
    assert numbered(table.limit(0), [F.asc("v")]).count() == 0


def test_whoever_asked_to_close_is_not_contacted(spark):
    when = dt.datetime(2025, 5, 1)
    scored = spark.createDataFrame([("a", 1, 0.6, when, 5), ("b", 1, 0.9, when, -3), ("c", 1, 0.7, when, 5), ("d", 0, 0.2, when, 99), ("e", 1, 0.8, when, 50)],
                                   "player_id string, prediction int, prediction_proba double, last_play_date timestamp_ntz, net_revenue int")
    scored = scored.withColumns({"most_played_game": F.lit("G"), "most_used_channel": F.lit("WEB")})
    closures = spark.createDataFrame([(" e\t", None), ("x", when)], "player_id string, closed_at timestamp_ntz")
    assert [(r["rank"], r["player_id"]) for r in retention_contact_list(scored, closures).orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_closure_risk_finds_later_closures_without_looking_ahead(spark, sf001, tmp_path):
    plays, wallet = batch.plays_from(spark, sf001), batch.wallet_from(spark, sf001)
    closures = spark.read.parquet(os.path.join(sf001, "account_closures.parquet"))
    risks = closure_model.closure_risk(spark, plays, wallet, closures, str(tmp_path / "model"))
    rows = {r["player_id"]: r for r in risks.collect()}
    scores = spark.createDataFrame([(float(r["closed"]), r["closure_risk"]) for r in rows.values()], "label double, rawPrediction double")
    assert BinaryClassificationEvaluator().evaluate(scores) >= 0.55

    # Only the latest play is kept of the last four weeks, and all closures in them are taken back.
    latest = plays.agg(F.max("timestamp")).first()[0]
    start = F.lit(latest - closure_model.HORIZON)
    earlier = plays.where((F.col("timestamp") < start) | (F.col("timestamp") == F.lit(latest)))
    again = closure_model.closure_risk(spark, earlier, wallet.where(F.col("timestamp") < start), closures.where(F.col("closed_at") < start), str(tmp_path / "again"))
    changed = {r["player_id"]: r["closure_risk"] for r in again.collect()}
    assert changed == pytest.approx({p: r["closure_risk"] for p, r in rows.items()}, abs=1e-6)


def test_a_table_without_early_plays_is_refused(spark, sf001, tmp_path):
    closures = spark.read.parquet(os.path.join(data_root(), "sf0.01", "account_closures.parquet"))
    none = batch.plays_from(spark, sf001).limit(0)
    with pytest.raises(ValueError, match="eight weeks"):
        closure_model.closure_risk(spark, none, batch.wallet_from(spark, sf001), closures, str(tmp_path / "model"))
