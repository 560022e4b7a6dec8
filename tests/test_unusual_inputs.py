"""Many channels, many and oddly named wallet actions, one-class models, odd text. All values are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from playerpulse.operators.kpis import hour_channel_matrix
from playerpulse.operators.wallet import player_wallet_totals
from playerpulse.plans.features import player_features
from playerpulse.plans.model import feature_names, fit_churn_model, score
from playerpulse.session import read_if_written
from playerpulse.sources.sinks import export_csv, read_exported_csv

PLAYS = ("timestamp timestamp_ntz, player_id string, stake decimal(18,2), prize decimal(18,2), "
         "ticket_status string, access_channel string, game string")
WALLET = "timestamp timestamp_ntz, channel string, player_id string, amount decimal(18,2), action string"
NOON = dt.datetime(2025, 4, 1, 12)


def _play(player: str, channel: str = "WEB", at: dt.datetime = NOON):
    return at, player, Decimal(10), Decimal(0), "PLAYED", channel, "KENO"


def test_matrix_takes_any_number_of_channels(spark):
    rows = [_play("A", f"c{i:04d}") for i in range(1001)] + [_play("A", "Web", NOON.replace(hour=3))]
    found = {(r["hour"], r["access_channel"]): (r["plays"], r["column_order"]) for r in hour_channel_matrix(spark.createDataFrame(rows, PLAYS)).collect()}
    assert len(found) == 2 * 1002
    assert found[3, "Web"] == (1, 1) and found[12, "Web"] == (0, 1) and found[12, "c0000"] == (1, 2) and found[3, "c1000"] == (0, 1002)


def test_wallet_takes_any_number_of_actions(spark):
    wallet = spark.createDataFrame([(NOON, "Bank", "A", Decimal(i), f"a{i}") for i in range(201)], WALLET)
    row = player_wallet_totals(spark.createDataFrame([_play("A")], PLAYS), wallet).first()
    assert len(row) == 1 + 2 * 201 and row["total_amount_a200"] == 200


def test_dotted_action_and_model_without_churn(spark):
    plays = spark.createDataFrame([_play(p) for p in "ABCDEFGHIJKL"], PLAYS)
    wallet = spark.createDataFrame([(NOON, "Bank", "A", Decimal(5), "e.transfer")], WALLET)
    features = player_features(plays, wallet)
    assert features.where("player_id = 'A'").first()["total_amount_e.transfer"] == 5
    names = ["num_plays", "total_amount_e.transfer"]
    doubles = features.select("player_id", *[F.col(f"`{n}`").cast("double").alias(n) for n in names], F.lit(0.0).alias("label"))
    model = fit_churn_model(doubles, names)
    assert feature_names(model) == names
    assert {(r["prediction"], r["prediction_proba"]) for r in score(features, model)[0].collect()} == {(0, 0.0)}


def test_export_keeps_padding_empty_and_null(spark):
    rows = [(1, " WEB"), (2, ""), (3, None), (4, 'say "hi", \\ '), (None, "x ")]
    df = spark.createDataFrame(rows, "id int, note string")
    folder = export_csv(df, os.path.join(tempfile.mkdtemp(prefix="export-test-"), "out"))
    assert set(map(tuple, read_exported_csv(spark, folder, df.schema).collect())) == set(rows)


def test_only_a_missing_table_reads_as_missing(spark):
    folder = tempfile.mkdtemp(prefix="missing-test-")
    assert read_if_written(spark, os.path.join(folder, "none"), "x int") is None
    with pytest.raises(Exception):
        read_if_written(spark, "nosuchscheme://host/table", "x int").collect()
