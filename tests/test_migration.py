"""Segment migration against the segments computed afresh from the plays before each snapshot."""

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playerpulse.operators.boxplots import exact_quantiles
from playerpulse.operators.migration import rfm_segment_migration
from playerpulse.plans import batch, features
from tests.conftest import data_root


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_equals_segments_of_earlier_plays(spark, table_set):
    plays = batch.plays_from(spark, os.path.join(data_root(), table_set))
    expected, before = Counter(), {}
    for month in (4, 5, 6, 7):
        snapshot = datetime.datetime(2025, month, 1)
        if plays.where(F.col("timestamp") >= snapshot).isEmpty():
            break
        now = {r["player_id"]: r["RFM_Segment"] for r in features.rfm_segments(plays.where(F.col("timestamp") < snapshot)).collect()}
        expected.update((snapshot.date(), before.get(p), s) for p, s in now.items())
        before = now
    rows = rfm_segment_migration(plays).collect()
    assert {(r["snapshot"], r["from_segment"], r["to_segment"]): r["players"] for r in rows} == dict(expected)
    for r in rows:
        group = sum(n for (s, f, _), n in expected.items() if (s, f) == (r["snapshot"], r["from_segment"]))
        assert r["share_pct"] == pytest.approx(100 * r["players"] / group)


def test_no_plays_no_snapshots(spark):
    plays = batch.plays_from(spark, os.path.join(data_root(), "sf0.001"))
    assert rfm_segment_migration(plays.limit(0)).collect() == []


def test_quantiles_of_a_hundred_groups_and_more_than_tasks_share(spark, monkeypatch):
    rows = [(None if g == 7 else g, (g * 31 + i * i) % 97) for g in range(100) for i in range(g % 9 + 1)]
    expected = {}
    for g in {r[0] for r in rows}:
        values = sorted(v for k, v in rows if k == g)
        low = (len(values) - 1) // 2
        expected[g] = (values[low] + values[len(values) // 2]) / 2
    for few in (10_000, 5):
        monkeypatch.setattr("playerpulse.operators.binning.FEW_GROUPS", few)
        found = exact_quantiles(spark.createDataFrame(rows, "g int, v int"), ["g"], "v", [0.5]).collect()
        assert {r["g"]: r["value"] for r in found} == expected
