"""Totals per player over daily batches: new and known players, and batches processed again.

Players and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from playerpulse.plans import upsert
from playerpulse.plans.upsert import add_batches, read_totals

SCHEMA = ("timestamp timestamp_ntz, player_id string, stake decimal(18,2), prize decimal(18,2), "
          "ticket_status string, access_channel string, game string, batch string")


def _plays(spark, batch, rows):
    return spark.createDataFrame(
        [(dt.datetime.fromisoformat(t), p, Decimal(s), Decimal(z), "PLAYED", "WEB", "KENO", batch) for t, p, s, z in rows],
        SCHEMA)


DAY1 = [("2025-04-01 10:00:00", "A", 100, 0), ("2025-04-01 11:00:00", "B", 50, 20), ("2025-04-01 12:00:00", None, 5, 0)]
DAY2 = [("2025-03-30 08:00:00", "A", 10, 0), ("2025-04-02 09:00:00", "C", 70, 0), ("2025-04-02 09:00:00", "C", 70, 0)]


def test_totals_grow_by_batch_and_a_repeated_batch_changes_nothing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "totals")
    assert read_totals(spark, root).collect() == []
    add_batches(_plays(spark, "2025-04-01", DAY1), root)
    assert {r["player_id"]: r["num_plays"] for r in read_totals(spark, root).collect()} == {"A": 1, "B": 1}
    for _ in range(2):
        add_batches(_plays(spark, "2025-04-02", DAY2), root)
        assert {tuple(r) for r in read_totals(spark, root).collect()} == {
            ("A", dt.datetime(2025, 3, 30, 8), dt.datetime(2025, 4, 1, 10), 2, Decimal("110.00"), Decimal("0.00")),
            ("B", dt.datetime(2025, 4, 1, 11), dt.datetime(2025, 4, 1, 11), 1, Decimal("50.00"), Decimal("20.00")),
            ("C", dt.datetime(2025, 4, 2, 9), dt.datetime(2025, 4, 2, 9), 2, Decimal("140.00"), Decimal("0.00"))}


def test_more_plays_are_written_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(upsert, "PLAYS_PER_TASK", 20)
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    root = os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "totals")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        add_batches(_plays(spark, "2025-04-01", [("2025-04-01 10:00:00", f"P{i}", 1, 0) for i in range(200)]), root)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(spark.read.parquet(root).inputFiles()) > 2 and read_totals(spark, root).count() == 200
