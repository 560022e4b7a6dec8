"""Running totals of ordinary and very busy players. All events are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from playerpulse.operators import balances

SCHEMA = "player_id string, timestamp timestamp_ntz, amount decimal(19,2), plays long, note string"
START = dt.datetime(2025, 4, 1)


def _events():
    rng = random.Random(5)
    players = ["busy"] * 300 + ["second"] * 120 + [f"p{i % 40}" for i in range(200)]
    # Few distinct times, so many events share an instant; some lie exactly on the hour.
    rows = [(p, START + dt.timedelta(minutes=15 * rng.randrange(100)), rng.choice([None, Decimal(rng.randrange(-500, 500)) / 100]), rng.choice([None, 1]),
             rng.choice([None, "x"])) for p in players]
    return rows + rows[:50] + [("no amount", START, None, None, None)]


def _expected(rows):
    return sorted(((p, t, sum((r[2] or 0 for r in rows if r[0] == p and r[1] <= t), Decimal(0)), sum(r[3] or 0 for r in rows if r[0] == p and r[1] <= t), note)
                   for p, t, _, _, note in rows), key=str)


@pytest.mark.parametrize("busy_events, per_partition, busy", [(10_000, 10, set()), (100, 10, {"busy", "second"}), (0, 10, None), (0, 0, set())])
def test_totals_do_not_depend_on_who_is_busy(spark, monkeypatch, busy_events, per_partition, busy):
    monkeypatch.setattr(balances, "BUSY_EVENTS", busy_events)
    monkeypatch.setattr(balances, "BUSY_PER_PARTITION", per_partition)
    rows = _events()
    events = spark.createDataFrame(rows, SCHEMA)
    if busy is not None:
        assert {r["player_id"] for r in balances.busy_players(events).collect()} == busy
    found = balances.running_totals(events, ["amount", "plays"])
    assert found.columns == events.columns
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows)


def test_hours_are_only_summed_for_busy_players(spark):
    found = balances.running_totals(spark.createDataFrame(_events(), SCHEMA), ["amount"])
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Window" in plan and "partial_sum" not in plan


def test_no_events_have_no_totals(spark):
    assert balances.running_totals(spark.createDataFrame([], SCHEMA), ["amount"]).count() == 0
