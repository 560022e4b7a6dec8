"""Streaming jobs over small made-up ticket files, with a restart between arrivals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from playerpulse.sources.tables import GAME_TICKETS_SCHEMA
from playerpulse.streaming import plays as live


def _tickets(spark, rows):
    data = [(dt.datetime.fromisoformat(t), p, Decimal(s), Decimal(z), "PLAYED", "WEB", g, "f", dt.datetime.fromisoformat(i))
            for t, p, s, z, g, i in rows]
    return spark.createDataFrame(data, GAME_TICKETS_SCHEMA)


FIRST = [
    ("2025-04-01 10:00:00", " P1", 100, 0, "lotto", "2025-04-01 10:05:00"),
    ("2025-04-01 10:00:00", " P1", 100, 0, "lotto", "2025-04-01 10:05:00"),
    ("2025-04-01 11:30:00", "P2", 50, 10, "KENO", "2025-04-01 11:40:00"),
]
SECOND = [
    ("2025-03-28 09:00:00", "P3", 20, 0, "KENO", "2025-04-02 08:00:00"),
    ("2025-04-03 12:00:00", None, 10, 0, "KENO", "2025-04-03 12:01:00"),
    ("2025-04-01 10:30:00", "P2", 30, 0, "LOTTO", "2025-04-03 13:00:00"),
]


def test_ingest_daily_and_recency_survive_a_restart(spark):
    home = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(home, "landing")
    for rows in (FIRST, SECOND):
        _tickets(spark, rows).write.mode("append").parquet(landing)
        live.ingest_plays(spark, landing, os.path.join(home, "plays"), os.path.join(home, "ck_plays"), 1)
        live.update_daily_kpis(spark, landing, os.path.join(home, "daily"), os.path.join(home, "ck_daily"), 1)
        live.update_player_recency(spark, landing, os.path.join(home, "rec"), os.path.join(home, "ck_rec"), 1)
        live.update_hourly_game_totals(spark, landing, os.path.join(home, "hourly"), os.path.join(home, "ck_h"), 1)

    plays = live.read_plays_table(spark, os.path.join(home, "plays"))
    assert plays.count() == 6
    assert plays.where("player_id = 'P1' and game = 'LOTTO'").count() == 2

    daily = {r["play_date"]: (r["active_players"], r["plays"], r["total_stake"])
             for r in live.read_daily_kpis(spark, os.path.join(home, "daily")).collect()}
    assert daily == {dt.date(2025, 3, 28): (1, 1, Decimal("20.00")),
                     dt.date(2025, 4, 1): (2, 4, Decimal("280.00")),
                     dt.date(2025, 4, 3): (0, 1, Decimal("10.00"))}

    rec = {r["player_id"]: (r["days_since_last_play"], r["churned"])
           for r in live.read_player_recency(spark, os.path.join(home, "rec")).collect()}
    assert rec == {"P1": (2, 0), "P2": (2, 0), "P3": (6, 0)}

    hourly = {(r["window_start"], r["game"]): r["plays"]
              for r in live.read_hourly_game_totals(spark, os.path.join(home, "hourly")).collect()}
    assert hourly[(dt.datetime(2025, 4, 1, 10), "LOTTO")] == 3
    assert hourly[(dt.datetime(2025, 4, 1, 11), "KENO")] == 1


def test_compacted_log_reads_the_same(spark):
    from playerpulse.streaming.keyed_log import batch_writer, compact, read_latest
    path = os.path.join(tempfile.mkdtemp(prefix="log-test-"), "log")
    schema = "k string, v long"
    write = batch_writer(path)
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 2)], schema), 1)
    assert compact(spark, path, ["k"], schema) == 1
    write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    got = sorted(tuple(r) for r in read_latest(spark, path, ["k"], schema).collect())
    assert got == [("a", 2), ("b", 5), ("c", 1)]
    assert compact(spark, path, ["k"], schema) == 2
    assert sorted(tuple(r) for r in read_latest(spark, path, ["k"], schema).collect()) == got
