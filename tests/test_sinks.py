"""Versioned staging and the CSV export round trip. Ids and values are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from playerpulse.sources.sinks import export_csv, read_exported_csv, read_staged, stage_table
from playerpulse.sources.versions import latest_version

SCHEMA = "player_id string, last_play_date timestamp_ntz, num_plays bigint, total_stake decimal(28,2), note string"
ROWS = [
    ("007", dt.datetime(2025, 4, 1, 10, 0, 0, 123456), 3, Decimal("10.50"), "a, quoted \"note\""),
    ("80000000001", dt.datetime(2025, 4, 2, 0, 0), 1, Decimal("-2.00"), None),
]


def test_staging_keeps_old_versions_and_reads_the_newest(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="sinks-test-"), "table")
    first = stage_table(spark.createDataFrame([(1,)], "x int"), root)
    older = latest_version(spark, root)
    second = stage_table(spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert first.count() == 1 and second.count() == 2
    assert sorted(r["x"] for r in read_staged(spark, root).collect()) == [2, 3]
    assert spark.read.parquet(older).count() == 1


def test_csv_export_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    folder = export_csv(df.repartition(2), os.path.join(tempfile.mkdtemp(prefix="export-test-"), "out"))
    back = read_exported_csv(spark, folder, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(ROWS, key=lambda r: r[0])
    headers = [open(os.path.join(folder, f), encoding="utf-8").readline().strip()
               for f in os.listdir(folder) if f.endswith(".csv")]
    assert headers and all(h == "player_id,last_play_date,num_plays,total_stake,note" for h in headers)


def test_line_breaks_in_texts_survive_the_export(spark, tmp_path):
    rows = [(1, "a\nb"), (2, "\n"), (3, "x,\"y\"\n"), (4, None), (5, ""), (6, "plain")]
    table = spark.createDataFrame(rows, "n int, text string")
    folder = export_csv(table, str(tmp_path / "out"))
    assert sorted(map(tuple, read_exported_csv(spark, folder, table.schema).collect())) == rows
