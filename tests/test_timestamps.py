"""Timestamp texts in the accepted layouts and close to them. All texts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playerpulse.functions.timefn import LAYOUTS_MONTH_FIRST, parse_timestamp

MORNING = dt.datetime(2025, 4, 1, 10, 30)


@pytest.mark.parametrize("text, month_first, day_first", [
    ("2025-04-01 10:30:00", MORNING, MORNING),
    ("2025-04-01T10:30:00", MORNING, MORNING),
    ("  2025-04-01 10:30 ", MORNING, MORNING),
    ("2025-04-01 10:30:00\n", MORNING, MORNING),
    ("04/01/2025 10:30:00", MORNING, dt.datetime(2025, 1, 4, 10, 30)),
    ("13/04/2025 10:30", None, dt.datetime(2025, 4, 13, 10, 30)),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 2, 29, 23, 59, 59)),
    *[(text, None, None) for text in (
        None, "", "N/A", "2025-02-29 10:30:00", "2025-04-01 24:00:00", "2025-04-01 10:60", "2025-04-01 10:30:60", "2025-04-01",
        "2025-04-01 10:30:00.5", "2025-04-01 10:30:00Z", "2025-4-1 10:30:00", "x2025-04-01 10:30:00", "2025/04/01 10:30:00")],
])
def test_only_real_times_in_an_accepted_layout_are_read(spark, text, month_first, day_first):
    texts = spark.createDataFrame([(text,)], "t string")
    assert tuple(texts.select(parse_timestamp(F.col("t")), parse_timestamp(F.col("t"), True)).first()) == (month_first, day_first)


def test_a_text_is_matched_once_per_layout(spark):
    parsed = spark.createDataFrame([("2025-04-01 10:30:00",)], "t string").select(parse_timestamp(F.col("t")).alias("at"))
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == len(LAYOUTS_MONTH_FIRST) and "regexp_extract" not in plan
