"""The churn reports on seven players, with values worked out by hand. The players are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from playerpulse.operators import reports
from playerpulse.operators.segments import RFM_SEGMENTS

# player, prediction, game, idle days, tenure, net revenue, last play (April 2025), reactivated, segment
PLAYERS = [
    ("a", 0, "A", 0, 0, 10, "20 12:00", True, "Champions"),
    ("b", 0, "A", 0, 1, 20, "20 09:00", False, "Champions"),
    ("c", 0, "B", 1, 2, 30, "19 12:00", False, "Others"),
    ("d", 0, "A", 3, 3, 40, "14 00:00", True, "At Risk"),
    ("e", 0, "B", 6, 100, 1000, "13 23:59", False, "At Risk"),
    ("f", 1, "A", 9, 10, -4, "11 00:00", False, "At Risk"),
    ("g", 1, "C", 12, 20, 6, "08 00:00", True, "Others"),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(p, y, g, i, t, Decimal(n), dt.datetime.strptime("2025-04-" + last, "%Y-%m-%d %H:%M"), r, s) for p, y, g, i, t, n, last, r, s in PLAYERS]
    return spark.createDataFrame(rows, "player_id string, prediction int, most_played_game string, days_since_last_play long, Tenure_Days long, "
                                       "net_revenue decimal(29,2), last_play_date timestamp_ntz, reactivated boolean, RFM_Segment string")


def _rows(table) -> list[tuple]:
    return sorted(map(tuple, table.collect()))


def test_players_are_counted_by_class_game_and_return(scored):
    assert _rows(reports.churn_distribution(scored)) == [(0, 5), (1, 2)]
    assert _rows(reports.top_game_by_churn(scored)) == [("A", 0, 3), ("A", 1, 1), ("B", 0, 2), ("C", 1, 1)]
    assert _rows(reports.reactivation_counts(scored)) == [("Not Reactivated", 4), ("Reactivated", 3)]


def test_idle_days_are_shares_of_their_own_class(scored):
    assert _rows(reports.recency_histogram(scored)) == [(0, 0, 2, 40), (0, 1, 1, 20), (0, 3, 1, 20), (0, 6, 1, 20), (1, 9, 1, 50), (1, 12, 1, 50)]


def test_weeks_run_from_monday_to_sunday(scored):
    assert _rows(reports.weekly_churn_rate(scored)) == [
        ("2025-04-07/2025-04-13", 1, 2, 3, pytest.approx(200 / 3)), ("2025-04-14/2025-04-20", 4, 0, 4, 0)]


def test_box_statistics(scored):
    # n, smallest, quartiles, largest, whiskers, outliers
    assert _rows(reports.tenure_box(scored)) == [(0, 5, 0, 1, 2, 3, 100, 0, 3, 1), (1, 2, 10, 12.5, 15, 17.5, 20, 10, 20, 0)]
    assert _rows(reports.net_revenue_box(scored)) == [(0, 5, 10, 20, 30, 40, 1000, 10, 40, 1), (1, 2, -4, -1.5, 1, 3.5, 6, -4, 6, 0)]


def test_value_segments_are_cut_over_all_players(scored):
    # Quartiles of all seven values: 8, 20 and 35.
    assert _rows(reports.value_segment_box(scored)) == [
        ("High", 0, 1, 30, 30, 30, 30, 30, 30, 30, 0), ("Low", 1, 2, -4, -1.5, 1, 3.5, 6, -4, 6, 0),
        ("Medium", 0, 2, 10, 12.5, 15, 17.5, 20, 10, 20, 0), ("Very High", 0, 2, 40, 280, 520, 760, 1000, 40, 1000, 0)]


def test_every_segment_has_a_churn_rate(scored):
    rates = {name: rate for _, name, rate in _rows(reports.rfm_churn_rate(scored))}
    assert rates == {**dict.fromkeys(RFM_SEGMENTS, 0), "At Risk": pytest.approx(100 / 3), "Others": 50}
