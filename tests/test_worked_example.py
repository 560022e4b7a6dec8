"""The five-player worked example through the whole feature table.

Players and amounts are made up for the test. The as-of time is the
latest play, 2025-04-20 12:00.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from playerpulse.operators import kpis, reports
from playerpulse.plans.features import player_features

PLAYS = [
    ("A", "2025-04-01 10:00:00", 100, 0, "WEB", "LOTTO"),
    ("A", "2025-04-01 11:00:00", 100, 50, "WEB", "PICK"),
    ("A", "2025-04-10 09:00:00", 200, 0, "USSD", "PICK"),
    ("A", "2025-04-20 12:00:00", 100, 0, "WEB", "LOTTO"),
    ("B", "2025-04-02 23:00:00", 100, 0, "USSD", "PICK"),
    ("B", "2025-04-12 13:00:00", 100, 500, "USSD", "LOTTO"),
    ("C", "2025-04-12 12:00:00", 50, 0, "WEB", "KENO"),
    ("D", "2025-03-31 12:00:00", 0, 20, "WEB", "LOTTO"),
    ("E", "2025-04-08 12:00:00", 300, 100, "USSD", "KENO"),
    ("E", "2025-04-08 12:00:00", 100, 0, "USSD", "KENO"),
]
WALLET = [
    ("A", "2025-04-01 09:00:00", 500, "Bank", "FUNDING"),
    ("A", "2025-04-09 09:00:00", 100, "Airtime", "FUNDING"),
    ("B", "2025-04-13 09:00:00", 300, "Bank", "WITHDRAWAL"),
    ("Z", "2025-04-25 09:00:00", 50, "Airtime", "FUNDING"),
]

EXPECTED = {
    "num_plays": [4, 2, 1, 1, 2],
    "total_days_active": [3, 2, 1, 1, 1],
    "most_played_game": ["LOTTO", "PICK", "KENO", "LOTTO", "KENO"],
    "total_amount_funding": [600, 0, 0, 0, 0],
    "txn_count_withdrawal": [0, 1, 0, 0, 0],
    "days_since_last_play": [0, 7, 8, 20, 12],
    "churned": [0, 0, 1, 1, 1],
    "Tenure_Days": [19, 9, 0, 0, 0],
    "net_revenue": [450, -300, 50, -20, 300],
    "loss_ratio": [0.9, -1.5, 1, -20, 0.75],
    "ltv": [150, -150, 50, -20, 300],
    "churn_likelihood_score": [0, 0.35, 0.4, 1, 0.6],
    "likely_to_churn": [0, 0, 0, 1, 0],
    "reactivated": [True, False, False, False, False],
    "R_score": [5, 4, 3, 1, 2],
    "F_score": [3, 3, 3, 3, 3],
    "Monetary_Adjusted": [751, 1, 351, 281, 601],
    "M_score": [5, 1, 3, 2, 4],
    "RFM_Segment": ["Potential Loyalists", "Others", "Others", "Others", "At Risk"],
}


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    plays = spark.createDataFrame(
        [(_ts(t), p, Decimal(s), Decimal(z), "PLAYED", c, g) for p, t, s, z, c, g in PLAYS],
        "timestamp timestamp_ntz, player_id string, stake decimal(18,2), prize decimal(18,2), "
        "ticket_status string, access_channel string, game string")
    wallet = spark.createDataFrame(
        [(_ts(t), ch, p, Decimal(a), act) for p, t, a, ch, act in WALLET],
        "timestamp timestamp_ntz, channel string, player_id string, amount decimal(18,2), action string")
    return plays, wallet


def test_feature_table_matches_worked_example(tables):
    plays, wallet = tables
    rows = {r["player_id"]: r for r in player_features(plays, wallet).collect()}
    assert sorted(rows) == ["A", "B", "C", "D", "E"]
    for column, values in EXPECTED.items():
        got = [rows[p][column] for p in "ABCDE"]
        for g, e in zip(got, values):
            if isinstance(e, float) or isinstance(g, float):
                assert float(g) == pytest.approx(float(e)), column
            else:
                assert g == e, column


def test_value_segments_of_worked_example(tables):
    plays, wallet = tables
    feats = player_features(plays, wallet)
    seg = {r["player_id"]: r["value_segment"] for r in reports.with_value_segment(feats).collect()}
    assert [seg[p] for p in "ABCDE"] == ["Very High", "Low", "Medium", "Low", "High"]


def test_kpi_totals_of_worked_example(tables):
    plays, wallet = tables
    row = kpis.kpi_totals(plays, wallet).first()
    assert (row["total_players"], row["total_plays"], row["total_wallet_amount"]) == (5, 10, Decimal("950.00"))
    assert row["total_wallet_label"] == "₦950.00"
