"""Labels of the churn model's training set at the edge of the idle days."""

import datetime

from playerpulse.operators.recency import active_players, recency_churn

LATEST = datetime.datetime(2025, 3, 20, 12)
EDGE = LATEST - datetime.timedelta(days=8)


def test_active_players_are_those_not_called_churned(spark):
    # Times made up for the test: the last play just before, at and just after eight whole days.
    plays = spark.createDataFrame(
        [("latest", LATEST), ("at", EDGE), ("after", EDGE + datetime.timedelta(microseconds=1)), ("after", EDGE - datetime.timedelta(days=9)),
         ("before", EDGE - datetime.timedelta(microseconds=1)), (None, LATEST)], "player_id string, timestamp timestamp_ntz")
    active = sorted(r["player_id"] for r in active_players(plays, LATEST).collect())
    assert active == sorted(r["player_id"] for r in recency_churn(plays).where("churned = 0").collect()) == ["after", "latest"]
    assert active_players(plays, None).count() == 0
