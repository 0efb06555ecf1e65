"""The alert job over deliveries: equal to full rereads, however deliveries are batched or runs stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import anomaly
from feedpulse.plans.delivery_alerts import AlertStore, alert_new_deliveries, incremental_alerts
from feedpulse.plans.reference import reference_sql
from feedpulse.sources.schemas import FEED_DELIVERIES, MESSAGE_DELIVERIES
from tests.frames import assert_same_rows

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


@pytest.fixture(scope="module")
def logs(spark):
    """Made-up deliveries: steady traffic, a burst, rows that are late, early, repeated or without a user."""
    feed = []

    def view(at, delivered, user, action="view"):
        feed.append({"delivered_at": hours(delivered), "time": hours(at), "user_id": user, "action": action})

    for quarter in range(32):
        at = quarter / 4
        for user in range(5 + quarter % 2):
            view(at, quarter // 4 + 1, user)
        for user in range(60 if quarter == 15 else 0):
            view(at, 4, user, "like")
        view(at, quarter // 4 + 1, None)
    for user in range(3, 90):
        view(4.8, 7, user)      # two hours late; some users are known in that bucket
        view(4.8, 7, user)      # repeated in the same delivery
        view(-30, 7, user)      # too late for any run
        view(6.9, 5, user)      # ahead of its delivery
    messages = [{"delivered_at": hours(9), "time": hours(2), "user_id": None}]
    return spark.createDataFrame(feed, FEED_DELIVERIES).cache(), spark.createDataFrame(messages, MESSAGE_DELIVERIES).cache()


def listed(frame):
    return sorted(map(tuple, frame.collect()))


@pytest.fixture(scope="module")
def expected(logs):
    """Alerts and charts of full rereads at every run."""
    alerts, charts = [], []
    for hour in range(1, 10):
        known = [log.where(F.col("delivered_at") <= F.lit(hours(hour))).drop("delivered_at") for log in logs]
        series = anomaly.metric_series(*known, now=hours(hour)).cache()
        run_at = F.lit(hours(hour)).alias("run_at")
        found = anomaly.detect_alerts(series)
        alerts += listed(found.select(run_at, "*"))
        charts += listed(anomaly.alert_chart(series, found).select(run_at, "*"))
    assert len({a[0] for a in alerts}) > 1
    return sorted(alerts), sorted(charts)


def content(store: AlertStore):
    return listed(store.read("alerts")), listed(store.read("charts"))


def test_one_batch_equals_full_rereads(logs, expected, tmp_path):
    assert content(alert_new_deliveries(*logs, str(tmp_path))) == expected


def test_later_batches_need_only_new_deliveries(logs, expected, tmp_path):
    for first, last in ((0, 4), (4, 5), (5, 9)):
        new = [log.where(F.col("delivered_at") > F.lit(hours(first))) for log in logs]
        store = alert_new_deliveries(*new, str(tmp_path), until=hours(last))
    assert content(store) == expected
    assert content(alert_new_deliveries(*logs, str(tmp_path))) == expected


def test_no_deliveries(logs, tmp_path):
    assert content(alert_new_deliveries(*(log.limit(0) for log in logs), str(tmp_path))) == ([], [])


def test_matches_reference(spark, root, duck):
    assert_same_rows(incremental_alerts(spark, root), duck.sql(reference_sql("incremental_alerts")))
