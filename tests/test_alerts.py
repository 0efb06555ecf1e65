"""Buckets, alert bands and alert runs against their reference SQL, plus hand-computed cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import anomaly

CASES = [
    "feed_buckets", "message_buckets", "rolling_quartiles", "iqr_fences", "anomaly_bands",
    "anomaly_backtest", "ratio_to_previous", "check_latest", "detect_alerts", "alert_report",
    "anomaly_alert_run", "alert_breakdown",
]


def _series(spark, values, metric="views"):
    # A made-up 15-minute series for the test.
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(metric, start + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value double")


def test_fences_of_a_known_window(spark):
    history = [10, 12, 11, 13, 12, 11, 10]
    fences = anomaly.iqr_fences(_series(spark, history + [18])).orderBy("ts").collect()[-1]
    assert (fences.q25, fences.q75, fences.down, fences.up) == (10.5, 12.0, 4.5, 18.0)


@pytest.mark.parametrize("last,alert", [(18, False), (19, True), (4, True)])
def test_last_value_against_raw_band(spark, last, alert):
    # With exactly eight rows the smoothed band of the last row is its own raw band.
    out = anomaly.check_latest(_series(spark, [10, 12, 11, 13, 12, 11, 10, last])).collect()[0]
    assert out.is_alert is alert
    if last == 19:
        assert out.ratio_to_previous == pytest.approx(1.9)


def test_short_series_never_alerts(spark):
    out = anomaly.check_latest(_series(spark, [10, 12, 11, 13, 12, 11, 1000])).collect()[0]
    assert out.up is None and out.is_alert is False


def test_outage_is_visible_only_with_filled_gaps(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    series = _series(spark, [10] * 12)
    assert anomaly.check_latest(series).collect()[0].is_alert is False
    # The bucket after the twelfth closed without any row.
    last_closed = start + dt.timedelta(minutes=15 * 12)
    filled = anomaly.fill_gaps(series, end=last_closed)
    latest = anomaly.check_latest(filled).collect()[0]
    assert filled.count() == 13 and latest.value == 0.0 and latest.is_alert is True


def test_open_bucket_is_excluded(spark):
    # Two made-up feed rows either side of a bucket boundary.
    rows = [(dt.datetime(2025, 1, 2, 9, 59, 59, tzinfo=dt.timezone.utc), 1, None, "view", None, None,
             None, None, None, None),
            (dt.datetime(2025, 1, 2, 10, 0, 0, tzinfo=dt.timezone.utc), 2, None, "view", None, None,
             None, None, None, None)]
    from feedpulse.sources.schemas import FEED_ACTIONS
    feed = spark.createDataFrame(rows, FEED_ACTIONS)
    out = anomaly.feed_buckets(feed, dt.datetime(2025, 1, 2, 10, 7, tzinfo=dt.timezone.utc)).collect()
    assert [(r.hm, r.views) for r in out] == [("09:45", 1)]
