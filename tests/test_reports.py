"""Report KPIs, chart data and message text against their reference SQL."""

import pytest

from feedpulse.plans import report_jobs

CASES = [
    "feed_kpis", "feed_kpis_daily", "feed_metric_series", "feed_report_text", "feed_daily_report",
    "feed_user_metrics", "message_user_metrics", "app_user_day", "app_kpis", "app_kpis_daily",
    "audience_composition", "app_metric_series", "app_daily_report", "app_report_text",
]


def test_feed_kpis_on_empty_day_is_one_row(spark, root):
    row = report_jobs.feed_kpis(spark, root, day="2030-01-01").collect()
    assert len(row) == 1 and row[0]["dau"] == 0 and row[0]["views"] == 0 and row[0]["ctr"] is None


def test_app_report_on_empty_week_has_no_row(spark, root):
    assert report_jobs.app_daily_report(spark, root, today="2030-01-01").count() == 0
