"""Daily feed and app reports: KPI tables, chart data and message text.

The report content is a DataFrame (one row with the message, plus a long
chart-data table).  Delivery writes both to an outbox folder, from where any
messenger integration can pick them up.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, fmt_fixed2, fmt_int
from feedpulse.operators import kpis
from feedpulse.plans.defaults import CUBE_DAY, REPORT_TODAY
from feedpulse.session import run_dir, shared_dir
from feedpulse.sources.tables import read_feed, read_messages

APP_KPI_COLUMNS = ["day", "dau", "views", "likes", "messages", "ctr", "views_per_user", "likes_per_user",
                   "messages_per_user"]
AUDIENCE_COLUMNS = ["users_android", "users_ios", "users_organic", "users_ads", "users_with_messages",
                    "users_feed_only"]


@dataclass
class Report:
    """A report's message row(s) and its chart data."""
    message: DataFrame
    chart: DataFrame

    def deliver(self, outbox: str) -> None:
        """Write the message and chart data to ``outbox`` for the report channel."""
        self.message.write.mode("overwrite").json(os.path.join(outbox, "message"))
        self.chart.write.mode("overwrite").parquet(os.path.join(outbox, "chart"))

    def delivered(self, outbox: str) -> DataFrame:
        """Deliver the report and return the message as sent."""
        shared_dir(self.message.sparkSession)
        sent = replace(self, message=self.message.checkpoint())
        sent.deliver(outbox)
        return sent.message


# ---- feed report -----------------------------------------------------------------------------

def feed_kpis(spark: SparkSession, root: str, day=CUBE_DAY) -> DataFrame:
    """Yesterday's DAU, views, likes and CTR (ratio of sums)."""
    return kpis.feed_kpis(read_feed(spark, root), day)


def feed_kpis_daily(spark: SparkSession, root: str, today=REPORT_TODAY, days: int = kpis.FEED_REPORT_DAYS):
    """Feed KPIs for each of the trailing days before ``today``."""
    return kpis.feed_kpis_daily(read_feed(spark, root), today, days)


def feed_metric_series(spark: SparkSession, root: str, today=REPORT_TODAY,
                       days: int = kpis.FEED_REPORT_DAYS) -> DataFrame:
    """Chart data of the feed report in long form."""
    return kpis.metric_series(feed_kpis_daily(spark, root, today, days), kpis.FEED_SERIES_METRICS,
                              day_col="event_date")


def feed_message(feed_kpi_row: DataFrame) -> DataFrame:
    """The feed report text for a feed KPI row."""
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Feed report for "), F.col("event_date").cast("string")),
        F.concat(F.lit("DAU: "), fmt_int("dau")),
        F.concat(F.lit("Views: "), fmt_int("views")),
        F.concat(F.lit("Likes: "), fmt_int("likes")),
        F.concat(F.lit("CTR: "), fmt_fixed2("ctr")))
    return feed_kpi_row.select(F.col("event_date").alias("day"), "dau", "views", "likes", "ctr",
                               text.alias("message"))


def feed_report_text(spark: SparkSession, root: str, day=CUBE_DAY) -> DataFrame:
    """One row: the day and its feed report message."""
    return feed_message(feed_kpis(spark, root, day)).select("day", "message")


def feed_report(spark: SparkSession, root: str, today=REPORT_TODAY) -> Report:
    """The daily feed report for yesterday, with eight days of chart data."""
    day = as_date(today) - dt.timedelta(days=1)
    return Report(feed_message(feed_kpis(spark, root, day)), feed_metric_series(spark, root, today))


def feed_daily_report(spark: SparkSession, root: str, today=REPORT_TODAY, outbox: str | None = None) -> DataFrame:
    """Deliver the feed report to ``outbox`` and return its message row: day, dau, views, likes, ctr, message."""
    return feed_report(spark, root, today).delivered(outbox or run_dir(spark, "feed_daily_report"))


# ---- app report ------------------------------------------------------------------------------

def feed_user_metrics(spark: SparkSession, root: str, today=REPORT_TODAY, days: int = kpis.APP_REPORT_DAYS):
    """Per user, day and profile: views, likes, rounded CTR and per-user averages."""
    return kpis.feed_user_metrics(read_feed(spark, root), today, days)


def message_user_metrics(spark: SparkSession, root: str, today=REPORT_TODAY, days: int = kpis.APP_REPORT_DAYS):
    """Messages sent per user, day and sender profile."""
    return kpis.message_user_metrics(read_messages(spark, root), today, days)


def app_user_day(spark: SparkSession, root: str, today=REPORT_TODAY, days: int = kpis.APP_REPORT_DAYS):
    """Per feed user and day: feed measures joined with messages sent."""
    return kpis.app_user_day(read_feed(spark, root), read_messages(spark, root), today, days)


def app_kpis(spark: SparkSession, root: str, today=REPORT_TODAY) -> DataFrame:
    """The app report's eight headline numbers for the latest day present."""
    return kpis.app_kpis(app_user_day(spark, root, today)).select(*APP_KPI_COLUMNS)


def app_kpis_daily(spark: SparkSession, root: str, today=REPORT_TODAY) -> DataFrame:
    """The app report's eight headline numbers for each day of the week."""
    return kpis.app_kpis_daily(app_user_day(spark, root, today)).select(*APP_KPI_COLUMNS)


def audience_composition(spark: SparkSession, root: str, today=REPORT_TODAY) -> DataFrame:
    """Latest-day audience counts."""
    return kpis.audience_composition(app_user_day(spark, root, today)).select("day", *AUDIENCE_COLUMNS)


def app_metric_series(spark: SparkSession, root: str, today=REPORT_TODAY) -> DataFrame:
    """Chart data of the app report in long form."""
    return kpis.metric_series(app_kpis_daily(spark, root, today), kpis.APP_SERIES_METRICS)


def app_message(daily: DataFrame) -> DataFrame:
    """Latest-day KPIs and audience counts with the app report text (no row for an empty week)."""
    row = kpis.latest_day(daily)
    lines = [
        F.concat(F.lit("App report for "), F.col("day").cast("string")),
        F.concat(F.lit("DAU: "), fmt_int("dau")),
        F.concat(F.lit("Views: "), fmt_int("views")),
        F.concat(F.lit("Likes: "), fmt_int("likes")),
        F.concat(F.lit("CTR: "), fmt_fixed2("ctr")),
        F.concat(F.lit("Messages: "), fmt_int("messages")),
        F.concat(F.lit("Views per user: "), fmt_fixed2("views_per_user")),
        F.concat(F.lit("Likes per user: "), fmt_fixed2("likes_per_user")),
        F.concat(F.lit("Messages per user: "), fmt_fixed2("messages_per_user")),
        F.concat(F.lit("Android: "), fmt_int("users_android")),
        F.concat(F.lit("iOS: "), fmt_int("users_ios")),
        F.concat(F.lit("Organic: "), fmt_int("users_organic")),
        F.concat(F.lit("Ads: "), fmt_int("users_ads")),
        F.concat(F.lit("Feed and messages: "), fmt_int("users_with_messages")),
        F.concat(F.lit("Feed only: "), fmt_int("users_feed_only")),
    ]
    return row.select(*APP_KPI_COLUMNS, *AUDIENCE_COLUMNS, F.concat_ws("\n", *lines).alias("message"))


def app_report(spark: SparkSession, root: str, today=REPORT_TODAY) -> Report:
    """The daily app report with a week of chart data."""
    shared_dir(spark)
    # One row per day, stored so that the message and the chart do not each read the logs.
    daily = kpis.app_summary_daily(app_user_day(spark, root, today)).checkpoint()
    return Report(app_message(daily), kpis.metric_series(daily, kpis.APP_SERIES_METRICS))


def app_daily_report(spark: SparkSession, root: str, today=REPORT_TODAY, outbox: str | None = None) -> DataFrame:
    """Deliver the app report to ``outbox`` and return its message row."""
    return app_report(spark, root, today).delivered(outbox or run_dir(spark, "app_daily_report"))


def app_report_text(spark: SparkSession, root: str, today=REPORT_TODAY) -> DataFrame:
    """One row: the latest day and its app report message."""
    return app_report(spark, root, today).message.select("day", "message")
