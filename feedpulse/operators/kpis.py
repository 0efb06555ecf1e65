"""Feed and app KPIs for the daily reports.

Two families, kept apart because they are defined differently:

* feed KPIs: CTR is a ratio of sums over the day;
* app KPIs: built on a per-user-day table whose CTR and per-user columns are
  rounded per user first, then averaged over users (means skip NULLs, except
  ``messages_per_user`` which averages over every feed user, zeros included).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import (as_date, count_where, month_start, ratio, restrict_days,
                                         round2, utc_date)
from feedpulse.operators.profiles import flag, latest_attributes

FEED_REPORT_DAYS = 8
APP_REPORT_DAYS = 7

FEED_SERIES_METRICS = ("dau", "views", "likes", "ctr")
APP_SERIES_METRICS = ("dau", "views", "likes", "ctr", "views_per_user", "likes_per_user")


def trailing_days(today: dt.date | str, days: int) -> tuple[dt.date, dt.date]:
    """Inclusive range ``[today - days, today - 1]``."""
    t = as_date(today)
    return t - dt.timedelta(days=days), t - dt.timedelta(days=1)


def _feed_day_aggs():
    return [F.count_distinct("user_id").cast("long").alias("dau"),
            count_where(F.col("action") == "view").alias("views"),
            count_where(F.col("action") == "like").alias("likes")]


def feed_kpis(feed: DataFrame, day: dt.date | str) -> DataFrame:
    """Exactly one row for ``day``: DAU, views, likes and CTR = likes / views."""
    d = as_date(day)
    rows = restrict_days(feed, d, d).where(F.col("user_id").isNotNull())
    return (rows.agg(*_feed_day_aggs())
            .select(F.lit(d).alias("event_date"), "dau", "views", "likes",
                    ratio("likes", "views").alias("ctr")))


def feed_kpis_daily(feed: DataFrame, today: dt.date | str, days: int = FEED_REPORT_DAYS) -> DataFrame:
    """Feed KPIs for each day of ``[today - days, today - 1]`` that has rows."""
    first, last = trailing_days(today, days)
    rows = restrict_days(feed, first, last).where(F.col("user_id").isNotNull())
    return (rows.groupBy(utc_date("time").alias("event_date")).agg(*_feed_day_aggs())
            .select("event_date", "dau", "views", "likes", ratio("likes", "views").alias("ctr")))


def _per_user_feed_measures():
    is_view, is_like = F.col("action") == "view", F.col("action") == "like"
    has_post = F.col("post_id").isNotNull()
    view_rows, like_rows = count_where(is_view), count_where(is_like)
    return [
        count_where(is_view & has_post).alias("views"),
        count_where(is_like & has_post).alias("likes"),
        view_rows.alias("_view_rows"),
        like_rows.alias("_like_rows"),
    ]


def _finish_user_metrics(df: DataFrame) -> DataFrame:
    return (df.withColumn("ctr", round2(ratio("likes", "views")))
            .withColumn("views_per_user", F.when(F.col("_view_rows") > 0, round2(F.col("_view_rows").cast("double"))))
            .withColumn("likes_per_user", F.when(F.col("_like_rows") > 0, round2(F.col("_like_rows").cast("double"))))
            .drop("_view_rows", "_like_rows"))


def feed_user_metrics(feed: DataFrame, today: dt.date | str, days: int = APP_REPORT_DAYS) -> DataFrame:
    """Per (day, user, os, gender, country, source) over the trailing week."""
    first, last = trailing_days(today, days)
    rows = restrict_days(feed, first, last).where(F.col("user_id").isNotNull())
    grouped = rows.groupBy(utc_date("time").alias("day"), "user_id", "os", "gender", "country", "source")
    out = _finish_user_metrics(grouped.agg(*_per_user_feed_measures()))
    return out.select("day", month_start("day").alias("month"), "user_id", "os", "gender", "country",
                      "source", "views", "likes", "ctr", "views_per_user", "likes_per_user")


def message_user_metrics(messages: DataFrame, today: dt.date | str, days: int = APP_REPORT_DAYS) -> DataFrame:
    """Messages sent per (day, user, os, gender, country, source) of the sender."""
    first, last = trailing_days(today, days)
    rows = restrict_days(messages, first, last).where(F.col("user_id").isNotNull())
    out = (rows.groupBy(utc_date("time").alias("day"), "user_id", "os", "gender", "country", "source")
           .agg(F.count(F.lit(1)).alias("messages")))
    return out.select("day", month_start("day").alias("month"), "user_id", "os", "gender", "country",
                      "source", "messages", F.col("messages").cast("double").alias("messages_per_user"))


def app_user_day(feed: DataFrame, messages: DataFrame, today: dt.date | str,
                 days: int = APP_REPORT_DAYS) -> DataFrame:
    """One row per feed user and day of the trailing week, with messages sent that day.

    Attributes come from the user's latest feed row of the day where each is
    set.  Messenger-only users are left out; absent messages count as 0.
    """
    first, last = trailing_days(today, days)
    fed_rows = (restrict_days(feed, first, last).where(F.col("user_id").isNotNull())
                .withColumn("day", utc_date("time")))
    is_view, is_like = F.col("action") == "view", F.col("action") == "like"
    has_post = F.col("post_id").isNotNull()
    fed = latest_attributes(fed_rows, ["day", "user_id"], ["os", "gender", "country", "source"], {
        "views": flag(is_view & has_post), "likes": flag(is_like & has_post),
        "_view_rows": flag(is_view), "_like_rows": flag(is_like)})
    fed = _finish_user_metrics(fed)
    sent = (restrict_days(messages, first, last).where(F.col("user_id").isNotNull())
            .groupBy(utc_date("time").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("messages")))
    joined = fed.join(sent, ["day", "user_id"], "left")
    msgs = F.coalesce(F.col("messages"), F.lit(0)).cast("long")
    return joined.select("day", month_start("day").alias("month"), "user_id", "os", "gender", "country",
                         "source", "views", "likes", "ctr", "views_per_user", "likes_per_user",
                         msgs.alias("messages"), msgs.cast("double").alias("messages_per_user"))


def _app_kpi_measures():
    return [
        F.count(F.lit(1)).alias("dau"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes"),
        F.coalesce(F.sum("messages"), F.lit(0)).cast("long").alias("messages"),
        F.avg("ctr").alias("ctr"),
        F.avg("views_per_user").alias("views_per_user"),
        F.avg("likes_per_user").alias("likes_per_user"),
        F.avg(F.coalesce(F.col("messages_per_user"), F.lit(0.0))).alias("messages_per_user"),
    ]


def _audience_measures():
    return [
        count_where(F.col("os") == "Android").alias("users_android"),
        count_where(F.col("os") == "iOS").alias("users_ios"),
        count_where(F.col("source") == "organic").alias("users_organic"),
        count_where(F.col("source") == "ads").alias("users_ads"),
        count_where(F.col("messages") > 0).alias("users_with_messages"),
        count_where(F.col("messages") == 0).alias("users_feed_only"),
    ]


def app_kpis_daily(user_day: DataFrame) -> DataFrame:
    """The eight app KPIs for each day of an app user-day table."""
    return user_day.groupBy("day").agg(*_app_kpi_measures())


def audience_daily(user_day: DataFrame) -> DataFrame:
    """Audience counts per day: OS, acquisition source and messenger use."""
    return user_day.groupBy("day").agg(*_audience_measures())


def app_summary_daily(user_day: DataFrame) -> DataFrame:
    """The app KPIs and the audience counts for each day, in one aggregation."""
    return user_day.groupBy("day").agg(*_app_kpi_measures(), *_audience_measures())


def latest_day(daily: DataFrame, day_col: str = "day") -> DataFrame:
    """The row of the greatest day in a table with one row per day (none if it is empty)."""
    return daily.orderBy(F.desc(day_col)).limit(1)


def app_kpis(user_day: DataFrame) -> DataFrame:
    """The eight app KPIs for the latest day present."""
    return latest_day(app_kpis_daily(user_day))


def audience_composition(user_day: DataFrame) -> DataFrame:
    """Audience counts for the latest day present."""
    return latest_day(audience_daily(user_day))


def metric_series(daily: DataFrame, metrics, day_col: str = "day") -> DataFrame:
    """Long-form chart data (day, metric, value) of selected columns; NULL values give no row."""
    longf = daily.select(
        F.col(day_col).alias("day"),
        *[F.col(m).cast("double").alias(m) for m in metrics]
    ).unpivot(["day"], list(metrics), "metric", "value")
    return longf.where(F.col("value").isNotNull())
