"""Hand-computed cases for activity, cube and report semantics on rows built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.columns import round2
from feedpulse.operators import activity, kpis
from feedpulse.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS

UTC = dt.timezone.utc
D = dt.date(2025, 3, 10)


def _t(day, minute=0):
    return dt.datetime(day.year, day.month, day.day, 12, minute, tzinfo=UTC)


def _messages(spark, pairs, day=D, os="iOS"):
    # Made-up messages for the test: (sender, receiver) pairs on one day.
    rows = [(_t(day, i), s, r, 1, 30, "Russia", os, "ads") for i, (s, r) in enumerate(pairs)]
    return spark.createDataFrame(rows, MESSAGE_ACTIONS)


def _feed(spark, rows):
    # Made-up feed rows for the test.
    return spark.createDataFrame(rows, FEED_ACTIONS)


def _measures(df):
    return {r.user_id: (r.messages_sent, r.users_sent, r.messages_received, r.users_received) for r in df.collect()}


def test_message_join_keeps_both_sides_or_all(spark):
    msgs = _messages(spark, [(1, 2), (1, 2), (1, 3), (2, 1), (4, 1)]).unionByName(
        _messages(spark, [(3, 1)], day=D - dt.timedelta(days=1)))
    both = _measures(activity.message_activity(msgs, D, keep="both"))
    every = _measures(activity.message_activity(msgs, D, keep="all"))
    assert both == {1: (3, 2, 2, 2), 2: (1, 1, 2, 1)}
    assert every == {**both, 3: (0, 0, 1, 1), 4: (1, 1, 0, 0)}
    # Receive-only user 3 takes its profile from its earlier sent row.
    prof = {r.user_id: r.os for r in activity.message_activity(msgs, D, keep="all").collect()}
    assert prof[3] == "iOS"


def test_changed_profile_does_not_multiply_counts(spark):
    msgs = _messages(spark, [(1, 2), (2, 1)]).unionByName(_messages(spark, [(1, 2)], os="Android")
                                                          .withColumn("time", F.col("time") + F.expr("INTERVAL 1 HOUR")))
    out = activity.message_activity(msgs, D).collect()
    one = [r for r in out if r.user_id == 1]
    assert len(one) == 1 and one[0].messages_sent == 2 and one[0].os == "Android"


def test_trailing_day_ranges(spark):
    today = dt.date(2025, 3, 20)
    feed = _feed(spark, [(_t(today - dt.timedelta(days=i)), 1, 1, "view", 1, 30, "Russia", "iOS", "ads", 1)
                         for i in range(1, 11)])
    msgs = _messages(spark, [])
    assert kpis.feed_kpis_daily(feed, today, 8).count() == 8
    assert kpis.app_kpis_daily(kpis.app_user_day(feed, msgs, today, 7)).count() == 7


def test_report_denominators(spark):
    today = D + dt.timedelta(days=1)

    def rows(user, action, n):
        return [(_t(D, user * 10 + i), user, 100 + i, action, 1, 30, "Russia", "iOS", "ads", 1) for i in range(n)]

    feed = _feed(spark, rows(1, "view", 4) + rows(1, "like", 2) + rows(2, "view", 2) + rows(3, "like", 1))
    msgs = _messages(spark, [(1, 5), (1, 5), (1, 6)])
    user_day = kpis.app_user_day(feed, msgs, today, 7)
    app = kpis.app_kpis(user_day).first()
    feed_row = kpis.feed_kpis(feed, D).first()
    assert (app.dau, app.views_per_user, app.likes_per_user, app.messages_per_user, app.ctr) == \
        (3, 3.0, 1.5, 1.0, pytest.approx(0.25))
    assert feed_row.ctr == pytest.approx(0.5)
    aud = kpis.audience_composition(user_day).first()
    assert aud.users_with_messages + aud.users_feed_only == app.dau


def test_round_half_to_even_on_hundredths(spark):
    df = spark.createDataFrame([(1 / 8,), (3 / 8,), (23 / 40,)], "x double")
    assert [r.r for r in df.select(round2("x").alias("r")).collect()] == [0.12, 0.38, 0.57]


def test_cube_all_dimensions_have_equal_totals(spark, root):
    from feedpulse.plans import activity_jobs

    totals = (activity_jobs.daily_cube_all(spark, root).groupBy("dimension")
              .agg(*[F.sum(m).alias(m) for m in ("views", "likes", "messages_sent", "users_received")])
              .drop("dimension").distinct().count())
    assert totals == 1


def test_sent_equals_received_over_everyone(spark, root):
    from feedpulse.plans import activity_jobs

    row = activity_jobs.message_activity_all(spark, root).agg(
        F.sum("messages_sent").alias("s"), F.sum("messages_received").alias("r")).first()
    assert row.s == row.r
