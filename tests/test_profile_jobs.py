"""Profiles kept from load to load: equal to those of the whole logs, whatever the order of loads."""

from __future__ import annotations

import datetime as dt

from feedpulse.plans import activity_jobs, profile_jobs
from feedpulse.plans.reference import reference_sql
from feedpulse.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from feedpulse.sources.tables import read_messages, table_path
from tests.conftest import data_root
from tests.frames import assert_same_rows


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_profile_history_matches_reference(spark, root, duck):
    assert_same_rows(profile_jobs.profile_history(spark, root), duck.sql(reference_sql("profile_history")))


def test_days_merged_in_any_order_and_again(spark, tmp_path):
    """Made-up rows of one user over three days: a value returns, one is unknown, two stand at the same time."""
    def at(day, hour):
        return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)

    feed = [(at(d, h), 7, None, "view", gender, age, "X", os, "ads", 1) for d, h, gender, age, os in
            [(1, 1, 0, 0, "iOS"), (1, 5, 0, 30, None), (1, 5, 1, 9, "iOS"), (2, 3, 1, 0, "Android"), (2, 3, 1, 0, "Android"), (3, 9, 1, 9, "Android")]]
    sent = [(at(d, h), 7, 8, 1, 30, "X", os, None) for d, h, os in [(2, 22, "iOS"), (3, 1, "iOS")]]
    source = str(tmp_path / "logs")
    spark.createDataFrame(feed, FEED_ACTIONS).write.parquet(table_path(source, "feed_actions"))
    spark.createDataFrame(sent, MESSAGE_ACTIONS).write.parquet(table_path(source, "message_actions"))
    expected = [("age", "30", at(1, 5), at(3, 9)), ("age", "9", at(3, 9), None), ("country", "X", at(1, 1), None),
                ("gender", "0", at(1, 1), at(1, 5)), ("gender", "1", at(1, 5), None),
                ("os", "iOS", at(1, 1), at(2, 3)), ("os", "Android", at(2, 3), at(2, 22)), ("os", "iOS", at(2, 22), at(3, 9)), ("os", "Android", at(3, 9), None),
                ("source", "ads", at(1, 1), None)]
    expected = sorted(((7, d, v, *(t and t.replace(tzinfo=None) for t in times)) for d, v, *times in expected), key=str)
    utc = lambda found: sorted(((*r[:3], *(t and t.astimezone(dt.timezone.utc).replace(tzinfo=None) for t in r[3:])) for r in map(tuple, found.collect())), key=str)
    assert utc(profile_jobs.profile_history(spark, source)) == expected
    for days in ([1, 2, 3], [3, 1, 2, 2]):
        store = str(tmp_path / "-".join(map(str, days)))
        for day in days:
            found = profile_jobs.merge_profile_days(spark, source, store, f"2025-03-0{day}")
        assert utc(found) == expected


def test_a_day_needs_only_its_rows_and_the_stored_profiles(spark, tmp_path):
    source, store, day = data_root("sf0.001"), str(tmp_path / "senders"), "2025-03-28"
    messages = read_messages(spark, source)
    profile_jobs.merge_senders(messages.where(f"time < '{day}'"), store)
    alone = str(tmp_path / "day")
    messages.where(f"time >= '{day}'").write.parquet(table_path(alone, "message_actions"))
    whole = rows(activity_jobs.message_activity_all(spark, source, day))
    for _ in range(2):
        assert rows(activity_jobs.message_activity_all(spark, alone, day, profiles=store)) == whole
    assert any(None not in r for r in whole)
