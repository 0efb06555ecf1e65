"""Streaming buckets and alerts: parity with batch, restart from the checkpoint, late rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import anomaly
from feedpulse.plans.reference import reference_sql
from feedpulse.sources.tables import read_feed, read_messages
from feedpulse.streaming import alerts as stream_alerts
from feedpulse.streaming import buckets as stream_buckets
from feedpulse.streaming import late_rows
from tests.conftest import data_root
from tests.frames import assert_same_rows

SPLIT = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def logs(spark):
    """The smallest logs split into an early and a late file each, in a scratch folder."""
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="run-stream-")
    feed, msgs = read_feed(spark, root), read_messages(spark, root)
    for name, df in (("feed", feed), ("messages", msgs)):
        df.where(F.col("time") < F.lit(SPLIT)).coalesce(1).write.parquet(os.path.join(base, "early", name))
        df.where(F.col("time") >= F.lit(SPLIT)).coalesce(1).write.parquet(os.path.join(base, "late", name))
    return base, feed, msgs


def _folder_with(base, parts, name):
    """A fresh input folder holding the parquet files of the given parts."""
    target = tempfile.mkdtemp(prefix="run-input-", dir=base)
    for part in parts:
        src = os.path.join(base, part, name)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(target, f"{part}-{f}"))
    return target


def _add(base, folder, part, name):
    src = os.path.join(base, part, name)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(folder, f"{part}-{f}"))


def _batch_series(feed, msgs):
    return anomaly.metric_series(feed, msgs).select("metric", "ts", F.col("value").cast("long").alias("value"))


def test_stream_buckets_match_batch_and_survive_restart(spark, logs):
    base, feed, msgs = logs
    feed_dir, msg_dir = _folder_with(base, ["early"], "feed"), _folder_with(base, ["early"], "messages")
    target = tempfile.mkdtemp(prefix="run-buckets-", dir=base)
    stream_buckets.run_bucket_stream(spark, feed_dir, msg_dir, target)
    first = stream_buckets.read_buckets(spark, target).count()
    _add(base, feed_dir, "late", "feed")
    _add(base, msg_dir, "late", "messages")
    stream_buckets.run_bucket_stream(spark, feed_dir, msg_dir, target)
    emitted = stream_buckets.read_buckets(spark, target)
    assert emitted.count() > first
    assert emitted.groupBy("metric", "ts").count().where("count > 1").count() == 0
    # Every emitted bucket equals the batch bucket; every bucket closed 7 hours before the end is there.
    batch = _batch_series(feed, msgs)
    assert emitted.exceptAll(batch).count() == 0
    for log, metrics in ((feed, ["feed_users", "views", "likes"]), (msgs, ["message_users", "messages"])):
        last = log.where("user_id IS NOT NULL").agg(F.max("time")).first()[0] - dt.timedelta(hours=7, minutes=15)
        closed = batch.where(F.col("metric").isin(metrics) & (F.col("ts") <= F.lit(last)))
        assert closed.count() > 0 and closed.exceptAll(emitted).count() == 0
    assert spark.read.parquet(os.path.join(target, "late_rows")).count() == 0


def test_each_row_behind_the_watermark_is_counted_once(spark, logs):
    base, feed, _ = logs
    feed_dir, msg_dir = _folder_with(base, ["late"], "feed"), _folder_with(base, ["late"], "messages")
    target = tempfile.mkdtemp(prefix="run-late-", dir=base)
    stream_buckets.run_bucket_stream(spark, feed_dir, msg_dir, target)
    before = stream_buckets.read_buckets(spark, target)
    rows = before.count()
    # Fifty made-up actions of one user in one bucket, long closed.
    day = feed.agg(F.min("time")).first()[0].date()
    one = feed.where("user_id IS NOT NULL").limit(1).withColumn("time", F.lit(day).cast("timestamp"))
    one.crossJoin(spark.range(50)).drop("id").coalesce(1).write.mode("append").parquet(feed_dir)
    for _ in range(2):  # a restart without new rows keeps the count
        stream_buckets.run_bucket_stream(spark, feed_dir, msg_dir, target)
        late = spark.read.parquet(os.path.join(target, "late_rows")).collect()
        assert [tuple(r) for r in late] == [("feed", day, 50)]
    assert stream_buckets.read_buckets(spark, target).count() >= rows


def test_late_rows_are_counted_where_no_bucket_was_emitted(spark, tmp_path):
    """Made-up actions: after one at 20:00, five of 12:00 and three of 14:00 arrive."""
    feed, messages, target = (str(tmp_path / name) for name in ("feed", "messages", "target"))

    def arrive(hour, times):
        time = dt.datetime(2025, 3, 1, hour, tzinfo=dt.timezone.utc)
        rows = [(time, k, None, "view", None, None, None, None, None, None) for k in range(times)]
        spark.createDataFrame(rows, stream_buckets.FEED_ACTIONS).coalesce(1).write.mode("append").parquet(feed)

    spark.createDataFrame([], stream_buckets.MESSAGE_ACTIONS).write.parquet(messages)
    for hour, times, late in ((20, 1, []), (12, 5, [("feed", dt.date(2025, 3, 1), 5)]), (14, 3, [("feed", dt.date(2025, 3, 1), 5)])):
        arrive(hour, times)
        stream_buckets.run_bucket_stream(spark, feed, messages, target)
        assert [tuple(r) for r in spark.read.parquet(os.path.join(target, "late_rows")).collect()] == late
    assert stream_buckets.read_buckets(spark, target).count() == 0
    arrive(23, 1)  # closes the bucket of 14:00
    stream_buckets.run_bucket_stream(spark, feed, messages, target)
    found = {(r.metric, r.value) for r in stream_buckets.read_buckets(spark, target).collect()}
    assert found == {("feed_users", 3), ("views", 3), ("likes", 0)}


def test_small_micro_batches_give_the_same_buckets(spark, logs):
    base, feed, msgs = logs
    feed_dir, msg_dir = (_folder_with(base, ["early"], log) for log in ("feed", "messages"))
    _add(base, feed_dir, "late", "feed")
    _add(base, msg_dir, "late", "messages")
    target = tempfile.mkdtemp(prefix="run-small-", dir=base)
    stream_buckets.run_bucket_stream(spark, feed_dir, msg_dir, target, batch_bytes=1)
    emitted = stream_buckets.read_buckets(spark, target)
    assert emitted.exceptAll(_batch_series(feed, msgs)).count() == 0 and emitted.count() > 0
    batches = [f for f in os.listdir(os.path.join(target, "checkpoints", "buckets_feed", "commits")) if f.isdigit()]
    assert len(batches) > 2


def test_late_deliveries_by_hand(spark, tmp_path):
    def at(hour, minute=0):
        return dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour, minutes=minute)

    # Made-up deliveries: (delivered_at, time, user_id).
    first = [(at(1), at(0, 50), 1), (at(9), at(8, 15), 1), (at(9), at(0, 50), 1), (at(9), at(23), None)]
    second = [(at(10), at(1, 0), 2), (at(10), at(1, 14), 2), (at(10), at(1, 15), 2), (at(10), at(0, 5), None), (at(10), at(1, 0), 2)]

    def write(rows, name):
        columns = late_rows._delivered(stream_buckets.FEED_ACTIONS).fieldNames()
        frame = spark.createDataFrame(rows, "delivered_at timestamp, time timestamp, user_id bigint")
        kinds = {f.name: f.dataType for f in stream_buckets.FEED_ACTIONS}
        frame.select(*(c if c in frame.columns else F.lit(None).cast(kinds[c]).alias(c) for c in columns)).coalesce(1).write.mode("append").parquet(name)

    def found(target):
        late_rows.summarize_deliveries(spark, feed, messages, target, batch_bytes=1)
        summaries = spark.read.schema(late_rows.SUMMARY).parquet(os.path.join(target, "summaries"))
        return [tuple(r) for r in late_rows.count_late_rows(summaries).collect()]

    feed, messages = str(tmp_path / "feed"), str(tmp_path / "messages")
    write(second, feed)
    write([], messages)
    stopped = str(tmp_path / "stopped")
    assert found(stopped) == []
    write(first, feed)  # the earlier delivery is read last
    expected = [("feed", dt.date(2025, 3, 1), 3)]
    assert found(stopped) == expected and found(stopped) == expected and found(str(tmp_path / "whole")) == expected


def test_stream_alerts_equal_backtest_over_emitted_buckets_after_restart(spark, logs):
    base, _, _ = logs
    feed_dir, msg_dir = _folder_with(base, ["early"], "feed"), _folder_with(base, ["early"], "messages")
    target = tempfile.mkdtemp(prefix="run-alerts-", dir=base)
    stream_alerts.run_alert_stream(spark, feed_dir, msg_dir, target)
    _add(base, feed_dir, "late", "feed")
    _add(base, msg_dir, "late", "messages")
    stream_alerts.run_alert_stream(spark, feed_dir, msg_dir, target)
    alerts = stream_alerts.read_alerts(spark, target)
    emitted = stream_alerts.read_stored_buckets(spark, target).select(
        "metric", "ts", F.col("value").cast("double").alias("value"))
    expected = anomaly.breaches(anomaly.anomaly_bands(emitted, causal=True))
    assert alerts.count() > 0
    assert alerts.exceptAll(expected).count() == 0 and expected.exceptAll(alerts).count() == 0
    # The few rows kept for the next batch are not spread over all shuffle partitions.
    for _, _, files in os.walk(os.path.join(target, "tail")):
        assert sum(f.endswith(".parquet") for f in files) <= 1


def test_replayed_batch_changes_nothing(spark, logs):
    base, _, _ = logs
    target = tempfile.mkdtemp(prefix="run-replay-", dir=base)
    handle = stream_alerts.alert_batch_handler(target, "feed")
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([("views", start + dt.timedelta(minutes=15 * i), 10 + i % 3) for i in range(8)],
                                 "metric string, ts timestamp, value bigint")
    handle(rows, 0)
    handle(rows, 0)
    assert stream_alerts.read_stored_buckets(spark, target).count() == 8


def test_rocksdb_state_store_gives_the_same_buckets(spark, logs):
    base, _, _ = logs
    feed_dir, msg_dir = _folder_with(base, ["early"], "feed"), _folder_with(base, ["early"], "messages")
    plain, rocks = (tempfile.mkdtemp(prefix="run-state-", dir=base) for _ in range(2))
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    stream_buckets.run_bucket_stream(spark, feed_dir, msg_dir, plain)
    try:
        stream_buckets.run_bucket_stream(spark, feed_dir, msg_dir, rocks, state_store="rocksdb")
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    a, b = stream_buckets.read_buckets(spark, plain), stream_buckets.read_buckets(spark, rocks)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_each_log_closes_buckets_by_its_own_watermark(spark, logs):
    base, feed, msgs = logs
    # The message log stops at the split while the feed goes on to the end.
    feed_dir, msg_dir = _folder_with(base, ["early", "late"], "feed"), _folder_with(base, ["early"], "messages")
    target = tempfile.mkdtemp(prefix="run-quiet-", dir=base)
    stream_buckets.run_bucket_stream(spark, feed_dir, msg_dir, target)
    emitted = stream_buckets.read_buckets(spark, target)
    feed_end = feed.agg(F.max("time")).first()[0]
    latest_feed = emitted.where(F.col("metric") == "views").agg(F.max("ts")).first()[0]
    assert latest_feed.replace(tzinfo=None) >= (feed_end - dt.timedelta(hours=7, minutes=30)).replace(tzinfo=None)
    latest_msg = emitted.where(F.col("metric") == "messages").agg(F.max("ts")).first()[0]
    assert latest_msg.replace(tzinfo=None) < SPLIT.replace(tzinfo=None)


def test_missing_tail_falls_back_to_stored_buckets(spark, logs):
    base, _, _ = logs
    target = tempfile.mkdtemp(prefix="run-tail-", dir=base)
    handle = stream_alerts.alert_batch_handler(target, "feed")
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    # A made-up series: steady values, then a spike in the second batch.
    values = [10, 12, 11, 13, 12, 11, 10, 12, 11, 12, 13, 11] + [60, 11]
    rows = [("views", start + dt.timedelta(minutes=15 * i), v) for i, v in enumerate(values)]
    first = spark.createDataFrame(rows[:12], "metric string, ts timestamp, value bigint")
    second = spark.createDataFrame(rows[12:], "metric string, ts timestamp, value bigint")
    handle(first, 0)
    handle(second, 2)
    alerts = stream_alerts.read_alerts(spark, target)
    emitted = stream_alerts.read_stored_buckets(spark, target).select(
        "metric", "ts", F.col("value").cast("double").alias("value"))
    expected = anomaly.breaches(anomaly.anomaly_bands(emitted, causal=True))
    assert alerts.where("value = 60").count() == 1
    assert alerts.exceptAll(expected).count() == 0 and expected.exceptAll(alerts).count() == 0


def test_late_deliveries_match_reference(spark, root, duck):
    found = late_rows.stream_late_rows(spark, root)
    assert found.count() > 0
    assert_same_rows(found, duck.sql(reference_sql("stream_late_rows")))


def test_state_does_not_grow_by_a_row_per_user(spark, tmp_path):
    """Made-up views of 3,000 users, two each, in one bucket that stays open until a later view closes it."""
    feed, checkpoint = str(tmp_path / "feed"), str(tmp_path / "checkpoint")
    kinds = {f.name: f.dataType for f in stream_buckets.FEED_ACTIONS}

    def arrive(rows, hour):
        given = {"time": F.lit(dt.datetime(2025, 3, 1, hour, tzinfo=dt.timezone.utc)), "user_id": F.col("id") % 3000, "action": F.lit("view")}
        spark.range(rows).select(*(given.get(c, F.lit(None)).cast(kinds[c]).alias(c) for c in kinds)).coalesce(1).write.mode("append").parquet(feed)
        query = (stream_buckets.bucket_stream(spark, "feed", feed).writeStream.option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start(str(tmp_path / "buckets"), "parquet"))
        query.awaitTermination()
        return sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"])

    assert 0 < arrive(6000, 1) <= stream_buckets.USER_SETS
    arrive(1, 12)
    found = {r.metric: (r.value, r.rows) for r in spark.read.parquet(str(tmp_path / "buckets")).collect()}
    assert found == {"feed_users": (3000, 6000), "views": (6000, 6000), "likes": (0, 6000)}
