"""Alert metrics of logs that arrive in deliveries, kept as what each delivery changed.

A delivery may bring rows of buckets that earlier alert runs have judged already.  Each
metric of a bucket is therefore a sum of changes, one per delivery: a run at some time
sees the changes delivered by then, and later ones never alter what it saw.  Distinct
users add up too, since a user counts only for the delivery that first brought them into
the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_where, floor_to_seconds, utc_date
from feedpulse.operators.anomaly import BUCKET_SECONDS

BUCKET_USER = ["log", "ts", "user_id"]


def delivered_counts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows, views and likes per log, bucket, user and delivery, read in one pass.

    Rows without a user are counted under null: they change no metric, but their
    delivery starts an alert run.
    """
    def rows(log: DataFrame, name: str, action) -> DataFrame:
        return log.select(F.lit(name).alias("log"), floor_to_seconds("time", BUCKET_SECONDS).alias("ts"), "user_id", "delivered_at",
                          action.alias("action"))

    both = rows(feed, "feed", F.col("action")).unionByName(rows(messages, "message", F.lit(None).cast("string")))
    return (both.groupBy(*BUCKET_USER, "delivered_at")
            .agg(F.count("*").alias("rows"), count_where(F.col("action") == "view").alias("views"),
                 count_where(F.col("action") == "like").alias("likes"))
            .withColumn("event_date", utc_date("ts")))


def in_time(counts: DataFrame) -> DataFrame:
    """Counts that some alert run can see: no run looks back beyond the day before its own."""
    return counts.where(F.col("user_id").isNotNull() & (F.col("event_date") >= F.date_sub(utc_date("delivered_at"), 1)))


def first_seen(counts: DataFrame, known: DataFrame) -> DataFrame:
    """The delivery that first brought each user into a bucket, of users not ``known`` there."""
    first = counts.groupBy(*BUCKET_USER, "event_date").agg(F.min("delivered_at").alias("delivered_at"))
    return first.join(known.select(*BUCKET_USER), BUCKET_USER, "left_anti")


def metric_changes(counts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """What each delivery added to each metric of each bucket: one row per metric, ts and delivered_at.

    A bucket that has rows gets a change, if only of 0, in every metric of its log.
    """
    keys, measures = ["log", "event_date", "ts", "delivered_at"], ["users", "rows", "views", "likes"]
    nothing = F.lit(0).cast("long")
    added = (counts.select(*keys, nothing.alias("users"), "rows", "views", "likes")
             .unionByName(arrivals.select(*keys, F.lit(1).cast("long").alias("users"), *(nothing.alias(m) for m in measures[1:])))
             .groupBy(*keys).agg(*(F.sum(m).alias(m) for m in measures)))

    def listed(**metrics: str):
        return F.array(*(F.struct(F.lit(name).alias("metric"), F.col(source).alias("change")) for name, source in metrics.items()))

    metrics = F.when(F.col("log") == "feed", listed(feed_users="users", views="views", likes="likes")).otherwise(
        listed(message_users="users", messages="rows"))
    return added.select("event_date", "ts", "delivered_at", F.inline(metrics))


def series_of_runs(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """The series (run_at, metric, ts, value) that the alert run at each ``run_at`` judges.

    It holds the closed buckets since 00:00 of the day before, as known at that run.
    Changes meet the runs of their own and of the next day through the runs' date.
    """
    dated = runs.select("run_at", utc_date("run_at").alias("run_date"))
    seen_on = F.explode(F.array("event_date", F.date_add("event_date", 1)))
    known = (changes.withColumn("run_date", seen_on).join(dated, "run_date")
             .where((F.col("delivered_at") <= F.col("run_at")) & (F.col("ts") < floor_to_seconds("run_at", BUCKET_SECONDS))))
    return known.groupBy("run_at", "metric", "ts").agg(F.sum("change").cast("double").alias("value"))
