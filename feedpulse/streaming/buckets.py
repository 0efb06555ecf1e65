"""Streaming 15-minute buckets of the five alert metrics.

Each log is read as a file stream with its declared schema and its own
event-time watermark (7 hours allowed lateness), in a query of its own, so a
quiet log never holds back the other's buckets.  Distinct users per bucket are exact
and keep compact state: a first windowed aggregation collects the users of each bucket
in a fixed number of sets, a second adds up their sizes.  So the number of state rows
follows the open buckets, and a user costs eight bytes in one of them.  In
append mode each bucket is emitted once, after the watermark passes its end.
Each emitted bucket carries its number of rows.  Rows of the log that a closed
bucket lacks came too late; they are counted by comparing the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import floor_to_seconds, utc_date
from feedpulse.operators.anomaly import BUCKET_SECONDS
from feedpulse.session import run_dir, use_state_store
from feedpulse.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from feedpulse.sources.tables import table_path

LATENESS = "7 hours"
BUCKET = "15 minutes"
#: Most input of one micro-batch, which bounds its state; files are read in the order in which they were written.
BATCH_BYTES = 16 * 2**30
#: Sets that share the users of one bucket.  Checkpoints depend on it.
USER_SETS = 16


def file_stream(spark: SparkSession, schema, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet file stream over a table, which may be one file or a folder."""
    # Streams take a folder or a pattern; as a pattern, the path of a single file is accepted too.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{path[:-1]}[{path[-1]}]")


LOGS = ("feed", "messages")


def log_events(spark: SparkSession, log: str, path: str, lateness: str = LATENESS, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Events of one log as (time, user_id, is_view, is_like) with its event-time watermark."""
    if log == "feed":
        rows = file_stream(spark, FEED_ACTIONS, path, batch_bytes)
        flags = [F.when(F.col("action") == "view", 1).otherwise(0).alias("is_view"),
                 F.when(F.col("action") == "like", 1).otherwise(0).alias("is_like")]
    elif log == "messages":
        rows = file_stream(spark, MESSAGE_ACTIONS, path, batch_bytes)
        flags = [F.lit(0).alias("is_view"), F.lit(0).alias("is_like")]
    else:
        raise ValueError(f"unknown log {log!r}")
    return (rows.where(F.col("user_id").isNotNull()).select("time", "user_id", *flags)
            .withWatermark("time", lateness))


def bucket_stream(spark: SparkSession, log: str, path: str, lateness: str = LATENESS, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Streaming (metric, ts, value, rows) of one log, one per metric and closed bucket; rows counts all its events.

    Each log runs as its own query, so its buckets close by its own watermark.
    """
    events = log_events(spark, log, path, lateness, batch_bytes)
    per_set = events.groupBy(F.window("time", BUCKET), F.pmod(F.xxhash64("user_id"), F.lit(USER_SETS)).alias("user_set")).agg(
        F.size(F.collect_set("user_id")).alias("users"),
        F.sum("is_view").alias("views"), F.sum("is_like").alias("likes"), F.count(F.lit(1)).alias("rows"))
    per_bucket = per_set.groupBy(F.window(F.window_time("window"), BUCKET).alias("bucket")).agg(
        F.sum("users").alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.sum("rows").alias("rows"))

    def metric(name, col):
        return F.struct(F.lit(name).alias("metric"), F.col(col).cast("long").alias("value"))

    if log == "feed":
        metrics = F.array(metric("feed_users", "users"), metric("views", "views"), metric("likes", "likes"))
    else:
        metrics = F.array(metric("message_users", "users"), metric("messages", "rows"))
    return (per_bucket.select(F.col("bucket.start").alias("ts"), "rows", F.explode(metrics).alias("m"))
            .select(F.col("m.metric").alias("metric"), "ts", F.col("m.value").alias("value"), "rows"))


def late_rows(spark: SparkSession, feed_path: str, messages_path: str, target: str, lateness: str = LATENESS) -> DataFrame:
    """Rows per log and day that closed buckets lack because they came too late.

    Once the queries have read a log, every bucket that ended ``lateness`` before its
    greatest time is closed, emitted or not.  So the count follows from the log and the
    stored buckets, however often the job was restarted.
    """
    emitted = _stored(spark, target).groupBy("log", "ts").agg(F.max("rows").alias("counted"))
    read = [spark.read.schema(schema).parquet(path).where("user_id IS NOT NULL")
            .groupBy(F.lit(log).alias("log"), floor_to_seconds("time", BUCKET_SECONDS).alias("ts")).agg(F.count("*").alias("rows"), F.max("time").alias("latest"))
            for log, path, schema in zip(LOGS, (feed_path, messages_path), (FEED_ACTIONS, MESSAGE_ACTIONS))]
    buckets = read[0].union(read[1])
    marks = buckets.groupBy("log").agg(F.max("latest").alias("high_mark"))
    closed = F.col("ts") + F.expr(f"INTERVAL {BUCKET}") <= F.col("high_mark") - F.expr(f"INTERVAL {lateness}")
    missing = F.col("rows") - F.coalesce("counted", F.lit(0))
    # One mark per log.
    return (buckets.join(F.broadcast(marks), "log").where(closed).join(emitted, ["log", "ts"], "left")
            .where(missing > 0).groupBy("log", utc_date("ts").alias("day")).agg(F.sum(missing).alias("late_rows")))


def run_bucket_stream(spark: SparkSession, feed_path: str, messages_path: str, target: str,
                      lateness: str = LATENESS, available_now: bool = True,
                      state_store: str | None = None, batch_bytes: int = BATCH_BYTES) -> None:
    """Run one bucket query per log into ``target/buckets/log=<log>``, then store the counts of late rows.

    With ``available_now`` the queries process everything present and stop;
    restarting them from the same checkpoints continues where they stopped.
    Queries that run on never reach the last step; :func:`late_rows` gives the
    counts whenever they have caught up with the logs.
    For large state (millions of users per bucket) pass
    ``state_store='rocksdb'`` on the first start of a checkpoint.
    """
    use_state_store(spark, state_store)
    queries = {}
    for log, path in zip(LOGS, (feed_path, messages_path)):
        writer = (bucket_stream(spark, log, path, lateness, batch_bytes).writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", os.path.join(target, "checkpoints", f"buckets_{log}")))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries[log] = writer.start(os.path.join(target, "buckets", f"log={log}"))
    for query in queries.values():
        query.awaitTermination()
    late_rows(spark, feed_path, messages_path, target, lateness).write.mode("overwrite").parquet(os.path.join(target, "late_rows"))


def _stored(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("metric string, ts timestamp, value bigint, rows bigint, log string").parquet(os.path.join(target, "buckets"))


def read_buckets(spark: SparkSession, target: str) -> DataFrame:
    """The emitted buckets of a bucket stream run."""
    return _stored(spark, target).select("metric", "ts", "value")


def stream_buckets(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Closed buckets of both logs emitted by the streaming job, once all input is read."""
    target = target or run_dir(spark, "stream_buckets")
    run_bucket_stream(spark, table_path(root, "feed_actions"), table_path(root, "message_actions"), target)
    return read_buckets(spark, target)
