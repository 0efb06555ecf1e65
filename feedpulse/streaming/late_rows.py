"""Rows that reach the product after their 15-minute bucket has closed.

Deliveries are read as streams.  Each micro-batch leaves a small summary: rows
and latest time per (delivery, bucket).  Whether a row is late follows from the
summaries alone, so neither the size of the micro-batches nor a restart changes
a count, and no streaming state is kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import floor_to_seconds, utc_date
from feedpulse.operators.anomaly import BUCKET_SECONDS
from feedpulse.session import run_dir
from feedpulse.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from feedpulse.sources.tables import table_path
from feedpulse.streaming.buckets import BATCH_BYTES, BUCKET, LATENESS, file_stream

SUMMARY = "log string, batch_id bigint, delivered_at timestamp, bucket timestamp, rows bigint, latest timestamp"


def _delivered(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("delivered_at", T.TimestampType()), *schema.fields])


def summarize_deliveries(spark: SparkSession, feed_path: str, messages_path: str, target: str,
                         batch_bytes: int = BATCH_BYTES) -> None:
    """Read the deliveries that ``target`` has not seen yet and store their summaries there.

    A micro-batch repeated after a stop writes the folder of its own number
    again, so its rows count once.
    """
    def store(log: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            (batch.where("user_id IS NOT NULL").groupBy("delivered_at", floor_to_seconds("time", BUCKET_SECONDS).alias("bucket"))
             .agg(F.count("*").alias("rows"), F.max("time").alias("latest"))
             .write.mode("overwrite").parquet(os.path.join(target, "summaries", f"log={log}", f"batch_id={batch_id}")))
        return handle

    logs = (("feed", feed_path, FEED_ACTIONS), ("message", messages_path, MESSAGE_ACTIONS))
    running = [file_stream(spark, _delivered(schema), path, batch_bytes).writeStream.foreachBatch(store(log))
               .option("checkpointLocation", os.path.join(target, "checkpoints", log)).trigger(availableNow=True).start()
               for log, path, schema in logs]
    for query in running:
        query.awaitTermination()


def count_late_rows(summaries: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Late rows per log and day.

    A row is late if, before its delivery, a time at least ``lateness`` past the
    end of the row's bucket had been delivered in the same log.
    """
    # One row per delivery, so the window sees a few thousand rows a year.
    deliveries = summaries.groupBy("log", "delivered_at").agg(F.max("latest").alias("latest"))
    earlier = Window.partitionBy("log").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = deliveries.select("log", "delivered_at", F.max("latest").over(earlier).alias("high_mark"))
    closed = F.col("bucket") + F.expr(f"INTERVAL {BUCKET}") <= F.col("high_mark") - F.expr(f"INTERVAL {lateness}")
    return (summaries.join(marks, ["log", "delivered_at"]).where(closed)
            .groupBy("log", utc_date("bucket").alias("day")).agg(F.sum("rows").alias("late_rows")))


def stream_late_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rows per log and day that were delivered after their bucket had closed, once both streams are read."""
    target = target or run_dir(spark, "stream_late_rows")
    summarize_deliveries(spark, table_path(root, "feed_deliveries"), table_path(root, "message_deliveries"), target)
    return count_late_rows(spark.read.schema(SUMMARY).parquet(os.path.join(target, "summaries")))
