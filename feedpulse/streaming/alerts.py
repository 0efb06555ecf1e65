"""Streaming alert job: judge each newly closed bucket against its causal band.

The bucket stream feeds ``foreachBatch``.  Each micro-batch

1. stores its closed buckets under ``buckets/batch_id=<id>`` (overwrite, so a
   replayed batch rewrites the same rows),
2. reads the previous batch's tail: the last 10 rows of each metric (the
   causal band needs the 3 previous fences, which need 7 rows each),
3. scores the new rows with that history, stores their breaches under
   ``alerts/batch_id=<id>`` and writes its own tail.

Buckets close in watermark order, so a batch's buckets follow every bucket of
earlier batches in time.  The alert table therefore equals the batch backtest
over the emitted buckets; a restart from the checkpoint replays an unfinished
batch with the same id and changes nothing.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.operators import anomaly
from feedpulse.session import run_dir, use_state_store
from feedpulse.sources.tables import table_path
from feedpulse.streaming.buckets import BATCH_BYTES, LATENESS, LOGS, bucket_stream

HISTORY_NEEDED = anomaly.HISTORY_ROWS + anomaly.SMOOTH_HALF_WIDTH
BUCKET_SCHEMA = "metric string, ts timestamp, value bigint, log string, batch_id long"
ALERT_SCHEMA = "metric string, ts timestamp, value double, up double, down double, log string, batch_id long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def history_tail(stored: DataFrame, before_batch: int, rows: int = HISTORY_NEEDED) -> DataFrame:
    """The last ``rows`` stored buckets of each metric from batches before ``before_batch``."""
    latest = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    return (stored.where(F.col("batch_id") < before_batch)
            .withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= rows)
            .select("metric", "ts", "value"))


def judge(history: DataFrame, new: DataFrame) -> DataFrame:
    """Breaches among the ``new`` rows, scored with causal bands over history + new."""
    series = history.unionByName(new.select("metric", "ts", "value")).select(
        "metric", "ts", F.col("value").cast("double").alias("value"))
    bands = anomaly.anomaly_bands(series, causal=True)
    fresh = bands.join(new.select("metric", "ts"), ["metric", "ts"], "left_semi")
    return anomaly.breaches(fresh)


def alert_batch_handler(target: str, log: str, session: SparkSession | None = None):
    """A ``foreachBatch`` function storing one log's buckets and alerts of each batch idempotently.

    Besides the buckets and alerts, every batch writes the last rows each metric
    needs for scoring (its "tail") under ``tail/batch_id=<id>``, so the next batch
    reads one small table instead of the whole history.  Batch ids are
    consecutive; if the previous tail is missing, the stored buckets are used.

    Only the buckets are written in the stream's own session, which runs without
    adaptive execution and so gives every shuffle all its partitions.  The few rows
    of closed buckets are judged in ``session``.
    """
    buckets_path = os.path.join(target, "buckets", f"log={log}")
    alerts_path = os.path.join(target, "alerts", f"log={log}")
    tail_path = os.path.join(target, "tail", f"log={log}")
    stored_schema = "metric string, ts timestamp, value bigint, batch_id long"
    tail_schema = "metric string, ts timestamp, value bigint"

    def previous_tail(spark, batch_id):
        if batch_id == 0:
            return spark.createDataFrame([], tail_schema)
        try:
            return spark.read.schema(tail_schema).parquet(os.path.join(tail_path, f"batch_id={batch_id - 1}"))
        except AnalysisException:
            return history_tail(_read(spark, buckets_path, stored_schema), batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = session or batch.sparkSession
        closed = os.path.join(buckets_path, f"batch_id={batch_id}")
        batch.select("metric", "ts", "value").write.mode("overwrite").parquet(closed)
        new = spark.read.schema(tail_schema).parquet(closed)
        history = previous_tail(spark, batch_id)
        judge(history, new).write.mode("overwrite").parquet(os.path.join(alerts_path, f"batch_id={batch_id}"))
        latest = Window.partitionBy("metric").orderBy(F.col("ts").desc())
        tail = (history.unionByName(new).withColumn("_rn", F.row_number().over(latest))
                .where(F.col("_rn") <= HISTORY_NEEDED).drop("_rn"))
        tail.write.mode("overwrite").parquet(os.path.join(tail_path, f"batch_id={batch_id}"))

    return handle


def run_alert_stream(spark: SparkSession, feed_path: str, messages_path: str, target: str,
                     lateness: str = LATENESS, available_now: bool = True,
                     state_store: str | None = None, batch_bytes: int = BATCH_BYTES) -> None:
    """Run one alert query per log with its checkpoint under ``target`` (metrics are disjoint per log)."""
    use_state_store(spark, state_store)
    queries = []
    for log, path in zip(LOGS, (feed_path, messages_path)):
        writer = (bucket_stream(spark, log, path, lateness, batch_bytes).writeStream.outputMode("append")
                  .foreachBatch(alert_batch_handler(target, log, spark))
                  .option("checkpointLocation", os.path.join(target, "checkpoints", f"alerts_{log}")))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    for query in queries:
        query.awaitTermination()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    return _read(spark, os.path.join(target, "alerts"), ALERT_SCHEMA).select("metric", "ts", "value", "up", "down")


def read_stored_buckets(spark: SparkSession, target: str) -> DataFrame:
    return _read(spark, os.path.join(target, "buckets"), BUCKET_SCHEMA)


def stream_alerts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The alert table after the streaming job has read both logs."""
    target = target or run_dir(spark, "stream_alerts")
    run_alert_stream(spark, table_path(root, "feed_actions"), table_path(root, "message_actions"), target)
    return read_alerts(spark, target)
