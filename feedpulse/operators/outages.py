"""Stretches in which a log has no rows at all, which alert rules on non-empty buckets cannot see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import SECONDS_PER_DAY
from feedpulse.operators.anomaly import BUCKET_SECONDS


def _until(end: Column, time_of_day: Column) -> Column:
    """Number of the last day on which ``time_of_day`` is not after ``end``."""
    return F.floor((end - time_of_day) / SECONDS_PER_DAY)


def log_outages(logs: dict[str, DataFrame]) -> DataFrame:
    """Every longest run of 15-minute buckets without rows between the first and the last bucket of each log.

    ``expected_rows`` adds up, over these buckets, the log's mean number of rows at the
    same UTC time of day, over all days of its span, days without rows included.  After
    the first aggregation there is one row per bucket, so the windows see a series that
    grows with time only.
    """
    start = (F.floor(F.unix_seconds("time") / BUCKET_SECONDS) * BUCKET_SECONDS).alias("start")
    counted = None
    for name, log in logs.items():
        rows = log.groupBy(F.lit(name).alias("log"), start).agg(F.count(F.lit(1)).alias("rows"))
        counted = rows if counted is None else counted.unionByName(rows)
    following = F.lead("start").over(Window.partitionBy("log").orderBy("start"))
    gaps = (counted.select("log", (F.col("start") + BUCKET_SECONDS).alias("start"), following.alias("end")).where("start < end"))

    spans = counted.groupBy("log").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    time_of_day = F.pmod("start", F.lit(SECONDS_PER_DAY))
    daily = counted.groupBy("log", time_of_day.alias("time_of_day")).agg(F.sum("rows").alias("rows"))
    days = _until(F.col("last"), F.col("time_of_day")) - _until(F.col("first") - 1, F.col("time_of_day"))
    means = daily.join(spans, "log").select("log", "time_of_day", (F.col("rows") / days).alias("mean"))

    buckets = gaps.select("*", F.explode(F.sequence("start", F.col("end") - BUCKET_SECONDS, F.lit(BUCKET_SECONDS))).alias("bucket"))
    expected = (buckets.withColumn("time_of_day", F.pmod("bucket", F.lit(SECONDS_PER_DAY))).join(means, ["log", "time_of_day"], "left")
                .groupBy("log", "start", "end").agg(F.count(F.lit(1)).alias("buckets"), F.coalesce(F.sum("mean"), F.lit(0.0)).alias("expected_rows")))
    return expected.select("log", F.timestamp_seconds("start").alias("start_ts"), F.timestamp_seconds("end").alias("end_ts"), "buckets", "expected_rows")
