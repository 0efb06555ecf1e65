"""Fifteen-minute metric buckets and rolling interquartile alert bands.

The logs are reduced to buckets first (one row per non-empty bucket), then
unpivoted to a long series ``(metric, ts, value)`` so that all five metrics are
scored by one window pass partitioned by ``metric``.  A series has one row per
15-minute bucket, so its length grows with the time span covered, not with
event volume: the window partitions stay small at any data scale.

Window positions count rows; an empty bucket has no row, so it is skipped
rather than treated as zero (``fill_gaps=True`` inserts zero rows instead).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import (as_instant, count_where, day_start, floor_to_seconds,
                                         hour_minute, restrict_instants, utc_date)

BUCKET_SECONDS = 15 * 60
FEED_METRICS = ("feed_users", "views", "likes")
MESSAGE_METRICS = ("message_users", "messages")
ALL_METRICS = FEED_METRICS + MESSAGE_METRICS
FENCE_WIDTH = 4.0
HISTORY_ROWS = 7
SMOOTH_HALF_WIDTH = 3
#: Columns that tell series apart; the bands of several alert runs also need their time.
SERIES = ("metric",)
#: Audience attributes by which an alert is broken down.
SLICES = ("gender", "age", "country", "os", "source")


def alert_window(now: dt.datetime | str) -> tuple[dt.datetime, dt.datetime]:
    """[00:00 of the day before now's UTC date, start of the bucket containing now)."""
    t = as_instant(now)
    start = day_start(t.date() - dt.timedelta(days=1))
    epoch = int(t.timestamp())
    end = dt.datetime.fromtimestamp(epoch - epoch % BUCKET_SECONDS, tz=dt.timezone.utc)
    return start, end


def _windowed(df: DataFrame, now) -> DataFrame:
    rows = df.where(F.col("user_id").isNotNull())
    if now is None:
        return rows
    start, end = alert_window(now)
    return restrict_instants(rows, start, end)


def _bucketed(df: DataFrame, aggs) -> DataFrame:
    ts = floor_to_seconds("time", BUCKET_SECONDS)
    out = df.groupBy(ts.alias("ts")).agg(*aggs)
    return out.select("ts", utc_date("ts").alias("day"), hour_minute("ts").alias("hm"),
                      *[c for c in out.columns if c != "ts"])


def feed_buckets(feed: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Feed users, views and likes per non-empty bucket.

    With ``now``, only closed buckets since 00:00 of the previous day, as the
    15-minute alert run sees them; without it, the whole log.
    """
    rows = _windowed(feed, now)
    return _bucketed(rows, [F.count_distinct("user_id").cast("long").alias("feed_users"),
                            count_where(F.col("action") == "view").alias("views"),
                            count_where(F.col("action") == "like").alias("likes")])


def message_buckets(messages: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Distinct senders and messages per non-empty bucket (see :func:`feed_buckets`)."""
    rows = _windowed(messages, now)
    return _bucketed(rows, [F.count_distinct("user_id").cast("long").alias("message_users"),
                            F.count(F.lit(1)).alias("messages")])


def to_series(buckets: DataFrame, metrics) -> DataFrame:
    """Unpivot bucket rows to (metric, ts, value double)."""
    wide = buckets.select("ts", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["ts"], list(metrics), "metric", "value").select("metric", "ts", "value")


def fill_gaps(series: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Insert value 0 for every empty bucket of each metric.

    The grid runs from ``start`` (default: the metric's first bucket) to ``end``
    (default: its last bucket), both bucket starts, so a trailing outage shows up
    as zero rows when ``end`` is the last closed bucket.
    """
    bounds = series.groupBy("metric").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    lo = F.lit(start) if start is not None else F.col("lo")
    hi = F.lit(end) if end is not None else F.col("hi")
    grid = bounds.select("metric", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 15 MINUTES"))).alias("ts"))
    return (grid.join(series, ["metric", "ts"], "left")
            .select("metric", "ts", F.coalesce("value", F.lit(0.0)).alias("value")))


def metric_series(feed: DataFrame, messages: DataFrame, now=None, gaps: bool = False) -> DataFrame:
    """The five alert metrics as one long series, whole log or the alert window."""
    series = to_series(feed_buckets(feed, now), FEED_METRICS).unionByName(
        to_series(message_buckets(messages, now), MESSAGE_METRICS))
    if not gaps:
        return series
    if now is None:
        return fill_gaps(series)
    start, end = alert_window(now)
    return fill_gaps(series, start, end - dt.timedelta(seconds=BUCKET_SECONDS))


def _order(by=SERIES) -> Window:
    return Window.partitionBy(*by).orderBy("ts")


def rolling_quartiles(series: DataFrame, n: int = HISTORY_ROWS, by=SERIES) -> DataFrame:
    """q25 and q75 of the ``n`` previous rows (linear interpolation); NULL until n exist."""
    frame = _order(by).rowsBetween(-n, -1)
    full = F.count("value").over(frame) == n
    return series.select(
        *by, "ts", "value",
        F.when(full, F.percentile("value", 0.25).over(frame)).alias("q25"),
        F.when(full, F.percentile("value", 0.75).over(frame)).alias("q75"))


def iqr_fences(series: DataFrame, a: float = FENCE_WIDTH, n: int = HISTORY_ROWS, by=SERIES) -> DataFrame:
    """Raw fences: up = q75 + a*iqr, down = q25 - a*iqr (down may be negative)."""
    q = rolling_quartiles(series, n, by)
    iqr = F.col("q75") - F.col("q25")
    return q.select(*by, "ts", "value", "q25", "q75", iqr.alias("iqr"),
                    (F.col("q75") + a * iqr).alias("up"), (F.col("q25") - a * iqr).alias("down"))


def anomaly_bands(series: DataFrame, a: float = FENCE_WIDTH, n: int = HISTORY_ROWS,
                  causal: bool = False, by=SERIES) -> DataFrame:
    """Smoothed bands: mean of the non-null raw fences over nearby rows.

    Centred (for charts): rows -3..+3, so a band looks three rows ahead.
    Causal (for backtests and streams): rows -3..0.  Both agree on the last row.
    Also carries ``previous``, the value of the row before.
    """
    fences = iqr_fences(series, a, n, by)
    half = SMOOTH_HALF_WIDTH
    frame = _order(by).rowsBetween(-half, 0 if causal else half)
    return fences.select(
        *by, "ts", "value",
        F.avg("up").over(frame).alias("up"),
        F.avg("down").over(frame).alias("down"),
        F.lag("value").over(_order(by)).alias("previous"))


def breaches(bands: DataFrame) -> DataFrame:
    """Rows strictly outside their band; a NULL band never breaches."""
    outside = (F.col("value") > F.col("up")) | (F.col("value") < F.col("down"))
    return bands.where(F.coalesce(outside, F.lit(False))).select("metric", "ts", "value", "up", "down")


def ratio_to_previous(series: DataFrame) -> DataFrame:
    """abs(value / previous value); NULL for the first row or a previous 0."""
    prev = F.lag("value").over(_order())
    return series.select("metric", "ts", "value",
                         F.when(prev != 0, F.abs(F.col("value") / prev)).alias("ratio"))


def check_latest(series: DataFrame, a: float = FENCE_WIDTH, n: int = HISTORY_ROWS, by=SERIES) -> DataFrame:
    """Judge the last row of each metric against its centred band.

    One row per metric: ts, value, up, down, is_alert, and the ratio of the
    value to the row before (``ratio_to_previous``).
    """
    bands = anomaly_bands(series, a, n, causal=False, by=by)
    last = Window.partitionBy(*by).orderBy(F.col("ts").desc())
    outside = (F.col("value") > F.col("up")) | (F.col("value") < F.col("down"))
    return (bands.withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") == 1)
            .select(*by, "ts", "value", "up", "down",
                    F.coalesce(outside, F.lit(False)).alias("is_alert"),
                    F.when(F.col("previous") != 0, F.abs(F.col("value") / F.col("previous")))
                    .alias("ratio_to_previous")))


def detect_alerts(series: DataFrame, a: float = FENCE_WIDTH, n: int = HISTORY_ROWS, by=SERIES) -> DataFrame:
    """Metrics whose last row breaches its band, with the ratio to the previous row."""
    return (check_latest(series, a, n, by).where("is_alert")
            .select(*by, "ts", "value", "up", "down", "ratio_to_previous"))


def alert_chart(series: DataFrame, alerts: DataFrame, a: float = FENCE_WIDTH,
                n: int = HISTORY_ROWS, by=SERIES) -> DataFrame:
    """Centred-band chart rows of every alerting metric's series."""
    bands = anomaly_bands(series, a, n, causal=False, by=by).select(*by, "ts", "value", "up", "down")
    return bands.join(alerts.select(*by), list(by), "left_semi")


def slice_changes(log: DataFrame, alerts) -> DataFrame:
    """Value, previous value and change of each slice of ``log`` for ``alerts``, a few rows of metric, ts and previous_ts.

    A slice is one value of one audience attribute; slices seen in either bucket
    are listed, with 0 where they have no rows.
    """
    values = {"feed_users": F.count_distinct("user_id"), "message_users": F.count_distinct("user_id"), "messages": F.count("*")}
    if "action" in log.columns:
        values |= {"views": count_where(F.col("action") == "view"), "likes": count_where(F.col("action") == "like")}
    bucket = floor_to_seconds("time", BUCKET_SECONDS)
    starts = sorted({t for a in alerts for t in (a["ts"], a["previous_ts"]) if t})
    in_buckets = F.lit(False)
    for start in starts:
        in_buckets |= (F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(start + dt.timedelta(seconds=BUCKET_SECONDS)))
    slices = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in SLICES))
    sliced = (log.where(in_buckets & F.col("user_id").isNotNull()).select("*", bucket.alias("bucket"), F.explode(slices).alias("s"))
              .groupBy("bucket", "s.dimension", "s.dimension_value").agg(*(v.cast("bigint").alias(k) for k, v in values.items())))
    wanted = F.array(*(F.struct(F.lit(a["metric"]).alias("metric"), F.lit(a["ts"]).alias("ts"), F.lit(a["previous_ts"]).cast("timestamp").alias("previous_ts"),
                                F.col(a["metric"]).alias("value")) for a in alerts)) if alerts else F.lit(None).cast(
        "array<struct<metric:string,ts:timestamp,previous_ts:timestamp,value:bigint>>")

    def at(time: str) -> F.Column:
        return F.sum(F.when(F.col("bucket") == F.col(time), F.col("value")).otherwise(0))

    changed = (sliced.select("bucket", "dimension", "dimension_value", F.explode(wanted).alias("a")).select("*", "a.*")
               .where("bucket IN (ts, previous_ts)").groupBy("metric", "ts", "dimension", "dimension_value")
               .agg(at("ts").alias("value"), at("previous_ts").alias("previous_value")))
    return changed.withColumn("change", F.col("value") - F.col("previous_value"))
