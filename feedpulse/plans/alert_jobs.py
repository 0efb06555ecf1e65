"""Fifteen-minute buckets, alert bands, backtests and the alert run.

``now`` is always an argument, so any past alert run can be repeated exactly.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import fmt_fixed2
from feedpulse.operators import anomaly, outages
from feedpulse.plans.defaults import ALERT_NOW
from feedpulse.session import run_dir, shared_dir, stored
from feedpulse.sources.tables import read_feed, read_messages


def feed_buckets(spark: SparkSession, root: str, now=ALERT_NOW) -> DataFrame:
    """Feed users, views and likes per closed bucket since yesterday 00:00."""
    return anomaly.feed_buckets(read_feed(spark, root), now)


def message_buckets(spark: SparkSession, root: str, now=ALERT_NOW) -> DataFrame:
    """Distinct senders and messages per closed bucket since yesterday 00:00."""
    return anomaly.message_buckets(read_messages(spark, root), now)


def whole_log_series(spark: SparkSession, root: str) -> DataFrame:
    """The five alert metrics over the whole log as one long series."""
    return anomaly.metric_series(read_feed(spark, root), read_messages(spark, root), now=None)


def window_series(spark: SparkSession, root: str, now=ALERT_NOW, fill_gaps: bool = False) -> DataFrame:
    """The five alert metrics over the window an alert run at ``now`` sees.

    ``fill_gaps`` turns empty closed buckets into zero rows, so a total outage
    alerts instead of leaving the last non-empty bucket to be judged again.
    """
    return anomaly.metric_series(read_feed(spark, root), read_messages(spark, root), now=now, gaps=fill_gaps)


def stored_series(spark: SparkSession, root: str, now=ALERT_NOW, fill_gaps: bool = False) -> DataFrame:
    """``window_series`` computed once, for jobs that judge and chart it: at most 960 rows."""
    return stored(window_series(spark, root, now, fill_gaps), "alert_series")


def rolling_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of the seven previous buckets of each metric, whole log."""
    return anomaly.rolling_quartiles(whole_log_series(spark, root))


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Raw interquartile fences (a = 4, n = 7) of each metric, whole log."""
    return anomaly.iqr_fences(whole_log_series(spark, root))


def anomaly_bands(spark: SparkSession, root: str) -> DataFrame:
    """Centred smoothed bands of each metric for charts, whole log."""
    return anomaly.anomaly_bands(whole_log_series(spark, root)).select("metric", "ts", "value", "up", "down")


def anomaly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every bucket of the whole log that breaches its causal band."""
    return anomaly.breaches(anomaly.anomaly_bands(whole_log_series(spark, root), causal=True))


def ratio_to_previous(spark: SparkSession, root: str) -> DataFrame:
    """Each bucket's value over the previous bucket's, per metric, whole log."""
    return anomaly.ratio_to_previous(whole_log_series(spark, root))


def check_latest(spark: SparkSession, root: str, now=ALERT_NOW, fill_gaps: bool = False) -> DataFrame:
    """The last bucket of each metric judged against its centred band."""
    return anomaly.check_latest(window_series(spark, root, now, fill_gaps)).select(
        "metric", "ts", "value", "up", "down", "is_alert")


def detect_alerts(spark: SparkSession, root: str, now=ALERT_NOW, fill_gaps: bool = False) -> DataFrame:
    """Metrics breaching their band at ``now``, with the ratio to the previous bucket."""
    return anomaly.detect_alerts(window_series(spark, root, now, fill_gaps))


def alert_report(spark: SparkSession, root: str, now=ALERT_NOW) -> DataFrame:
    """Chart rows (centred bands over the window series) of every alerting metric."""
    series = stored_series(spark, root, now)
    return anomaly.alert_chart(series, anomaly.detect_alerts(series))


def alert_breakdown(spark: SparkSession, root: str, now=ALERT_NOW) -> DataFrame:
    """How each slice of the audience changed in every alerting metric since the bucket before."""
    series = stored_series(spark, root, now)
    before = series.withColumn("previous_ts", F.lag("ts").over(Window.partitionBy("metric").orderBy("ts")))
    # At most one row per metric; as literals their times reach the scans of the logs.
    alerts = anomaly.detect_alerts(series).select("metric", "ts").join(before.drop("value"), ["metric", "ts"]).collect()
    feed, messages = ([a for a in alerts if a["metric"] in metrics] for metrics in (anomaly.FEED_METRICS, anomaly.MESSAGE_METRICS))
    return anomaly.slice_changes(read_feed(spark, root), feed).unionByName(anomaly.slice_changes(read_messages(spark, root), messages))


def alert_message(alerts: DataFrame) -> DataFrame:
    """Alert rows with their message text."""
    change = fmt_fixed2(F.col("ratio_to_previous") * 100.0)
    text = F.concat_ws("\n",
                       F.concat(F.lit("Metric "), F.col("metric")),
                       F.concat(F.lit("current value "), fmt_fixed2("value")),
                       F.concat(F.lit("change from previous "), change, F.lit("%")))
    return alerts.select("metric", "ts", "value", "up", "down", "ratio_to_previous", text.alias("message"))


@dataclass
class AlertRun:
    """Alerts of one run and the chart rows of the alerting metrics."""
    alerts: DataFrame
    charts: DataFrame

    def deliver(self, outbox: str) -> None:
        """Write alerts and their chart data to ``outbox`` for the alert channel."""
        self.alerts.write.mode("overwrite").json(os.path.join(outbox, "alerts"))
        self.charts.write.mode("overwrite").parquet(os.path.join(outbox, "charts"))


def alert_run(spark: SparkSession, root: str, now=ALERT_NOW, fill_gaps: bool = False) -> AlertRun:
    """One fifteen-minute alert run: breaching metrics with message text and chart data."""
    series = stored_series(spark, root, now, fill_gaps)
    alerts = anomaly.detect_alerts(series)
    return AlertRun(alert_message(alerts), anomaly.alert_chart(series, alerts))


def anomaly_alert_run(spark: SparkSession, root: str, now=ALERT_NOW, outbox: str | None = None) -> DataFrame:
    """Deliver the alerts of the run at ``now`` with their charts to ``outbox`` and return the alert rows."""
    run = alert_run(spark, root, now)
    shared_dir(spark)
    sent = AlertRun(run.alerts.checkpoint(), run.charts)
    sent.deliver(outbox or run_dir(spark, "anomaly_alert_run"))
    return sent.alerts


def log_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches without any row in the feed or the message log, and the rows that were to be expected."""
    return outages.log_outages({"feed": read_feed(spark, root), "message": read_messages(spark, root)})
