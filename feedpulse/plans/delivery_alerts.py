"""The alert job over hourly deliveries, which reads every delivery once.

Its store holds four versioned tables: the users seen in each bucket, the changes of
every metric, the alerts and their charts.  A fifth, ``progress``, names the versions
that belong together and the last delivery in them.  It is written last, so a batch that
stopped half-way is undone by the next one, and no alert is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import instant_lit, utc_date
from feedpulse.operators import anomaly, bucket_changes
from feedpulse.session import run_dir, stored
from feedpulse.sources.tables import read_deliveries
from feedpulse.sources.versions import VersionedTable

RUN_SERIES = ("run_at", "metric")
_BUCKET = "ts timestamp, delivered_at timestamp, event_date date"
_BAND = "run_at timestamp, metric string, ts timestamp, value double, up double, down double"
#: Schema and partition column of each table in the store.
TABLES = {
    "users": (f"log string, user_id bigint, {_BUCKET}", "event_date"),
    "changes": (f"metric string, change bigint, {_BUCKET}", "event_date"),
    "alerts": (f"{_BAND}, ratio_to_previous double, run_date date", "run_date"),
    "charts": (f"{_BAND}, run_date date", "run_date"),
}
PROGRESS = ", ".join(["last_run bigint", *(f"{name} bigint" for name in TABLES), "run_date date"])


class AlertStore:
    """What earlier runs of the alert job left under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        def table(name: str, schema: str, partition: str) -> VersionedTable:
            return VersionedTable(spark, os.path.join(path, name), T.StructType.fromDDL(schema), partition)

        self.spark = spark
        self.tables = {name: table(name, *declared) for name, declared in TABLES.items()}
        self.progress = table("progress", PROGRESS, "run_date")

    def finished(self, version: int | None = None) -> dict:
        """The last delivery handled (microseconds) and the tables' versions after it."""
        row = self.progress.read(version).first()
        return row.asDict() if row else {"last_run": None, **dict.fromkeys(TABLES, 0)}

    def read(self, name: str) -> DataFrame:
        """The rows of table ``name`` as of the last finished batch."""
        table = self.tables[name]
        return table.read(self.finished()[name]).drop(table.partition)


def alert_new_deliveries(feed: DataFrame, messages: DataFrame, path: str, until=None) -> AlertStore:
    """Handle the deliveries that the store at ``path`` has not seen, up to ``until`` if given.

    There is one alert run per delivery, whose alerts equal those of a run that rereads
    everything delivered by then.  How many deliveries are handled at once makes no
    difference.
    """
    store = AlertStore(feed.sparkSession, path)
    base = store.progress.version()
    done = store.finished(base)
    at = {name: table.restore(done[name]) for name, table in store.tables.items()}

    def after_last_run(rows: DataFrame) -> DataFrame:
        last = done["last_run"]
        return rows if last is None else rows.where(F.col("delivered_at") > F.timestamp_micros(F.lit(last)))

    def unseen(log: DataFrame) -> DataFrame:
        return after_last_run(log if until is None else log.where(F.col("delivered_at") <= instant_lit(until)))

    counts = stored(bucket_changes.delivered_counts(unseen(feed), unseen(messages)), "delivered_counts")
    span = counts.agg(F.unix_micros(F.max("delivered_at")).alias("last_run"), utc_date(F.max("delivered_at")).alias("run_date"),
                      F.date_sub(utc_date(F.min("delivered_at")), 1).alias("first_day")).first()
    if span.last_run is None:
        return store

    def recent(name: str) -> DataFrame:
        """Rows of the days that the new runs look at, and of any later ones."""
        table = store.tables[name]
        return table.read(at[name], [day for day in table.segments(at[name]) if day >= str(span.first_day)])

    def append(name: str, rows: DataFrame) -> None:
        at[name] = store.tables[name].append(rows, base=at[name])

    useful = bucket_changes.in_time(counts)
    append("users", bucket_changes.first_seen(useful, recent("users")))
    append("changes", bucket_changes.metric_changes(useful, after_last_run(recent("users"))))

    runs = counts.select(F.col("delivered_at").alias("run_at")).distinct()
    series = stored(bucket_changes.series_of_runs(recent("changes"), runs), "run_series")
    append("alerts", anomaly.detect_alerts(series, by=RUN_SERIES).withColumn("run_date", utc_date("run_at")))
    alerts = store.tables["alerts"].read(at["alerts"]).join(runs, "run_at", "left_semi")
    append("charts", anomaly.alert_chart(series, alerts, by=RUN_SERIES).withColumn("run_date", utc_date("run_at")))
    store.progress.replace(store.spark.createDataFrame([(span.last_run, *(at[name] for name in TABLES), span.run_date)], PROGRESS), base=base)
    return store


def incremental_alerts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every alert of every run so far, after handling what was delivered since the last call with the same ``path``."""
    return alert_new_deliveries(*read_deliveries(spark, root), path or run_dir(spark, "incremental_alerts")).read("alerts")
