"""Ingestion and validation of raw inputs.

``tsv_extract_load`` turns raw export responses into typed feed actions;
the validation jobs split each log into clean rows and quarantined rows with a
reason.  Writing jobs store clean rows partitioned by UTC date plus the
quarantine and per-reason daily counts under a target folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import utc_date
from feedpulse.operators import validation
from feedpulse.session import run_dir, stored
from feedpulse.sources.tables import read_feed, read_messages, read_tsv_extracts
from feedpulse.sources.tsv import parse_extracts, split_typed, typed_lines


@dataclass
class Validated:
    """Distinct clean rows with ``copies``, their number in the log, and rows rejected for another reason than being a repeat."""
    clean: DataFrame
    rejected: DataFrame

    @property
    def quarantine(self) -> DataFrame:
        """Every row of the log that is not kept, with its reason."""
        return self.rejected.unionByName(validation.repeats(self.clean))

    @property
    def reason_counts(self) -> DataFrame:
        return validation.reason_counts(self.quarantine)

    def write(self, target: str) -> DataFrame:
        """Store clean rows by UTC date, the quarantine and the reason counts under ``target``; returns the clean rows as stored.

        Rows are grouped once: the repeats are taken from the clean rows of the days just stored.
        """
        spark, clean, written = self.clean.sparkSession, os.path.join(target, "clean"), Observation()
        dated = self.clean.withColumn("event_date", utc_date("time"))
        (dated.observe(written, F.collect_set("event_date").alias("days")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(clean))
        # A log without clean rows leaves no files to read a schema from.
        kept = spark.read.schema(dated.schema).parquet(clean)
        new = kept.where(F.col("event_date").isin(written.get["days"])).drop("event_date")
        Validated(new, self.rejected).quarantine.write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
        stored = spark.read.parquet(os.path.join(target, "quarantine"))
        validation.reason_counts(stored).write.mode("overwrite").parquet(os.path.join(target, "reason_counts"))
        return kept.drop("event_date", "copies")


def validate_feed(spark: SparkSession, root: str) -> Validated:
    return Validated(*validation.split_feed(read_feed(spark, root)))


def validate_messages(spark: SparkSession, root: str) -> Validated:
    return Validated(*validation.split_messages(read_messages(spark, root)))


def feed_actions_validation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Well-formed feed rows, each distinct row once, stored under ``target`` with the quarantine and its daily counts."""
    return validate_feed(spark, root).write(target or run_dir(spark, "feed_actions_validation"))


def message_actions_validation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Well-formed message rows, each distinct row once, stored under ``target`` with the quarantine and its daily counts."""
    return validate_messages(spark, root).write(target or run_dir(spark, "message_actions_validation"))


#: Responses that share a partition of the ledger.
RESPONSES = 1000


@dataclass
class ExtractLoad:
    """Typed rows and quarantined lines of a batch of export responses."""
    rows: DataFrame
    quarantine: DataFrame

    def append_to(self, target: str) -> DataFrame:
        """Add typed rows to the feed action store and bad lines to the quarantine, and return the stored rows.

        The store is partitioned by UTC date, the quarantine by reason.  A ledger
        beside them lists the responses of all loads.  Only lines of responses
        listed before, that is of re-delivered or partly loaded ones, are compared
        with stored lines, and only with those of the same dates or reasons.
        """
        known = enter_responses(self.rows, self.quarantine, os.path.join(target, "responses"))
        _append_new(self.quarantine, known, os.path.join(target, "quarantine"), "reason")
        dated = self.rows.withColumn("event_date", utc_date("time"))
        return _append_new(dated, known, os.path.join(target, "feed_actions"), "event_date").select(*self.rows.columns)


def enter_responses(rows: DataFrame, quarantine: DataFrame, ledger: str) -> DataFrame:
    """List the responses of this load in the ledger; returns those that it held before.

    They are listed before their lines are stored, so a load that stops in between is
    compared with the store when it runs again.
    """
    batch = F.floor(F.col("extract_id") / RESPONSES).cast("bigint").alias("batch")
    loaded = stored(rows.select("extract_id").union(quarantine.select("extract_id")).distinct().select("extract_id", batch), "responses")
    entries = rows.sparkSession.read.schema(loaded.schema)
    rows.sparkSession.createDataFrame([], loaded.schema).write.mode("ignore").partitionBy("batch").parquet(ledger)
    first, last = loaded.agg(F.min("batch"), F.max("batch")).first()
    near = entries.parquet(ledger).where(F.col("batch").between(first, last)).select("extract_id")
    known = stored(near.join(loaded, "extract_id", "left_semi").distinct(), "known_responses")
    loaded.join(known, "extract_id", "left_anti").write.mode("append").partitionBy("batch").parquet(ledger)
    return known


def _append_new(rows: DataFrame, known: DataFrame, store: str, partition: str) -> DataFrame:
    """Append the lines that ``store`` lacks, and return all that it holds.

    Lines of responses other than the ``known`` ones cannot be stored yet.
    """
    spark, reader = rows.sparkSession, rows.sparkSession.read.schema(rows.schema)
    spark.createDataFrame([], rows.schema).write.mode("ignore").partitionBy(partition).parquet(store)
    # At most one value per date or reason.
    places = [r[0] for r in rows.join(known, "extract_id", "left_semi").select(partition).distinct().collect()]
    if places:
        earlier = reader.parquet(store).where(F.col(partition).isin(places)).join(known, "extract_id", "left_semi")
        rows = rows.join(earlier.select("extract_id", "line_no"), ["extract_id", "line_no"], "left_anti")
    rows.write.mode("append").partitionBy(partition).parquet(store)
    return reader.parquet(store)


def load_extracts(spark: SparkSession, root: str) -> ExtractLoad:
    return ExtractLoad(*parse_extracts(read_tsv_extracts(spark, root)))


def tsv_extract_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the valid lines of raw export responses to the feed action store under ``target`` and return the store.

    Malformed lines go to the quarantine beside it.  The raw lines are read and parsed once.
    """
    parsed = stored(typed_lines(read_tsv_extracts(spark, root)), "typed_lines")
    return ExtractLoad(*split_typed(parsed)).append_to(target or run_dir(spark, "tsv_extract_load"))


def feed_validation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed rows per UTC day and reason."""
    return validation.group_reason_counts(validation.feed_groups(read_feed(spark, root)))


def message_validation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected message rows per UTC day and reason."""
    return validation.group_reason_counts(validation.message_groups(read_messages(spark, root)))


def tsv_extract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed export lines with extract id, line number, raw line and reason."""
    return load_extracts(spark, root).quarantine
