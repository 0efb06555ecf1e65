"""Validation of the raw logs: clean rows once, rejected rows with a reason.

Each row gets the first reason that applies.  Exact repeats (at-least-once
delivery) are found by grouping on all columns, so a group of copies is one
aggregate row however many copies it has; the surplus copies are re-expanded
only for the quarantine table.

Hardly any row of a log has a copy, so grouping within the scan's tasks would hold
whole files in memory and save nothing.  Rows are dealt out first, to a number of
partitions that follows the size of the log.  Where the distinct rows are stored by day,
they are dealt out by time, so that each task writes the files of few days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import utc_date
from feedpulse.sources.schemas import FEED_FIELDS, MESSAGE_FIELDS

FEED_ACTIONS_ALLOWED = ("view", "like")
#: Partitions for grouping per partition of the scan.
SPREAD = 16


def _equal_rows(log: DataFrame, fields: list[str], reason: Column) -> DataFrame:
    """Equal rows as one, with their reason and number."""
    dealt = log.select(*fields).repartition(SPREAD * log.rdd.getNumPartitions(), *fields)
    return dealt.groupBy(*fields).agg(F.count(F.lit(1)).alias("_copies")).select(*fields, reason.alias("reason"), "_copies")


def _distinct_rows(log: DataFrame, fields: list[str], reason: Column) -> DataFrame:
    """Equal rows without a reason as one, with ``copies``, their number."""
    valid = log.select(*fields).where(reason.isNull())
    dealt = valid.repartitionByRange(SPREAD * log.rdd.getNumPartitions(), "time", "user_id")
    return dealt.groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"))


def _surplus() -> Column:
    """Rejected rows of a group: of valid rows, one copy is clean."""
    return F.col("_copies") - F.col("reason").isNull().cast("int")


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The feed log as (distinct clean rows with ``copies``, rows rejected for another reason than 'repeat')."""
    return _distinct_rows(feed, FEED_FIELDS, _feed_reason()), _rejected(feed, FEED_FIELDS, _feed_reason())


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The message log, split like the feed log by :func:`split_feed`."""
    return _distinct_rows(messages, MESSAGE_FIELDS, _message_reason()), _rejected(messages, MESSAGE_FIELDS, _message_reason())


def _rejected(log: DataFrame, fields: list[str], reason: Column) -> DataFrame:
    return log.select(*fields, reason.alias("reason")).where(F.col("reason").isNotNull())


def repeats(clean: DataFrame) -> DataFrame:
    """All but one copy of each clean row, with the reason 'repeat'."""
    surplus = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies") - 1)).alias("_copy")
    return clean.where("copies > 1").withColumn("reason", F.lit("repeat")).select("*", surplus).drop("copies", "_copy")


def _feed_reason() -> Column:
    return (F.when(F.col("user_id").isNull(), F.lit("null_user"))
            .when(F.col("action").isNull() | ~F.col("action").isin(*FEED_ACTIONS_ALLOWED), F.lit("bad_action")))


def _message_reason() -> Column:
    return F.when(F.col("user_id").isNull() | F.col("receiver_id").isNull(), F.lit("null_user"))


def feed_groups(feed: DataFrame) -> DataFrame:
    """Equal rows of the feed log as one, with their number and reason.

    Reasons: 'null_user' (no user_id), 'bad_action' (action not exactly 'view'
    or 'like'), 'repeat' (all but one copy of rows equal in all ten columns).
    """
    return _equal_rows(feed, FEED_FIELDS, _feed_reason())


def message_groups(messages: DataFrame) -> DataFrame:
    """Equal rows of the message log as one: 'null_user' if sender or receiver is missing, then 'repeat'."""
    return _equal_rows(messages, MESSAGE_FIELDS, _message_reason())


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per UTC day and reason."""
    return (quarantine.groupBy(utc_date("time").alias("event_date"), "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def group_reason_counts(groups: DataFrame) -> DataFrame:
    """Rejected rows per UTC day and reason, from groups of equal rows; no copy is expanded."""
    return (groups.withColumn("_surplus", _surplus()).where(F.col("_surplus") > 0)
            .groupBy(utc_date("time").alias("event_date"), F.coalesce("reason", F.lit("repeat")).alias("reason"))
            .agg(F.sum("_surplus").alias("rows")))
