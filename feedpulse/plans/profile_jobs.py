"""User profiles kept from load to load, so that no load rereads earlier days of the logs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import as_date, restrict_days
from feedpulse.operators import activity
from feedpulse.operators import profile_history as history
from feedpulse.operators.profiles import dated_attributes, merge_dated
from feedpulse.session import run_dir
from feedpulse.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from feedpulse.sources.tables import read_feed, read_messages
from feedpulse.sources.versions import VersionedTable

CHANGES = T.StructType([T.StructField("event_date", T.DateType()), T.StructField("user_id", T.LongType()), T.StructField("valid_from", T.TimestampType()),
                        *(FEED_ACTIONS[d] for d in history.DIMENSIONS)])

SENDERS = T.StructType([T.StructField("user_id", T.LongType()), *(MESSAGE_ACTIONS[a] for a in activity.PROFILE_ATTRS),
                        *(T.StructField(f"{a}_time", T.TimestampType()) for a in activity.PROFILE_ATTRS), T.StructField("part", T.IntegerType())])
#: Parts of the stored sender profiles.
PARTS = 16


def merge_profile_days(spark: SparkSession, root: str, store: str, first=None, last=None) -> DataFrame:
    """Merge the days ``first`` to ``last`` (one day without ``last``, all without either) into the stored history.

    Only these days of the logs are read.  Their changes replace those stored for the
    same days, so days can be merged again and in any order.  Returns the whole history.
    """
    feed, messages = read_feed(spark, root), read_messages(spark, root)
    days = None
    if first is not None:
        first, last = as_date(first), as_date(last if last is not None else first)
        feed, messages = restrict_days(feed, first, last), restrict_days(messages, first, last)
        days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    table = VersionedTable(spark, store, CHANGES, "event_date")
    table.replace(history.daily_changes(history.observations(feed, messages)), days)
    return history.profile_history(table.read())


def profile_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """From when until when each user had each gender, age, country, OS and source."""
    return merge_profile_days(spark, root, store or os.path.join(run_dir(spark, "profile_history"), "changes"))


def merge_senders(messages: DataFrame, store: str, day=None) -> DataFrame:
    """Merge the senders of ``day`` (of all days without one) into the stored latest profiles, and return those.

    Merging a day again changes nothing.
    """
    rows = messages if day is None else restrict_days(messages, day, day)
    table = VersionedTable(messages.sparkSession, store, SENDERS, "part")
    base = table.version()
    new = dated_attributes(rows.where(F.col("user_id").isNotNull()), "user_id", activity.PROFILE_ATTRS)
    merged = merge_dated([table.read(base), new] if base else [new], "user_id", activity.PROFILE_ATTRS)
    table.replace(merged.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("int")), base=base)
    return table.read().select("user_id", *activity.PROFILE_ATTRS)
