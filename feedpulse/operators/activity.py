"""Per-user daily activity from the feed and message logs.

Every operator takes an inclusive day range so that one pass covers a nightly
load (one day) or a backfill (many days); ``event_date`` is always a grouping
key.  Aggregates run before joins, and the user-day tables join on
``(event_date, user_id)`` partitions that the aggregates already produced, so
the only shuffles are the aggregations themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_where, restrict_days, utc_date
from feedpulse.operators.profiles import flag, latest_attributes

PROFILE_ATTRS = ("gender", "age", "os")
MESSAGE_MEASURES = ("messages_sent", "users_sent", "messages_received", "users_received")


def _in_days(df: DataFrame, first, last) -> DataFrame:
    if first is None:
        return df
    return restrict_days(df, first, last if last is not None else first)


def feed_user_day(feed: DataFrame, first: dt.date | str, last: dt.date | str | None = None) -> DataFrame:
    """Likes and views per (day, user, os, gender, age).

    A profile change within a day yields one row per profile; NULL is a value
    of its own.  Actions other than exactly 'view' and 'like' create the row but
    count in neither measure.
    """
    rows = _in_days(feed, first, last).where(F.col("user_id").isNotNull())
    return (rows.groupBy(utc_date("time").alias("event_date"), "user_id", "os", "gender", "age")
            .agg(count_where(F.col("action") == "like").alias("likes"),
                 count_where(F.col("action") == "view").alias("views")))


def conversation_days(messages: DataFrame, first=None, last=None) -> DataFrame:
    """Messages per (day, sender, receiver, sender profile), with the latest send time.

    Users write to a small circle of contacts repeatedly, so this table is much
    smaller than the log; sent counts, received counts and sender profiles are
    all derived from it.
    """
    rows = _in_days(messages, first, last).where(F.col("user_id").isNotNull() | F.col("receiver_id").isNotNull())
    return (rows.groupBy(utc_date("time").alias("event_date"), "user_id", "receiver_id", *PROFILE_ATTRS)
            .agg(F.count(F.lit(1)).alias("_n"), F.max("time").alias("_t")))


def sent_counts(conversations: DataFrame, with_profile: bool = False) -> DataFrame:
    """Per (day, sender): messages with a receiver and distinct receivers.

    ``with_profile`` adds the sender's latest non-null gender, age and os of the
    day in the same aggregation over the (already reduced) conversation table.
    """
    aggs = [F.coalesce(F.sum(F.when(F.col("receiver_id").isNotNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("messages_sent"),
            F.count_distinct("receiver_id").alias("users_sent")]
    if with_profile:
        aggs += [F.max(F.when(F.col(a).isNotNull(), F.struct(F.col("_t"), F.col(a))))[a].alias(a)
                 for a in PROFILE_ATTRS]
    return conversations.where(F.col("user_id").isNotNull()).groupBy("event_date", "user_id").agg(*aggs)


def received_counts(conversations: DataFrame) -> DataFrame:
    """Per (day, receiver): messages with a sender and distinct senders."""
    return (conversations.where(F.col("receiver_id").isNotNull())
            .groupBy("event_date", F.col("receiver_id").alias("user_id"))
            .agg(F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col("_n"))), F.lit(0))
                 .cast("long").alias("messages_received"),
                 F.count_distinct("user_id").alias("users_received")))


def messages_sent(messages: DataFrame, first=None, last=None, with_profile: bool = False) -> DataFrame:
    """Per (day, sender): messages with a receiver and distinct receivers (optionally the profile)."""
    return sent_counts(conversation_days(messages, first, last), with_profile)


def messages_received(messages: DataFrame, first=None, last=None) -> DataFrame:
    """Per (day, receiver): messages with a sender and distinct senders."""
    return received_counts(conversation_days(messages, first, last))


def user_profiles(messages: DataFrame) -> DataFrame:
    """Distinct sender profiles (user, gender, age, os) over all history."""
    return (messages.where(F.col("user_id").isNotNull())
            .select("user_id", "gender", "age", "os").distinct())


def latest_sender_profile(messages: DataFrame) -> DataFrame:
    """One row per sender: latest non-null gender, age and os over all history."""
    return latest_attributes(messages.where(F.col("user_id").isNotNull()), ["user_id"], PROFILE_ATTRS)


def message_activity(messages: DataFrame, first: dt.date | str, last: dt.date | str | None = None,
                     keep: str = "both", profiles: DataFrame | None = None) -> DataFrame:
    """Sent and received measures per (day, user) with the sender profile.

    ``keep='both'`` keeps only users who both sent and received that day, which
    matches the stored cube history; ``keep='all'`` keeps everyone
    who sent or received, zero-filling the missing side and falling back to the
    user's latest profile over all history for attributes missing that day.
    ``profiles`` holds those latest profiles; without it they are found in the
    whole of ``messages``.
    """
    if keep not in ("both", "all"):
        raise ValueError("keep must be 'both' or 'all'")
    conv = conversation_days(messages, first, last)
    sent = sent_counts(conv, with_profile=True)
    received = received_counts(conv)
    how = "inner" if keep == "both" else "full"
    joined = sent.join(received, ["event_date", "user_id"], how)
    if keep == "all":
        history = (latest_sender_profile(messages) if profiles is None else profiles).select(
            "user_id", *[F.col(a).alias(f"hist_{a}") for a in PROFILE_ATTRS])
        joined = joined.join(history, "user_id", "left")
        attrs = [F.coalesce(F.col(a), F.col(f"hist_{a}")).alias(a) for a in PROFILE_ATTRS]
    else:
        attrs = [F.col(a) for a in PROFILE_ATTRS]
    return joined.select(
        "event_date", "user_id", *attrs,
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in MESSAGE_MEASURES])


def feed_user_totals(feed: DataFrame, first, last=None) -> DataFrame:
    """Per (day, user): likes, views and the latest non-null gender, os and age."""
    rows = _in_days(feed, first, last).where(F.col("user_id").isNotNull()).withColumn("event_date", utc_date("time"))
    out = latest_attributes(rows, ["event_date", "user_id"], PROFILE_ATTRS,
                            {"likes": flag(F.col("action") == "like"), "views": flag(F.col("action") == "view")})
    return out.select("event_date", "user_id", "likes", "views",
                      *[F.col(a).alias(f"feed_{a}") for a in PROFILE_ATTRS])


def user_day_activity(feed: DataFrame, messages: DataFrame, first: dt.date | str,
                      last: dt.date | str | None = None, keep: str = "both", profiles: DataFrame | None = None) -> DataFrame:
    """One row per active user and day: feed likes and views plus message activity.

    Attributes come from the user's latest feed row of the day, else from the
    message activity.  Users who only messaged count under ``keep`` and take
    ``profiles`` as in :func:`message_activity`.  A changed profile never multiplies counts.
    """
    fed = feed_user_totals(feed, first, last)
    msg = message_activity(messages, first, last, keep=keep, profiles=profiles).select(
        "event_date", "user_id", *[F.col(a).alias(f"msg_{a}") for a in PROFILE_ATTRS],
        *MESSAGE_MEASURES)
    joined = fed.join(msg, ["event_date", "user_id"], "full")
    return joined.select(
        "event_date", "user_id",
        F.coalesce("feed_gender", "msg_gender").alias("gender"),
        F.coalesce("feed_os", "msg_os").alias("os"),
        F.coalesce("feed_age", "msg_age").alias("age"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in ("likes", "views")],
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in MESSAGE_MEASURES])
