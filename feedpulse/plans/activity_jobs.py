"""Daily activity tables and cube slices read from a data root.

Each function takes ``(spark, root)`` plus optional parameters and returns a
lazy DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import activity, cube, retention
from feedpulse.plans.defaults import CUBE_DAY
from feedpulse.plans.profile_jobs import merge_senders
from feedpulse.sources.tables import read_feed, read_messages


def feed_user_day(spark: SparkSession, root: str, day=CUBE_DAY) -> DataFrame:
    """Likes and views per user and profile on one day."""
    return activity.feed_user_day(read_feed(spark, root), day).select(
        "event_date", "user_id", "os", "gender", "age", "likes", "views")


def messages_sent(spark: SparkSession, root: str) -> DataFrame:
    """Messages sent and distinct receivers per sender and day, whole log."""
    return activity.messages_sent(read_messages(spark, root))


def messages_received(spark: SparkSession, root: str) -> DataFrame:
    """Messages received and distinct senders per receiver and day, whole log."""
    return activity.messages_received(read_messages(spark, root))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sender profiles over the whole message log."""
    return activity.user_profiles(read_messages(spark, root))


def message_activity(spark: SparkSession, root: str, day=CUBE_DAY) -> DataFrame:
    """Users who both sent and received on the day, with their sender profile."""
    return activity.message_activity(read_messages(spark, root), day, keep="both")


def _sender_profiles(spark: SparkSession, root: str, day, profiles: str | None) -> DataFrame | None:
    return None if profiles is None else merge_senders(read_messages(spark, root), profiles, day)


def message_activity_all(spark: SparkSession, root: str, day=CUBE_DAY, profiles: str | None = None) -> DataFrame:
    """Everyone who sent or received on the day, missing side zero.

    ``profiles`` is the folder of the senders' latest profiles.  The day is merged
    into them and no other day of the log is read; without it the whole log is.
    """
    return activity.message_activity(read_messages(spark, root), day, keep="all", profiles=_sender_profiles(spark, root, day, profiles))


def user_day_activity(spark: SparkSession, root: str, day=CUBE_DAY, keep: str = "both") -> DataFrame:
    """One row per active user on the day: feed and message measures, one profile."""
    return activity.user_day_activity(read_feed(spark, root), read_messages(spark, root), day, keep=keep)


def cube_by_os(spark: SparkSession, root: str, day=CUBE_DAY) -> DataFrame:
    """The day's cube slice by os."""
    return cube.dimension_slice(user_day_activity(spark, root, day), "os")


def cube_by_gender(spark: SparkSession, root: str, day=CUBE_DAY) -> DataFrame:
    """The day's cube slice by gender."""
    return cube.dimension_slice(user_day_activity(spark, root, day), "gender")


def cube_by_age(spark: SparkSession, root: str, day=CUBE_DAY) -> DataFrame:
    """The day's cube slice by exact age."""
    return cube.dimension_slice(user_day_activity(spark, root, day), "age")


def daily_cube(spark: SparkSession, root: str, day=CUBE_DAY) -> DataFrame:
    """The day's long-format cube as the nightly load stores it."""
    return cube.daily_cube(user_day_activity(spark, root, day))


def daily_cube_all(spark: SparkSession, root: str, day=CUBE_DAY, profiles: str | None = None) -> DataFrame:
    """The day's cube counting every active user; NULL attributes under 'unknown'.  ``profiles`` as in :func:`message_activity_all`."""
    users = activity.user_day_activity(read_feed(spark, root), read_messages(spark, root), day, keep="all",
                                       profiles=_sender_profiles(spark, root, day, profiles))
    return cube.daily_cube(users, null_label=cube.UNKNOWN_LABEL)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each first active day and source are active again on each later day."""
    return retention.user_retention(read_feed(spark, root), read_messages(spark, root))
