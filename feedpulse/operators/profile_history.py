"""When each profile attribute of each user changed.

A change is an observation whose value differs from the one before it.  Changes are
found hour by hour first, then day by day, then over all days, each step reading only
what the one before has kept.  So an account that acts round the clock is spread over
its hours, and a day once reduced to its changes is never read again.

All attributes of a moment stay in one row, null where they have not changed, until the
history is written out: most moments move between tasks once for all attributes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import floor_to_seconds, utc_date

DIMENSIONS = ("gender", "age", "country", "os", "source")
HOUR = 3600


def observations(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per user, ``hour`` and time of either log, with the largest value of each attribute; age 0 is unknown."""
    columns = ["user_id", "time", *DIMENSIONS]
    rows = feed.select(columns).unionByName(messages.select(columns)).where(F.col("user_id").isNotNull())
    known = {d: F.col(d) for d in DIMENSIONS} | {"age": F.when(F.col("age") != 0, F.col("age"))}
    # Dealt out by hour, the rows need no other exchange or sort for the changes within it.
    dealt = rows.select("user_id", floor_to_seconds("time", HOUR).alias("hour"), "time", *(c.alias(d) for d, c in known.items())).repartition("user_id", "hour")
    return dealt.groupBy("user_id", "hour", "time").agg(*(F.max(d).alias(d) for d in DIMENSIONS))


def _changes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows in which an attribute differs from its last known value among those of equal ``keys``; the other attributes are null."""
    before = Window.partitionBy(*keys).orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.select("*", *(F.last(d, ignorenulls=True).over(before).alias(f"_{d}") for d in DIMENSIONS))
    changed = {d: F.col(d).isNotNull() & ~F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS}
    return last.where(reduce(Column.__or__, changed.values())).select(
        *(F.when(changed[c], F.col(c)).alias(c) if c in changed else c for c in rows.columns))


def daily_changes(seen: DataFrame) -> DataFrame:
    """The changes within each UTC day, its first values included: event_date, user_id, valid_from and the changed attributes."""
    hourly = _changes(seen.withColumnRenamed("time", "valid_from"), ["user_id", "hour"]).drop("hour")
    return _changes(hourly.withColumn("event_date", utc_date("valid_from")), ["event_date", "user_id"])


def profile_history(changes: DataFrame) -> DataFrame:
    """From when until when each value held, from the daily changes of all days; valid_to is null for the last value."""
    values = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in DIMENSIONS))
    runs = _changes(changes, ["user_id"]).select("user_id", "valid_from", F.inline(values)).where("dimension_value is not null")
    following = F.lead("valid_from").over(Window.partitionBy("user_id", "dimension").orderBy("valid_from"))
    return runs.select("user_id", "dimension", "dimension_value", "valid_from", following.alias("valid_to"))
