"""Retention of users by the day and source of their arrival."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import ratio, utc_date


def user_retention(*logs: DataFrame) -> DataFrame:
    """Per first active day, acquisition source and later day: how many users came back.

    A user belongs to the day of their first row in any log and to their earliest
    known source.  Raw rows are counted down to one per user, day and source
    before anything is sorted.
    """
    rows = reduce(DataFrame.unionByName, (log.where("user_id IS NOT NULL").select("user_id", "time", "source") for log in logs))
    seen = rows.groupBy("user_id", utc_date("time").alias("day"), "source").agg(F.min("time").alias("time"))
    earliest = F.max(F.when(F.col("source").isNotNull(), F.struct((-F.unix_micros("time")).alias("age"), "source")))
    users = seen.groupBy("user_id").agg(F.collect_set("day").alias("days"), F.min("day").alias("cohort_date"), earliest["source"].alias("source"))
    active = (users.select("cohort_date", "source", F.explode("days").alias("day"))
              .groupBy("cohort_date", "source", F.date_diff("day", "cohort_date").alias("day_number")).agg(F.count("*").alias("active_users")))
    # Every user is active on day 0, so its count is the size of the cohort.
    arrived = F.first("active_users").over(Window.partitionBy("cohort_date", "source").orderBy("day_number"))
    return active.withColumn("cohort_users", arrived).select(
        "cohort_date", "source", "day_number", "cohort_users", "active_users", ratio("active_users", "cohort_users").alias("retention"))
