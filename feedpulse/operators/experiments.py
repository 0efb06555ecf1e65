"""Experiment units and the CTR variants compared across arms.

``user_ctr`` reduces the feed log to one row per (arm, user) once; every
method below is a small plan over that table.  Per-arm scalars (the arm's
global CTR) are aggregated to one row per arm and broadcast back to the users,
instead of a window over each whole arm (one task per arm).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_where, ratio, restrict_days, utc_date
from feedpulse.functions.stats import normal_two_sided_p, xxh64_unsigned_bucket
from feedpulse.operators.profiles import flag, latest_attributes
from feedpulse.operators.significance import welch_test

SMOOTHING_ALPHA = 5.0
HASH_BUCKETS = 50
SEGMENTS = ("gender", "age", "country", "os", "source")


def user_ctr(feed: DataFrame, start: dt.date | str, end: dt.date | str, groups=None) -> DataFrame:
    """Per (exp_group, user): likes, views and CTR = likes / views (NULL without views)."""
    rows = restrict_days(feed, start, end).where(F.col("user_id").isNotNull() & F.col("exp_group").isNotNull())
    if groups is not None:
        rows = rows.where(F.col("exp_group").isin(list(groups)))
    return (rows.groupBy("exp_group", "user_id")
            .agg(count_where(F.col("action") == "like").alias("likes"),
                 count_where(F.col("action") == "view").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def group_sizes(units: DataFrame) -> DataFrame:
    """Users per arm."""
    return units.groupBy("exp_group").agg(F.count(F.lit(1)).alias("users"))


def global_ctr(units: DataFrame) -> DataFrame:
    """Per arm: total likes, total views and their ratio."""
    return (units.groupBy("exp_group")
            .agg(F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes"),
                 F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def group_totals(units: DataFrame) -> DataFrame:
    """Each unit row with its arm's total likes and views attached."""
    totals = global_ctr(units).select("exp_group", F.col("likes").alias("arm_likes"),
                                      F.col("views").alias("arm_views"))
    return units.join(F.broadcast(totals), "exp_group", "inner").select(
        "exp_group", "user_id", "likes", "views", "ctr", "arm_likes", "arm_views")


def smoothed_ctr(units: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """(likes + alpha * g) / (views + alpha), g being the CTR of the user's own arm."""
    g = global_ctr(units).select("exp_group", F.col("ctr").alias("_g"))
    out = units.join(F.broadcast(g), "exp_group", "inner")
    smooth = (F.col("likes") + alpha * F.col("_g")) / (F.col("views") + alpha)
    return out.select("exp_group", "user_id", "likes", "views",
                      F.when(F.col("_g").isNotNull(), smooth).alias("smoothed_ctr"))


def linearize(units: DataFrame, control: int | None = None, arms=None) -> DataFrame:
    """likes - g * views per user.

    ``control=None`` takes g from the user's own arm, which makes every arm's
    mean zero, so a test on it never finds a difference.  With a control arm,
    g is that arm's CTR, the linearization that preserves the treatment effect.
    ``arms`` restricts the output rows (the control arm may lie outside it).
    """
    if control is None:
        g = global_ctr(units).select("exp_group", F.col("ctr").alias("_g"))
        out = units.join(F.broadcast(g), "exp_group", "inner")
    else:
        # The control arm's CTR is a single value: a scalar subquery, computed
        # once and inlined into the projection (NULL when the arm is empty).
        g = global_ctr(units.where(F.col("exp_group") == control)).select("ctr").scalar()
        scoped = units if arms is None else units.where(F.col("exp_group").isin(list(arms)))
        out = scoped.withColumn("_g", g)
    if arms is not None and control is None:
        out = out.where(F.col("exp_group").isin(list(arms)))
    return out.select("exp_group", "user_id", "likes", "views",
                      (F.col("likes") - F.col("_g") * F.col("views")).alias("linearized_likes"))


def bucket_ctr(units: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Hash users into ``buckets`` stable buckets and compute CTR per (arm, bucket)."""
    b = xxh64_unsigned_bucket("user_id", buckets)
    return (units.groupBy("exp_group", b.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes"),
                 F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"))
            .withColumn("bucket_ctr", ratio("likes", "views")))


def rows_of_experiments(feed: DataFrame, calendar) -> DataFrame:
    """Feed rows with the ``experiment_id`` of each experiment in whose window and arms they fall.

    ``calendar`` is a list of experiment rows (experiment_id, start_date, end_date,
    arm_a, arm_b, control_arm).  It is spread into one row per experiment, day and arm
    and joined by day and arm, so the plan is the same for any number of experiments;
    the time range of all windows is pushed to the scan.
    """
    calendar = list(calendar)
    rows = feed.where(F.col("user_id").isNotNull() & F.col("exp_group").isNotNull())
    if not calendar:
        return rows.where("false").withColumn("experiment_id", F.lit(0).cast("bigint"))
    windows = feed.sparkSession.createDataFrame(
        [(int(e["experiment_id"]), e["start_date"], e["end_date"], sorted({e[arm] for arm in ("arm_a", "arm_b", "control_arm")} - {None})) for e in calendar],
        "experiment_id bigint, first date, last date, arms array<int>").where("first <= last")
    days = windows.select("experiment_id", "arms", F.explode(F.sequence("first", "last")).alias("_day")).select("experiment_id", "_day", F.explode("arms").alias("exp_group"))
    rows = restrict_days(rows, min(e["start_date"] for e in calendar), max(e["end_date"] for e in calendar))
    return rows.withColumn("_day", utc_date("time")).join(F.broadcast(days), ["_day", "exp_group"]).drop("_day")


def experiment_units(feed: DataFrame, calendar) -> DataFrame:
    """Per (experiment_id, exp_group, user): likes, views and CTR for many experiments in one pass."""
    return (rows_of_experiments(feed, calendar).groupBy("experiment_id", "exp_group", "user_id")
            .agg(count_where(F.col("action") == "like").alias("likes"),
                 count_where(F.col("action") == "view").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def segment_tests(feed: DataFrame, calendar) -> DataFrame:
    """Welch tests of user CTR between arms a and b in every segment of the audience, with Holm's correction per experiment.

    A user's segments are the latest known gender, age, country, OS and source within
    the arm and window; unknown is a segment of its own.
    """
    calendar = [{**e, "control_arm": None} for e in calendar]
    users = latest_attributes(rows_of_experiments(feed, calendar), ["experiment_id", "exp_group", "user_id"], SEGMENTS,
                              {"likes": flag(F.col("action") == "like"), "views": flag(F.col("action") == "view")})
    arms = feed.sparkSession.createDataFrame([(int(e["experiment_id"]), e["arm_a"]) for e in calendar], "experiment_id bigint, arm_a int")
    segments = F.array(*(F.struct(F.lit(s).alias("dimension"), F.col(s).cast("string").alias("dimension_value")) for s in SEGMENTS))
    rows = (users.where("views > 0").join(F.broadcast(arms), "experiment_id")
            .select("experiment_id", F.when(F.col("exp_group") == F.col("arm_a"), "a").otherwise("b").alias("arm"), ratio("likes", "views").alias("ctr"), F.inline(segments)))
    tests = welch_test(rows, "ctr", "arm", "a", "b", by=["experiment_id", "dimension", "dimension_value"])
    # One row per segment, of which an experiment has a few hundred.
    order = Window.partitionBy("experiment_id").orderBy(F.col("p_value").asc_nulls_last(), "dimension", "dimension_value")
    left = F.count("p_value").over(Window.partitionBy("experiment_id")) - F.row_number().over(order) + 1
    adjusted = F.least(F.lit(1.0), F.max("_scaled").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return tests.withColumn("_scaled", left * F.col("p_value")).select(
        "experiment_id", "dimension", "dimension_value", "n_a", "n_b", "mean_a", "mean_b", "t", "p_value",
        F.when(F.col("p_value").isNotNull(), adjusted).alias("p_adjusted"))


def smoothed_ctr_by(units: DataFrame, by, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Smoothed CTR toward the own arm's CTR within each ``by`` group (e.g. per experiment)."""
    by = list(by)
    g = (units.groupBy(*by, "exp_group")
         .agg(ratio(F.sum("likes"), F.sum("views")).alias("_g")))
    out = units.join(F.broadcast(g), [*by, "exp_group"], "inner")
    smooth = (F.col("likes") + alpha * F.col("_g")) / (F.col("views") + alpha)
    return out.select(*[c for c in units.columns],
                      F.when(F.col("_g").isNotNull(), smooth).alias("smoothed_ctr"))


def bucket_ctr_by(units: DataFrame, by, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Hash-bucket CTR per (``by`` group, arm, bucket)."""
    b = xxh64_unsigned_bucket("user_id", buckets)
    return (units.groupBy(*by, "exp_group", b.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes"),
                 F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"))
            .withColumn("bucket_ctr", ratio("likes", "views")))


def linearize_by_control(units: DataFrame, control_col: str, by) -> DataFrame:
    """likes - g * views, g being the CTR of the row's ``control_col`` arm within its ``by`` group."""
    by = list(by)
    in_control = F.col("exp_group") == F.col(control_col)
    g = (units.where(in_control).groupBy(*by)
         .agg(ratio(F.sum("likes"), F.sum("views")).alias("_g")))
    out = units.join(F.broadcast(g), by, "left")
    return out.select(*units.columns, (F.col("likes") - F.col("_g") * F.col("views")).alias("linearized_likes"))


def split_health(units: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per experiment of ``calendar``: arm sizes and their chi-square p-value, users in both arms, each arm's largest share of views.

    ``units`` has one row per experiment, arm and user.  Experiments without users are listed too.
    """
    arms = calendar.select("experiment_id", "arm_a", "arm_b")

    def views(arm: str):
        return F.max(F.when(F.col("exp_group") == F.col(arm), F.col("views")))

    # Null views tell that the user is not in the arm.
    users = units.join(arms, "experiment_id").groupBy("experiment_id", "user_id").agg(views("arm_a").alias("a"), views("arm_b").alias("b"))
    found = users.groupBy("experiment_id").agg(
        F.count("a").alias("users_a"), F.count("b").alias("users_b"), count_where(F.col("a").isNotNull() & F.col("b").isNotNull()).alias("users_both"),
        ratio(F.max("a"), F.sum("a")).alias("top_share_a"), ratio(F.max("b"), F.sum("b")).alias("top_share_b"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("users_a", "users_b", "users_both")]
    every = arms.join(found, "experiment_id", "left").select("experiment_id", *counts, "top_share_a", "top_share_b")
    # With one degree of freedom, chi-square is a squared normal variable.
    z = F.abs(F.col("users_a") - F.col("users_b")) / F.sqrt(F.nullif(F.col("users_a") + F.col("users_b"), F.lit(0)))
    return every.withColumn("z", z).select("experiment_id", "users_a", "users_b", "users_both", normal_two_sided_p("z").alias("size_p"), "top_share_a", "top_share_b")
