"""Seeded resampling: exact subsample sizes, partition independence, null rate and a planted effect."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.functions.columns import ratio
from feedpulse.functions.stats import hash_uniform, poisson1_from_uniform
from feedpulse.operators import experiments as ex
from feedpulse.operators import resampling as rs
from feedpulse.operators import significance as sig


def _arms(spark, users_per_arm, like_rate_b=None, seed=5):
    """Two arms of synthetic users: views 1..20, likes a hash-drawn share of them."""
    ids = spark.range(2 * users_per_arm).withColumnRenamed("id", "user_id")
    arm = F.when(F.col("user_id") < users_per_arm, F.lit(1)).otherwise(F.lit(2))
    views = (F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(20)) + 1).cast("long")
    rate = F.lit(0.3) if like_rate_b is None else F.when(arm == 1, F.lit(0.3)).otherwise(F.lit(like_rate_b))
    likes = F.floor(views * rate * 2 * hash_uniform(F.lit(seed), F.lit(9), "user_id")).cast("long")
    return (ids.select(arm.alias("exp_group"), "user_id", likes.alias("likes"), views.alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def test_subsample_has_exactly_k_distinct_users(spark):
    units = _arms(spark, 300)
    draws = rs.subsample(units, 1, 2, size=50, replicates=200, seed=3)
    per_group = draws.groupBy("replicate", "exp_group").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d"),
        F.min(F.when(F.col("exp_group") == 1, F.col("user_id") < 300).otherwise(F.col("user_id") >= 300)
              .cast("int")).alias("own"))
    stats = per_group.agg(F.count(F.lit(1)).alias("groups"), F.min("n"), F.max("n"), F.min("d"), F.min("own")).first()
    assert tuple(stats) == (400, 50, 50, 50, 1)


def test_inclusion_counts_are_binomial(spark):
    units = _arms(spark, 300)
    r, k, n = 400, 50, 300
    counts = rs.subsample(units, 1, 2, size=k, replicates=r, seed=8).groupBy("user_id").count()
    p = k / n
    se = math.sqrt(r * p * (1 - p))
    lo, hi = counts.agg(F.min("count"), F.max("count")).first()
    assert r * p - 5 * se <= lo and hi <= r * p + 5 * se


def test_draws_do_not_depend_on_partitioning(spark):
    units = _arms(spark, 200)
    a = rs.subsample(units.repartition(1), 1, 2, size=20, replicates=30, seed=4)
    b = rs.subsample(units.repartition(7, "likes"), 1, 2, size=20, replicates=30, seed=4)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    boot_a = rs.poisson_bootstrap(units.repartition(1), [1, 2], replicates=20, seed=4)
    boot_b = rs.poisson_bootstrap(units.repartition(5), [1, 2], replicates=20, seed=4)
    assert sorted(boot_a.collect()) == sorted(boot_b.collect())


def test_short_groups_draw_the_rest_exactly(spark, monkeypatch):
    units = _arms(spark, 120)
    normal = rs.subsample(units, 1, 2, size=30, replicates=25, seed=6)
    # With 20 draws every group is short of 30 users.
    monkeypatch.setattr(rs, "_draws_for", lambda k, n: 20)
    r, k, n = 400, 30, 120
    completed = rs.subsample(units, 1, 2, size=k, replicates=r, seed=6)
    sizes = completed.groupBy("replicate", "exp_group").agg(F.count_distinct("user_id").alias("d"))
    assert tuple(sizes.agg(F.count("*"), F.min("d"), F.max("d")).first()) == (2 * r, k, k)
    assert completed.count() == 2 * r * k and normal.count() == 25 * 2 * k
    lo, hi = completed.groupBy("user_id").count().agg(F.min("count"), F.max("count")).first()
    p, se = k / n, math.sqrt(r * k / n * (1 - k / n))
    assert r * p - 5 * se <= lo and hi <= r * p + 5 * se


def test_poisson_weights_have_unit_mean_and_variance(spark):
    u = hash_uniform(F.lit(1), F.lit(2), "id")
    w = spark.range(200_000).select(poisson1_from_uniform(u).alias("w"))
    mean, var = w.agg(F.avg("w"), F.var_samp("w")).first()
    assert mean == pytest.approx(1.0, abs=0.01) and var == pytest.approx(1.0, abs=0.02)


def test_bootstrap_keeps_its_error_bounds(spark):
    """Mean and spread of the replicates against the exact procedure, one weight per user."""
    replicates, rng = 2000, np.random.default_rng(8)
    users = rng.integers(0, 6, (1500, 2)) + [0, 1]
    users = np.vstack([users, np.tile([2, 5], (4000, 1)), [[300, 900]]])  # many equal users, and one very active one
    units = spark.createDataFrame([(1, k, int(a), int(b)) for k, (a, b) in enumerate(users)], "exp_group int, user_id bigint, likes bigint, views bigint")
    rows = rs.poisson_bootstrap(units, [1], replicates, seed=3).collect()
    assert sorted(r.replicate for r in rows) == list(range(1, replicates + 1))
    found = np.array([r.likes_w / r.views_w for r in rows])
    weights = rng.poisson(1, (10_000, len(users)))
    exact = (weights @ users[:, 0]) / (weights @ users[:, 1])
    assert abs(found.mean() - exact.mean()) < 4 * exact.std() * (1 / replicates + 1 / len(exact)) ** 0.5
    assert abs(found.std() / exact.std() - 1) < 0.1
    assert all(r.ctr == r.likes_w / r.views_w for r in rows)


def test_aa_rejection_rate_is_near_alpha_under_the_null(spark):
    units = _arms(spark, 10_000)
    replicates = 400
    rate = rs.rejection_rate(rs.aa_pvalues(units, 1, 2, size=500, replicates=replicates, seed=11),
                             replicates).first().rejection_rate
    bound = 400 * math.sqrt(0.05 * 0.95 / replicates)
    assert abs(rate - 5.0) <= bound


def test_planted_effect_is_found_by_every_method(spark):
    units = _arms(spark, 3000, like_rate_b=0.2)
    welch = sig.welch_test(units, "ctr", "exp_group", 1, 2).first()
    mw = sig.mann_whitney(units, "ctr", "exp_group", 1, 2).first()
    lin = sig.welch_test(ex.linearize(units, control=1, arms=[1, 2]), "linearized_likes", "exp_group", 1, 2).first()
    boot = rs.bootstrap_difference(rs.poisson_bootstrap(units, [1, 2], replicates=200, seed=2), 1, 2, 200)
    negative = boot.agg(F.avg((F.col("diff") < 0).cast("double"))).first()[0]
    assert welch.t > 0 and welch.p_value < 1e-6 and mw.p_value < 1e-6
    assert lin.t > 0 and lin.p_value < 1e-6 and negative > 0.99


def test_index_draws_for_large_arms_are_exact_and_uniform(spark):
    units = _arms(spark, 400)
    r, k, n = 300, 20, 400
    draws = rs.subsample(units, 1, 2, size=k, replicates=r, seed=21)
    per_group = draws.groupBy("replicate", "exp_group").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d"))
    assert tuple(per_group.agg(F.count(F.lit(1)), F.min("n"), F.max("n"), F.min("d")).first()) == (600, k, k, k)
    counts = draws.groupBy("user_id").count()
    p = k / n
    se = math.sqrt(r * p * (1 - p))
    lo, hi = counts.agg(F.min("count"), F.max("count")).first()
    assert counts.count() == 2 * n
    assert r * p - 5 * se <= lo and hi <= r * p + 5 * se


def test_nearly_whole_arms_are_sampled_exactly(spark):
    units = _arms(spark, 200)
    for size in (190, 200):
        draws = rs.subsample(units, 1, 2, size=size, replicates=20, seed=2)
        sizes = draws.groupBy("replicate", "exp_group").agg(F.count_distinct("user_id").alias("d"))
        assert tuple(sizes.agg(F.count(F.lit(1)), F.min("d"), F.max("d")).first()) == (40, size, size)
        assert draws.count() == 20 * 2 * size


def test_draws_follow_the_subsample_not_the_arm():
    assert rs._draws_for(500, 10**8) < 510 and rs._draws_for(20, 8000) < 25
