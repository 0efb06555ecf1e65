"""Seeded resampling of experiment units: A/A subsamples and Poisson bootstrap.

Draws are rows keyed by ``replicate``, never a driver-side matrix.  Every
random number follows from the seed and what it is drawn for, so a rerun, a
retried task or a different partitioning gives the same draws.

Neither procedure makes rows per replicate and user: subsamples draw the numbers
of their users, and the bootstrap draws once for all users with equal counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.stats import hash_uniform
from feedpulse.functions.columns import ratio
from feedpulse.operators.ranks import prefix_sums
from feedpulse.operators.significance import welch_test

AA_REPLICATES = 10_000
AA_SUBSAMPLE = 500
BOOTSTRAP_REPLICATES = 2_000
REJECTION_ALPHA = 0.05

# Purposes keep the draw streams of different procedures independent.
_SUBSAMPLE_REST = 1
_BOOTSTRAP = 2
_SUBSAMPLE_INDEX = 3


def _parallel(pairs: DataFrame) -> DataFrame:
    """Spread over all cores, as a small table is costly to draw for."""
    return pairs.repartition(max(pairs.sparkSession.sparkContext.defaultParallelism, 1), "likes", "views")


def arm_sizes(units: DataFrame, arms) -> dict:
    """Users with a non-null ctr per arm, as a small driver-side dict (one entry per arm)."""
    rows = (units.where(F.col("ctr").isNotNull() & F.col("exp_group").isin(list(arms)))
            .groupBy("exp_group").agg(F.count(F.lit(1)).alias("n")).collect())
    sizes = {r["exp_group"]: r["n"] for r in rows}
    return {a: sizes.get(a, 0) for a in arms}


def default_subsample_size(sizes: dict, cap: int = AA_SUBSAMPLE) -> int:
    """500, or half the smaller arm (rounded down) when that is less; at least 2."""
    return max(2, min(cap, min(sizes.values()) // 2))


def _draws_for(k: int, n: int) -> int:
    """Draws from n users that nearly always hold k different ones: the mean number needed and six deviations."""
    mean = sum(n / (n - i) for i in range(k))
    variance = sum(i * n / (n - i) ** 2 for i in range(k))
    return math.ceil(mean + 6 * math.sqrt(variance)) + 1


def subsample(units: DataFrame, a, b, size: int | None = None, replicates: int = AA_REPLICATES,
              seed: int = 0, sizes: dict | None = None) -> DataFrame:
    """Exactly ``size`` distinct users per (replicate, arm), uniformly without replacement.

    Users are numbered within their arm.  Each (replicate, arm) draws random
    numbers until it holds ``size`` different ones, so the rows produced follow
    replicates x size, whatever the size of the arms.  The few groups that are
    still short after the planned draws take the rest from the users that they
    lack, in a random order of their own.  Columns: replicate, exp_group,
    user_id, ctr.
    """
    arms = [a, b]
    sizes = sizes or arm_sizes(units, arms)
    k = size if size is not None else default_subsample_size(sizes)
    for arm, n in sizes.items():
        if n < k:
            raise ValueError(f"arm {arm} has {n} users with a CTR, fewer than the subsample size {k}")
    eligible = units.where(F.col("ctr").isNotNull() & F.col("exp_group").isin(arms)).select(
        "exp_group", "user_id", "ctr", F.lit(1).alias("c"))
    numbered = prefix_sums(eligible, "user_id", ["c"], by=["exp_group"]).select(
        "exp_group", F.col("c_below").cast("long").alias("number"), "user_id", "ctr")

    def draws(arm) -> F.Column:
        uniform = lambda j: hash_uniform(F.lit(seed), F.lit(_SUBSAMPLE_INDEX), "replicate", F.lit(arm), j)
        drawn = F.transform(F.sequence(F.lit(1), F.lit(_draws_for(k, sizes[arm]))), lambda j: F.floor(uniform(j) * sizes[arm]).cast("long"))
        return F.struct(F.lit(arm).alias("exp_group"), F.lit(sizes[arm]).cast("long").alias("users"), F.slice(F.array_distinct(drawn), 1, k).alias("numbers"))

    groups = (units.sparkSession.range(1, replicates + 1).select(F.col("id").cast("int").alias("replicate"))
              .select("replicate", F.explode(F.array(*map(draws, arms))).alias("g")).select("replicate", "g.*"))
    keys = ["replicate", "exp_group"]
    rest = (groups.where(F.size("numbers") < k).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("users") - 1)).alias("number"))
            .where(~F.array_contains("numbers", F.col("number"))))
    order = Window.partitionBy(*keys).orderBy(hash_uniform(F.lit(seed), F.lit(_SUBSAMPLE_REST), *keys, "number"), "number")
    rest = rest.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k - F.size("numbers"))
    chosen = groups.select(*keys, F.explode("numbers").alias("number")).unionByName(rest.select(*keys, "number"))
    return chosen.join(numbered, ["exp_group", "number"]).select(*keys, "user_id", "ctr")


def aa_pvalues(units: DataFrame, a, b, size: int | None = None, replicates: int = AA_REPLICATES,
               seed: int = 0) -> DataFrame:
    """One Welch p-value of user CTR per replicate of paired subsamples."""
    draws = subsample(units, a, b, size, replicates, seed)
    tests = welch_test(draws, "ctr", "exp_group", a, b, by=["replicate"])
    return tests.select(F.col("replicate").cast("int").alias("replicate"), "p_value")


def rejection_rate(pvalues: DataFrame, replicates: int, alpha: float = REJECTION_ALPHA) -> DataFrame:
    """Share of replicates with p <= alpha, in percent; a NULL p is no rejection."""
    out = pvalues.agg(F.count(F.when(F.col("p_value") <= alpha, F.lit(1))).alias("rejections"))
    return out.select(F.lit(replicates).cast("long").alias("replicates"),
                      F.col("rejections").cast("long").alias("rejections"),
                      (100.0 * F.col("rejections") / float(replicates)).alias("rejection_rate"))


def poisson_bootstrap(units: DataFrame, arms, replicates: int = BOOTSTRAP_REPLICATES,
                      seed: int = 0) -> DataFrame:
    """Per (replicate, arm): sum(w * likes), sum(w * views) and their ratio, w ~ Poisson(1) per user.

    The weights of m users with equal likes and views add up to a Poisson(m) number,
    which takes the same time to draw for any m.  So each task draws one number per
    replicate and distinct pair, from a generator seeded by the pair, and passes on
    one row per (replicate, arm).
    """
    pairs = (units.where(F.col("exp_group").isin(list(arms))).groupBy("exp_group", "likes", "views")
             .agg(F.count(F.lit(1)).alias("users")))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for arm, likes, views, users in batch.itertuples(index=False):
                key = [part % 2**64 for part in (seed, _BOOTSTRAP, arm, likes, views)]
                weights = np.random.Generator(np.random.Philox(np.random.SeedSequence(key))).poisson(users, replicates)
                sums.setdefault(arm, np.zeros((2, replicates), np.int64))
                sums[arm] += np.multiply.outer([likes, views], weights)
        for arm, (likes, views) in sums.items():
            yield pd.DataFrame({"replicate": np.arange(1, replicates + 1), "exp_group": arm, "likes_w": likes, "views_w": views})

    drawn = _parallel(pairs).mapInPandas(draw, "replicate int, exp_group int, likes_w bigint, views_w bigint")
    out = drawn.groupBy("replicate", "exp_group").agg(F.sum("likes_w").alias("likes_w"), F.sum("views_w").alias("views_w"))
    return out.select("replicate", "exp_group", "likes_w", "views_w", ratio("likes_w", "views_w").alias("ctr"))


def bootstrap_difference(boot: DataFrame, a, b, replicates: int) -> DataFrame:
    """Per replicate from 1 on: ctr of arm a, ctr of arm b and ctr_b - ctr_a, all NULL where the arms have no users."""
    out = boot.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == a, F.col("ctr"))).alias("ctr_a"),
        F.max(F.when(F.col("exp_group") == b, F.col("ctr"))).alias("ctr_b"))
    every = boot.sparkSession.range(1, replicates + 1).select(F.col("id").cast("int").alias("replicate"))
    return every.join(out, "replicate", "left").select("replicate", "ctr_a", "ctr_b", (F.col("ctr_b") - F.col("ctr_a")).alias("diff"))
