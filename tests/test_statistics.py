"""Statistical operators on small hand-built inputs: known values, brute force and laws."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.functions.columns import ratio
from feedpulse.operators import experiments as ex
from feedpulse.operators import histogram as hist
from feedpulse.operators import ranks, significance as sig


def _values(spark, a_values, b_values, a=1, b=2):
    # Made-up per-user values of two arms for the test.
    rows = [(a, float(v)) for v in a_values] + [(b, float(v)) for v in b_values]
    return spark.createDataFrame(rows, "exp_group int, v double")


def test_welch_known_case(spark):
    out = sig.welch_test(_values(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]), "v", "exp_group", 1, 2).first()
    assert out.t == pytest.approx(-1.897367, abs=1e-6)
    assert out.df == pytest.approx(5.882353, abs=1e-6)
    assert out.p_value == pytest.approx(0.107531, abs=1e-6)


def test_welch_degenerate_inputs_give_null(spark):
    one = sig.welch_test(_values(spark, [1.0], [2.0, 3.0]), "v", "exp_group", 1, 2).first()
    flat = sig.welch_test(_values(spark, [1.0, 1.0], [1.0, 1.0]), "v", "exp_group", 1, 2).first()
    assert one.t is None and one.p_value is None and flat.t is None and flat.df is None


def test_rank_tests_known_case(spark):
    df = _values(spark, [1, 2, 2, 3], [2, 3, 4, 5])
    mw = sig.mann_whitney(df, "v", "exp_group", 1, 2).first()
    sup = sig.prob_superiority(df, "v", "exp_group", 1, 2).first()
    assert mw.u_a == 2.5 and mw.p_value == pytest.approx(0.136658, abs=1e-6)
    assert sup.p_a_greater == pytest.approx(0.0625) and sup.p_tie == pytest.approx(0.1875)


def _brute_pairs(a_vals, b_vals):
    pairs = list(itertools.product(a_vals, b_vals))
    gt = sum(x > y for x, y in pairs) / len(pairs)
    eq = sum(x == y for x, y in pairs) / len(pairs)
    return gt, eq, 1 - gt - eq


def _brute_mann_whitney(a_vals, b_vals):
    u = sum((x > y) + 0.5 * (x == y) for x in a_vals for y in b_vals)
    na, nb = len(a_vals), len(b_vals)
    n = na + nb
    _, counts = np.unique(np.array(a_vals + b_vals), return_counts=True)
    ties = float(np.sum(counts.astype(float) ** 3 - counts))
    sigma = math.sqrt(na * nb / 12.0 * (n + 1 - ties / (n * (n - 1))))
    z = (abs(u - na * nb / 2.0) - 0.5) / sigma
    return u, min(1.0, math.erfc(z / math.sqrt(2.0)))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_tests_match_brute_force_across_ranges(spark, seed):
    rng = random.Random(seed)
    # Few distinct values, so ties are common; several ranges force the offset path.
    a_vals = [rng.randint(0, 12) / 4 for _ in range(60)]
    b_vals = [rng.randint(0, 15) / 4 for _ in range(45)]
    df = _values(spark, a_vals, b_vals)
    sup = sig.prob_superiority(df, "v", "exp_group", 1, 2, range_values=3).first()
    mw = sig.mann_whitney(df, "v", "exp_group", 1, 2, range_values=3).first()
    gt, eq, lt = _brute_pairs(a_vals, b_vals)
    u, p = _brute_mann_whitney(a_vals, b_vals)
    assert (sup.p_a_greater, sup.p_tie, sup.p_b_greater) == pytest.approx((gt, eq, lt))
    assert mw.u_a == pytest.approx(u) and mw.p_value == pytest.approx(p, rel=1e-9)


def test_superiority_swaps_with_arms(spark):
    df = _values(spark, [0.1, 0.5, 0.5, 0.9], [0.5, 0.2, 0.7])
    ab = sig.prob_superiority(df, "v", "exp_group", 1, 2).first()
    ba = sig.prob_superiority(df, "v", "exp_group", 2, 1).first()
    assert ab.p_a_greater == pytest.approx(ba.p_b_greater) and ab.p_tie == pytest.approx(ba.p_tie)
    assert ab.p_a_greater + ab.p_tie + ab.p_b_greater == pytest.approx(1.0)


def test_empty_arm_gives_null_shares(spark):
    df = _values(spark, [0.1, 0.2], [])
    sup = sig.prob_superiority(df, "v", "exp_group", 1, 2).first()
    mw = sig.mann_whitney(df, "v", "exp_group", 1, 2).first()
    assert sup.p_a_greater is None and mw.p_value is None and mw.n_b == 0


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.exponential(2.0, 501), 1)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    q = ranks.exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0], range_values=4).first()
    assert [q[f"q_{i}"] for i in range(5)] == pytest.approx(list(np.quantile(values, [0, .25, .5, .75, 1])))


def test_histogram_matches_numpy_auto_bins(spark):
    rng = np.random.default_rng(11)
    a_vals, b_vals = rng.normal(0.3, 0.1, 300), rng.normal(0.35, 0.12, 200)
    df = _values(spark, a_vals, b_vals)
    out = hist.histogram(df, "v", "exp_group", [1, 2]).orderBy("exp_group", "bin").collect()
    edges = np.histogram_bin_edges(np.concatenate([a_vals, b_vals]), bins="auto")
    for arm, vals in ((1, a_vals), (2, b_vals)):
        counts = [r.users for r in out if r.exp_group == arm]
        assert len(counts) == len(edges) - 1 and sum(counts) == len(vals)
        assert counts == list(np.histogram(vals, bins=edges)[0])


def test_constant_histogram_is_one_unit_bin(spark):
    out = hist.histogram(_values(spark, [0.5, 0.5], [0.5]), "v", "exp_group", [1, 2]).orderBy("exp_group").collect()
    assert [(r.bin_lo, r.bin_hi, r.users) for r in out] == [(0.0, 1.0, 2), (0.0, 1.0, 1)]


def _units(spark, rows):
    # Made-up (arm, user, likes, views) units for the test.
    return spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long").withColumn(
        "ctr", ratio("likes", "views"))


def test_smoothing_known_case(spark):
    units = _units(spark, [(1, 1, 1, 2), (1, 2, 0, 3)])
    out = {r.user_id: r.smoothed_ctr for r in ex.smoothed_ctr(units).collect()}
    assert out[1] == pytest.approx(2 / 7)


def test_linearization_known_case(spark):
    units = _units(spark, [(0, 1, 1, 10), (0, 2, 3, 10), (1, 3, 4, 10), (1, 4, 6, 10)])
    own = {r.user_id: r.linearized_likes for r in ex.linearize(units).collect()}
    control = {r.user_id: r.linearized_likes for r in ex.linearize(units, control=0, arms=[0, 1]).collect()}
    assert own == pytest.approx({1: -1.0, 2: 1.0, 3: -1.0, 4: 1.0})
    assert control == pytest.approx({1: -1.0, 2: 1.0, 3: 2.0, 4: 4.0})
    own_test = sig.welch_test(ex.linearize(units), "linearized_likes", "exp_group", 0, 1).first()
    assert own_test.p_value == pytest.approx(1.0)


def test_bucket_hash_matches_reference_xxh64(spark):
    xxhash = pytest.importorskip("xxhash")
    import struct

    ids = [0, 1, -1, 4242, 2 ** 63 - 1, -(2 ** 63), 123456789]
    df = spark.createDataFrame([(1, i, 0, 1) for i in ids], "exp_group int, user_id long, likes long, views long")
    from feedpulse.functions.stats import xxh64_unsigned_bucket
    got = {r.user_id: r.b for r in df.select("user_id", xxh64_unsigned_bucket("user_id", 50).alias("b")).collect()}
    assert got == {i: xxhash.xxh64(struct.pack("<q", i), seed=0).intdigest() % 50 for i in ids}


def test_the_number_of_ranges_follows_the_distinct_values(spark):
    def spread(n):
        split = ranks.split_ranges(spark.range(n).selectExpr("id * 0.5 AS v"), "v", range_values=500)
        return split.groupBy("_range").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("n")).orderBy("_range").collect()

    few, many = spread(2_000), spread(100_000)
    assert len(few) < 20 and 130 < len(many) < 280
    assert all(a.hi < b.lo for a, b in zip(many, many[1:])) and max(r.n for r in many) < 500 * 15
