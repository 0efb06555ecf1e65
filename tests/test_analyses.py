"""Calendar-driven analyses agree with the single-method jobs they combine."""

import pytest

from feedpulse.plans import experiment_jobs as jobs
from feedpulse.plans.defaults import AA_ARM_A, AA_ARM_B, AA_END, AA_START


def test_aa_analysis_combines_its_parts(spark, root):
    replicates, seed = 60, 9
    row = jobs.aa_test_analysis(spark, root, replicates=replicates, seed=seed).first()
    sizes = {r.exp_group: r.users for r in jobs.group_sizes(spark, root, AA_START, AA_END, [AA_ARM_A, AA_ARM_B])
             .collect()}
    welch = jobs.welch_test(spark, root, AA_START, AA_END, AA_ARM_A, AA_ARM_B).first()
    sup = jobs.prob_superiority(spark, root, AA_START, AA_END, AA_ARM_A, AA_ARM_B).first()
    rate = jobs.aa_rejection_rate(spark, root, replicates=replicates, seed=seed).first()
    assert (row.users_a, row.users_b) == (sizes[AA_ARM_A], sizes[AA_ARM_B])
    assert row.welch_p == pytest.approx(welch.p_value) and row.p_a_greater == pytest.approx(sup.p_a_greater)
    assert row.replicates == replicates and row.rejection_rate == pytest.approx(rate.rejection_rate)


def test_bootstrap_difference_pairs_the_bootstrap_replicates(spark, root):
    boot = {(r.replicate, r.exp_group): r.ctr for r in jobs.poisson_bootstrap(spark, root, replicates=30).collect()}
    diff = jobs.bootstrap_difference(spark, root, replicates=30).collect()
    assert len(diff) == 30
    for r in diff:
        assert r.ctr_a == pytest.approx(boot[(r.replicate, 1)]) and r.ctr_b == pytest.approx(boot[(r.replicate, 2)])
        assert r.diff == pytest.approx(r.ctr_b - r.ctr_a)


def test_ab_analysis_methods_match_single_tests(spark, root):
    rows = {r.method: r for r in jobs.ab_test_analysis(spark, root).collect()}
    welch = jobs.welch_test(spark, root).first()
    smooth = jobs.smoothed_ctr_test(spark, root).first()
    buckets = {r.method: r for r in jobs.bucket_test(spark, root).collect()}
    sup = jobs.prob_superiority(spark, root).first()
    assert rows["welch_ctr"].statistic == pytest.approx(welch.t)
    assert rows["welch_smoothed_ctr"].p_value == pytest.approx(smooth.p_value)
    assert rows["mann_whitney_bucket_ctr"].statistic == pytest.approx(buckets["mann_whitney"].statistic)
    assert rows["superiority_ctr"].statistic == pytest.approx(sup.p_a_greater)
    assert rows["superiority_ctr"].p_value is None
