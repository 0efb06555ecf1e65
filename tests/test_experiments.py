"""Experiment methods against their reference SQL."""

import pytest

from feedpulse.plans import experiment_jobs
from feedpulse.plans.reference import reference_sql
from tests.frames import assert_same_rows

CASES = [
    "user_ctr", "group_sizes", "global_ctr", "group_totals", "smoothed_ctr", "linearized_own_arm",
    "linearized_control", "welch_test", "smoothed_ctr_test", "linearized_test", "mann_whitney",
    "prob_superiority", "bucket_ctr", "bucket_test", "ctr_histogram",
    "ab_test_analysis", "experiment_scorecard", "linearization_analysis",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, root, duck, name):
    result = getattr(experiment_jobs, name)(spark, root)
    assert_same_rows(result, duck.sql(reference_sql(name)), tol=1e-8)
