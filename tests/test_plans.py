"""Physical-plan properties the jobs rely on at scale, and data laws over the test tables."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import activity_jobs, alert_jobs, experiment_jobs, report_jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [report_jobs.feed_kpis, activity_jobs.daily_cube, alert_jobs.feed_buckets,
                                 experiment_jobs.welch_test], ids=lambda j: j.__name__)
def test_time_windows_reach_the_scan_and_columns_are_pruned(spark, root, job):
    plan = _plan(job(spark, root))
    assert "GreaterThanOrEqual(time," in plan and "LessThan(time," in plan
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "country" not in schema


def test_no_cross_join_or_python_in_cube_and_scorecard(spark, root):
    for df in (activity_jobs.daily_cube_all(spark, root), experiment_jobs.experiment_scorecard(spark, root)):
        plan = _plan(df)
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan


def _ancestors(lines, i):
    """Node names on the path from line ``i`` of a formatted plan tree up to the root."""
    def start(line):
        m = re.search(r"[A-Za-z]", line)
        return m.start() if m else 0

    out, col = [], start(lines[i])
    for line in reversed(lines[:i]):
        c = start(line)
        if c < col:
            out.append(line.strip(" :+-"))
            col = c
    return out


def test_raw_rows_are_hash_aggregated(spark, root):
    # The first aggregate above each log scan is a hash aggregate (map-side combine of hot keys).
    plan = _plan(activity_jobs.user_day_activity(spark, root))
    lines = plan.split("\n\n")[0].splitlines()
    scans = [i for i, line in enumerate(lines) if "Scan parquet" in line]
    assert scans
    for i in scans:
        aggregates = [name for name in _ancestors(lines, i) if "Aggregate" in name]
        assert aggregates and aggregates[0].startswith("HashAggregate"), aggregates[:2]


def test_own_arm_linearized_likes_sum_to_zero_per_arm(spark, root):
    sums = experiment_jobs.linearized_own_arm(spark, root).groupBy("exp_group").agg(
        F.sum("linearized_likes").alias("s"), F.sum("likes").alias("likes")).collect()
    assert sums and all(abs(r.s) <= 1e-9 * max(1, r.likes) for r in sums)
