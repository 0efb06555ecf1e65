"""Experiment segments against reference SQL, and the plan of a long calendar."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from feedpulse.operators.experiments import experiment_units
from feedpulse.plans import experiment_jobs
from feedpulse.plans.reference import reference_sql
from feedpulse.sources.tables import read_feed
from tests.frames import assert_same_rows


def test_segments_match_reference(spark, root, duck):
    found = experiment_jobs.experiment_segments(spark, root)
    assert_same_rows(found, duck.sql(reference_sql("experiment_segments")), tol=1e-7)
    sums = found.groupBy("experiment_id", "dimension").agg(F.sum("n_a").alias("a"), F.sum("n_b").alias("b"))
    assert sums.select("experiment_id", "a", "b").distinct().count() == found.select("experiment_id").distinct().count()


def test_the_plan_does_not_grow_with_the_calendar(spark, root):
    def plan(experiments):
        calendar = [{"experiment_id": k, "start_date": dt.date(2025, 3, 3), "end_date": dt.date(2025, 3, 9), "arm_a": 1, "arm_b": 2, "control_arm": None} for k in range(experiments)]
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            experiment_units(read_feed(spark, root), calendar).explain()
        return len(out.getvalue().splitlines())

    assert plan(5) == plan(5000)
