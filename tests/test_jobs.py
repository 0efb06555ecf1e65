"""Writing jobs and validations against their reference SQL, plus rerun and resume behaviour."""

import contextlib
import datetime as dt
import io
import os

import pytest
from feedpulse.session import run_dir


def test_day_partitioned_logs_prune_partitions_and_give_equal_results(spark):
    from tests.conftest import data_root
    from feedpulse.functions.columns import utc_date
    from feedpulse.plans import activity_jobs, report_jobs
    from feedpulse.sources.tables import read_feed, read_messages, table_path

    src = data_root("sf0.001")
    root = run_dir(spark, "test_partitioned")
    for name, reader in (("feed_actions", read_feed), ("message_actions", read_messages)):
        (reader(spark, src).withColumn("event_date", utc_date("time")).write
         .partitionBy("event_date").parquet(table_path(root, name)))
    for job in (report_jobs.feed_kpis, activity_jobs.daily_cube):
        assert sorted(job(spark, root).collect()) == sorted(job(spark, src).collect())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        report_jobs.feed_kpis(spark, root).explain("formatted")
    assert "PartitionFilters: [isnotnull(event_date" in out.getvalue()
