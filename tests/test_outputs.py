"""Round trips of the writing steps: outboxes, validated logs and the export-line store."""

import os

from pyspark.sql import functions as F

from feedpulse.plans import alert_jobs, experiment_jobs, ingest_jobs, report_jobs
from feedpulse.session import run_dir
from tests.conftest import data_root


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_and_alert_outboxes_round_trip(spark, root):
    outbox = run_dir(spark, "test_outbox")
    report = report_jobs.feed_report(spark, root)
    report.deliver(os.path.join(outbox, "feed"))
    message = spark.read.json(os.path.join(outbox, "feed", "message")).first()
    assert message.message == report.message.first().message
    chart = spark.read.parquet(os.path.join(outbox, "feed", "chart"))
    assert _same(chart, report.chart)
    run = alert_jobs.alert_run(spark, root)
    run.deliver(os.path.join(outbox, "alerts"))
    stored = spark.read.parquet(os.path.join(outbox, "alerts", "charts"))
    assert _same(stored, run.charts)


def test_validated_feed_is_stored_by_day(spark):
    root = data_root("sf0.001")
    target = run_dir(spark, "test_validated")
    validated = ingest_jobs.validate_feed(spark, root)
    validated.write(target)
    clean = spark.read.parquet(os.path.join(target, "clean"))
    assert "event_date" in clean.columns and _same(clean.drop("event_date"), validated.clean)
    counts = spark.read.parquet(os.path.join(target, "reason_counts"))
    assert counts.agg(F.sum("rows")).first()[0] == validated.quarantine.count()


def test_redelivered_extracts_are_stored_once(spark):
    root = data_root("sf0.001")
    target = run_dir(spark, "test_extracts")
    load = ingest_jobs.load_extracts(spark, root)
    # A first load that stopped after some of the lines.
    ingest_jobs.ExtractLoad(load.rows.where("line_no % 3 = 0"), load.quarantine.where("line_no % 3 = 0")).append_to(target)
    for _ in range(2):
        assert _same(ingest_jobs.tsv_extract_load(spark, root, target), load.rows)
        bad = spark.read.parquet(os.path.join(target, "quarantine"))
        assert _same(bad, ingest_jobs.tsv_extract_quarantine(spark, root)) and bad.count() > 0


def test_jobs_store_their_side_tables(spark):
    root, base = data_root("sf0.001"), run_dir(spark, "test_side_tables")
    jobs = {
        report_jobs.feed_daily_report: {"message": "json", "chart": "parquet"},
        report_jobs.app_daily_report: {"message": "json", "chart": "parquet"},
        ingest_jobs.message_actions_validation: dict.fromkeys(("clean", "quarantine", "reason_counts"), "parquet"),
        experiment_jobs.ab_test_analysis: dict.fromkeys(("bootstrap", "ctr_histogram", "smoothed_ctr_histogram", "bucket_ctr_histogram"), "parquet"),
        experiment_jobs.linearization_analysis: dict.fromkeys(("own_arm_tests", "linearized_likes_102", "linearized_likes_103"), "parquet"),
    }
    for job, tables in jobs.items():
        target = os.path.join(base, job.__name__)
        place = "outbox" if job.__module__ == report_jobs.__name__ else "target"
        assert job(spark, root, **{place: target}).count() > 0
        for name, kind in tables.items():
            assert spark.read.format(kind).load(os.path.join(target, name)).count() > 0, (job.__name__, name)
