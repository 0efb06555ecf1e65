"""Hand-computed cases of the tables that jobs keep beside their results: rejected rows, missing days, histograms."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from feedpulse.operators import validation
from feedpulse.plans import experiment_jobs, ingest_jobs
from feedpulse.session import shared_dir
from feedpulse.sources.schemas import DAILY_CUBE, FEED_ACTIONS, MESSAGE_ACTIONS
from tests.test_repairs import CALENDAR, _experiment_root

FIRST, SECOND = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
PROFILE = (0, 30, "X", "iOS", "ads")


def _noon(day):
    return dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)


def _counts(df):
    return {(r.event_date, r.reason): r.rows for r in df.collect()}


def test_rejected_feed_rows_per_day_and_reason(spark, tmp_path):
    # Made-up rows: three copies of one, two without a user, two with other actions.
    rows = [(_noon(FIRST), 1, 1, "view", *PROFILE, 1)] * 3
    rows += [(_noon(FIRST), None, 1, action, *PROFILE, 1) for action in ("view", "click")]
    rows += [(_noon(SECOND), 1, 1, action, *PROFILE, 1) for action in ("View", None)]
    spark.createDataFrame(rows, FEED_ACTIONS).write.parquet(str(tmp_path / "feed_actions.parquet"))
    assert _counts(ingest_jobs.feed_validation_reasons(spark, str(tmp_path))) == {
        (FIRST, "repeat"): 2, (FIRST, "null_user"): 2, (SECOND, "bad_action"): 2}


def test_partitions_for_grouping_follow_the_size_of_the_log(spark):
    # One made-up row in three copies.
    one = spark.createDataFrame([(_noon(FIRST), 1, 1, "view", *PROFILE, 1)], FEED_ACTIONS)
    log = one.union(one).union(one)
    scanned = log.rdd.getNumPartitions()
    groups = validation.feed_groups(log)
    assert groups.rdd.getNumPartitions() == validation.SPREAD * scanned > 8
    assert [r["_copies"] for r in groups.collect()] == [3]


def test_a_validated_log_is_stored_once(spark, tmp_path):
    """Made-up rows: a first log with a repeat on one day, then one with two on the next, then one without any clean row."""
    target, jobs = str(tmp_path / "target"), Path(shared_dir(spark), "feedpulse")
    others = set(jobs.glob("*/*"))
    row = lambda day, user: (_noon(day), user, 1, "view", *PROFILE, 1)
    logs = [([row(FIRST, 1)] * 2, {(FIRST, "repeat"): 1}, 1), ([row(SECOND, 1)] * 3 + [row(SECOND, 2)], {(SECOND, "repeat"): 2}, 3),
            ([row(SECOND, None)], {(SECOND, "null_user"): 1}, 3)]
    for k, (rows, counts, kept) in enumerate(logs):
        root = str(tmp_path / str(k))
        spark.createDataFrame(rows, FEED_ACTIONS).write.parquet(f"{root}/feed_actions.parquet")
        clean = ingest_jobs.feed_actions_validation(spark, root, target)
        assert clean.columns == FEED_ACTIONS.fieldNames() and clean.count() == clean.distinct().count() == kept
        assert _counts(spark.read.parquet(f"{target}/reason_counts")) == counts
    assert set(jobs.glob("*/*")) == others


def test_rejected_messages_per_day_and_reason(spark, tmp_path):
    # Made-up rows: two copies of one, one without a sender, one without a receiver.
    rows = [(_noon(FIRST), 1, 2, *PROFILE)] * 2 + [(_noon(FIRST), None, 2, *PROFILE), (_noon(SECOND), 1, None, *PROFILE)]
    spark.createDataFrame(rows, MESSAGE_ACTIONS).write.parquet(str(tmp_path / "message_actions.parquet"))
    assert _counts(ingest_jobs.message_validation_reasons(spark, str(tmp_path))) == {
        (FIRST, "repeat"): 1, (FIRST, "null_user"): 1, (SECOND, "null_user"): 1}


def test_linearized_likes_by_own_arm_and_their_histogram(spark, tmp_path):
    rows = [(1, 1, "view", 4), (2, 1, "view", 2), (2, 1, "like", 1), (3, 2, "view", 3), (4, 2, "view", 1), (4, 2, "like", 1)]
    root = _experiment_root(spark, tmp_path, CALENDAR, rows)
    own = experiment_jobs.own_arm_linearized_test(spark, root, (1,)).first()
    assert (own.n_a, own.n_b) == (2, 2) and abs(own.t) < 1e-9
    bins = experiment_jobs.linearized_likes_histogram(spark, root, 1).collect()
    # The control arm has 1 like in 6 views.
    values = {1: [-4 / 6, 1 - 2 / 6], 2: [-3 / 6, 1 - 1 / 6]}
    assert sum(b.users for b in bins) == 4 and all(b.users for b in bins)
    assert all(any(b.bin_lo - 1e-9 <= v <= b.bin_hi + 1e-9 for v in values[b.exp_group]) for b in bins)


def test_pvalue_histogram_counts_every_replicate(spark, root):
    assert sum(r.users for r in experiment_jobs.aa_pvalue_histogram(spark, root, replicates=50).collect()) == 50
