"""Hand-computed cases of stopped jobs, repeated labels, malformed lines and empty windows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from feedpulse.operators import resampling
from feedpulse.plans import experiment_jobs
from feedpulse.sources.schemas import EXPERIMENTS, FEED_ACTIONS
from feedpulse.sources.tsv import parse_extracts


def test_second_sixty_and_a_second_carriage_return_are_malformed(spark):
    # Made-up export lines.
    fields = "user_id post_id action gender age country os source exp_group time".split()
    line = "\t".join("1 2 view 0 30 X iOS ads 1".split())
    lines = [(1, 1, "\t".join(fields)), (1, 2, f"{line}\t2025-03-01 10:00:59\r"), (1, 3, f"{line}\t2025-03-01 10:00:60"),
             (1, 4, f"{line}\t2025-03-01 10:00:00\r\r")]
    good, bad = parse_extracts(spark.createDataFrame(lines, "extract_id bigint, line_no int, line string"))
    assert [r.line_no for r in good.collect()] == [2]
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(3, "bad_time"), (4, "bad_time")]


def test_every_replicate_has_a_row_in_an_empty_window(spark):
    units = spark.createDataFrame([], "exp_group int, user_id bigint, likes bigint, views bigint")
    rows = resampling.bootstrap_difference(resampling.poisson_bootstrap(units, [1, 2], replicates=3), 1, 2, 3).collect()
    assert sorted(tuple(r) for r in rows) == [(k, None, None, None) for k in (1, 2, 3)]


#: A made-up calendar: one experiment with users, one without, and the latter again as an A/A test.
CALENDAR = [(1, "seen", "ab", dt.date(2025, 3, 1), dt.date(2025, 3, 2), 1, 2, 1),
            (2, "unseen", "ab", dt.date(2030, 1, 1), dt.date(2030, 1, 2), 1, 2, 1),
            (3, "unseen too", "aa", dt.date(2030, 1, 1), dt.date(2030, 1, 2), 1, 2, None)]


def _experiment_root(spark, folder, calendar, feed_rows):
    spark.createDataFrame(calendar, EXPERIMENTS).write.parquet(str(folder / "experiments.parquet"))
    time = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(time, user, 1, action, 0, 30, "X", "iOS", "ads", arm) for user, arm, action, times in feed_rows for _ in range(times)]
    spark.createDataFrame(rows, FEED_ACTIONS).write.parquet(str(folder / "feed_actions.parquet"))
    return str(folder)


def test_experiments_without_users_keep_their_rows(spark, tmp_path):
    rows = [(1, 1, "view", 4), (2, 1, "view", 2), (2, 1, "like", 1), (3, 2, "view", 3), (4, 2, "view", 1), (4, 2, "like", 1)]
    root = _experiment_root(spark, tmp_path, CALENDAR, rows)
    card = {(r.experiment_id, r.method): r for r in experiment_jobs.experiment_scorecard(spark, root).collect()}
    assert len(card) == 5 + 5 + 4
    assert card[1, "welch_ctr"].n_a == 2 and card[1, "welch_ctr"].statistic is not None
    assert {tuple(r)[4:] for (e, _), r in card.items() if e > 1} == {(0, 0, None, None)}
    linear = {(r.experiment_id, r.metric): r.n_a for r in experiment_jobs.linearization_analysis(spark, root, (1, 2, 3)).collect()}
    assert linear == {(1, "ctr"): 2, (1, "linearized_likes"): 2, (2, "ctr"): 0, (2, "linearized_likes"): 0, (3, "ctr"): 0}


def test_split_health_by_hand(spark, tmp_path):
    # User 2 is in both arms; user 5 only likes.
    rows = [(1, 1, "view", 6), (2, 1, "view", 2), (5, 1, "like", 1), (2, 2, "view", 3)]
    root = _experiment_root(spark, tmp_path, CALENDAR, rows)
    found = {r.experiment_id: tuple(r)[1:] for r in experiment_jobs.experiment_health_check(spark, root).collect()}
    assert found[1][:3] == (3, 1, 1) and found[1][4:] == (0.75, 1.0)
    assert abs(found[1][3] - math.erfc(math.sqrt((3 - 1) ** 2 / (3 + 1) / 2))) < 1e-12
    assert found[2] == found[3] == (0, 0, 0, None, None, None)


def test_an_empty_calendar_gives_no_rows(spark, tmp_path):
    root = _experiment_root(spark, tmp_path, [], [(1, 1, "view", 1)])
    assert experiment_jobs.experiment_scorecard(spark, root).count() == 0
    assert experiment_jobs.experiment_health_check(spark, root).count() == 0


def test_bootstrap_histograms_count_every_replicate(spark, root):
    rows = experiment_jobs.bootstrap_histogram(spark, root, replicates=100).collect()
    for series in ("ctr_a", "ctr_b", "diff"):
        own = sorted((r for r in rows if r.series == series), key=lambda r: r.bin)
        assert sum(r.replicates for r in own) == 100 and [r.bin for r in own] == list(range(len(own)))
        assert own[0].replicates and own[-1].replicates
