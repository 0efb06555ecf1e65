"""Outages of the logs, against reference SQL and by hand."""

from __future__ import annotations

import datetime as dt

from feedpulse.operators.outages import log_outages
from feedpulse.plans import alert_jobs
from feedpulse.plans.reference import reference_sql
from tests.frames import assert_same_rows


def test_outages_match_reference(spark, root, duck):
    found = alert_jobs.log_outages(spark, root)
    assert found.count() > 2
    assert_same_rows(found, duck.sql(reference_sql("log_outages")))


def test_outages_by_hand(spark):
    """Made-up log of two days: four rows at 23:30, then one at 00:15 and one at 23:30."""
    def at(day, hour, minute):
        return dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc)

    rows = spark.createDataFrame([(t,) for t in [at(1, 23, 31)] * 4 + [at(2, 0, 29), at(2, 23, 30)]], "time timestamp")
    found = sorted((r.start_ts.astimezone(dt.timezone.utc), r.end_ts.astimezone(dt.timezone.utc), r.buckets, r.expected_rows)
                   for r in log_outages({"feed": rows, "message": rows.limit(0)}).collect())
    assert found == [(at(1, 23, 45), at(2, 0, 15), 2, 0.0), (at(2, 0, 30), at(2, 23, 30), 92, 0.0)]
    # The third day has no row, so it expects what the others have at 00:00, 00:15 and 23:30.
    longer = rows.union(spark.createDataFrame([(at(4, 0, 0),)], "time timestamp"))
    last = max(log_outages({"feed": longer}).collect(), key=lambda r: r.start_ts)
    assert last.buckets == 97 and abs(last.expected_rows - (5 / 3 + 1 / 2 + 1 / 3)) < 1e-12
