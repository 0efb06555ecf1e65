"""Results do not depend on the session time zone: days and buckets are UTC by construction."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.plans import activity_jobs, alert_jobs, ingest_jobs, report_jobs
from tests.conftest import data_root

JOBS = [activity_jobs.daily_cube, alert_jobs.feed_buckets, report_jobs.feed_kpis_daily,
        ingest_jobs.tsv_extract_load]


def _portable(df):
    cols = [F.unix_seconds(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_session_zone(spark, job):
    root = data_root("sf0.001")
    utc = _portable(job(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _portable(job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
