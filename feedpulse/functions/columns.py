"""Column expressions shared by the operators.

Time arithmetic is done on epoch seconds so that days, 15-minute buckets and
'HH:mm' labels are UTC whatever the session time zone is.  Filters on the raw
``time`` column are written as half-open instant ranges, which Parquet scans
receive as pushed-down filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
UTC = dt.timezone.utc


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO 'YYYY-MM-DD' string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """Accept an aware datetime, a naive one (taken as UTC) or an ISO string."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def day_start(day: dt.date | str) -> dt.datetime:
    """00:00 UTC of a calendar day as an aware datetime."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def instant_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.timestamp_seconds(F.lit(int(as_instant(value).timestamp())))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the aligned interval of ``seconds`` containing an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def hour_minute(ts: Column | str) -> Column:
    """'HH:mm' (24-hour) of an instant in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    secs = F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY))
    return F.format_string("%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "month")


def time_between(ts: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end`` on instants; pushed to Parquet as a range."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def days_between(ts: Column | str, first: dt.date | str, last: dt.date | str) -> Column:
    """Rows whose UTC date is in ``[first, last]`` (inclusive days)."""
    start = day_start(first)
    end = day_start(as_date(last) + dt.timedelta(days=1))
    return time_between(ts, start, end)


def restrict_days(df: DataFrame, first: dt.date | str, last: dt.date | str, ts: str = "time") -> DataFrame:
    """Rows whose UTC date of ``ts`` is in ``[first, last]``.

    The instant range is pushed to the Parquet scan; when the table is stored
    partitioned by ``event_date`` the same range also prunes partitions.
    """
    out = df.where(days_between(ts, first, last))
    if "event_date" in df.columns:
        out = out.where(F.col("event_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return out


def restrict_instants(df: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = "time") -> DataFrame:
    """Rows with ``start <= ts < end``, also pruning ``event_date`` partitions when present."""
    out = df.where(time_between(ts, start, end))
    if "event_date" in df.columns:
        last = (end - dt.timedelta(microseconds=1)).date()
        out = out.where(F.col("event_date").between(F.lit(start.date()), F.lit(last)))
    return out


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or NULL (never inf or NaN)."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def round2(x: Column | str) -> Column:
    """Round to two decimals with ties to even on ``x * 100`` (so 0.575 gives 0.57)."""
    x = F.col(x) if isinstance(x, str) else x
    return F.rint(x * 100.0) / 100.0


def count_where(predicate: Column) -> Column:
    """Number of rows for which ``predicate`` is true, as a bigint (0 for none)."""
    return F.coalesce(F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def fmt_fixed2(x: Column | str) -> Column:
    """Print a double rounded half-to-even to two decimals, or 'n/a' for NULL."""
    x = F.col(x) if isinstance(x, str) else x
    return F.coalesce(F.format_string("%.2f", round2(x)), F.lit("n/a"))


def fmt_int(x: Column | str) -> Column:
    """Print an integer in plain decimal, or 'n/a' for NULL."""
    x = F.col(x) if isinstance(x, str) else x
    return F.coalesce(x.cast("long").cast("string"), F.lit("n/a"))
