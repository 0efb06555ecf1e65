"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records):
    return [tuple(_norm(v) for v in rec) for rec in records]


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            key.append((1, float(v)))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, duck_rel, tol: float = 1e-9):
    """Both results hold the same multiset of rows (floats within ``tol``)."""
    assert list(spark_df.columns) == list(duck_rel.columns), (spark_df.columns, duck_rel.columns)
    lrows = sorted(_rows(spark_df.collect()), key=_sort_key)
    rrows = sorted(_rows(duck_rel.fetchall()), key=_sort_key)
    assert len(lrows) == len(rrows), f"{len(lrows)} Spark rows vs {len(rrows)} DuckDB rows"
    for lr, rr in zip(lrows, rrows):
        assert all(_close(a, b, tol) for a, b in zip(lr, rr)), f"row differs:\n spark {lr}\n duck  {rr}"
