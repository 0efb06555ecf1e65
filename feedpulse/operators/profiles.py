"""Latest non-null attributes per key, in two aggregation stages.

"The user's latest row where the attribute is set (ties: the largest value)"
is a ``max`` over a struct of (time, value).  Spark cannot hash-aggregate a
struct holding strings, so applied to raw log rows it would sort every map
partition.  Instead:

1. hash-aggregate raw rows per (key, attribute values): the latest time at
   which each attribute was set, plus any additive measures;
2. take the struct maximum over that profile table, which holds one row per
   distinct profile of a key (usually one or two), not one per event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_attributes(rows: DataFrame, keys, attrs, measures: dict[str, Column] | None = None,
                      time_col: str = "time") -> DataFrame:
    """Per ``keys``: the latest non-null value of each attribute and summed ``measures``.

    ``measures`` maps output names to per-row numeric expressions (for example a
    0/1 flag); they are summed in the first stage and re-summed in the second.
    """
    keys, attrs, measures = list(keys), list(attrs), dict(measures or {})
    stage1 = rows.groupBy(*keys, *attrs).agg(
        *[F.max(F.when(F.col(a).isNotNull(), F.col(time_col))).alias(f"_t_{a}") for a in attrs],
        *[F.sum(expr).alias(name) for name, expr in measures.items()])
    latest = [F.max(F.when(F.col(f"_t_{a}").isNotNull(), F.struct(F.col(f"_t_{a}"), F.col(a))))[a].alias(a)
              for a in attrs]
    totals = [F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in measures]
    return stage1.groupBy(*keys).agg(*latest, *totals)


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (a measure for :func:`latest_attributes`)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def dated_attributes(rows: DataFrame, key: str, attrs, time_col: str = "time") -> DataFrame:
    """Per ``key``: the latest non-null value of each attribute as ``<attr>`` and its time as ``<attr>_time``.

    Such tables can be merged: see :func:`merge_dated`.
    """
    profiles = rows.groupBy(key, *attrs).agg(F.max(time_col).alias("_t"))
    return _latest_dated(profiles.select(key, *[F.when(F.col(a).isNotNull(), F.struct(F.col("_t"), F.col(a).alias("_v"))).alias(a) for a in attrs]), key, attrs)


def merge_dated(tables: list[DataFrame], key: str, attrs) -> DataFrame:
    """The latest values over all ``tables`` of :func:`dated_attributes`, in any order and however often one is given."""
    rows = [t.select(key, *[F.when(F.col(a).isNotNull(), F.struct(F.col(f"{a}_time").alias("_t"), F.col(a).alias("_v"))).alias(a) for a in attrs]) for t in tables]
    return _latest_dated(reduce(DataFrame.unionByName, rows), key, attrs)


def _latest_dated(rows: DataFrame, key: str, attrs) -> DataFrame:
    latest = rows.groupBy(key).agg(*[F.max(a).alias(a) for a in attrs])
    return latest.select(key, *[F.col(a)["_v"].alias(a) for a in attrs], *[F.col(a)["_t"].alias(f"{a}_time") for a in attrs])
