"""Exact rank statistics without a single-task global sort.

A cumulative window with no partition key runs in one task.  Instead, the
distinct values are split into contiguous ranges, each range computes its
running sums in its own window partition, and per-range offsets (one row per
range) are added back.  The ranges are bounded by a sample of the distinct
values, so their number follows the data and their size doesn't; the sample
never changes a result.  Skew does no harm either: a value held by a third of
all rows is still one row of the distinct-value table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Mean number of distinct values in one range.
RANGE_VALUES = 100_000
#: Steps of the search for a value's range, enough for 16 million ranges.
_STEPS = [1 << k for k in reversed(range(24))]


def split_ranges(values: DataFrame, order_col: str, range_values: int = RANGE_VALUES) -> DataFrame:
    """Add ``_range``, the number of range bounds below ``order_col``.

    Every value whose hash is divisible by ``range_values`` is a bound.
    """
    key = F.col(order_col).cast("double")
    bounds = F.sort_array(F.collect_set(F.when(F.pmod(F.xxhash64(key), F.lit(range_values)) == 0, key)))

    def halve(found, step):
        return F.when(F.get("_bounds", found + step - 1) < key, found + step).otherwise(found)

    return (values.withColumn("_bounds", values.agg(bounds.alias("b")).scalar())
            .withColumn("_range", F.aggregate(F.lit(_STEPS), F.lit(0), halve)).drop("_bounds"))


def prefix_sums(values: DataFrame, order_col: str, sum_cols, range_values: int = RANGE_VALUES, by=()) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over rows with a smaller ``order_col`` (within ``by``).

    ``values`` must hold one row per distinct, non-null ``order_col`` and ``by`` group.
    """
    sum_cols, by = list(sum_cols), list(by)
    ranged = split_ranges(values, order_col, range_values)
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range and group, a hundred-thousandth of the values.
    offsets = totals.select(*by, "_range",
                            *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                              for c in sum_cols])
    within = (Window.partitionBy(*by, "_range").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = ranged.join(offsets, [*by, "_range"], "inner")
    return out.select(*values.columns,
                      *[(F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"_o_{c}")).alias(f"{c}_below")
                        for c in sum_cols])


def value_counts(df: DataFrame, value_col: str) -> DataFrame:
    """One row per distinct non-null value with its count ``c``."""
    return (df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
            .groupBy(F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("c")))


def exact_quantiles(df: DataFrame, value_col: str, probs, range_values: int = RANGE_VALUES) -> DataFrame:
    """One row with ``q_<i>`` for each probability: linear interpolation at p * (n - 1).

    Matches the default of ``numpy.quantile`` and Spark's ``percentile``, but
    never holds all values of the column in one task.
    """
    counts = value_counts(df, value_col)
    ranked = prefix_sums(counts, "value", ["c"], range_values)
    total = counts.agg(F.sum("c").alias("n")).first()["n"] or 0
    if total == 0:
        return df.sparkSession.range(1).select(
            *[F.lit(None).cast("double").alias(f"q_{i}") for i, _ in enumerate(probs)])
    aggs = []
    for i, p in enumerate(probs):
        pos = (total - 1) * float(p)
        lo_rank, hi_rank = int(pos // 1), int(-(-pos // 1))
        frac = pos - lo_rank
        lo_v = F.max(F.when(F.col("c_below") <= lo_rank, F.col("value")))
        hi_v = F.max(F.when(F.col("c_below") <= hi_rank, F.col("value")))
        aggs.append((lo_v + F.lit(frac) * (hi_v - lo_v)).alias(f"q_{i}"))
    return ranked.agg(*aggs)
