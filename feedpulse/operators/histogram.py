"""Equal-width histograms with bin edges shared across arms.

The bin rule is numpy's 'auto': the smaller of the Freedman-Diaconis width
2 * IQR * n^(-1/3) and the Sturges width range / (log2 n + 1), or Sturges alone
when the IQR is 0; the bin count is ceil(range / width) and the width is then
recomputed as range / bins.  The maximum falls in the last bin.  Edges come
from scalar aggregates (count, min, max and exact quartiles), so the values
themselves are only ever counted per (arm, bin).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.ranks import exact_quantiles


def histogram(df: DataFrame, value_col: str, group_col: str, groups, empty_bins: bool = True) -> DataFrame:
    """Rows (group, bin, bin_lo, bin_hi, users) for every group and bin.

    Without ``empty_bins`` only bins that hold users are returned, numbered by
    bigints: the choice for values with far outliers.
    """
    groups = list(groups)
    v = F.col(value_col).cast("double")
    vals = (df.where(v.isNotNull() & ~F.isnan(v) & F.col(group_col).isin(groups))
            .select(F.col(group_col).alias("_g"), v.alias("_v")))
    basic = vals.agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    n = basic["n"]
    if n == 0:
        return df.sparkSession.createDataFrame(
            [], f"{group_col} {df.schema[group_col].dataType.simpleString()}, bin {'int' if empty_bins else 'bigint'}, bin_lo double, "
                f"bin_hi double, users bigint")
    lo, hi = float(basic["lo"]), float(basic["hi"])
    bins, start, width = bin_edges(n, lo, hi, vals)
    binned = vals.select("_g", F.least(F.floor((F.col("_v") - F.lit(start)) / F.lit(width)).cast("bigint"),
                                       F.lit(bins - 1)).alias("bin"))
    counts = binned.groupBy("_g", "bin").agg(F.count(F.lit(1)).alias("users"))
    if not empty_bins:
        return _with_edges(counts, group_col, start, width)
    grid = (df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
            .select(F.explode(F.array(*[F.lit(g) for g in groups])).alias("_g"), "bin"))
    return _with_edges(grid.join(counts, ["_g", "bin"], "left"), group_col, start, width)


def _with_edges(counts: DataFrame, group_col: str, start: float, width: float) -> DataFrame:
    return counts.select(F.col("_g").alias(group_col), "bin",
                      (F.lit(start) + F.col("bin") * F.lit(width)).alias("bin_lo"),
                      (F.lit(start) + (F.col("bin") + 1) * F.lit(width)).alias("bin_hi"),
                      F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def bin_edges(n: int, lo: float, hi: float, vals: DataFrame) -> tuple[int, float, float]:
    """(bins, first edge, width) by the 'auto' rule; one unit-wide bin for a constant column."""
    rng = hi - lo
    if rng == 0:
        return 1, lo - 0.5, 1.0
    q = exact_quantiles(vals, "_v", [0.25, 0.75]).first()
    iqr = float(q["q_1"]) - float(q["q_0"])
    sturges = rng / (math.log2(n) + 1.0)
    width = min(2.0 * iqr * n ** (-1.0 / 3.0), sturges) if iqr > 0 else sturges
    bins = int(math.ceil(rng / width))
    return bins, lo, rng / bins
