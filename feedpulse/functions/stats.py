"""Distribution functions and hash-derived random numbers as column expressions.

Spark has no Student-t or normal CDF, but it ships Apache Commons Math, whose
special functions are reachable through ``java_method``.  These calls are not
deterministic in Catalyst's eyes, so they are applied to aggregated rows, never
inside an aggregate, and guarded against NULL arguments (which would fail the task).

Randomness comes from 64-bit hashes of (seed, purpose, replicate, unit) instead
of ``rand()``: the same seed gives the same draws whatever the partitioning or
the retry history of a task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# xxhash64 of this long with Spark's seed 42 is 0, so passing it as the first
# argument makes the remaining arguments hash with seed 0, as in plain XXH64.
XXH64_SEED0_PREFIX = -365884300664092260

# 2^64 mod 50: the correction that turns a signed 64-bit residue into the
# residue of the same bit pattern read as unsigned.
_TWO_POW_64 = 1 << 64


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def student_t_two_sided_p(t: Column | str, df: Column | str) -> Column:
    """Two-sided tail probability P(|T| >= |t|) of Student's t with ``df`` degrees.

    Uses p = I_x(df/2, 1/2) with x = df / (df + t^2), the regularized
    incomplete beta function.  NULL when either argument is NULL or df <= 0.
    """
    t, df = _col(t), _col(df)
    x = df / (df + t * t)
    call = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (df / 2.0).cast("double"),
        F.lit(0.5).cast("double"),
    ).cast("double")
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t) & ~F.isnan(df)
    return F.when(ok, F.least(F.lit(1.0), call))


def normal_two_sided_p(z: Column | str) -> Column:
    """2 * (1 - Phi(z)) = erfc(z / sqrt 2), capped at 1; NULL for NULL z.

    ``z`` is an already folded statistic such as (|U - mean| - 0.5) / sigma,
    which a continuity correction can make slightly negative (then p is 1).
    """
    z = _col(z)
    call = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        (z / math.sqrt(2.0)).cast("double"),
    ).cast("double")
    return F.when(z.isNotNull() & ~F.isnan(z), F.least(F.lit(1.0), call))


def hash_uniform(*parts: Column | str | int) -> Column:
    """A uniform double in [0, 1) from a 64-bit hash of the given parts.

    The top 53 bits of ``xxhash64`` become the mantissa, so distinct parts
    give independent-looking draws that are identical on every rerun.
    """
    cols = [F.lit(p) if isinstance(p, int) else _col(p) for p in parts]
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def poisson1_thresholds(max_k: int = 20) -> list[float]:
    """Cumulative Poisson(1) probabilities F(0), F(1), ... F(max_k - 1)."""
    out, p, acc = [], math.exp(-1.0), 0.0
    for k in range(max_k):
        acc += p
        out.append(acc)
        p /= k + 1
    return out


def poisson1_from_uniform(u: Column | str) -> Column:
    """Inverse-CDF draw of a Poisson(1) count from a uniform in [0, 1).

    The weight is the number of cumulative probabilities that ``u`` reaches;
    20 terms exhaust double precision (P(W >= 20) < 1e-18).
    """
    u = _col(u)
    expr = F.lit(0)
    for threshold in poisson1_thresholds():
        expr = expr + F.when(u >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
    return expr


def xxh64_unsigned_bucket(key: Column | str, buckets: int) -> Column:
    """Bucket of a key: unsigned XXH64 (seed 0) of its 8-byte little-endian form, mod ``buckets``.

    Spark's ``xxhash64`` is signed and seeded with 42; the prefix constant
    restores seed 0, and the sign correction adds 2^64 mod ``buckets``.
    """
    h = F.xxhash64(F.lit(XXH64_SEED0_PREFIX), _col(key).cast("long"))
    correction = _TWO_POW_64 % buckets
    return ((F.pmod(h, F.lit(buckets)) + F.when(h < 0, F.lit(correction)).otherwise(F.lit(0)))
            % F.lit(buckets)).cast("int")
