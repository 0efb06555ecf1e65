"""Two-sample tests between experiment arms as distributed aggregates.

Each test is one aggregation over the tested values (counts, means and
variances, or value counts for rank tests) followed by a few column formulas;
no value list ever reaches the driver.  ``by`` columns run one test per group
(for example one per resampling replicate) in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.stats import normal_two_sided_p, student_t_two_sided_p
from feedpulse.operators.ranks import RANGE_VALUES, prefix_sums

WELCH_COLUMNS = ["n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value"]


def welch_moments(df: DataFrame, value_col: str, group_col: str, a, b, by=()) -> DataFrame:
    """Per ``by`` group: count, mean and sample variance of non-null values of arms a and b."""
    v = F.col(value_col).cast("double")
    ok = v.isNotNull() & ~F.isnan(v)
    in_a = ok & (F.col(group_col) == a)
    in_b = ok & (F.col(group_col) == b)
    aggs = [F.count(F.when(in_a, v)).alias("n_a"), F.count(F.when(in_b, v)).alias("n_b"),
            F.avg(F.when(in_a, v)).alias("mean_a"), F.avg(F.when(in_b, v)).alias("mean_b"),
            F.var_samp(F.when(in_a, v)).alias("var_a"), F.var_samp(F.when(in_b, v)).alias("var_b")]
    rows = df.where(F.col(group_col).isin(a, b))
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def welch_from_moments(m: DataFrame, by=()) -> DataFrame:
    """Welch's unequal-variance t-test from per-arm moments.

    t = (mean_a - mean_b) / sqrt(v_a + v_b) with v = s^2 / n; Welch-Satterthwaite
    df; two-sided Student-t p-value.  t, df and p are NULL when an arm has fewer
    than two values or both variances are zero.
    """
    va = F.col("var_a") / F.col("n_a")
    vb = F.col("var_b") / F.col("n_b")
    valid = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.when(valid, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(va + vb))
    dof = F.when(valid, (va + vb) * (va + vb)
                 / (va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1)))
    staged = m.select(*by, F.col("n_a").cast("long").alias("n_a"), F.col("n_b").cast("long").alias("n_b"),
                      "mean_a", "mean_b", t.alias("t"), dof.alias("df"))
    return staged.select(*by, *WELCH_COLUMNS[:-1], student_t_two_sided_p("t", "df").alias("p_value"))


def welch_test(df: DataFrame, value_col: str, group_col: str, a, b, by=()) -> DataFrame:
    """Two-sided Welch t-test of ``value_col`` between arms ``a`` and ``b`` (one row per ``by`` group)."""
    return welch_from_moments(welch_moments(df, value_col, group_col, a, b, by), by)


def rank_sums(df: DataFrame, value_col: str, group_col: str, a, b,
              range_values: int = RANGE_VALUES, by=()) -> DataFrame:
    """Exact pair counts between arms (one row per ``by`` group), from value counts and prefix sums.

    Columns: n_a, n_b, u_a (a-values beaten plus half the ties), a_greater,
    ties (pairs with equal values), b_greater, tie_term = sum(k^3 - k) over
    groups of equal pooled values (in doubles, as k^3 overflows a long).
    ``a`` and ``b`` may be literals or columns of ``df``.
    """
    by = list(by)
    v = F.col(value_col).cast("double")
    rows = df.where(v.isNotNull() & ~F.isnan(v) & F.col(group_col).isin(a, b))
    counts = rows.groupBy(*by, v.alias("value")).agg(
        F.count(F.when(F.col(group_col) == a, F.lit(1))).alias("c_a"),
        F.count(F.when(F.col(group_col) == b, F.lit(1))).alias("c_b"))
    ranked = prefix_sums(counts, "value", ["c_b"], range_values, by=by)
    ca, cb, below = (F.col("c_a").cast("double"), F.col("c_b").cast("double"),
                     F.col("c_b_below").cast("double"))
    k = ca + cb
    aggs = [F.coalesce(F.sum("c_a"), F.lit(0)).cast("long").alias("n_a"),
            F.coalesce(F.sum("c_b"), F.lit(0)).cast("long").alias("n_b"),
            F.coalesce(F.sum(ca * (below + cb / 2.0)), F.lit(0.0)).alias("u_a"),
            F.coalesce(F.sum(ca * below), F.lit(0.0)).alias("a_greater"),
            F.coalesce(F.sum(ca * cb), F.lit(0.0)).alias("ties"),
            F.coalesce(F.sum(k * k * k - k), F.lit(0.0)).alias("tie_term")]
    summed = ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)
    return summed.withColumn(
        "b_greater", F.col("n_a").cast("double") * F.col("n_b") - F.col("a_greater") - F.col("ties"))


def mann_whitney(df: DataFrame, value_col: str, group_col: str, a, b,
                 range_values: int = RANGE_VALUES, by=()) -> DataFrame:
    """Two-sided Mann-Whitney U test with tie and continuity corrections (normal approximation).

    sigma^2 = n_a n_b / 12 * (N + 1 - sum(k^3 - k) / (N (N - 1)));
    z = (|u_a - n_a n_b / 2| - 0.5) / sigma; p = min(1, 2 (1 - Phi(z))).
    """
    by = list(by)
    r = rank_sums(df, value_col, group_col, a, b, range_values, by)
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    big_n = na + nb
    var = na * nb / 12.0 * (big_n + 1.0 - F.col("tie_term") / (big_n * (big_n - 1.0)))
    sigma = F.when((na > 0) & (nb > 0) & (big_n > 1), F.sqrt(var))
    z = F.when(sigma > 0, (F.abs(F.col("u_a") - na * nb / 2.0) - 0.5) / sigma)
    return r.select(*by, "n_a", "n_b", "u_a", normal_two_sided_p(z).alias("p_value"))


def prob_superiority(df: DataFrame, value_col: str, group_col: str, a, b,
                     range_values: int = RANGE_VALUES, by=()) -> DataFrame:
    """Exact shares of (a, b) pairs with a > b, a = b and a < b; NULL if an arm is empty."""
    by = list(by)
    r = rank_sums(df, value_col, group_col, a, b, range_values, by)
    pairs = F.col("n_a").cast("double") * F.col("n_b")

    def share(c):
        return F.when(pairs > 0, F.col(c) / pairs)

    return r.select(*by, "n_a", "n_b", share("a_greater").alias("p_a_greater"),
                    share("ties").alias("p_tie"), share("b_greater").alias("p_b_greater"))


def rank_tests(df: DataFrame, value_col: str, group_col: str, a, b,
               range_values: int = RANGE_VALUES, by=()) -> DataFrame:
    """Mann-Whitney U (with p-value) and the superiority shares from one rank pass."""
    by = list(by)
    r = rank_sums(df, value_col, group_col, a, b, range_values, by)
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    big_n = na + nb
    var = na * nb / 12.0 * (big_n + 1.0 - F.col("tie_term") / (big_n * (big_n - 1.0)))
    sigma = F.when((na > 0) & (nb > 0) & (big_n > 1), F.sqrt(var))
    z = F.when(sigma > 0, (F.abs(F.col("u_a") - na * nb / 2.0) - 0.5) / sigma)
    pairs = na * nb

    def share(c):
        return F.when(pairs > 0, F.col(c) / pairs)

    return r.select(*by, "n_a", "n_b", "u_a", normal_two_sided_p(z).alias("p_value"),
                    share("a_greater").alias("p_a_greater"), share("ties").alias("p_tie"),
                    share("b_greater").alias("p_b_greater"))
