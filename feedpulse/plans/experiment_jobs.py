"""Experiment analyses: per-method queries, A/A and A/B analyses and the scorecard.

Single-method queries take an explicit window and arms.  The analyses read
their windows and arms from the experiment calendar (a handful of rows,
collected as parameters) and evaluate every experiment in one pass over the
feed log, with the experiment id as a grouping key.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import ratio
from feedpulse.operators import experiments as ex
from feedpulse.operators import resampling as rs
from feedpulse.operators import significance as sig
from feedpulse.operators.histogram import histogram
from feedpulse.session import run_dir, shared_dir
from feedpulse.plans.defaults import (AA_ARM_A, AA_ARM_B, AA_END, AA_EXPERIMENT, AA_START, AB_ARM_A,
                                      AB_ARM_B, AB_CONTROL, AB_END, AB_EXPERIMENT, AB_START,
                                      LINEARIZATION_EXPERIMENTS, SEED)
from feedpulse.sources.tables import read_experiments, read_feed

METHOD_COLUMNS = ["experiment_id", "method", "n_a", "n_b", "statistic", "p_value"]
LINEARIZED_TEST_COLUMNS = ["metric", "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value"]


def _units(spark, root, start, end, groups=None):
    return ex.user_ctr(read_feed(spark, root), start, end, groups)


# ---- per-method queries ----------------------------------------------------------------------

def user_ctr(spark: SparkSession, root: str, start=AB_START, end=AB_END, groups=None) -> DataFrame:
    """Per arm and user over the window: likes, views and CTR."""
    return _units(spark, root, start, end, groups).select("exp_group", "user_id", "likes", "views", "ctr")


def group_sizes(spark: SparkSession, root: str, start=AB_START, end=AB_END, groups=None) -> DataFrame:
    """Users per arm in the window."""
    return ex.group_sizes(_units(spark, root, start, end, groups))


def global_ctr(spark: SparkSession, root: str, start=AB_START, end=AB_END, groups=None) -> DataFrame:
    """Each arm's total likes over total views."""
    return ex.global_ctr(_units(spark, root, start, end, groups))


def group_totals(spark: SparkSession, root: str, start=AB_START, end=AB_END, groups=None) -> DataFrame:
    """Each user row with its arm's total likes and views."""
    return ex.group_totals(_units(spark, root, start, end, groups))


def ctr_histogram(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B):
    """Histogram of user CTR for two arms with shared bin edges."""
    return histogram(_checkpointed(_units(spark, root, start, end, [a, b])), "ctr", "exp_group", [a, b])


def welch_test(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B):
    """Welch t-test of user CTR between two arms."""
    return sig.welch_test(_units(spark, root, start, end, [a, b]), "ctr", "exp_group", a, b)


def mann_whitney(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B):
    """Mann-Whitney U test of user CTR between two arms."""
    return sig.mann_whitney(_units(spark, root, start, end, [a, b]), "ctr", "exp_group", a, b)


def prob_superiority(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B):
    """Exact P(CTR of a random a-user > that of a random b-user), and of a tie."""
    return sig.prob_superiority(_units(spark, root, start, end, [a, b]), "ctr", "exp_group", a, b)


def smoothed_ctr(spark: SparkSession, root: str, start=AB_START, end=AB_END, groups=None,
                 alpha: float = ex.SMOOTHING_ALPHA) -> DataFrame:
    """Per user: CTR smoothed toward the own arm's CTR."""
    return ex.smoothed_ctr(_units(spark, root, start, end, groups), alpha)


def smoothed_ctr_test(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B,
                      alpha: float = ex.SMOOTHING_ALPHA) -> DataFrame:
    """Welch t-test of smoothed user CTR between two arms."""
    smooth = ex.smoothed_ctr(_units(spark, root, start, end, [a, b]), alpha)
    return sig.welch_test(smooth, "smoothed_ctr", "exp_group", a, b)


def bucket_ctr(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B,
               buckets: int = ex.HASH_BUCKETS) -> DataFrame:
    """CTR per (arm, hash bucket of users)."""
    return ex.bucket_ctr(_units(spark, root, start, end, [a, b]), buckets)


def bucket_test(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B,
                buckets: int = ex.HASH_BUCKETS) -> DataFrame:
    """Welch and Mann-Whitney tests of bucket CTR between two arms."""
    bucketed = ex.bucket_ctr(_units(spark, root, start, end, [a, b]), buckets)
    welch = sig.welch_test(bucketed, "bucket_ctr", "exp_group", a, b).select(
        F.lit("welch").alias("method"), "n_a", "n_b", F.col("t").alias("statistic"), "p_value")
    mw = sig.mann_whitney(bucketed, "bucket_ctr", "exp_group", a, b).select(
        F.lit("mann_whitney").alias("method"), "n_a", "n_b", F.col("u_a").alias("statistic"), "p_value")
    return welch.unionByName(mw)


def linearized_own_arm(spark: SparkSession, root: str, start=AB_START, end=AB_END, groups=None):
    """Per user: likes linearized with the own arm's CTR (every arm's mean is zero)."""
    return ex.linearize(_units(spark, root, start, end, groups), control=None)


def linearized_control(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B,
                       control=AB_CONTROL) -> DataFrame:
    """Per user of two arms: likes linearized with the control arm's CTR."""
    units = _units(spark, root, start, end, sorted({a, b, control}))
    return ex.linearize(units, control=control, arms=[a, b])


def linearized_test(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B,
                    control=AB_CONTROL) -> DataFrame:
    """Welch tests of user CTR and of control-linearized likes between two arms."""
    units = _units(spark, root, start, end, sorted({a, b, control}))
    plain = sig.welch_test(units, "ctr", "exp_group", a, b).select(F.lit("ctr").alias("metric"), "*")
    lin = ex.linearize(units, control=control, arms=[a, b])
    tested = sig.welch_test(lin, "linearized_likes", "exp_group", a, b).select(
        F.lit("linearized_likes").alias("metric"), "*")
    return plain.unionByName(tested).select(*LINEARIZED_TEST_COLUMNS)


# ---- resampling ------------------------------------------------------------------------------

def subsample(spark: SparkSession, root: str, start=AA_START, end=AA_END, a=AA_ARM_A, b=AA_ARM_B,
              size=None, replicates: int = rs.AA_REPLICATES, seed: int = SEED) -> DataFrame:
    """Independent fixed-size user subsamples per arm and replicate, without replacement."""
    draws = rs.subsample(_units(spark, root, start, end, [a, b]), a, b, size, replicates, seed)
    return draws.select(F.col("replicate").cast("int").alias("replicate"), "exp_group", "user_id")


def aa_pvalues(spark: SparkSession, root: str, start=AA_START, end=AA_END, a=AA_ARM_A, b=AA_ARM_B,
               size=None, replicates: int = rs.AA_REPLICATES, seed: int = SEED) -> DataFrame:
    """One Welch p-value per replicate of paired subsamples."""
    return rs.aa_pvalues(_units(spark, root, start, end, [a, b]), a, b, size, replicates, seed)


def aa_rejection_rate(spark: SparkSession, root: str, start=AA_START, end=AA_END, a=AA_ARM_A, b=AA_ARM_B,
                      size=None, replicates: int = rs.AA_REPLICATES, seed: int = SEED) -> DataFrame:
    """Percentage of subsample t-tests rejecting at 5%."""
    return rs.rejection_rate(aa_pvalues(spark, root, start, end, a, b, size, replicates, seed), replicates)


def poisson_bootstrap(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B,
                      replicates: int = rs.BOOTSTRAP_REPLICATES, seed: int = SEED) -> DataFrame:
    """Poisson-weighted global CTR per replicate and arm."""
    return rs.poisson_bootstrap(_units(spark, root, start, end, [a, b]), [a, b], replicates, seed)


def bootstrap_difference(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A,
                         b=AB_ARM_B, replicates: int = rs.BOOTSTRAP_REPLICATES, seed: int = SEED):
    """Per replicate: ctr_b - ctr_a of the Poisson bootstrap."""
    boot = poisson_bootstrap(spark, root, start, end, a, b, replicates, seed)
    return rs.bootstrap_difference(boot, a, b, replicates)


def bootstrap_histogram(spark: SparkSession, root: str, start=AB_START, end=AB_END, a=AB_ARM_A, b=AB_ARM_B,
                        replicates: int = rs.BOOTSTRAP_REPLICATES, seed: int = SEED) -> DataFrame:
    """Histograms of the bootstrapped CTR of both arms and of their difference, each with bins of its own."""
    boot = _checkpointed(bootstrap_difference(spark, root, start, end, a, b, replicates, seed))
    series = ("ctr_a", "ctr_b", "diff")
    values = boot.unpivot("replicate", list(series), "series", "value")
    return reduce(DataFrame.unionByName, (histogram(values, "value", "series", [s]) for s in series)).withColumnRenamed("users", "replicates")


# ---- calendar-driven analyses ----------------------------------------------------------------

def calendar(spark: SparkSession, root: str, ids=None) -> list:
    """Experiment rows (a few per calendar) as driver-side parameters."""
    cal = read_experiments(spark, root)
    if ids is not None:
        cal = cal.where(F.col("experiment_id").isin([int(i) for i in ids]))
    rows = [r.asDict() for r in cal.collect()]
    if ids is not None and len(rows) != len(set(ids)):
        raise ValueError(f"experiments {sorted(set(ids) - {r['experiment_id'] for r in rows})} are not in the calendar")
    return rows


def _checkpointed(units: DataFrame) -> DataFrame:
    """Materialise a unit table (one row per user and experiment) in the checkpoint folder.

    Several tests read it; cutting the lineage once keeps each test's plan small
    and reads the feed log a single time.
    """
    shared_dir(units.sparkSession)
    return units.checkpoint(eager=True)


def _with_arms(units: DataFrame, spark, root, ids) -> DataFrame:
    arms = read_experiments(spark, root).select("experiment_id", "name", "kind", "arm_a", "arm_b", "control_arm")
    if ids is not None:
        arms = arms.where(F.col("experiment_id").isin([int(i) for i in ids]))
    return units.join(arms, "experiment_id", "inner")


def _for_every_experiment(spark: SparkSession, root: str, ids, results: DataFrame, label: str, tests, with_control) -> DataFrame:
    """``results`` completed by the tests of experiments without users: no values tested, null statistics.

    ``with_control`` names the tests that need a control arm.
    """
    cal = read_experiments(spark, root)
    cal = cal if ids is None else cal.where(F.col("experiment_id").isin([int(i) for i in ids]))
    names = F.explode(F.array(*(F.lit(t) for t in (*tests, *with_control)))).alias(label)
    expected = cal.select("experiment_id", "control_arm", names).where(F.col("control_arm").isNotNull() | ~F.col(label).isin(list(with_control)))
    return expected.drop("control_arm").join(results, ["experiment_id", label], "left").fillna(0, ["n_a", "n_b"])


def experiment_methods(spark: SparkSession, root: str, ids=None, superiority: bool = False,
                       linearized: bool = False) -> DataFrame:
    """Standard tests of every selected experiment in long form (experiment_id, method, ...).

    The tested values of every method are stacked into one table keyed by
    (experiment_id, metric), so one Welch aggregation and one rank pass serve all
    methods and experiments.
    """
    rows = calendar(spark, root, ids)
    ids = [r["experiment_id"] for r in rows]
    units = _checkpointed(_with_arms(ex.experiment_units(read_feed(spark, root), rows), spark, root, ids))
    tested = units.where(F.col("exp_group").isin(F.col("arm_a"), F.col("arm_b")))
    by = ["experiment_id"]

    def stacked(df, metric, col):
        return df.select("experiment_id", F.lit(metric).alias("metric"), "exp_group", "arm_a", "arm_b",
                         F.col(col).cast("double").alias("v"))

    arms = units.select("experiment_id", "arm_a", "arm_b").distinct()
    parts = [stacked(tested, "ctr", "ctr"),
             stacked(ex.smoothed_ctr_by(tested, by), "smoothed_ctr", "smoothed_ctr"),
             stacked(ex.bucket_ctr_by(tested, by).join(arms, "experiment_id"), "bucket_ctr", "bucket_ctr")]
    if linearized:
        lin = ex.linearize_by_control(units.where(F.col("control_arm").isNotNull()), "control_arm", by)
        parts.append(stacked(lin.where(F.col("exp_group").isin(F.col("arm_a"), F.col("arm_b"))),
                             "linearized_likes", "linearized_likes"))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    a, b, keys = F.col("arm_a"), F.col("arm_b"), ["experiment_id", "metric"]
    welch = sig.welch_test(values, "v", "exp_group", a, b, by=keys).select(
        "experiment_id", F.concat(F.lit("welch_"), "metric").alias("method"), "n_a", "n_b",
        F.col("t").alias("statistic"), "p_value")
    rank_metrics = ["bucket_ctr"] + (["ctr", "smoothed_ctr"] if superiority else [])
    ranked = sig.rank_tests(values.where(F.col("metric").isin(rank_metrics)), "v", "exp_group", a, b, by=keys)
    mw = ranked.where(F.col("metric") == "bucket_ctr").select(
        "experiment_id", F.lit("mann_whitney_bucket_ctr").alias("method"), "n_a", "n_b",
        F.col("u_a").alias("statistic"), "p_value")
    out = welch.unionByName(mw)
    if superiority:
        sup = ranked.where(F.col("metric").isin("ctr", "smoothed_ctr")).select(
            "experiment_id", F.concat(F.lit("superiority_"), "metric").alias("method"), "n_a", "n_b",
            F.col("p_a_greater").alias("statistic"), F.lit(None).cast("double").alias("p_value"))
        out = out.unionByName(sup)
    tests = ["welch_ctr", "welch_smoothed_ctr", "welch_bucket_ctr", "mann_whitney_bucket_ctr"]
    tests += ["superiority_ctr", "superiority_smoothed_ctr"] if superiority else []
    return _for_every_experiment(spark, root, ids, out, "method", tests, ["welch_linearized_likes"] if linearized else [])


def experiment_scorecard(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Standard tests for every experiment of the calendar, with its name and kind."""
    methods = experiment_methods(spark, root, ids, superiority=False, linearized=True)
    names = read_experiments(spark, root).select("experiment_id", "name", "kind")
    return methods.join(names, "experiment_id").select(
        "experiment_id", "name", "kind", "method", "n_a", "n_b", "statistic", "p_value")


def experiment_health_check(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: arm sizes, users seen in both arms, and the share of the most active user in each arm."""
    return ex.split_health(ex.experiment_units(read_feed(spark, root), calendar(spark, root)), read_experiments(spark, root))


def experiment_segments(spark: SparkSession, root: str) -> DataFrame:
    """Click-through tests per audience segment of every experiment, corrected for testing many."""
    return ex.segment_tests(read_feed(spark, root), calendar(spark, root))


@dataclass
class ABAnalysis:
    """A/B analysis: the test table, plus the bootstrap and histogram side tables on demand."""
    tests: DataFrame
    units: DataFrame
    arms: tuple
    replicates: int
    seed: int

    @property
    def bootstrap(self) -> DataFrame:
        a, b = self.arms
        return rs.bootstrap_difference(rs.poisson_bootstrap(self.units, [a, b], self.replicates, self.seed), a, b, self.replicates)

    def histogram(self, metric: str) -> DataFrame:
        """Per-arm histogram of 'ctr', 'smoothed_ctr' or 'bucket_ctr' (edges computed when called)."""
        arms = list(self.arms)
        tables = {"ctr": lambda: self.units,
                  "smoothed_ctr": lambda: ex.smoothed_ctr(self.units),
                  "bucket_ctr": lambda: ex.bucket_ctr(self.units)}
        if metric not in tables:
            raise ValueError(f"no histogram for {metric!r}")
        return histogram(tables[metric](), metric, "exp_group", arms)


def ab_analysis(spark: SparkSession, root: str, experiment_id=AB_EXPERIMENT,
                replicates: int = rs.BOOTSTRAP_REPLICATES, seed: int = SEED) -> ABAnalysis:
    """Raw, smoothed and bucketed comparisons of one experiment, with its bootstrap and histograms."""
    e = calendar(spark, root, [experiment_id])[0]
    start, end, a, b = e["start_date"], e["end_date"], e["arm_a"], e["arm_b"]
    tests = experiment_methods(spark, root, [experiment_id], superiority=True)
    return ABAnalysis(tests, _units(spark, root, start, end, [a, b]), (a, b), replicates, seed)


def _write_tables(tables: dict[str, DataFrame], target: str) -> None:
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(target, name))


def ab_test_analysis(spark: SparkSession, root: str, experiment_id=AB_EXPERIMENT, target: str | None = None) -> DataFrame:
    """One row per method of the A/B analysis; its bootstrap and histograms are stored under ``target``."""
    found = ab_analysis(spark, root, experiment_id)
    found.units = _checkpointed(found.units)
    _write_tables({"bootstrap": found.bootstrap, **{f"{m}_histogram": found.histogram(m) for m in ("ctr", "smoothed_ctr", "bucket_ctr")}},
                  target or run_dir(spark, "ab_test_analysis"))
    return found.tests.select(*METHOD_COLUMNS)


@dataclass
class AAAnalysis:
    """A/A check: one summary row, plus the CTR and p-value histograms on demand."""
    summary: DataFrame
    units: DataFrame
    pvalues: DataFrame
    arms: tuple

    def ctr_histogram(self) -> DataFrame:
        return histogram(self.units, "ctr", "exp_group", list(self.arms))

    def pvalue_histogram(self) -> DataFrame:
        return histogram(self.pvalues.withColumn("_all", F.lit(0)), "p_value", "_all", [0])


def aa_analysis(spark: SparkSession, root: str, experiment_id=AA_EXPERIMENT,
                replicates: int = rs.AA_REPLICATES, seed: int = SEED) -> AAAnalysis:
    """Arm sizes, full-arm tests and the subsample rejection rate of an A/A experiment."""
    e = calendar(spark, root, [experiment_id])[0]
    start, end, a, b = e["start_date"], e["end_date"], e["arm_a"], e["arm_b"]
    units = _checkpointed(_units(spark, root, start, end, [a, b]))
    sizes = ex.group_sizes(units)

    def size_of(arm):
        return sizes.where(F.col("exp_group") == arm).select("users").scalar()

    welch = sig.welch_test(units, "ctr", "exp_group", a, b).select("p_value").scalar()
    sup = sig.prob_superiority(units, "ctr", "exp_group", a, b).select("p_a_greater").scalar()
    pvalues = _checkpointed(rs.aa_pvalues(units, a, b, None, replicates, seed))
    rate = rs.rejection_rate(pvalues, replicates).select("rejection_rate").scalar()
    summary = spark.range(1).select(
        F.lit(int(experiment_id)).cast("long").alias("experiment_id"),
        F.coalesce(size_of(a), F.lit(0)).cast("long").alias("users_a"),
        F.coalesce(size_of(b), F.lit(0)).cast("long").alias("users_b"),
        welch.alias("welch_p"), sup.alias("p_a_greater"),
        F.lit(replicates).cast("long").alias("replicates"), rate.alias("rejection_rate"))
    return AAAnalysis(summary, units, pvalues, (a, b))


def aa_test_analysis(spark: SparkSession, root: str, experiment_id=AA_EXPERIMENT,
                     replicates: int = rs.AA_REPLICATES, seed: int = SEED, target: str | None = None) -> DataFrame:
    """The one-row A/A check of an experiment; its histograms are stored under ``target``."""
    found = aa_analysis(spark, root, experiment_id, replicates, seed)
    _write_tables({"ctr_histogram": found.ctr_histogram(), "pvalue_histogram": found.pvalue_histogram()}, target or run_dir(spark, "aa_test_analysis"))
    return found.summary


def linearization_analysis(spark: SparkSession, root: str, ids=LINEARIZATION_EXPERIMENTS, target: str | None = None) -> DataFrame:
    """User-CTR and control-linearized-likes Welch tests per A/B experiment.

    The own-arm tests and, per experiment with a control arm, the histogram of
    linearized likes are stored under ``target``.
    """
    controlled = [r["experiment_id"] for r in calendar(spark, root, ids) if r["control_arm"] is not None]
    _write_tables({"own_arm_tests": own_arm_linearized_test(spark, root, ids),
                   **{f"linearized_likes_{e}": linearized_likes_histogram(spark, root, e) for e in controlled}},
                  target or run_dir(spark, "linearization_analysis"))
    rows = calendar(spark, root, ids)
    units = _with_arms(ex.experiment_units(read_feed(spark, root), rows), spark, root, ids)
    a, b, by = F.col("arm_a"), F.col("arm_b"), ["experiment_id"]
    tested = units.where(F.col("exp_group").isin(a, b))
    plain = sig.welch_test(tested, "ctr", "exp_group", a, b, by).select(
        "experiment_id", F.lit("ctr").alias("metric"), *sig.WELCH_COLUMNS)
    lin = ex.linearize_by_control(units.where(F.col("control_arm").isNotNull()), "control_arm", by)
    lin = lin.where(F.col("exp_group").isin(a, b))
    tested_lin = sig.welch_test(lin, "linearized_likes", "exp_group", a, b, by).select(
        "experiment_id", F.lit("linearized_likes").alias("metric"), *sig.WELCH_COLUMNS)
    return _for_every_experiment(spark, root, ids, plain.unionByName(tested_lin), "metric", ["ctr"], ["linearized_likes"])


def own_arm_linearized_test(spark: SparkSession, root: str, ids=LINEARIZATION_EXPERIMENTS) -> DataFrame:
    """The own-arm linearized test (its t is always about 0), reported apart from the control-arm test."""
    rows = calendar(spark, root, ids)
    units = _with_arms(ex.experiment_units(read_feed(spark, root), rows), spark, root, ids)
    a, b, by = F.col("arm_a"), F.col("arm_b"), ["experiment_id"]
    tested = units.where(F.col("exp_group").isin(a, b))
    g = tested.groupBy("experiment_id", "exp_group").agg(ratio(F.sum("likes"), F.sum("views")).alias("_g"))
    lin = tested.join(g, ["experiment_id", "exp_group"]).withColumn(
        "linearized_likes", F.col("likes") - F.col("_g") * F.col("views"))
    return sig.welch_test(lin, "linearized_likes", "exp_group", a, b, by)


def aa_pvalue_histogram(spark: SparkSession, root: str, experiment_id=AA_EXPERIMENT,
                        replicates: int = rs.AA_REPLICATES, seed: int = SEED) -> DataFrame:
    """Histogram of the A/A replicate p-values (uniform when the test setup is sound)."""
    hist = aa_analysis(spark, root, experiment_id, replicates, seed).pvalue_histogram()
    return hist.drop("_all")


def ab_histogram(spark: SparkSession, root: str, metric: str, experiment_id=AB_EXPERIMENT) -> DataFrame:
    """Histogram per arm of 'ctr', 'smoothed_ctr' or 'bucket_ctr' for an A/B experiment."""
    e = calendar(spark, root, [experiment_id])[0]
    a, b = e["arm_a"], e["arm_b"]
    units = _checkpointed(_units(spark, root, e["start_date"], e["end_date"], [a, b]))
    return ABAnalysis(None, units, (a, b), rs.BOOTSTRAP_REPLICATES, SEED).histogram(metric)


def smoothed_ctr_histogram(spark: SparkSession, root: str, experiment_id=AB_EXPERIMENT) -> DataFrame:
    """Histogram of smoothed user CTR per arm of an A/B experiment."""
    return ab_histogram(spark, root, "smoothed_ctr", experiment_id)


def bucket_ctr_histogram(spark: SparkSession, root: str, experiment_id=AB_EXPERIMENT) -> DataFrame:
    """Histogram of bucket CTR per arm of an A/B experiment."""
    return ab_histogram(spark, root, "bucket_ctr", experiment_id)


def linearized_likes_histogram(spark: SparkSession, root: str, experiment_id=AB_EXPERIMENT) -> DataFrame:
    """Histogram of control-linearized likes per arm of an A/B experiment."""
    e = calendar(spark, root, [experiment_id])[0]
    a, b, c = e["arm_a"], e["arm_b"], e["control_arm"]
    units = _checkpointed(_units(spark, root, e["start_date"], e["end_date"], sorted({a, b, c})))
    return histogram(ex.linearize(units, control=c, arms=[a, b]), "linearized_likes", "exp_group", [a, b], empty_bins=False)
