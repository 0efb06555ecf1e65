"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
its source's target rows over its actual rows.  The number comes from inverting
the distribution at a uniform value hashed from the whole row, its number among
equal rows and a seed, so a rerun or a lost executor gives the same corpus, and rows
that share a key are drawn apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tables import any_columns, stored

#: Default flattening of the source shares: a source with share p weighs p ** FLATTEN.
FLATTEN = 0.7


def flattened_weights(docs: DataFrame, source: str = "source", flatten: float = FLATTEN) -> DataFrame:
    """Target weight of each source (null is a source): its number of rows to the power ``flatten``."""
    return docs.groupBy(docs[source].alias("source")).agg(F.pow(F.count("*"), F.lit(flatten)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, source: str = "source", rows: int | None = None) -> DataFrame:
    """Per source the mean repetitions ``rate`` that reach the weights with ``rows`` rows in all (default: as many as now)."""
    sizes = docs.groupBy(docs[source].alias("source")).agg(F.count("*").alias("size"))
    joined = stored(sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left")
                    .select("s.source", "size", F.coalesce("w.weight", F.lit(0.0)).cast("double").alias("weight")), "source_rates")
    total = joined.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    wanted = total["size"] if rows is None else rows
    rate = F.col("weight") / F.lit(total["weight"]) * F.lit(float(wanted)) / F.col("size") if total["weight"] else F.lit(0.0)
    return joined.select("source", rate.alias("rate"))


def with_thresholds(rates: DataFrame) -> DataFrame:
    """Add ``cdf``: the Poisson distribution function at 0, 1, 2, ... up to where it is 1 in double precision."""
    return rates.withColumn("cdf", F.expr("""
        transform(aggregate(sequence(1, int(ceil(rate + 12 * sqrt(rate) + 24))),
            named_struct('log_p', array(-rate), 'rate', rate),
            (a, k) -> named_struct('log_p', a.log_p || array(element_at(a.log_p, -1) + ln(a.rate) - ln(k)), 'rate', a.rate)).log_p,
            p -> exp(p))""")).withColumn("cdf", F.expr("""
        aggregate(cdf, array(0D), (a, p) -> a || array(element_at(a, -1) + p))""")).withColumn("cdf", F.expr("slice(cdf, 2, size(cdf))"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row_hash``, a hash of the row, and ``_number``, which counts equal rows from 0.

    Equal rows are counted and written out again, so that many of them need not meet in one task.
    """
    own = docs.columns
    hashed = docs.withColumn("_row_hash", F.xxhash64(*(F.struct(F.col(c).isNull(), c) for c in own)))
    shared = stored(hashed.groupBy("_row_hash").count().where("count > 1").select("_row_hash"), "shared_row_hashes")
    equal = hashed.join(shared, "_row_hash", "left_semi").groupBy(*own, "_row_hash").agg(F.count("*").alias("_times"))
    return hashed.join(shared, "_row_hash", "left_anti").select(*own, "_row_hash", F.lit(0).cast("bigint").alias("_number")).union(
        equal.select(*own, "_row_hash", F.explode(F.expr("sequence(0L, _times - 1)")).alias("_number")))


@any_columns
def mix_sources(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id", source: str = "source",
                rows: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled globally, with ``copy`` counting a row's repetitions from 0.

    ``weights`` has source and weight; without it, shares are flattened.  A null
    source is a source of its own; sources without a weight get no rows.  Each row
    is drawn for itself, also where keys are null or repeated.  A column named copy
    is replaced.
    """
    own = [c for c in docs.columns if c != "copy"]
    rates = repetition_rates(docs, flattened_weights(docs, source) if weights is None else weights, source, rows)
    thresholds = stored(with_thresholds(rates.where("rate > 0")), "source_thresholds").select(F.col("source").alias("_source"), F.col("cdf").alias("_cdf"))
    # 53 hashed bits make a uniform value in [0, 1).
    identity = [F.col(key), F.col("_row_hash"), F.col("_number")]
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("repeat"), *identity), 11) * F.lit(2.0**-53)
    drawn = _numbered(docs.select(*own)).select("*", uniform.alias("_uniform")).join(thresholds, F.col(source).eqNullSafe(F.col("_source")))
    times = F.size(F.filter("_cdf", lambda c: c <= F.col("_uniform")))
    copies = drawn.select(*own, "_row_hash", "_number", times.alias("_times")).where("_times > 0").select(
        *own, "_row_hash", "_number", F.explode(F.expr("sequence(0, _times - 1)")).alias("copy"))
    order = F.xxhash64(F.lit(seed), F.lit("shuffle"), *identity, F.col("copy"))
    return copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop("_order", "_row_hash", "_number")
