"""The corpus jobs as functions of (spark, root) with their default parameters.

``root`` is a folder holding ``documents.parquet`` and ``benchmark.parquet``.
Each job runs over the whole table and returns a digest of the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import (decontamination, importance_resampling, language_model, license_scan, line_dedup, near_duplicates,
                           packing, personal_data, quality_rules, secret_scan, sharding, source_mixing)
from feedpulse.llm.spans import count_kind, span_list
from feedpulse.llm.tables import read_benchmark, read_documents

#: Shards of the sharding job.
SHARDS = 16


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality measures, whether a base rule fails, and whether it is kept."""
    judged = quality_rules.judge(read_documents(spark, root).select("doc_id", "text"), measures=True)
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return judged.select("doc_id", *quality_rules.MEASURES, base_failed.alias("base_failed"),
                         F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated and shuffled so that the sources' shares are flattened."""
    return source_mixing.mix_sources(read_documents(spark, root))


def shard_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and slot, and its shard if one more were appended."""
    docs = read_documents(spark, root).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the spans found by form, and all spans."""
    found = personal_data.find_personal_data(read_documents(spark, root))
    return found.select(
        "doc_id", *(count_kind(F.col("known"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(span_list(F.col("known")), 256).alias("base_sha256"), span_list(F.concat("known", "learned")).alias("spans"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts, a digest of the spans of the base kinds, and all spans."""
    base = ("assign", "access", "hex")
    found = secret_scan.find_secrets(read_documents(spark, root).select("doc_id", "text")).drop("text")
    return found.select(
        "doc_id", *(count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(span_list(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id of its group of near duplicates."""
    found = near_duplicates.fingerprint_documents(read_documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside passages shared with benchmark items, and whether they contaminate it."""
    found = decontamination.find_contamination(read_documents(spark, root), read_benchmark(spark, root))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases of each document and the labels of all notices found in it."""
    found = license_scan.find_licenses(read_documents(spark, root))
    places = F.transform("places", lambda p: p["word"])
    labels = F.transform("places", lambda p: p["label"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.transform("matches", lambda m: m["label"]))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the passages that an earlier document holds."""
    return line_dedup.remove_repeated_passages(read_documents(spark, root))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under word frequencies and under the hidden Markov model."""
    return language_model.score_texts(read_documents(spark, root)).withColumnRenamed("unigram_score", "base_score")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's weight towards the benchmark's distribution of words, and its rank if it is drawn."""
    return importance_resampling.score_documents(read_documents(spark, root), read_benchmark(spark, root))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Each piece of the tokenized documents with its place in the training sequences."""
    pieces = packing.token_pieces(read_documents(spark, root), tokenizer or packing.default_tokenizer())
    # The sequences are planned on the lengths; the tokens themselves needn't move for that.
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
