"""The corpus pipeline: from raw documents to a clean, mixed and sharded training corpus.

Each stage takes (spark, docs, root) and returns a DataFrame; ``root`` is the folder
of the source tables.  A stage's result is written before the next one reads it, so
a lost executor costs at most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.llm.decontamination import drop_contaminated
from feedpulse.llm.near_duplicates import keep_one_of_each
from feedpulse.llm.quality_rules import keep_good
from feedpulse.llm.sharding import assign_shards
from feedpulse.llm.source_mixing import mix_sources
from feedpulse.llm.tables import read_benchmark, read_documents, stored

#: Shards of the finished corpus.
SHARDS = 16


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    return drop_contaminated(docs, read_benchmark(spark, root))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that the sources' shares are flattened, in random order."""
    return mix_sources(docs).drop("copy")


def sharding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus_{name}")
    return docs
