"""Readers for the product's tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).  Each
reader casts to the declared schema and fails early, naming the table, when a
required column is missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data root."""
    return os.path.join(root, f"{name}.parquet")


PARTITION_COLUMN = "event_date"


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Project ``df`` to ``schema``: same names, order and types.

    A log stored partitioned by UTC day keeps its ``event_date`` partition
    column, so day filters can prune partitions.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {table!r} lacks required columns {missing}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if PARTITION_COLUMN in df.columns and PARTITION_COLUMN not in schema.fieldNames():
        cols.append(F.col(PARTITION_COLUMN).cast("date").alias(PARTITION_COLUMN))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(root, name)), schema, name)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed log: one row per view, like or other action."""
    return read_table(spark, root, "feed_actions", schemas.FEED_ACTIONS)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message log: one row per message sent, with the sender's attributes."""
    return read_table(spark, root, "message_actions", schemas.MESSAGE_ACTIONS)


def read_deliveries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The feed and the message log of clients that send theirs in deliveries."""
    return (read_table(spark, root, "feed_deliveries", schemas.FEED_DELIVERIES),
            read_table(spark, root, "message_deliveries", schemas.MESSAGE_DELIVERIES))


def read_tsv_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of tab-separated export responses."""
    return read_table(spark, root, "tsv_extracts", schemas.TSV_EXTRACTS)


def read_cube_history(spark: SparkSession, root: str) -> DataFrame:
    """The daily cube table as earlier loads left it."""
    return read_table(spark, root, "cube_history", schemas.DAILY_CUBE)


def read_experiments(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of experiments: window, compared arms and control arm."""
    return read_table(spark, root, "experiments", schemas.EXPERIMENTS)
