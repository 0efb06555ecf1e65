"""Reading the corpus tables and storing intermediate tables where every executor can read them."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import run_dir


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(os.path.join(root, "documents.parquet"))


def read_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation items that must not occur in training text: item_id, text."""
    return spark.read.parquet(os.path.join(root, "benchmark.parquet"))


def any_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` pass its first argument's columns through whatever their names.

    The operators' own columns start with an underscore.  Columns of the caller that do
    so too, or that hold characters with a meaning in column names, have other names
    inside the operator and their own again in its result.
    """
    signature = inspect.signature(operator)

    @wraps(operator)
    def renamed(docs: DataFrame, *args, **kwargs) -> DataFrame:
        prefix = "column "
        while any(c.lower().startswith(prefix) for c in docs.columns):
            prefix += "column "
        inner = {c: f"{prefix}{i}" for i, c in enumerate(docs.columns) if c.startswith("_") or "." in c or "`" in c}
        if not inner:
            return operator(docs, *args, **kwargs)
        call = signature.bind(docs.toDF(*(inner.get(c, c) for c in docs.columns)), *args, **kwargs)
        call.arguments |= {k: inner[v] for k, v in call.arguments.items() if isinstance(v, str) and v in inner}
        result, outer = operator(*call.args, **call.kwargs), {i: c for c, i in inner.items()}
        return result.toDF(*(outer.get(c, c) for c in result.columns))

    return renamed


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    table's true size, so that it broadcasts the table only when it is small.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
