"""Numbering the rows of a table in an order, without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import stored

#: monotonically_increasing_id() keeps the row's place within its partition in so many low bits.
_PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: each row's place in ``order``, from 0 without gaps; ties fall as they come.

    The rows are dealt out in ranges of the order, equal rows too, and a row's place is
    that within its range plus the rows of the ranges before.
    """
    rows = stored(df, "rows_to_number").withColumn("_tie", F.monotonically_increasing_id())
    ranged = rows.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    placed = stored(ranged.withColumn(name, F.monotonically_increasing_id()), "numbered_rows")
    range_ = F.shiftright(name, _PLACE_BITS)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(range_.alias("_range")).agg(F.count("*").alias("_rows"))
    # One row per range, however many rows there are.
    before = F.broadcast(counts.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    place = F.col(name).bitwiseAND(2**_PLACE_BITS - 1) + F.col("_before")
    return placed.join(before, range_ == F.col("_range")).select(*df.columns, place.alias(name))
