"""Near duplicates: texts whose SimHash fingerprints differ in a few bits.

Two fingerprints within 3 bits differ in at most 3 of their 8 bytes and so share at
least 5 bytes at their positions.  The inverted index lists fingerprints under the
bytes they hold at a position; because lists of single bytes would hold 1/256 of
the corpus each, its keys join four positional bytes, chosen so that every pair
with 5 shared bytes meets in some list.  Shared bytes are then tallied per pair,
pairs below the guaranteed minimum are dropped, and the bits of the rest counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.components import connected_components
from feedpulse.llm.simhash import simhash
from feedpulse.llm.tables import any_columns, stored

#: Largest number of differing bits between linked fingerprints.
MAX_BITS = 3
#: Byte positions of the index keys: the 14 sets of four whose numbers cancel out under XOR.
#: They form a Steiner system on the 8 positions, so any 5 positions hold exactly one of them.
INDEX_POSITIONS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = np.fromiter(map(simhash, batch["_text"]), np.uint64, len(batch)).view(np.int64)
        yield batch.drop(columns="_text").assign(fingerprint=prints)


def _index_key(print_: Column, positions: tuple[int, ...]) -> Column:
    mask = sum(0xFF << 8 * p for p in positions)
    return print_.bitwiseAND(mask - 2**64 if mask >= 2**63 else mask)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs a < b of the distinct ``fingerprint`` values within MAX_BITS bits."""
    keys = F.array(*(F.struct(F.lit(k).alias("list"), _index_key(F.col("fingerprint"), p).alias("bytes")) for k, p in enumerate(INDEX_POSITIONS)))
    index = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.list", "k.bytes")
    pairs = index.withColumnRenamed("fingerprint", "a").join(index.withColumnRenamed("fingerprint", "b"), ["list", "bytes"]).where("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    tally = sum((differing.bitwiseAND((0xFF << 8 * p) - (2**64 if p == 7 else 0)) == 0).cast("int") for p in range(8))
    return pairs.where(tally >= 8 - MAX_BITS).where(F.bit_count(differing) <= MAX_BITS).select("a", "b").distinct()


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` of each row, and ``component_id``: the smallest key reachable over links.

    Equal fingerprints are linked, and those of texts without words (null ones
    too) are zero.  Repeated rows come out once each; a component without any key
    has a null id.
    """
    kind = dict(docs.dtypes)[key]
    printed = stored(docs.select(docs[key].alias("_key"), docs[text].alias("_text")).mapInPandas(
        _fingerprints, f"_key {kind}, fingerprint bigint"), "fingerprints")
    prints = stored(printed.groupBy("fingerprint").agg(F.min("_key").alias("first")), "distinct_fingerprints")
    roots = stored(connected_components(fingerprint_links(prints)), "fingerprint_roots")
    grouped = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    components = stored(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint_components")
    return printed.join(components, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")


@any_columns
def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates: that of the smallest key, and of rows with equal keys the first."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    # Sorting by key, then row, makes a single struct the group's smallest.
    ordered = numbered.select(F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), "_row").alias("_order"), F.col(text).alias("_text"))
    found = stored(fingerprint_documents(ordered, "_order", "_text"), "near_duplicates")
    extra = stored(found.where("_order._row != component_id._row").select("_order._row"), "dropped_duplicates")
    return numbered.join(extra, "_row", "left_anti").select(*(c for c in docs.columns))
