"""Finding benchmark passages in training documents by winnowing.

Words are hashed, and hashes of GRAM consecutive words are thinned out by keeping
the smallest in every sliding window.  Any passage of SPAN words that a document
shares with a benchmark item has the same smallest hash on both sides, so a join of
the kept hashes meets every such passage at least once.  Each hit is then extended
word by word along the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import any_columns, stored

#: Shared words that make a hit; an item with fewer words must occur whole.
SPAN = 13
#: Words per hashed gram; with windows of SPAN - GRAM + 1 grams no shared span is missed.
GRAM = 7
#: A document is contaminated when at least one word in so many is inside a hit.
ONE_WORD_IN = 20
#: Bits of the table that tells at once that a hash is in no item.  Its size is fixed, however large the benchmark is.
SIEVE_BITS = 22

_FOLD = bytes.maketrans(bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B)))
_BREAKS = bytes(b for b in range(128) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))
_TABLE = _FOLD.translate(bytes.maketrans(_BREAKS, b" " * len(_BREAKS)))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so that word order counts


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-cased words (digits, letters and all non-ASCII characters)."""
    words = (text or "").encode("utf-8", "replace").translate(_TABLE).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive words."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    mixed = np.full(count, size, np.uint64)
    for k in range(size):
        mixed = mixed * _MULTIPLIER + words[k:k + count]
    return mixed ^ (mixed >> np.uint64(31))


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the grams that are smallest in some window (the last of equals)."""
    values, window = grams(words, GRAM), SPAN - GRAM + 1
    if len(values) < window:
        return np.empty(0, np.int64), values[:0]
    last = window - 1 - sliding_window_view(values, window)[:, ::-1].argmin(axis=1)
    places = np.unique(last + np.arange(len(last)))
    return places, values[places]


def fingerprints(words: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed grams, and all grams as long as the items that have fewer than SPAN words."""
    places, values = winnowed(words)
    short = [grams(words, n) ^ _MULTIPLIER for n in lengths]
    return np.concatenate([places, *(np.arange(len(g)) for g in short)]), np.concatenate([values, *short])


def _items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for item, text in zip(batch["item_id"], batch["text"], strict=True):
            words = word_hashes(text)
            if len(words):
                places, values = fingerprints(words, [len(words)] if len(words) < SPAN else [])
                rows.append((item, len(words), words.tobytes(), places, values.view(np.int64)))
        yield pd.DataFrame(rows, columns=["item_id", "item_words", "words", "places", "prints"])


def _documents(batches: Iterator[pd.DataFrame], sieve: bytes, lengths: list[int]) -> Iterator[pd.DataFrame]:
    passes = np.unpackbits(np.frombuffer(sieve, np.uint8)).view(bool)
    for batch in batches:
        rows = []
        for text in batch["_text"]:
            words = word_hashes(text)
            places, values = fingerprints(words, lengths)
            maybe = passes[values & np.uint64(2**SIEVE_BITS - 1)]
            rows.append((len(words), words.tobytes() if maybe.any() else None, places[maybe], values[maybe].view(np.int64)))
        yield pd.concat([batch.drop(columns="_text").reset_index(drop=True), pd.DataFrame(rows, columns=["n_words", "words", "places", "prints"])], axis=1)


def _extended(document: pd.Series, item: pd.Series, start: pd.Series, span: pd.Series) -> pd.Series:
    """Runs of at least ``span`` equal words in two aligned pieces, as places in the document."""
    found = []
    for a, b, at, least in zip(document, item, start, span, strict=True):
        same = np.frombuffer(a, np.uint64) == np.frombuffer(b, np.uint64)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]]))).reshape(-1, 2)
        found.append([{"start": int(at + s), "end": int(at + e)} for s, e in edges if e - s >= least])
    return pd.Series(found)


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: the key, text_hash, n_words, n_hit (words inside shared passages), items and contaminated.

    ``benchmark`` has item_id and text; ``items`` are the ids found, as strings,
    each once.  Null and wordless texts are never contaminated and match nothing;
    repeated rows come out once each.
    """
    items = stored(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").mapInPandas(
        _items, "item_id string, item_words int, words binary, places array<int>, prints array<bigint>"), "benchmark_items")
    prints = items.select("item_id", "item_words", F.col("words").alias("item"), F.explode(F.arrays_zip("places", "prints")).alias("p")).select(
        "item_id", "item_words", "item", F.col("p.places").alias("item_place"), F.col("p.prints").alias("print"))
    slots = prints.select(F.col("print").bitwiseAND(2**SIEVE_BITS - 1).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)
    sieve = np.zeros(2**SIEVE_BITS, np.uint8)
    sieve[slots] = 1
    lengths = sorted(r[0] for r in items.where(F.col("item_words") < SPAN).select("item_words").distinct().collect())  # at most SPAN - 1 rows

    kind = dict(docs.dtypes)[key]
    texts = docs.select(F.monotonically_increasing_id().alias("_row"), docs[key].alias("_key"), F.xxhash64(docs[text]).alias("text_hash"), docs[text].alias("_text"))
    scanned = stored(texts.mapInPandas(partial(_documents, sieve=np.packbits(sieve).tobytes(), lengths=lengths),
                                       f"_row bigint, _key {kind}, text_hash bigint, n_words bigint, words binary, places array<int>, prints array<bigint>"), "winnowed")

    candidates = scanned.where("words IS NOT NULL").select("_row", F.explode(F.arrays_zip("places", "prints")).alias("p")).select(
        "_row", F.col("p.places").alias("place"), F.col("p.prints").alias("print"))
    aligned = candidates.join(prints.select("print", "item_id", "item_place"), "print").select(
        "_row", "item_id", (F.col("place") - F.col("item_place")).alias("offset")).distinct()
    document_from, item_from = F.greatest("offset", F.lit(0)), F.greatest(-F.col("offset"), F.lit(0))
    length = F.least(F.col("item_words") - item_from, F.col("n_words") - document_from)
    piece = aligned.join(items.select("item_id", "item_words", F.col("words").alias("item")), "item_id").join(
        scanned.where("words IS NOT NULL").select("_row", "n_words", "words"), "_row")
    spans = piece.select("_row", "item_id", F.pandas_udf(_extended, "array<struct<start:int,end:int>>")(
        F.substring("words", document_from * 8 + 1, length * 8), F.substring("item", item_from * 8 + 1, length * 8),
        document_from, F.least(F.lit(SPAN), F.col("item_words"))).alias("spans")).where(F.size("spans") > 0)
    # The union of the spans: each adds what reaches beyond all spans before it.
    before = Window.partitionBy("_row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hits = (spans.select("_row", "item_id", F.inline("spans")).groupBy("_row", "start", "end").agg(F.collect_set("item_id").alias("items"))
            .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))))
            .groupBy("_row").agg(F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return scanned.select("_row", "_key", "text_hash", "n_words").join(hits, "_row", "left").select(
        F.col("_key").alias(key), "text_hash", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * ONE_WORD_IN >= F.col("n_words"))).alias("contaminated"))


@any_columns
def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns as they came."""
    bad = stored(find_contamination(docs, benchmark, key, text).where("contaminated")
                 .select(F.col(key).alias("_bad_key"), F.col("text_hash").alias("_bad_hash")).distinct(), "contaminated")
    return docs.join(bad, docs[key].eqNullSafe(F.col("_bad_key")) & (F.xxhash64(docs[text]) == F.col("_bad_hash")), "left_anti")
