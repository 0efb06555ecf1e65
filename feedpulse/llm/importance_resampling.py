"""Drawing documents so that their words are distributed like those of a target collection.

Texts are turned into word n-grams, and n-grams into hashed buckets.  A bucket that is
more frequent in the target than in the documents has a positive gain, and a document's
weight is the mean gain of its n-grams.  Adding Gumbel noise to the weights and taking
the highest scores draws documents without replacement, heavier ones more often.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from feedpulse.llm.numbering import number_rows
from feedpulse.llm.tables import stored

#: Longest n-gram, in words.
LONGEST = 1
#: Buckets of the hashed n-grams.
BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Of the others, so many in a hundred are drawn.
PERCENT = 10
SEED = 2024

# ASCII characters other than digits and letters part words; A-Z become a-z.
_PARTING = bytes(b for b in range(128) if not chr(b).isalnum())
_FOLDED = bytes.maketrans(_PARTING + bytes(range(65, 91)), b" " * len(_PARTING) + bytes(range(97, 123)))


def ngram_pattern(words: int) -> regex.Pattern:
    """Matches so many whole words with single spaces between them; overlapping matches give every n-gram."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def ngram_hashes(text: str | None, patterns: list[regex.Pattern]) -> list[np.ndarray]:
    """CRC-32 of the text's n-grams in order, for each pattern."""
    spaced = b" ".join((text or "").encode("utf-8", "replace").translate(_FOLDED).split())
    return [np.fromiter((zlib.crc32(m[0]) for m in p.finditer(spaced, overlapped=True)), np.uint32) for p in patterns]


def _features(docs: DataFrame, key: str, text: str, longest: int, buckets: int) -> DataFrame:
    """Of each row: its key, n_words, n_features, and the buckets of its n-grams as small numbers in a row."""
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf(StructType().add("n_words", LongType()).add("n_features", LongType()).add("buckets", BinaryType()))
    def scan(texts: pd.Series) -> pd.DataFrame:
        patterns = [ngram_pattern(n + 1) for n in range(longest)]
        rows = []
        for value in texts:
            hashes = ngram_hashes(value, patterns)
            every = np.concatenate(hashes)
            rows.append((len(hashes[0]), len(every), (every % buckets).astype(kind).tobytes()))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "buckets"])

    return stored(docs.select(docs[key].alias("key"), scan(docs[text]).alias("f")).select("key", "f.*"), "ngram_buckets")


def _totals(features: DataFrame, buckets: int) -> np.ndarray:
    """N-grams in each bucket over all rows.  One number per bucket reaches the driver."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["buckets"]:
                total += np.bincount(np.frombuffer(row, kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = features.select("buckets").mapInPandas(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, smoothed by one."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def score_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                    longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Each row's ``key``, n_features, weight, score, and rank from 1 if it is drawn, else null.

    ``target`` has a column ``text`` of the same name.  Null and empty texts have no
    features and weigh 0.  The noise depends on ``seed`` and key alone, a null key
    counting as an empty one; ties in score go to the smaller key, null last, and
    repeated rows are ranked one after another.  Other columns are ignored.
    """
    features = _features(docs, key, text, longest, buckets)
    aims = _features(target.select(F.lit(None).cast("string").alias("key"), target[text].alias("text")), "key", "text", longest, buckets)
    gains, kind = bucket_gains(_totals(features, buckets), _totals(aims, buckets)), np.min_scalar_type(buckets - 1)

    @F.pandas_udf(LongType())
    def weigh(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: int(gains[np.frombuffer(row, kind)].sum()) // max(1, len(row) // kind.itemsize))

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(features.select("key", "n_words", "n_features", weigh("buckets").alias("weight"), noise.alias("noise")), "document_weights")
    drawn = scored.where(F.col("n_words") >= LEAST_WORDS).count() * percent // 100
    rows = scored.select("key", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"), (F.col("n_words") < LEAST_WORDS).alias("short"))
    placed = number_rows(rows, [F.col("short"), F.col("score").desc(), F.col("key").asc_nulls_last()], "place")
    return placed.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; rows that share a drawn key are all kept."""
    drawn = score_documents(docs, target, key, text, **options).where("rank IS NOT NULL").select(F.col(key).alias("_drawn"))
    return docs.join(drawn, docs[key].eqNullSafe(drawn["_drawn"]), "left_semi")
