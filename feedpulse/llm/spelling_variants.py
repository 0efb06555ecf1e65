"""Grouping spelling variants: words one edit apart, each led to its most frequent form.

Of two words within one edit, the shorter gives two disjoint chunks, its first and its
second half.  One edit leaves a chunk whole, and moves it by one place at most, so the
longer word holds that chunk among its positional grams of the same length, at the
chunk's place or one behind.  A join of chunks with such grams meets every pair, and
the edit distance decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tables import stored

#: Shorter words are left out: one edit turns most of them into another word.
LEAST_LENGTH = 5
#: Rarer words are left out.
LEAST_COUNT = 3
#: A form must be so many times as frequent as its variant.
TIMES = 2
#: Words are letters of the basic and the Latin-1 alphabet.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it passes the counts on.
COUNTED = 1 << 20

_LOWER = {c: c + 32 for c in range(65, 91)}


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of at least LEAST_LENGTH characters and their number, A-Z in lower case."""
    def rows() -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            for word, n in Counter(WORD.findall(text or "")).items():
                if len(word) >= LEAST_LENGTH:
                    counts[word.lower() if word.isascii() else word.translate(_LOWER)] += n
            if len(counts) >= COUNTED:
                yield rows()
                counts.clear()
    yield rows()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough."""
    counted = docs.select(docs[text].alias("text")).mapInPandas(_counted, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _keys(word: Column, length: Column, shifts: range) -> list[Column]:
    """For both halves of a word of ``length``: the gram of ``word`` at the half's place, moved by each shift."""
    half = F.floor(length / 2).cast("int")
    return [F.struct(length.alias("length"), place.alias("place"), F.substring(word, place + 1 + shift, half).alias("gram"))
            for place in (F.lit(0), half) for shift in shifts]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, n_a, b, n_b) of the ``word`` and ``n`` of ``words`` that are one inserted, deleted or replaced character apart, each once."""
    length = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(F.array(*_keys(F.col("word"), length, range(1)))).alias("k"))
    grams = F.array(*_keys(F.col("word"), length, range(1)), *_keys(F.col("word"), length - 1, range(2)))
    held = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(F.array_distinct(grams)).alias("k"))
    met = chunks.select("a", "n_a", "k.*").join(held.select("b", "n_b", "k.*"), ["length", "place", "gram"])
    longer = F.length("b") > F.col("length")
    return met.where(longer | (F.col("a") < F.col("b"))).where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of each row (word, root) of ``forms``, led on to the last form.

    Each round doubles the steps taken.  Counts at least double with every step, so a
    way has at most 63 steps, and few rounds do.
    """
    while True:
        on = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        led = stored(forms.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        forms = led.select("word", "root")
        if led.where("moved").isEmpty():
            return forms


def group_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of at least LEAST_LENGTH characters and LEAST_COUNT occurrences, with its form.

    Columns: word; form, the most frequent word one edit away (of equals the smallest),
    if at least TIMES as frequent, else null; root, the last form on the way from the
    word, or itself; n, the word's occurrences; n_near, the number of words one edit
    away; form_n, the form's occurrences.  Null and empty texts have no words, and
    columns other than ``text`` are ignored.
    """
    words = stored(count_words(docs, text), "word_counts")
    pairs = stored(near_words(words), "near_words")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    # The smallest struct is that of the largest count, then of the smallest word.
    best = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form"))).alias("best"))
    near = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                                   F.when(-F.col("best.less") >= TIMES * F.col("n"), F.col("best")).alias("best"))
    found = stored(near.select("word", "n", "n_near", "best.form", (-F.col("best.less")).alias("form_n")), "word_forms")
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
