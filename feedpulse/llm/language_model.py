"""Probabilities of texts under a hidden Markov language model trained on the corpus.

The most frequent words are symbols of their own; all others share one symbol and
are told apart by their smoothed frequency among the rare words, so the model gives
every text a probability.  Word counts are exact over the whole training part.  The
rare words' counts are joined by word, not broadcast: since each is rarer than any
frequent word, no key is hot.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.hidden_markov import (HiddenMarkov, expected_counts_and_log, in_batches, log_likelihoods,
                                         model_from_pairs, updated_model)
from feedpulse.llm.tables import stored

#: Words that are symbols of their own; with the end and the rare symbol they fit 16 bits.
FREQUENT = 50_000
STATES = 4
END, RARE = 0, 1
#: Training ends when the mean log-likelihood of a token has gained less than this in each of so many rounds in a row.
LEAST_GAIN, STILL_ROUNDS = 1e-4, 3
#: Symbols whose neighbours are counted for the first model; the others count as one.
NEIGHBOURS = 500
#: In training, longer texts are cut into sequences of so many tokens; scores are always those of whole texts.
TRAINING_LENGTH = 2048
#: Tokens handled side by side, which bounds a task's memory.
BATCH_TOKENS = 500_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, lower-cased in A-Z, in UTF-8."""
    return (text or "").encode("utf-8", "replace").lower().split()


def held_out(key: Column) -> Column:
    """One document in five, by a hash of its key, takes no part in training (null keys do)."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 1, F.lit(False))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch["_text"]:
            counts.update(tokens(text))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def _encoded(batches: Iterator[pd.DataFrame], frequent: dict[bytes, int], logs: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["_text"]:
            words = tokens(text)
            symbols = np.fromiter(map(frequent.get, words, repeat(RARE)), np.uint16, len(words))
            rare = [words[k] for k in np.flatnonzero(symbols == RARE)]
            symbols = np.append(symbols, np.uint16(END))
            rows.append((symbols.tobytes(), len(symbols), len(rare), float(logs[symbols].sum()), rare))
        yield pd.concat([batch.drop(columns="_text").reset_index(drop=True), pd.DataFrame(rows, columns=["symbols", "n_tokens", "n_rare", "frequent_log", "rare"])], axis=1)


def _expected(batches: Iterator[pd.DataFrame], model: HiddenMarkov) -> Iterator[pd.DataFrame]:
    """One row per symbol, then one per state's moves, then one for the starts and one for the log-likelihood."""
    total = np.zeros((len(model.emit) + len(model.start) + 2, len(model.start)))
    for batch in batches:
        whole = [np.frombuffer(s, np.uint16) for s in batch["symbols"]]
        pieces = [s[k:k + TRAINING_LENGTH] for s in whole for k in range(0, len(s), TRAINING_LENGTH)]
        for chosen in in_batches(pieces, BATCH_TOKENS):
            start, move, emit, log = expected_counts_and_log(model, [pieces[k] for k in chosen])
            total += np.concatenate([emit, move, start[None], np.full_like(start, log)[None]])
    used = np.flatnonzero(total.any(axis=1))
    yield pd.DataFrame(total[used], columns=[f"s{k}" for k in range(total.shape[1])]).assign(row=used)


def _pairs(batches: Iterator[pd.DataFrame], classes: np.ndarray) -> Iterator[pd.DataFrame]:
    """How often a symbol of one class follows one of another."""
    size = int(classes.max()) + 1
    total = np.zeros(size * size, np.int64)
    for batch in batches:
        for symbols in batch["symbols"]:
            own = classes[np.frombuffer(symbols, np.uint16)]
            np.add.at(total, own[:-1] * size + own[1:], 1)
    used = np.flatnonzero(total)
    yield pd.DataFrame({"pair": used, "n": total[used]})


def _scored(batches: Iterator[pd.DataFrame], model: HiddenMarkov) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sequences = [np.frombuffer(s, np.uint16) for s in batch["symbols"]]
        logs = np.empty(len(sequences))
        for chosen in in_batches(sequences, BATCH_TOKENS) if sequences else []:
            logs[chosen] = log_likelihoods(model, [sequences[k] for k in chosen])
        yield batch.drop(columns="symbols").assign(model_log=logs / math.log(10))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words, at most ``most``: all from a level of the logarithm of ``n`` up, so no global sort is needed."""
    level = F.floor(F.log("n") * 50)
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)  # about a thousand levels at most
    reached = np.cumsum([r["count"] for r in sizes])
    within = int((reached <= most).sum())
    return counts.where(level >= sizes[within - 1]["level"]) if within else counts.limit(0)


def first_model(encoded: DataFrame, counts: np.ndarray, states: int) -> HiddenMarkov:
    """A model whose states already differ, from the neighbours of the most frequent symbols."""
    size = min(NEIGHBOURS, len(counts))
    classes = np.full(len(counts), size, np.int64)
    classes[np.argsort(-counts, kind="stable")[:size]] = np.arange(size)
    found = encoded.select("symbols").mapInPandas(partial(_pairs, classes=classes), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros((size + 1) ** 2)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy()
    return model_from_pairs(pairs.reshape(size + 1, size + 1), classes, counts, states)


def train(encoded: DataFrame, counts: np.ndarray, states: int = STATES) -> HiddenMarkov:
    """Baum-Welch over all rows of ``encoded`` until their likelihood stops rising.

    Tasks add up expected counts, and their sums, one row per symbol, give the next model.
    """
    model = first_model(encoded, counts, states)
    columns = [f"s{k}" for k in range(states)]
    before, still = -math.inf, 0
    while still < STILL_ROUNDS:
        partial_counts = encoded.select("symbols").mapInPandas(partial(_expected, model=model), ", ".join(f"{c} double" for c in columns) + ", row bigint")
        summed = partial_counts.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        total = np.zeros((len(counts) + states + 2, states))
        total[summed["row"].to_numpy(np.int64)] = summed[columns].to_numpy()
        now = total[-1, 0] / max(1.0, counts.sum())
        still = 0 if now - before >= LEAST_GAIN else still + 1
        before = now
        model = updated_model(total[-2], total[len(counts):-2], total[:len(counts)], counts)
    return model


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Per row of ``docs``: the key, held_out, n_tokens, n_known, train_tokens, unigram_score and score (log10 probabilities).

    A text's tokens are its words and one end.  Null texts are empty; repeated
    rows come out once each and count as often as they stand.  Without training
    rows, every token is unknown.
    """
    if not 0 < frequent <= 2**16 - 2:
        raise ValueError("frequent words must fit 16 bits")
    kind = dict(docs.dtypes)[key]
    texts = docs.select(docs[key].alias("_key"), held_out(docs[key]).alias("held_out"), docs[text].alias("_text"))
    training = texts.where("NOT held_out")
    counts = stored(training.select("_text").mapInPandas(_counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    ends = training.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, types = n_words + ends, distinct + (ends > 0)

    top = frequent_words(counts, frequent).collect()
    symbols = {bytes(r["word"]): k + 2 for k, r in enumerate(top)}
    own = np.array([ends, n_words - sum(r["n"] for r in top), *(r["n"] for r in top)], float)
    logs = np.log10(own + 0.5)
    logs[RARE] = 0.0
    encoded = stored(texts.select(F.monotonically_increasing_id().alias("_row"), "*").mapInPandas(
        partial(_encoded, frequent=symbols, logs=logs),
        f"_row bigint, _key {kind}, held_out boolean, symbols binary, n_tokens bigint, n_rare bigint, frequent_log double, rare array<binary>"), "encoded_texts")
    model = train(encoded.where("NOT held_out"), own)

    rare = encoded.select("_row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("_row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("rare_known"))
    scored = encoded.select("_row", "_key", "held_out", "n_tokens", "n_rare", "frequent_log", "symbols").mapInPandas(
        partial(_scored, model=model), f"_row bigint, _key {kind}, held_out boolean, n_tokens bigint, n_rare bigint, frequent_log double, model_log double")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    rare_mass = math.log10(own[RARE] + 0.5 * (distinct - len(top) + 1))
    known = F.col("n_tokens") - F.col("n_rare") - (0 if ends else 1) + F.coalesce("rare_known", F.lit(0))
    return scored.join(rare, "_row", "left").select(
        F.col("_key").alias(key), "held_out", "n_tokens", known.alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("frequent_log") + rare_log - F.col("n_tokens") * math.log10(total + 0.5 * (types + 1))).alias("unigram_score"),
        (F.col("model_log") + rare_log - F.col("n_rare") * rare_mass).alias("score"))
