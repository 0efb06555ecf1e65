"""Packing tokenized documents into training sequences of a fixed length, by minimum bin slack.

A sequence takes the longest piece left and then the combination of other pieces that
fills it best, found by subset sums over the lengths still available.  Pieces of equal
length are interchangeable, so the plan needs only the number of pieces of each length,
at most one number per token of a sequence, and repeats a combination as often as the
pieces allow.  Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType
from tokenizers import Tokenizer

from feedpulse.llm.numbering import number_rows
from feedpulse.llm.tables import stored

#: Tokens of a training sequence.
CAPACITY = 2048
#: Follows each document's tokens.
END = 0
#: Pieces of text whose tokens a task remembers, and their greatest length.
REMEMBERED, LONGEST_REMEMBERED = 1 << 20, 64
#: How the tokenizer parts Latin-1 texts in lower case: endings such as 's, runs of letters, single digits, runs of others.
SPLIT = re.compile(r"[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|'(?:s|t|re|ve|m|ll|d)|[^a-zªµºß-öø-ÿ0-9²³¹¼-¾\t-\r \x85\xa0]+")


def split_text(text: str, special: tuple[str, ...] = ()) -> list[str]:
    """Pieces whose tokens, one after another, are those of the text.

    These are its words, or for rare alphabets and texts that hold one of the
    tokenizer's ``special`` strings what white space parts.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _unspaced(text)
    return _unspaced(text) if any(mark in text for mark in special) else SPLIT.findall(text.lower())


def _unspaced(text: str) -> list[str]:
    return text.replace("\n", " ").replace("\t", " ").split(" ")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """Tokens of pieces of text as little-endian 32-bit numbers, learned as the pieces turn up."""

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.special = tuple(token.content for token in self.tokenizer.get_added_tokens_decoder().values())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text and END."""
        if len(self) > REMEMBERED:
            self.clear()
        pieces = [split_text(text, self.special) for text in texts]
        new = set().union(*pieces).difference(self)
        # Small letters need no folding or splitting, so the model itself takes them.
        plain = [piece for piece in new if piece.isascii() and piece.isalpha() and piece.islower()]
        for piece in plain:
            self[piece] = _packed([token.id for token in self.tokenizer.model.tokenize(piece)])
        rest = list(new.difference(plain))
        for piece, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self[piece] = _packed(found.ids)
        encoded = [b"".join(map(self.__getitem__, own)) + _packed([END]) for own in pieces]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self[piece]
        return encoded


@lru_cache(maxsize=1)
def word_tokens(model: str) -> WordTokens:
    """The words known so far to this Python process."""
    return WordTokens(model)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The tokens of each text, cut into pieces of at most ``capacity``.

    Columns: ``key``, piece (from 0), start (tokens before it), length and ids, the
    tokens as little-endian 32-bit numbers.  ``tokenizer`` is the path of a tokenizer
    file that folds case and drops white space, so that a word has the same tokens
    wherever it stands; only the driver reads it.  Every text ends with END, which is
    all that a null or empty one has.  Repeated rows are cut once each.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()

    @F.pandas_udf(BinaryType())
    def encoded(texts: pd.Series) -> pd.Series:
        words = word_tokens(model)
        texts = texts.fillna("").tolist()
        return pd.Series([ids for at in range(0, len(texts), 256) for ids in words.encode(texts[at:at + 256])])

    whole = docs.select(docs[key].alias("_key"), encoded(docs[text]).alias("_ids"))
    count = (F.octet_length("_ids") / 4).cast("int")
    starts = F.sequence(F.lit(0), count - 1, F.lit(capacity))
    pieces = whole.select("_key", "_ids", F.posexplode(starts).alias("piece", "start"))
    return pieces.select(F.col("_key").alias(key), "piece", F.col("start").cast("bigint").alias("start"),
                         F.least(F.lit(capacity), count - F.col("start")).cast("bigint").alias("length"),
                         F.substring("_ids", F.col("start") * 4 + 1, F.lit(4 * capacity)).alias("ids"))


def fullest(left: dict[int, int], capacity: int) -> dict[int, int]:
    """How often each length goes into a sequence that starts with the longest of those ``left`` and is filled best.

    ``left`` holds the number of pieces by length, in falling order.  Bit s of a sum
    set tells that some of the pieces so far add up to s.
    """
    longest = next(iter(left))
    room = capacity - longest
    sums, steps = [1], []
    for length, pieces in left.items():
        copies, share = min(pieces - (length == longest), room // length), 1
        while copies > 0 and not sums[-1] >> room & 1:
            take = min(share, copies)
            sums.append((sums[-1] | sums[-1] << take * length) & ((2 << room) - 1))
            steps.append((length, take))
            copies, share = copies - take, 2 * share
        if sums[-1] >> room & 1:
            break
    used, total = {longest: 1}, sums[-1].bit_length() - 1
    for (length, take), before in zip(reversed(steps), reversed(sums[:-1]), strict=True):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= take * length
    return used


def plan_sequences(pieces: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences each makes, until no piece is left."""
    left = dict(sorted(pieces.items(), reverse=True))
    plan = []
    while left:
        used = fullest(left, capacity)
        times = min(left[length] // n for length, n in used.items())
        plan.append((used, times))
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _places(pieces: dict[int, int], capacity: int) -> np.ndarray:
    """Rows of (first piece, pieces in a sequence, length, first sequence, offset), the pieces numbered by length."""
    lengths = sorted(pieces)
    following = dict(zip(lengths, np.cumsum([0] + [pieces[n] for n in lengths]).tolist(), strict=False))
    rows, sequence = [], 0
    for used, times in plan_sequences(pieces, capacity):
        offset = 0
        for length, n in used.items():
            rows.append((following[length], n, length, sequence, offset))
            following[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset, their place in as few sequences as possible.

    ``length`` counts a piece's tokens, 1 to ``capacity``.  A sequence's pieces lie
    side by side from offset 0.  Columns named sequence_id or offset are replaced.
    """
    rows = stored(pieces.drop("sequence_id", "offset"), "pieces")
    # At most one row per length.
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = _places(counts, capacity)

    @F.pandas_udf(StructType().add("sequence_id", LongType()).add("offset", LongType()))
    def placed(numbers: pd.Series) -> pd.DataFrame:
        first, n, length, sequence, offset = places[np.searchsorted(places[:, 0], numbers, side="right") - 1].T
        nth = numbers.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + nth // n, "offset": offset + nth % n * length})

    numbered = number_rows(rows.select(F.struct(*rows.columns).alias("row"), "length"), [F.col("length")], "number")
    return numbered.select("row", placed("number").alias("place")).select("row.*", "place.*")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
