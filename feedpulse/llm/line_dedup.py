"""Removal of passages that repeat across the corpus, by content-defined chunks of lines.

Long lines are cut further at words that their hashes choose, so that passages inside a
line are found too.  A hash rolls over the hashes of the lines, and a chunk starts
where it is the smallest in its window; equal passages are therefore cut alike wherever
they stand.  Of chunks found in several documents the first occurrence stays.  Others
are laid beside it character by character, which confirms the copy and extends it to
the whole shared passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructType

from feedpulse.llm.tables import stored

#: A passage has so many characters, or more than so many words.
PARAGRAPH, WORDS = 200, 50
#: Shorter equal stretches are no part of a passage.
STRETCH = 40
#: Of so many units in a row, the one with the smallest hash starts a line; a line has at most LONGEST units, a power of two.
SHORT, LONGEST = 8, 32
#: Lines under the rolling hash, and rolling hashes among which the smallest starts a chunk.
ROLL, WINDOW = 2, 3
#: Longer words are cut into units of so many characters, a power of two.
UNIT = 8
#: From this code point on, scripts without spaces: each character is a unit.
UNSPACED = 0x2E80
#: Characters around a common chunk in which the ends of the passage are looked for.
AROUND = 600
#: Texts are cut together up to about so many characters, as many small arrays take longer than a few larger ones.
TOGETHER = 2**16

_MIX, _BASE = np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93
_POWERS = np.array([pow(_BASE, k + 1, 2**64) for k in range(max(UNIT, LONGEST))], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


#: Hashes of the characters below UNSPACED, in any place.
_CHARACTERS = _mixed(np.arange(UNSPACED, dtype=np.uint64) + _MIX)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _solid(codes: np.ndarray) -> np.ndarray:
    return (codes > 32) & (codes != 0xA0) & (codes != 0x3000)


def _since(marks: np.ndarray) -> np.ndarray:
    """For every place, its distance from the last mark."""
    places = np.arange(len(marks), dtype=np.int32)
    return places - np.maximum.accumulate(places * marks)


#: Those hashes for each place in a unit; white space counts for nothing.
_IN_UNITS = np.where(_solid(np.arange(UNSPACED)), _CHARACTERS * _POWERS[:UNIT, None], np.uint64(0)).ravel()
#: Factors for the places in a chunk, and their inverses modulo 2**64.
_PLACES, _BACK = (np.multiply.accumulate(np.full(2 * TOGETHER, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64)))


def _smallest(values: np.ndarray, window: int, firsts: np.ndarray, reach: int) -> np.ndarray:
    """Whether each value is the smallest of some window that holds it; at least one in every window is.

    A window depends on ``reach`` places; it counts only if no text starts after the
    first of them.  ``firsts`` are the places where texts start.
    """
    if len(values) < window:
        return np.zeros(len(values), bool)
    least = values[:len(values) - window + 1].copy()
    for k in range(1, window):
        np.minimum(least, values[k:len(least) + k], out=least)
    across = (firsts[:, None] - np.arange(1, reach)).ravel()
    least[across[(across >= 0) & (across < len(least))]] = 0
    reached = np.zeros(len(values), np.uint64)
    for k in range(window):
        np.maximum(reached[k:len(least) + k], least, out=reached[k:len(least) + k])
    return reached == values


def _firsts(places: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Which of ``places`` are the first in their texts, which start at ``begins``."""
    return np.unique(np.searchsorted(places, begins[begins <= places[-1]]))


def _sums(values: np.ndarray) -> np.ndarray:
    """The sums of the values before each place and of all; several times faster for short ranges than np.add.reduceat."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def _lines(codes: np.ndarray, solid: np.ndarray, begun: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines start, and their hashes."""
    spaced = codes.max(initial=0) < UNSPACED
    word = begun
    if not spaced:
        unspaced, word = codes >= UNSPACED, begun.copy()
        word[1:] |= solid[1:] & (unspaced[1:] | unspaced[:-1])
    within = _since(word) & (UNIT - 1)
    starts = np.flatnonzero(solid & (within == 0))
    if not len(starts):
        return starts, starts.astype(np.uint64)
    hashed = _IN_UNITS.take(within * np.int32(UNSPACED) + codes.view(np.int32)) if spaced else np.where(solid, _mixed(codes + _MIX) * _POWERS[within], np.uint64(0))
    units = _mixed(np.diff(_sums(hashed)[np.append(starts, len(codes))]))
    # A line starts after a newline and at each chosen unit.
    cut = np.append(_smallest(units, SHORT, _firsts(starts, begins), SHORT), False)
    cut[np.searchsorted(starts, np.flatnonzero(codes == 10))] = True
    cut = cut[:-1]
    cut[0] = True
    cut |= _since(cut) & (LONGEST - 1) == 0
    at = np.flatnonzero(cut)
    return starts[at], _mixed(np.add.reduceat(units * _POWERS[_since(cut)], at))


def _hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the characters between starts and ends, white space included."""
    places, back = _PLACES, _BACK
    if len(codes) > len(places):
        places, back = (np.multiply.accumulate(np.full(len(codes), p[0], np.uint64)) for p in (places, back))
    characters = _CHARACTERS.take(codes) if codes.max(initial=0) < UNSPACED else _mixed(codes + _MIX)
    sums = _sums(characters * places[:len(codes)])
    return _mixed((sums[ends] - sums[starts]) * back[starts]).view(np.int64)


def _cut(texts: list[str]) -> tuple[np.ndarray, ...]:
    """The chunks of some texts: the number of the text, the start in it, the hash, and the words that begin in the chunk."""
    # The newline between two texts keeps their words and lines apart.
    codes = _codes("\n".join(texts))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes + 1) - sizes - 1
    solid = _solid(codes)
    begun = solid.copy()
    begun[1:] &= ~solid[:-1]
    starts, lines = _lines(codes, solid, begun, begins)
    if not len(starts):
        return starts, starts, starts, starts
    firsts = _firsts(starts, begins)
    rolling = _mixed(sum((lines[k:len(lines) - ROLL + k + 1] * _POWERS[k] for k in range(ROLL)), np.uint64(0))) if len(lines) >= ROLL else lines[:0]
    chosen = np.append(_smallest(rolling, WINDOW, firsts, WINDOW + ROLL - 1), [False] * (len(lines) - len(rolling)))
    chosen[firsts] = True
    starts = starts[chosen]
    owners = np.searchsorted(begins, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(codes)), (begins + sizes)[owners])
    begun = np.flatnonzero(begun)
    words = np.diff(np.searchsorted(begun, starts), append=len(begun))
    return owners, starts - begins[owners], _hashes(codes, starts, ends), words


def chunks(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of a text start, and hashes of their characters; a chunk ends where the next one starts."""
    return _cut([text])[1:3]


def _together(texts: list[str]) -> Iterator[list[str]]:
    """The texts in groups of about TOGETHER characters; a longer text is in a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


_INTEGERS = ArrayType(IntegerType())


_CHUNKS = StructType().add("starts", _INTEGERS).add("hashes", ArrayType(LongType())).add("bounds", _INTEGERS).add("words", BinaryType()).add("same", _INTEGERS).add("again", BooleanType())


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))


@F.arrow_udf(_CHUNKS)
def _chunked(texts: pa.Array) -> pa.Array:
    """Each different chunk of a text at its first place, and the order of all chunks.

    ``bounds`` holds the starts of all chunks and the text's end, ``words`` the words
    that begin in each, at most 255, ``again`` whether a chunk repeats, and only then
    ``same`` the number of the first equal chunk.
    """
    texts = [t or "" for t in texts.to_pylist()]
    parts, before = [], 0
    for group in _together(texts):
        owners, *rest = _cut(group)
        parts.append((owners + before, *rest))
        before += len(group)
    owners, starts, hashes, words = (np.concatenate(p) for p in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
    order = np.lexsort((hashes, owners))
    new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(owners[order]) != 0))[:len(order)]
    same = np.empty(len(order), np.int64)
    same[order] = order[new][np.cumsum(new) - 1]
    first = same == np.arange(len(same))
    counts, different = (np.bincount(o, minlength=len(texts)) for o in (owners, owners[first]))
    again = different < counts
    bounds = np.empty(len(starts) + len(texts), np.int32)
    bounds[np.arange(len(starts)) + owners] = starts
    bounds[np.cumsum(counts + 1) - 1] = [len(t) for t in texts]
    same = (same - (np.cumsum(counts) - counts)[owners])[again[owners]].astype(np.int32)
    ends = np.append(0, np.cumsum(counts)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(np.minimum(words, 255).astype(np.uint8))])
    columns = [_lists(starts[first].astype(np.int32), different), _lists(hashes[first], different), _lists(bounds, counts + 1), words, _lists(same, counts * again), pa.array(again)]
    return pa.StructArray.from_arrays(columns, _CHUNKS.names)


def _passages_of(bounds: np.ndarray, words: bytes, same: np.ndarray, starts: np.ndarray, origins: np.ndarray, origin_starts: np.ndarray) -> list[tuple]:
    """Where a text may share passages with others: (origin, low, high, parts) for common chunks in rows that are long enough with their neighbours.

    Chunks of one passage have the same distance from their first occurrences, the
    shift.  ``parts`` holds shift, start and end in the origin of each passage with
    AROUND characters before its first chunk and after the start of its last one;
    parts that overlap are between the same low and high, so that they are read once.
    """
    place = np.searchsorted(bounds, starts)
    words = np.append(0, np.cumsum(np.frombuffer(words, np.uint8), dtype=np.int64))
    same = same if len(same) else np.arange(len(words) - 1)
    common = np.zeros(len(same) + 2, bool)
    common[place + 1] = True
    common[1:-1] = common[same + 1]
    first, last = np.flatnonzero(common[1:-1] & ~common[:-2]), np.flatnonzero(common[1:-1] & ~common[2:])
    low, high = np.maximum(first - 1, 0), np.minimum(last + 2, len(same))
    long = (bounds[high] - bounds[low] >= PARAGRAPH) | (words[high] - words[low] > WORDS)
    within = np.zeros(len(same), bool)
    for a, b in zip(first[long].tolist(), last[long].tolist()):
        within[same[a:b + 1]] = True
    kept = within[place]
    if not kept.any():
        return []
    origins, origin_starts, shifts = origins[kept], origin_starts[kept], (starts - origin_starts)[kept]
    order = np.lexsort((origin_starts, shifts, origins))
    origins, origin_starts, shifts = origins[order], origin_starts[order], shifts[order]
    new = np.flatnonzero(np.append(True, (np.diff(origins) != 0) | (np.diff(shifts) != 0)))
    lows, highs = np.maximum(origin_starts[new] - AROUND, 0), origin_starts[np.append(new[1:], len(order)) - 1] + AROUND
    found = []
    for origin, low, high, shift in sorted(zip(origins[new].tolist(), lows.tolist(), highs.tolist(), shifts[new].tolist())):
        if found and found[-1][0] == origin and low <= found[-1][2]:
            found[-1][2] = max(high, found[-1][2])
        else:
            found.append([origin, low, high, []])
        found[-1][3].extend((shift, low, high))
    return found


@F.pandas_udf(ArrayType(StructType().add("origin", LongType()).add("low", IntegerType()).add("high", IntegerType()).add("parts", _INTEGERS)))
def _passages(*columns: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("origin", "low", "high", "parts"), p)) for p in _passages_of(*row)] for row in zip(*columns, strict=True)])


def _equal_stretches(own: np.ndarray, other: np.ndarray, at: int) -> list[tuple[int, int]]:
    """Where ``other``, laid beside the text from ``at`` on, equals it for long enough."""
    skipped = max(0, -at)
    own, other = own[at + skipped:at + len(other)], other[skipped:]
    ends = np.flatnonzero(own != other[:len(own)])
    edges = np.concatenate([[-1], ends, [min(len(own), len(other))]])
    long = np.flatnonzero(np.diff(edges) > STRETCH)
    return [(int(edges[k]) + 1 + at + skipped, int(edges[k + 1]) + at + skipped) for k in long]


def _own_repeats(text: str, codes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that stand in the text before, beyond the first passage that holds them."""
    starts, hashes = chunks(text)
    found, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    stretches, done = [], 0
    for k in np.flatnonzero(first[which] < np.arange(len(which))).tolist():
        start, origin = int(starts[k]), int(starts[first[which[k]]])
        if start < done:
            continue
        size, rest = STRETCH, len(codes) - start
        while size < rest and (codes[start:start + size] == codes[origin:origin + size]).all():
            size *= 2
        size = min(size, rest)
        different = np.flatnonzero(codes[start:start + size] != codes[origin:origin + size])
        end = start + (int(different[0]) if len(different) else size)
        back = 0
        while back < min(origin, start - done, AROUND) and codes[start - back - 1] == codes[origin - back - 1]:
            back += 1
        start = max(start - back, origin - back + PARAGRAPH)
        if end - start >= STRETCH:
            stretches.append((start, end))
            done = end
    return stretches


def _is_passage(text: str) -> bool:
    return len(text) >= PARAGRAPH or len(text.split()) > WORDS


def _without_short_ends(text: str, start: int, end: int) -> tuple[int, int]:
    """The passage without a short line at either end that only adjoins a paragraph, such as a heading."""
    def line(at: int) -> str:
        return text[text.rfind("\n", 0, at) + 1:(text + "\n").find("\n", at)]

    cut = text.rfind("\n", start, end)
    if cut >= 0 and not _is_passage(line(end - 1)) and _is_passage(line(cut)) and _is_passage(text[start:cut]):
        end = cut
    cut = text.find("\n", start, end)
    if cut >= 0 and not _is_passage(line(start)) and _is_passage(line(cut + 1)) and _is_passage(text[cut + 1:end]):
        start = cut + 1
    return start, end


def _whole_words(text: str, solid: np.ndarray, start: int, end: int) -> tuple[int, int]:
    """The part of a stretch that neither begins nor ends inside a word or in white space."""
    while 0 < start < end and solid[start] and solid[start - 1] and ord(text[start]) < UNSPACED:
        start += 1
    while start < end and not solid[start]:
        start += 1
    while start < end < len(text) and solid[end] and solid[end - 1] and ord(text[end]) < UNSPACED:
        end -= 1
    while start < end and not solid[end - 1]:
        end -= 1
    return start, end


def without_stretches(text: str, stretches: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the passages that the stretches make up, and their number."""
    solid, joined = _solid(_codes(text)), []
    for start, end in sorted(_whole_words(text, solid, *s) for s in stretches):
        if joined and not solid[joined[-1][1]:start].any():
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    kept, done, removed = [], 0, 0
    for start, end in joined:
        if not _is_passage(text[start:end]):
            continue
        start, end = _without_short_ends(text, start, end)
        before, after = text[done:start], text[end:]
        # One of the two gaps around the passage goes with it, so that lines stay lines.
        if (not before or before.endswith("\n")) and after.strip():
            end += len(after) - len(after.lstrip())
        else:
            before = before.rstrip()
        kept.append(before)
        done, removed = end, removed + 1
    rest = "".join(kept) + text[done:]
    return rest if rest.strip() or not removed else "", removed


@F.pandas_udf(StructType().add("text", StringType()).add("removed", IntegerType()))
def _cleaned(texts: pd.Series, again: pd.Series, lows: pd.Series, parts: pd.Series, origins: pd.Series) -> pd.DataFrame:
    """Texts without the passages that stand in ``origins``, whose ``parts`` are laid beside them character by character, or twice in them."""
    rows = []
    for text, twice, *laid in zip(texts, again, lows, parts, origins, strict=True):
        if text is None or not (twice or laid[0] is not None):
            rows.append((text, 0))
            continue
        codes, stretches = _codes(text), []
        for low, places, other in zip(*laid, strict=True) if laid[0] is not None else ():
            other = _codes(other)
            for shift, start, end in np.reshape(places, (-1, 3)).tolist():
                stretches += _equal_stretches(codes, other[start - low:end - low], start + shift)
        rows.append(without_stretches(text, stretches + (_own_repeats(text, codes) if twice else [])))
    return pd.DataFrame(rows, columns=["text", "removed"])


def _one_of_each(df: DataFrame) -> DataFrame:
    """One row of each id; rows of one id are equal."""
    before = F.lag("id").over(Window.partitionBy("id").orderBy("id"))
    return df.withColumn("before", before).where("before IS NULL").drop("before")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``removed``, the number of passages taken out.

    A passage is a run of words of at least 200 characters or more than 50 words, equal
    in every character.  Its first occurrence, that of the smallest key (null last),
    stays.  A single short line before or after a repeated paragraph stays.  Rows equal
    in key and text count as one document and are treated alike; a null text stays
    null; a text of which nothing is left becomes empty.  A column named removed is
    replaced; all others may have any name.
    """
    own = [c for c in docs.columns if c != "removed"]
    others = F.struct(F.lit(0), *(c for c in own if c != text)).alias("others")
    rows = docs.select(others, docs[text].alias("text"), docs[key].alias("key")).withColumn("id", F.xxhash64("key", "text"))

    chunked = stored(rows.select("id", "key", _chunked("text").alias("c")).select("id", "key", "c.*"), "chunks")
    placed = chunked.select("id", "key", F.inline(F.arrays_zip(F.col("hashes").alias("chunk"), F.col("starts").alias("start"))))
    earlier = Window.partitionBy("chunk").orderBy(F.col("key").asc_nulls_last(), "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copies = placed.select("id", "start", F.first("id").over(earlier).alias("origin"), F.first("start").over(earlier).alias("origin_start")).where("id != origin")
    copied = copies.groupBy("id").agg(F.collect_list(F.struct("start", "origin", "origin_start")).alias("c"))
    passages = stored(_one_of_each(chunked.select("id", "bounds", "words", "same")).join(copied, "id")
                      .select("id", F.inline(_passages("bounds", "words", "same", "c.start", "c.origin", "c.origin_start"))), "common_passages")

    # Both joins with the texts need the same two columns by the same key, so that Spark moves the texts once for both.
    texts = rows.select("id", "text")
    laid = passages.withColumnRenamed("id", "copy").join(texts, F.col("origin") == F.col("id")).select(
        F.col("copy").alias("id"), F.struct("low", "parts", F.substring("text", F.col("low") + 1, F.col("high") - F.col("low")).alias("other")).alias("laid"))
    repeats = laid.groupBy("id").agg(F.collect_set("laid").alias("laid"))
    twice = chunked.where("again").select("id").distinct().withColumn("again", F.lit(True))
    # All joins come before the comparison in Python, behind which Spark would move the texts once more.
    joined = rows.select("id", "others").join(_one_of_each(texts), "id").join(repeats, "id", "left").join(twice, "id", "left")
    found = F.col("laid").isNotNull() | F.col("again").isNotNull()
    cleaned = joined.select("others", "text", found.alias("found"), _cleaned(F.when(found, F.col("text")), F.coalesce("again", F.lit(False)), "laid.low", "laid.parts", "laid.other").alias("cleaned"))
    return cleaned.select(*(F.when(F.col("found"), F.col("cleaned.text")).otherwise(F.col("text")).alias(c) if c == text else F.col("others")[c].alias(c) for c in own),
                          F.col("cleaned.removed").alias("removed"))
