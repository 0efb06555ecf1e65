"""Importance resampling, spelling variants and packing against plain Python over small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedpulse.llm import importance_resampling, packing, spelling_variants

DOCUMENTS = "doc_id bigint, text string, _key string, rank string, word int, length int, _tie int, row string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, rows):
    """A documents table with extra columns whose names clash with results and inner names."""
    return spark.createDataFrame([(k, t, "x", "y", 1, 2, 3, "z") for k, t in rows], DOCUMENTS)


def prose(seed, count=60):
    """Made-up texts: common and rare words in several spellings, some rows null, empty, repeated or very long."""
    draw = random.Random(seed)
    words = ["market", "markets", "marked", "Market", "marrket", "kitchen", "kitchn", "kitchin", "Über", "übers", "überß", "and", "of", "aaaaa", "aaaaaa", "seldom"]
    rows = [(k, " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(1, 60)))) for k in range(count)]
    return rows + [(3, rows[3][1]), (3, rows[3][1]), (None, rows[4][1]), (None, None), (900, None), (901, ""), (902, " \n\t.,"), (903, "É𝄞 lone. " * 9), (904, "market kitchen, " * 4000)]


def drawn_by_hand(docs, target, percent, longest, buckets, seed):
    def features(text):
        words = WORDS.findall((text or "").translate(FOLD))
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(key, *features(text)) for key, text in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for key, words, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        uniform = (int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((key, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), words))
    fit = sorted((r for r in rows if r[4] >= importance_resampling.LEAST_WORDS), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranked = Counter((*r[:4], k + 1) for k, r in enumerate(fit[:len(fit) * percent // 100]))
    rest = Counter(r[:4] for r in rows) - Counter(r[:4] for r in fit[:len(fit) * percent // 100])
    return ranked + Counter({(*r, None): n for r, n in rest.items()})


@pytest.mark.parametrize("longest, percent, buckets", [(1, 10, 10_000), (3, 40, 50), (2, 100, 70_000)])
def test_drawn_documents(spark, longest, percent, buckets):
    docs, target = prose(1), ["seldom kitchen", None, "überß seldom seldom"]
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    options = dict(percent=percent, longest=longest, buckets=buckets, seed=7)
    got = importance_resampling.score_documents(table(spark, docs), aims, **options)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == drawn_by_hand(docs, target, percent, longest, buckets, 7)


def test_draws_keep_whole_rows_and_favour_the_target(spark):
    docs = table(spark, [(k, ("river boat " if k % 2 else "stock bond ") * 20) for k in range(400)])
    target = spark.createDataFrame([("the boat on the river " * 50,)], "text string")
    drawn = importance_resampling.draw_documents(docs, target)
    rows = drawn.collect()
    assert drawn.columns == docs.columns and len(rows) == 40
    assert sum(r.doc_id % 2 for r in rows) > 35
    empty = importance_resampling.score_documents(docs.limit(0), target.limit(0))
    assert empty.count() == 0


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[k + (len(a) == len(b)):] == long[k + 1:]


def variants_by_hand(texts):
    counts = Counter(w.translate(FOLD) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) if near[w] else None for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants(spark):
    docs = prose(2) + [(950, "lantern " * 12 + "lanterns " * 6 + "lanternsy " * 3)]
    found = spelling_variants.group_variants(table(spark, docs)).collect()
    expected = variants_by_hand([t for _, t in docs])
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(form != root for _, form, root, *_ in expected if form)
    assert spelling_variants.group_variants(table(spark, docs).limit(0)).count() == 0


def test_every_near_pair_meets(spark):
    """Random words over few letters: every pair one edit apart is found, once, and no other."""
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("abß", k=draw.randint(5, 8))) for _ in range(700)} | {"a" * 4000, "a" * 4001})
    pairs = spelling_variants.near_words(spark.createDataFrame([(w, 3) for w in words], "word string, n bigint")).collect()
    found = [tuple(sorted((r.a, r.b))) for r in pairs]
    assert sorted(found) == [(a, b) for k, a in enumerate(words) for b in words[k + 1:] if one_edit(a, b)]


def check_sequences(rows, capacity):
    """Sequences without gaps or overlaps; returns their number."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pieces_restore_the_tokens(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    # Made-up texts with marks, capitals, contractions, rare white space, combining marks and endless words.
    docs = prose(3, 20) + [(k, t) for k, t in enumerate(["It's DON'T... we'll!?", "a b c\r\nd\x1ce", "é ́x", "x" * 900 + " y", "<|endoftext|>. 12,5", "ÀÉ İI ß Σς"], 2000)]
    pieces = packing.token_pieces(table(spark, docs), packing.default_tokenizer(), capacity=64)
    assert pieces.columns == ["doc_id", "piece", "start", "length", "ids"]
    packed = packing.pack(pieces, 64)
    rows = packed.collect()
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    expected = Counter()
    for key, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        expected.update((key, k // 64, k, len(ids[k:k + 64]), ids[k:k + 64].tobytes()) for k in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in rows) == expected
    assert check_sequences(rows, 64) <= first_fit([r.length for r in rows], 64)


def fewest_sequences(lengths, capacity):
    """The true minimum, by trying every place of every piece."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def place(k, rooms):
        if len(rooms) >= best[0]:
            return
        if k == len(lengths):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[k]}:
            at = rooms.index(room)
            place(k + 1, rooms[:at] + [room - lengths[k]] + rooms[at + 1:])
        place(k + 1, rooms + [capacity - lengths[k]])

    place(0, [])
    return best[0]


def test_plans_are_near_the_minimum():
    draw = random.Random(4)
    extra = 0
    for _ in range(60):
        lengths = [draw.randint(1, 20) for _ in range(draw.randint(1, 9))]
        plan = packing.plan_sequences(Counter(lengths), 20)
        used = Counter({})
        for lengths_used, times in plan:
            assert sum(n * k for n, k in lengths_used.items()) <= 20
            used.update({n: k * times for n, k in lengths_used.items()})
        assert used == Counter(lengths)
        extra += sum(times for _, times in plan) - fewest_sequences(lengths, 20)
    assert extra <= 2


def first_fit(lengths, capacity):
    """Sequences when each piece, longest first, goes to the first one with room."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = next((k for k, room in enumerate(rooms) if room >= length), None)
        if at is None:
            rooms.append(capacity - length)
        else:
            rooms[at] -= length
    return len(rooms)


def test_pack_any_lengths(spark):
    draw = random.Random(6)
    lengths = [9] * 3000 + [draw.randint(1, 20) for _ in range(1500)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "row int, length bigint").selectExpr("row", "length", "'old' AS offset", "1 AS number")
    packed = packing.pack(pieces, 20)
    rows = packed.collect()
    assert packed.columns == ["row", "length", "number", "sequence_id", "offset"]
    assert sorted((r.row, r.length) for r in rows) == list(enumerate(lengths))
    assert check_sequences(rows, 20) <= 1.01 * first_fit(lengths, 20)
    assert packing.pack(pieces.limit(0), 20).count() == 0
    with pytest.raises(ValueError):
        packing.pack(pieces, 10)
