"""Repeated passages in small made-up texts, each built so that the expected result is known."""

from __future__ import annotations

import random

import numpy as np

from feedpulse.llm import line_dedup

COLUMNS = "doc_id bigint, text string, removed string, id int, key string, row int, chunk int, place int"


def table(spark, texts):
    """Documents with extra columns whose names clash with results and inner names."""
    return spark.createDataFrame([(k, t, "old", 1, "k", 2, 3, 4) for k, t in texts], COLUMNS)


def prose(draw, count, breaks=0.1):
    """Random words that no other text holds, with line breaks here and there."""
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzäß", k=draw.randint(2, 9))) for _ in range(count)]
    return "".join(w + ("\n" if draw.random() < breaks else " ") for w in words).strip()


def cleaned(spark, texts):
    rows = line_dedup.remove_repeated_passages(table(spark, texts)).collect()
    assert len(rows) == len(texts) and all((r.id, r.key, r.row, r.chunk, r.place) == (1, "k", 2, 3, 4) for r in rows)
    return rows


def test_shared_passages_of_any_length_and_place(spark):
    draw = random.Random(9)
    shared = [prose(draw, n) for n in (51, 60, 90, 300, 2000)]
    texts, expected = [(0, "\n".join(shared))], {0: "\n".join(shared)}
    for k in range(1, 60):
        own, passage = [prose(draw, draw.randint(1, 80)) for _ in range(2)], draw.choice(shared)
        short = " ".join(draw.choice(shared).split(" ")[:4])
        texts.append((k, f"{own[0]} {passage} {own[1]} {short}"))
        expected[k] = f"{own[0]} {own[1]} {short}".split()
    for row in cleaned(spark, texts):
        assert row.text == expected[0] if row.doc_id == 0 else row.text.split() == expected[row.doc_id]
        assert row.removed == (row.doc_id > 0)


def test_only_equal_characters_are_copies(spark):
    draw = random.Random(3)
    words = prose(draw, 120, 0).split()
    texts = [(1, "    ".join(words)), (2, "\t".join(words)), (3, " ".join(words).upper()), (4, "x " + "\t".join(words))]
    found = {r.doc_id: r.text for r in cleaned(spark, texts)}
    assert found == dict(texts[:3]) | {4: "x"}


def test_odd_rows(spark):
    draw = random.Random(4)
    text, endless = prose(draw, 400), "".join(draw.choices("0123456789abcdef", k=5000))
    texts = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, ""), (5, " \n"), (6, f"a {endless}"), (7, f"b {endless}"),
             (8, "over and " * 20000), (9, "over and " * 20000), (10, "市場の話" * 80), (11, f"own {text}\n{text}")]
    rows = cleaned(spark, texts)
    found = {r.doc_id: r for r in rows}
    assert [r.text for r in rows if r.doc_id == 1] == [text, text]
    assert found[2].text == found[None].text == "" and found[3].text is None and (found[4].text, found[5].text) == ("", " \n")
    assert found[6].text == texts[7][1] and found[7].text == "b"
    assert 200 <= len(found[8].text) < 500 and found[9].text == "" and found[10].text.startswith("市場の話市場の話") and found[11].text == "own"
    assert cleaned(spark, []) == []


def test_twice_in_one_text(spark):
    draw = random.Random(5)
    passage, own = prose(draw, 80), [prose(draw, 30) for _ in range(3)]
    row, = cleaned(spark, [(1, f"{own[0]}\n{passage}\n{own[1]}\n{passage}\n{own[2]}")])
    assert row.text == f"{own[0]}\n{passage}\n{own[1]}\n{own[2]}" and row.removed == 1


def test_texts_move_once(spark):
    draw = random.Random(6)
    passage = prose(draw, 80, 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = line_dedup.remove_repeated_passages(table(spark, [(1, f"one {passage}"), (2, f"two {passage}")]))
        assert {r.doc_id: r.text for r in found.collect()} == {1: f"one {passage}", 2: "two"}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ReusedExchange" in plan.split("Initial Plan")[0]


def test_overlapping_parts_of_a_text_are_read_once(spark):
    draw = random.Random(7)
    words = prose(draw, 900, 0).split()
    # A made-up near copy: a word more after every 150 shifts all that follows.
    near = " ".join(w + " new" * (k % 150 == 149) for k, w in enumerate(words))
    (starts, hashes), (own, copied) = (line_dedup.chunks(t) for t in (" ".join(words), near))
    first = {h: s for h, s in zip(hashes.tolist(), starts.tolist())}
    common = [(s, first[h]) for s, h in zip(own.tolist(), copied.tolist()) if h in first]
    bounds, counts = np.append(own, len(near)), bytes([9] * len(own))
    places = [np.array(c) for c in zip(*common)]
    found = line_dedup._passages_of(bounds, counts, np.array([]), places[0], np.full(len(common), 5), places[1])
    assert len(found) == 1 and len(found[0][3]) == 3 * 6
