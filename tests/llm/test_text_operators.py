"""Operators that look at single texts, against plain Python over small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedpulse.llm import license_scan, personal_data, quality_rules, secret_scan, sharding
from feedpulse.llm.spans import regex_spans

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, _row int"


def table(spark, texts):
    """A documents table with extra columns whose names clash with results."""
    return spark.createDataFrame([(k, t, None, "s", None, "old", 7) for k, t in texts], DOCUMENTS)


# Made-up texts: nulls, empty, white space only, repeats, non-ASCII, very long.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a b c a b c a b c d"), (4, "a b c a b c a b c d"), (None, "É𝄞 # x\nÉ𝄞 # x\n\nno"),
       (6, "lorem ipsum dolor " * 30000), (7, " ".join(f"w{k}" for k in range(200)))]


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdicts(spark):
    docs = table(spark, ODD)
    judged = quality_rules.judge(docs, measures=True).collect()
    assert len(judged) == len(ODD)
    for row in judged:
        found = measures(row.text)
        assert tuple(row[k] for k in quality_rules.MEASURES) == found
        failed = {"few_words": found[0] < 50, "repeated_phrases": 2 * found[4] > found[0], "symbols": 10 * found[2] > found[0]}
        assert row.rejected_by == next((name for name, fails in failed.items() if fails), None)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [7]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_spans_are_places_of_matches(spark):
    pattern = r"[a-z]+[0-9]+"
    texts = ["a1 é𝄞b22", "", None, "none", "x9", "x9y8z7 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", regex_spans(F.col("t"), pattern).alias("s")).collect()
    for row in rows:
        assert [(s.start, s.end, s.match) for s in row.s] == [(*m.span(), m[0]) for m in re.finditer(pattern, row.t or "")]


def test_ledger_scans_each_text_once_per_rule_version(spark, tmp_path):
    # Invented credentials.
    docs = table(spark, [(1, "password = hunter2x"), (2, "password = hunter2x"), (3, "token: abc"), (None, None), (5, "AKIA" + "Z" * 16)])
    ledger, rules = str(tmp_path / "ledger"), secret_scan.RULES[:2]
    assert secret_scan.update_ledger(docs, ledger, rules) == 4
    assert secret_scan.update_ledger(docs, ledger, rules) == 0
    newer = (secret_scan.SecretRule("assign", rules[0].pattern, version=2, group=2, least=3), rules[1])
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs, ledger, newer).collect()}
    assert found == {1: [("assign", 0, 19)], 2: [("assign", 0, 19)], 3: [("assign", 0, 10)], None: [], 5: [("access", 0, 20)]}
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_known_personal_data():
    # Invented addresses and numbers.
    text = "é a.b@c.de, x@y 1.2.3.4 300.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112 +49 (30) 1234-567 +1 2"
    assert [(k, text[s:e]) for k, s, e in personal_data.known_spans(text)] == [
        ("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("phone", "+49 (30) 1234-567")]
    assert personal_data.known_spans("pay 4111 1111 1111 1111.") == [("card", 4, 23)]
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for made_up in ("a@b.c%d@e.f", "a@b.c-d@e.f", "@@a@b..c a@b.c.", "x" * 50000 + "@"):
        if len(made_up) < 100:
            assert list(personal_data.emails(made_up)) == [m.span() for m in pattern.finditer(made_up)]
        else:
            assert not list(personal_data.emails(made_up))


def test_context_words_may_be_long_and_far_off():
    # Made-up texts: a long word, a wide gap, both words far off, and a word glued to the instance.
    for before, context in ((f"call {'x' * 100} ", f"call {'x' * 80}"), ("one two" + " " * 90, "one two"), (f"Our{' ' * 99}id{' ' * 99}", "our id"),
                            ("a b c:", "b c:"), (" " * 200, ""), ("é" * 70 + " no ", "é" * 70 + " no")):
        text = before + "Q7-Z9 end"
        assert [m[3] for m in personal_data.mentions(text, [])] == ([context] if before != "a b c:" else ["a b"])


def test_contexts_discover_unseen_identifiers(spark):
    # Invented customers; the last identifier has no known form.
    texts = [(k, f"Please call customer contact {k}{k}@mail.example today") for k in range(10, 40)]
    docs = table(spark, [*texts, (99, "Please call customer contact Q7-Z9-K1 today"), (100, "in the year 1999"), (None, None)])
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == 33
    assert [(s.kind, s.start, s.end) for s in found[99].learned] == [("context", 29, 37)]
    assert not found[100].learned and not found[None].known and len(found[12].known) == 1


def test_well_supported_contexts_keep_many_unseen_identifiers(spark):
    # Invented identifiers: each context shares its unseen ones with the next context.
    groups = [("customer contact", "e", 400, True), ("customer contact", "n", 100, False), ("account number", "n", 100, False),
              ("account number", "m", 40, False), ("order by", "m", 40, False), ("order by", "k", 1, False),
              ("in the", "y", 300, False), ("in the", "e", 6, True)]
    edges = [(context, f"{name}{k}", seed) for context, name, size, seed in groups for k in range(size)]
    found = personal_data.confident_contexts(spark.createDataFrame(edges, "context string, instance string, seed boolean")).collect()
    assert sorted(r.context for r in found) == ["account number", "customer contact", "order by"]


def test_license_places_and_containment(spark):
    filler = "word " * 70
    texts = [(1, filler + "Under the\nMIT license. " + filler + "under the mit license"), (2, None), (3, ""), (None, "CC BY-NC 4.0"),
             (5, "mit the license under"), (6, "permission hereby granted free of charge to any person obtaining a copy of this software and documentation files")]
    found = {r.doc_id: r for r in license_scan.find_licenses(table(spark, texts)).collect()}
    assert sorted(p.word for p in found[1].places) == [70, 144]
    assert [p.label for p in found[None].places] == ["cc-by-nc"]
    assert not found[5].places and not found[5].matches and found[2].n_words == 0
    assert [m.label for m in found[6].matches] == ["mit"] and 0.8 <= found[6].matches[0].containment < 1


def published_jump(key, shards):
    key, shard, following = key % 2**64, -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 16, 17, 1000])
def test_jump_hash_is_the_published_one(spark, shards):
    rows = spark.range(-200, 200).select("id", sharding.jump_shard(F.col("id"), shards).alias("s")).collect()
    assert all(r.s == published_jump(r.id, shards) for r in rows)


def test_slots_are_gapless(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 5)
    docs = table(spark, [(None if k % 3 == 0 else k, str(k)) for k in range(300)])
    placed = sharding.assign_shards(docs, 4)
    assert placed.columns == [*(c for c in docs.columns if c != "shard"), "shard", "slot"]
    slots = {}
    for row in placed.collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert sum(map(len, slots.values())) == 300
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0
