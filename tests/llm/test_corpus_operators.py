"""Operators that compare or count across the corpus, over small made-up corpora."""

from __future__ import annotations

import math
import random
import re
from itertools import product

import numpy as np

from feedpulse.llm import decontamination, language_model, line_dedup, near_duplicates, source_mixing
from feedpulse.llm.components import connected_components
from feedpulse.llm.hidden_markov import expected_counts, initial_model, log_likelihoods, updated_model
from feedpulse.llm.simhash import simhash
from tests.llm.test_text_operators import table


def prose(seed, words):
    made_up = random.Random(seed)
    return " ".join(f"w{made_up.randrange(3000)}" for _ in range(words))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(5, 5)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 120)}}


def test_near_duplicate_components_equal_brute_force(spark):
    base = prose(1, 400)
    texts = [(k, re.sub(r"w\d+$", f"x{k}", base) if k % 2 else prose(k, 60)) for k in range(1, 60)]
    texts += [(200, base), (201, base), (201, base), (300, None), (301, ""), (None, base)]
    prints = [(k, simhash(t)) for k, t in texts]
    group = list(range(len(prints)))
    for i, j in product(range(len(prints)), repeat=2):
        if (prints[i][1] ^ prints[j][1]).bit_count() <= 3 and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((k for (k, _), h in zip(prints, group, strict=True) if h == g and k is not None), default=None) for g in group}
    docs = table(spark, texts)
    found = near_duplicates.fingerprint_documents(docs).collect()
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(((r.doc_id, r.component_id) for r in found), key=key) == sorted(((k, smallest[g]) for (k, _), g in zip(prints, group, strict=True)), key=key)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_index_keys_meet_every_pair_with_five_shared_bytes():
    for shared in product((False, True), repeat=8):
        assert sum(shared) < 5 or any(all(shared[p] for p in k) for k in near_duplicates.INDEX_POSITIONS)


def test_contamination_equals_brute_force(spark):
    items = [(1, prose(7, 40)), (2, "Only Five short words here"), (3, None), (4, "..."), (1, prose(7, 40))]
    passage = items[0][1].split()
    texts = [(1, prose(8, 100) + " " + " ".join(passage[3:16]) + ". " + prose(9, 50)), (2, " ".join(passage[3:15])), (3, None), (4, ""),
             (5, prose(3, 30) + " only, FIVE short\nwords here"), (5, " ".join(passage)), (None, prose(5, 500) + " " + " ".join(passage[:13]))]
    windows = {}
    for item, text in items:
        words = re.findall(r"[0-9a-z]+", (text or "").lower())
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(item))

    def brute(text):
        words, hit, found = re.findall(r"[0-9a-z]+", (text or "").lower()), set(), set()
        for size in (5, 13):
            for k in range(len(words) - size + 1):
                if item := windows.get(tuple(words[k:k + size])):
                    hit, found = hit | set(range(k, k + size)), found | item
        return len(words), len(hit), sorted(found), 0 < len(hit) and 20 * len(hit) >= len(words)

    docs, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.find_contamination(docs, benchmark).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows), key=key) == sorted(((k, *brute(t)) for k, t in texts), key=key)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not brute(t)[3] for _, t in texts)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_repeated_passages_go_and_first_copies_stay(spark):
    passage = "\n".join(prose(k, 45) for k in (50, 51))
    texts = [(3, f"own three\n{passage}\nend three"), (1, f"own one\n{passage}\nend"), (2, f"own two\n{passage}\nend"), (4, None), (5, ""), (None, passage), (6, "own one")]
    cleaned = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert len(cleaned) == 7 and cleaned[4].text is None and cleaned[6].text == "own one"
    assert sum(passage in (r.text or "") for r in cleaned.values()) == 1
    assert cleaned[2].text == "own two\nend" and cleaned[3].text == "own three\nend three"


def test_passages_inside_lines_and_of_short_lines_go_whole(spark):
    inside, lines = prose(60, 51), "\n".join(prose(k, 9) for k in range(70, 76))
    texts = [(1, f"{prose(61, 30)} {inside} {prose(62, 40)}\n{lines}"), (2, f"{prose(63, 9)} {inside} {prose(64, 80)}"), (3, f"{prose(65, 20)}\n{lines}\n{prose(66, 20)}"),
             (4, " ".join(inside.split()[:20])), (5, "again and " * 200)]
    cleaned = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert cleaned[1].text == texts[0][1] and cleaned[4].text == texts[3][1]
    assert cleaned[2].text == f"{prose(63, 9)} {prose(64, 80)}" and cleaned[2].removed == 1
    assert cleaned[3].text == f"{prose(65, 20)}\n{prose(66, 20)}"
    assert cleaned[5].text.startswith("again and again and")


def test_mixing_reaches_target_weights(spark):
    docs = table(spark, [(k, "t") for k in range(4000)]).selectExpr("doc_id", "text", "CASE WHEN doc_id < 3000 THEN 'a' WHEN doc_id < 3900 THEN 'b' END source", "'x' copy")
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"a", None}
    assert abs(counts["a"] - 2000) < 5 * 2000**0.5 and abs(counts[None] - 2000) < 5 * 2000**0.5
    again = source_mixing.mix_sources(docs.repartition(3), weights)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_rows_that_share_a_key_are_drawn_apart(spark):
    docs = table(spark, [(None, f"t{k}") for k in range(1000)] + [(7, "same")] * 1000)
    mixed = source_mixing.mix_sources(docs, rows=1000)
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(abs(counts.get(k, 0) - 500) < 5 * 500**0.5 for k in (None, 7))
    assert mixed.columns == [*docs.columns, "copy"]


def test_hidden_markov_likelihoods_are_exact_and_training_raises_them():
    random_ = np.random.default_rng(1)
    model = initial_model(np.array([5.0, 3.0, 2.0]), 2)
    sequences = [random_.integers(0, 3, n) for n in (1, 4, 6, 2)]
    for sequence, log in zip(sequences, log_likelihoods(model, sequences), strict=True):
        total = sum(model.start[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:]))
                    * math.prod(model.emit[x, s] for x, s in zip(sequence, path)) for path in product(range(2), repeat=len(sequence)))
        assert math.isclose(log, math.log(total), rel_tol=1e-9)
    alternating = [np.arange(n) % 2 for n in (50, 31, 80)]
    model, counts, before = initial_model(np.array([80.0, 81.0]), 2), np.array([80.0, 81.0]), -math.inf
    for _ in range(40):
        model = updated_model(*expected_counts(model, alternating), counts)
        now = log_likelihoods(model, alternating).sum()
        assert now > before - 0.5
        before = now
    assert now > 0.5 * 161 * math.log(0.5)


def test_default_training_gains_on_held_out_ordered_text(spark):
    # Made-up texts whose words take turns from four classes.
    made_up = random.Random(3)
    texts = [(k, " ".join(f"{'abcd'[(k + at) % 4]}{made_up.randrange(100)}" for at in range(200))) for k in range(300)]
    rows = [r for r in language_model.score_texts(table(spark, texts)).collect() if r.held_out]
    assert sum(r.score - r.unigram_score for r in rows) / sum(r.n_tokens for r in rows) > 0.4


def test_text_scores_on_odd_rows(spark):
    texts = [(k, prose(k, 30)) for k in range(40)] + [(50, None), (50, ""), (None, "unseen words")]
    for frequent in (20, 50_000):
        rows = language_model.score_texts(table(spark, texts), frequent=frequent).collect()
        assert len(rows) == len(texts) and all(r.score < 0 and r.unigram_score < 0 for r in rows)
        assert {r.n_tokens for r in rows if r.doc_id == 50} == {1}
    assert language_model.score_texts(table(spark, texts).limit(0)).count() == 0
