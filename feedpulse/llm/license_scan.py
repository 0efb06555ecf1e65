"""License notices in texts, found by an exact set-similarity join.

Texts are cut into overlapping blocks of words, and a block matches a template when
it holds at least THRESHOLD of the template's different words.  All words are put
in one global order, rarest first.  A block that reaches the threshold must hold
one of the template's first few words in that order (prefix filter), must have
enough template words at all (length filter), and enough must be left where the two
meet (positional filter).  Only the pairs that pass are compared in full.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tables import stored

THRESHOLD = 0.8
#: Blocks of BLOCK words start every STEP words, so any passage of up to BLOCK - STEP words lies whole in a block.
BLOCK, STEP = 64, 32

#: Phrases whose words must stand consecutively, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening words of common license notices, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache-2",
    "licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution license": "cc-by",
}

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased words: digits, letters and all non-ASCII characters.

    The Kelvin sign is the only other character that lower() turns into an ASCII
    letter; it is replaced by a letter that stays outside ASCII.
    """
    folded = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å")))
    return F.array_remove(F.split(folded, _BREAKS), "")


def _literal(values: list[str]) -> Column:
    return F.array(*(F.lit(v) for v in values)).cast("array<string>")


def global_order(docs: DataFrame, vocabulary: list[str], text: str = "text") -> list[str]:
    """The templates' words by the number of documents that hold them, rarest first (at most one row per template word)."""
    found = docs.select(F.explode(F.array_intersect(words(docs[text]), _literal(vocabulary))).alias("word"))
    count = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (count.get(w, 0), w))


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: the key, n_words, ``places`` of phrases and ``matches`` of templates.

    ``places`` has label and word (from 0) of every place where a phrase's words
    stand consecutively; ``matches`` has label, first word of the block and
    containment of every block that reaches the threshold; of phrases only those
    that stand there word by word.  Null and wordless
    texts have neither; repeated rows come out once each.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    templates = [(t.split(), label, t in phrases) for t, label in {**notices, **phrases}.items()]
    if any(len(t) > BLOCK - STEP or re.search(r"[^0-9a-z\x80-\U0010ffff ]", " ".join(t)) for t, _, _ in templates):
        raise ValueError(f"templates are lower-cased words, at most {BLOCK - STEP}")
    order = global_order(docs, sorted({w for t, _, _ in templates for w in t}), text)
    rank = {w: k for k, w in enumerate(order)}
    rows = []
    for number, (template, label, is_phrase) in enumerate(templates):
        tokens = sorted(set(template), key=rank.get)
        required = math.ceil(threshold * len(tokens) - 1e-9)
        rows += [(number, label, template if is_phrase else None, tokens, required, place, token)
                 for place, token in enumerate(tokens[:len(tokens) - required + 1])]
    # As large as the templates given, so the planner broadcasts it while they are few.
    prefixes = docs.sparkSession.createDataFrame(
        rows, "template int, label string, phrase array<string>, tokens array<string>, required int, place int, token string")
    rare, least = _literal(sorted({r[-1] for r in rows})), min(r[4] for r in rows)

    split = docs.select(docs[key].alias("_key"), words(docs[text]).alias("words"))
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STEP)),
                         lambda at: F.struct(at.alias("start"), F.slice("words", at + 1, F.lit(BLOCK)).alias("words")))
    scanned = stored(split.select(
        F.monotonically_increasing_id().alias("_row"), "_key", F.size("words").cast("bigint").alias("n_words"),
        F.when(F.arrays_overlap("words", rare), F.filter(blocks, lambda b: F.arrays_overlap(b["words"], rare))).alias("blocks")), "license_blocks")

    block = scanned.select("_row", F.explode("blocks").alias("b")).select(
        "_row", "b.start", F.col("b.words").alias("block"), F.array_intersect(_literal(order), F.col("b.words")).alias("held"))
    entries = block.where(F.size("held") >= least).select("*", F.posexplode(F.slice("held", F.lit(1), F.size("held") - least + 1)).alias("at", "token"))
    most = F.least("at", "place") + 1 + F.least(F.size("held") - F.col("at"), F.size("tokens") - F.col("place")) - 1
    overlap = F.size(F.array_intersect("held", "tokens"))
    matched = entries.join(prefixes, "token").where((F.size("held") >= F.col("required")) & (most >= F.col("required")) & (overlap >= F.col("required")))
    width = F.size("phrase")
    # A place in the first STEP words of a block belongs to this block alone.
    places = F.filter(F.sequence(F.lit(0), F.least(F.size("block") - width, F.lit(STEP - 1))), lambda k: F.slice("block", k + 1, width) == F.col("phrase"))
    found = matched.select("_row", "start", "template", "label", (overlap / F.size("tokens")).alias("containment"),
                           F.when(F.col("phrase").isNotNull(), F.when(F.size("block") >= width, places).otherwise(F.array().cast("array<int>"))).alias("places")).where("places IS NULL OR size(places) > 0").distinct()
    grouped = found.groupBy("_row").agg(
        F.flatten(F.collect_list(F.transform("places", lambda p: F.struct(F.col("label").alias("label"), (F.col("start") + p).cast("bigint").alias("word"))))).alias("places"),
        F.array_sort(F.collect_set(F.struct("label", F.col("start").cast("bigint").alias("word"), "containment"))).alias("matches"))
    return scanned.select("_row", "_key", "n_words").join(grouped, "_row", "left").select(
        F.col("_key").alias(key), "n_words", F.coalesce("places", F.array().cast("array<struct<label:string,word:bigint>>")).alias("places"),
        F.coalesce("matches", F.array().cast("array<struct<label:string,word:bigint,containment:double>>")).alias("matches"))
