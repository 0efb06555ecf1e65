"""Personal data: fixed patterns, and contexts learned from what they find.

E-mail addresses, IP addresses, payment cards and phone numbers found by their
form are the seeds.  The two words before a seed are a lexical pattern.  Spark
scores the graph of patterns and instances in rounds, until no pattern is added: a
pattern's confidence is the share of its instances that are trusted, an instance is
as good as its best pattern, and the more trusted instances a pattern has, the more
unknown ones it may have as well.  Accepted patterns then mark identifiers of unknown form, such
as customer numbers, wherever they stand in the same context.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs so many different trusted instances, and with no more than these such a share of all its instances.
LEAST_SUPPORT = 5
LEAST_CONFIDENCE = 0.9
#: The least confidence times logarithm of the support: with more support, a smaller share is enough.
LEAST_SCORE = LEAST_CONFIDENCE * math.log2(LEAST_SUPPORT)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts; the lookbehind keeps long runs from being tried at every digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Words that hold a digit: the possible instances.
_CANDIDATE = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
_WORD = re.compile(r"\S+")
#: Of a context word longer than this, its last characters stand for it.
LONGEST_WORD = 80


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed kinds, in the order of KINDS, then by start."""
    spans = [("email", *s) for s in emails(text)]
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def mentions(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str, bool]]:
    """Seeds and other words with digits: start, end, instance, context, whether it is a seed."""
    words: list[tuple[int, int]] = []

    def context(start: int) -> str:
        near = text[max(0, start - LONGEST_WORD):start].lower().split()
        if len(near) > 2 or start <= LONGEST_WORD:
            return " ".join(near[-2:])
        # Long words or wide gaps: look the words up, however far off they are.
        if not words:
            words.extend(m.span() for m in _WORD.finditer(text))
        last = bisect_left(words, (start,))
        return " ".join(text[max(s, min(e, start) - LONGEST_WORD):min(e, start)].lower() for s, e in words[max(0, last - 2):last])

    taken = sorted((s, e) for _, s, e in known)
    found = [(s, e, text[s:e], context(s), True) for s, e in taken]
    at = 0
    for m in _CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            found.append((*m.span(), m[0], context(m.start()), False))
    return found


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        known = [known_spans(t or "") for t in batch["_text"]]
        yield batch.drop(columns="_text").assign(
            _known=[[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in known],
            _mentions=[[dict(zip(("start", "end", "instance", "context", "seed"), m, strict=True)) for m in mentions(t or "", spans)]
                       for t, spans in zip(batch["_text"], known, strict=True)])


def confident_contexts(edges: DataFrame) -> DataFrame:
    """Contexts of high confidence from the graph of (context, instance, seed), each edge once.

    A context keeps the confidence with which it was accepted, so that it does not
    raise its own through the instances it adds.
    """
    edges = stored(edges, "context_graph")
    trusted = edges.select("context", "instance", F.col("seed").cast("double").alias("score"))
    good = None
    while True:
        scored = trusted.groupBy("context").agg(F.avg("score").alias("confidence"), F.sum("score").alias("support"))
        added = scored.where((F.col("support") >= LEAST_SUPPORT) & (F.col("confidence") * F.log2("support") >= LEAST_SCORE - 1e-9)).select("context", "confidence")
        added = stored(added if good is None else added.join(good, "context", "left_anti"), "contexts")
        good, done = added if good is None else good.union(added), added.isEmpty()
        if done:
            return good
        gained = stored(edges.join(good, "context").groupBy("instance").agg(F.max("confidence").alias("gained")), "trusted_instances")
        trusted = edges.join(gained, "instance", "left").select(
            "context", "instance", F.greatest(F.col("seed").cast("double"), F.coalesce("gained", F.lit(0.0))).alias("score"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: the key, ``known`` spans by form, and ``learned`` spans by context.

    Spans are code points, end exclusive.  A null text has none; each repeated
    row, and each row without a key, comes out once with its own spans.
    """
    kind = dict(docs.dtypes)[key]
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), docs[key].alias("_key"), docs[text].alias("_text"))
    found = stored(rows.mapInPandas(_extract, f"""_row bigint, _key {kind}, _known array<struct<kind:string,start:int,end:int>>,
        _mentions array<struct<start:int,end:int,instance:string,context:string,seed:boolean>>"""), "personal_data")
    mention = found.select("_row", F.explode("_mentions").alias("m")).select("_row", "m.*").where("context != ''")
    edges = mention.groupBy("context", "instance").agg(F.max("seed").alias("seed"))
    learned = (mention.where("NOT seed").join(confident_contexts(edges), "context").groupBy("_row")
               .agg(F.array_sort(F.collect_list(F.struct(F.lit("context").alias("kind"), "start", "end"))).alias("learned")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.join(learned, "_row", "left").select(F.col("_key").alias(key), F.col("_known").alias("known"), F.coalesce("learned", none).alias("learned"))
