"""Text quality rules, applied as a short-circuit cascade.

Each rule is a condition under which a document is rejected.  The rules' running
time and rejection rate are estimated on a bounded random sample; the cascade
then tries the rules with the most rejections per second first, and a rejected
document never reaches the later, dearer ones.  The order changes the cost,
never the set of kept documents or the rule named as a reason.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.tables import any_columns, stored

#: Rows of the sample on which cost and selectivity are estimated.
SAMPLE_ROWS = 1000

_WORDS, _TEXT, _BITS = "_quality_words", "_quality_text", "_quality_bits"

#: Hashes of all 3-word windows, each followed by the window's position in the low bits, in order of the hash.
#: The last two hold fewer words and so equal no other.
_WINDOWS = f"""sort_array(transform({_WORDS}, (w, i) ->
    shiftleft(xxhash64(w, get({_WORDS}, i + 1), get({_WORDS}, i + 2)), {_BITS}) | i))"""


def _same_window(a: str, b: str) -> str:
    """SQL: two entries of the sorted windows hold the same three words (hashes first, then the words)."""
    place = "int({} & (shiftleft(1L, " + _BITS + ") - 1))"
    words = " AND ".join(f"get({_WORDS}, {place.format(a)} + {k}) = get({_WORDS}, {place.format(b)} + {k})" for k in range(3))
    return f"(shiftright({a} ^ {b}, {_BITS}) = 0L AND {words})"


#: Measures of one text as SQL over its words and the text itself.
MEASURES = {
    "n_words": f"bigint(size({_WORDS}))",
    "word_chars": f"bigint(length(array_join({_WORDS}, '')))",
    "n_symbols": f"bigint(size(split({_TEXT}, '[#*$%&|<>]')) - 1)",
    "n_dup_lines": f"""element_at(transform(array(filter(split({_TEXT}, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')),
        lines -> bigint(size(lines) - size(array_distinct(lines)))), 1)""",
    # transform over a one-element array names a value that the lambda uses more than once.
    "n_repeat_words": f"""CASE WHEN size({_WORDS}) < 4 THEN 0L ELSE element_at(transform(array({_WINDOWS}), s ->
        bigint(size(array_distinct(flatten(transform(
            filter(s, (x, k) -> {_same_window('x', 'get(s, k - 1)')} OR {_same_window('x', 'get(s, k + 1)')}),
            x -> transform(array(0, 1, 2), d -> d + int(x & (shiftleft(1L, {_BITS}) - 1))))))))), 1) END""",
}


@dataclass(frozen=True)
class Rule:
    """A document is rejected when ``fails`` holds: SQL in which {name} stands for a measure."""

    name: str
    fails: str


RULES = (
    Rule("few_words", "{n_words} < 50"),
    Rule("repeated_phrases", "100 * {n_repeat_words} > 50 * {n_words}"),
    Rule("symbols", "{n_symbols} > 0.1 * {n_words}"),
)


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    """Add the whole text (null: empty), its words, and the bits that number a word."""
    whole = F.coalesce(docs[text], F.lit(""))
    words = docs.withColumns({_TEXT: whole, _WORDS: F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")})
    # Naming the partition makes the column nondeterministic.  The optimizer then leaves a filter on the rules above it,
    # instead of copying the split into the rules' lambdas, where it would run once per word.
    return words.withColumn(_BITS, F.when(F.spark_partition_id() >= 0, F.length(F.bin(F.size(_WORDS)))).otherwise(1))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of MEASURES (replacing columns of these names)."""
    return _with_words(docs, text).withColumns({k: F.expr(v) for k, v in MEASURES.items()}).drop(_TEXT, _WORDS, _BITS)


def _condition(rule: Rule, measured: bool) -> str:
    return "(" + rule.fails.format(**({k: k for k in MEASURES} if measured else {k: f"({v})" for k, v in MEASURES.items()})) + ")"


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling rejections per second, as measured on about ``sample_rows`` random rows."""
    rows = docs.count()
    if not rows or len(rules) < 2:
        return list(rules)
    chosen = docs.select(docs[text].alias("text")).sample(min(1.0, sample_rows / rows), seed=7)
    sample = _with_words(stored(chosen, "quality_sample"), "text")
    gain = {}
    for rule in rules:
        trial = sample.select(F.count_if(F.expr(_condition(rule, measured=False))))
        trial.first()  # compiles the rule, which is no part of its cost
        began = time.perf_counter()
        rejected = trial.first()[0]
        gain[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_failed(rules: Sequence[Rule], measured: bool = False) -> Column:
    """Name of the first rule that rejects the document, or null; later rules are then not evaluated."""
    return F.expr("CASE " + " ".join(f"WHEN {_condition(r, measured)} THEN '{r.name}'" for r in rules) + " END")


@any_columns
def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", measures: bool = False) -> DataFrame:
    """``docs`` with ``rejected_by``: the first of ``rules`` that rejects the document, null for kept ones.

    With ``measures``, all measures are added too, which gives up the savings of
    the short circuit.  A null text counts as an empty one and so has no words;
    repeated rows are judged alike; all other columns pass through, except that
    ``rejected_by`` and the measures replace columns of the same names.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    order = cascade_order(docs, rules, text)
    judged = with_measures(docs, text) if measures else _with_words(docs, text)
    # The measured order differs from run to run; only documents that it rejects are judged again for a reason that doesn't.
    reason = F.when(first_failed(order, measures).isNotNull(), first_failed(rules, measures))
    return judged.withColumn("rejected_by", reason).drop(_TEXT, _WORDS, _BITS)


@any_columns
def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns as they came."""
    verdict = "_quality_rejected_by"
    order = cascade_order(docs, rules, text)
    return _with_words(docs, text).withColumn(verdict, first_failed(order)).where(F.col(verdict).isNull()).select(*(docs[c] for c in docs.columns))
