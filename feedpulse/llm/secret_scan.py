"""Secret scans over every version of every text, each distinct text scanned once per rule version.

Texts are addressed by their SHA-256.  A ledger table holds, for each address,
the rule versions that have scanned it and what they found.  A run scans only
the pairs of text and rule version that the ledger lacks, appends them, and joins
the findings back to all rows that carry the text.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedpulse.llm.spans import regex_spans
from feedpulse.llm.tables import any_columns
from feedpulse.session import run_dir


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern``; if ``group`` is given, only those whose group has ``least`` characters."""

    kind: str
    pattern: str
    version: int = 1
    group: int | None = None
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

SPANS = "array<struct<rule:string,kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules array<string>, spans {SPANS}"


def _found(text: Column, rule: SecretRule) -> Column:
    spans = regex_spans(text, rule.pattern)
    if rule.group is not None:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(spans, lambda s: F.struct(F.lit(rule.key).alias("rule"), F.lit(rule.kind).alias("kind"),
                                                 s["start"].alias("start"), s["end"].alias("end"))).cast(SPANS)


def _read_ledger(docs: DataFrame, ledger: str) -> DataFrame | None:
    try:
        return docs.sparkSession.read.schema(LEDGER).parquet(os.path.join(ledger, "run=*"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES, text: str = "text") -> int:
    """Scan what the ledger lacks of ``docs``, append it in one new folder, and return the number of texts scanned."""
    wanted = F.array(*(F.lit(r.key) for r in rules))
    texts = docs.select(F.coalesce(docs[text], F.lit("")).alias("text")).select(F.sha2("text", 256).alias("blob"), "text")
    known = _read_ledger(docs, ledger)
    if known is not None:
        done = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
        texts = (texts.join(done, "blob", "left").withColumn("rules", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
                 .where(F.size("rules") > 0))
    else:
        texts = texts.withColumn("rules", wanted)
    unseen = texts.groupBy("blob").agg(F.any_value("text").alias("text"), F.any_value("rules").alias("rules"))
    spans = F.flatten(F.array(*(F.when(F.array_contains("rules", r.key), _found(F.col("text"), r)).otherwise(F.array().cast(SPANS)) for r in rules)))
    path = os.path.join(ledger, f"run={uuid.uuid4().hex}")
    unseen.select("blob", "rules", spans.alias("spans")).write.parquet(path)
    return docs.sparkSession.read.parquet(path).count()


@any_columns
def find_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[SecretRule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: the findings of ``rules`` in the row's text by start, then by the rules' order.

    ``ledger`` is a shared folder kept between runs; without one, a fresh ledger
    is used.  Places are code points, end exclusive.  A null text counts as
    empty; rows with equal texts get equal findings; a column named secrets is
    replaced.
    """
    ledger = ledger or run_dir(docs.sparkSession, "secret_ledger")
    update_ledger(docs, ledger, rules, text)
    keys = [r.key for r in rules]
    order = F.array(*(F.lit(k) for k in keys))
    found = (_read_ledger(docs, ledger).select(F.col("blob").alias("_blob"), F.explode("spans").alias("s"))
             .where(F.col("s.rule").isin(keys)).groupBy("_blob")
             .agg(F.array_sort(F.collect_set(F.struct("s.start", F.array_position(order, F.col("s.rule")).alias("rank"), "s.end", "s.kind"))).alias("secrets")))
    own = [c for c in docs.columns if c != "secrets"]
    addressed = docs.select(*own, F.sha2(F.coalesce(docs[text], F.lit("")), 256).alias("_address"))
    return addressed.join(found, F.col("_address") == F.col("_blob"), "left").select(
        *own, F.coalesce(F.transform("secrets", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))),
                         F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("secrets"))
