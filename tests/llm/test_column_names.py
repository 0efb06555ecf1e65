"""Operators that pass columns through keep those whose names they use themselves."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from feedpulse import llm
from feedpulse.llm import decontamination, near_duplicates, quality_rules, secret_scan, sharding, source_mixing

INNER = sorted({n for f in Path(llm.__file__).parent.glob("*.py") for n in re.findall(r'"(_[a-z_]+)"', f.read_text())})
EXTRA = [*INNER, "a.b", "column 1", "cdf", "rank", "print", "blob", "count"]


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts, long enough for the quality rules and unlike each other.
    rows = [(k, " ".join(f"w{(k * 7919 + i * i * 31) % 9973}" for i in range(80)), "s", *(f"{name} {k}" for name in EXTRA)) for k in range(6)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *EXTRA])


@pytest.mark.parametrize("operator", [
    quality_rules.judge, quality_rules.keep_good, near_duplicates.keep_one_of_each, secret_scan.find_secrets, source_mixing.mix_sources,
    lambda d: sharding.assign_shards(d, 3), lambda d: decontamination.drop_contaminated(d, d.sparkSession.createDataFrame([(1, "x")], "item_id int, text string"))],
    ids=["judge", "keep_good", "keep_one_of_each", "find_secrets", "mix_sources", "assign_shards", "drop_contaminated"])
def test_values_stay(docs, operator):
    before = {tuple(r) for r in docs.collect()}
    result = operator(docs)
    assert result.columns[:len(docs.columns)] == docs.columns
    after = {tuple(r)[:len(docs.columns)] for r in result.collect()}
    assert after and after <= before and (operator is source_mixing.mix_sources or after == before)


def test_key_and_text_may_have_such_names_too(docs):
    renamed = docs.select("doc_id", "text").toDF("_row", "_text")
    kept = near_duplicates.keep_one_of_each(renamed, key="_row", text="_text")
    assert kept.columns == ["_row", "_text"] and kept.count() == 6
