"""Places of pattern matches in texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regex_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as array<struct<start, end, match>>, in code points, end exclusive.

    Splitting at the pattern gives the gaps between the matches, and the lengths
    of gaps and matches add up to the places.  The pattern must not match the
    empty string.  A null text has no matches.
    """
    whole = F.coalesce(text, F.lit(""))
    found = F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
    gaps = F.split(whole, pattern)

    def add(done: Column, piece: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(piece["gap"])
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + F.length(piece["match"])).alias("end"), piece["match"].alias("match"))))

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    pieces = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"))
    return F.when(F.regexp_like(whole, F.lit(pattern)), F.aggregate(pieces, none, add)).otherwise(none)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
