"""Typed loading of raw tab-separated export responses.

Each response (``extract_id``) starts with a header line naming the fields in
the order that response uses.  Lines are split and mapped by header position
with built-in array functions; no Python runs per line.  Re-delivered
responses load once, empty lines are skipped and every malformed line is kept
in a quarantine table with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.sources.schemas import FEED_ACTIONS, FEED_FIELDS

NULL_MARK = r"\N"
_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
_INT_PATTERN = r"^-?[0-9]+\z"
_INT_FIELDS = {"user_id": "long", "post_id": "long", "gender": "int", "age": "int", "exp_group": "int"}
_STRING_FIELDS = ("action", "country", "os", "source")


def _drop_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))


def _parse_time(raw: Column) -> Column:
    parts = [F.regexp_extract(raw, _TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    well_formed = raw.rlike(_TIME_PATTERN)
    stamp = F.try_make_timestamp(*parts[:5], parts[5].cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(well_formed, stamp)


def _parse_int(raw: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok): '\\N' is NULL and ok; a decimal integer in range is ok."""
    is_null = raw == F.lit(NULL_MARK)
    value = F.when(raw.rlike(_INT_PATTERN), raw.try_cast(kind))
    ok = is_null | value.isNotNull()
    return F.when(~is_null, value), ok


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every data line once: extract_id, line_no, the ten feed fields typed as in the feed log, line and reason.

    A malformed line has the first reason that applies and no fields, any other no line and no reason.
    """
    # Re-delivered responses repeat whole lines under the same (extract_id, line_no),
    # so a hash-aggregated distinct over the three columns loads each line once.
    unique = lines.select("extract_id", "line_no", "line").distinct()
    text = unique.select("extract_id", "line_no", "line", _drop_trailing_cr(F.col("line")).alias("_text"))
    headers = (text.where(F.col("line_no") == 1)
               .select("extract_id", F.split("_text", "\t", -1).alias("_header")))
    data = text.where((F.col("line_no") > 1) & (F.col("_text") != ""))
    joined = data.join(headers, "extract_id", "left").withColumn("_fields", F.split("_text", "\t", -1))

    time_val = _parse_time(_field("time"))
    typed = {"time": time_val}
    checks = [
        (F.col("_header").isNull(), "no_header"),
        (F.size("_fields") != F.size("_header"), "field_count"),
    ]
    for name in FEED_FIELDS:
        checks.append((F.array_position(F.col("_header"), F.lit(name)) == 0, f"missing_{name}"))
    checks.append((time_val.isNull(), "bad_time"))
    for name, kind in _INT_FIELDS.items():
        value, ok = _parse_int(_field(name), kind)
        typed[name] = value
        checks.append((~ok, f"bad_{name}"))
    for name in _STRING_FIELDS:
        raw = _field(name)
        typed[name] = F.when(raw != F.lit(NULL_MARK), raw)

    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    staged = joined.withColumn("_reason", reason)

    types = {f.name: f.dataType for f in FEED_ACTIONS.fields}
    good = F.col("_reason").isNull()
    return staged.select("extract_id", "line_no", *[F.when(good, typed[n]).cast(types[n]).alias(n) for n in FEED_FIELDS],
                         F.when(~good, F.col("line")).alias("line"), F.col("_reason").alias("reason"))


def split_typed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`typed_lines` as (typed rows, quarantined lines with their reason)."""
    return (parsed.where("reason IS NULL").select("extract_id", "line_no", *FEED_FIELDS),
            parsed.where("reason IS NOT NULL").select("extract_id", "line_no", "line", "reason"))


def parse_extracts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (typed rows, quarantined lines)."""
    return split_typed(typed_lines(lines))
