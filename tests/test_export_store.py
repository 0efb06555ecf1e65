"""The export store: what a load reads, re-deliveries, and loads that stop half-way."""

from __future__ import annotations

from pathlib import Path

import pytest

from feedpulse.plans import ingest_jobs
from feedpulse.sources.schemas import TSV_EXTRACTS

FIELDS = "time user_id post_id action gender age country os source exp_group".split()


def responses(spark, folder, *pairs):
    """Made-up export responses: (id, day of March 2025), three good lines and a bad one each."""
    rows = []
    for extract, day in pairs:
        good = [f"2025-03-{day:02d} 10:00:0{k}\t{k}\t1\tview\t0\t30\tX\tiOS\tads\t1" for k in range(3)]
        rows += [(extract, n + 1, line) for n, line in enumerate(["\t".join(FIELDS), *good, "bad"])]
    spark.createDataFrame(rows, TSV_EXTRACTS).write.parquet(str(folder / "tsv_extracts.parquet"))
    return str(folder)


def lines(df):
    return sorted((r.extract_id, r.line_no) for r in df.collect())


def test_a_load_reads_only_what_its_responses_touch(spark, tmp_path):
    target = tmp_path / "store"
    first = responses(spark, tmp_path / "a", (1, 1), (2, 2))
    ingest_jobs.tsv_extract_load(spark, first, str(target))
    # Unreadable files show that later loads leave the first day alone.
    files = list(target.glob("feed_actions/event_date=2025-03-01/*.parquet"))
    for file in files:
        file.with_name(f".{file.name}.crc").unlink()
        file.write_bytes(b"unreadable")
    second = responses(spark, tmp_path / "b", (2, 2), (3, 3))
    ingest_jobs.tsv_extract_load(spark, second, str(target))
    later = spark.read.schema("extract_id bigint, line_no int, event_date date").parquet(str(target / "feed_actions")).where("event_date > '2025-03-01'")
    assert files and lines(later) == [(e, n) for e in (2, 3) for n in (2, 3, 4)]
    assert lines(spark.read.parquet(str(target / "quarantine"))) == [(1, 5), (2, 5), (3, 5)]


@pytest.mark.parametrize("stopped_at", [1, 2])
def test_a_stopped_load_is_completed(spark, tmp_path, monkeypatch, stopped_at):
    root, target, append, calls = responses(spark, tmp_path / "in", (1, 1), (1001, 2)), str(tmp_path / "store"), ingest_jobs._append_new, []

    def stops(rows, *rest):
        calls.append(rest)
        if len(calls) == stopped_at:
            append(rows.where("extract_id = 1"), *rest)
            raise InterruptedError
        return append(rows, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(ingest_jobs, "_append_new", stops)
        with pytest.raises(InterruptedError):
            ingest_jobs.tsv_extract_load(spark, root, target)
    for _ in range(2):
        assert lines(ingest_jobs.tsv_extract_load(spark, root, target)) == [(e, n) for e in (1, 1001) for n in (2, 3, 4)]
    assert lines(spark.read.parquet(str(Path(target) / "quarantine"))) == [(1, 5), (1001, 5)]


def test_no_responses(spark, tmp_path):
    root = responses(spark, tmp_path / "in", (1, 1))
    load = ingest_jobs.load_extracts(spark, root)
    empty = ingest_jobs.ExtractLoad(load.rows.limit(0), load.quarantine.limit(0))
    assert empty.append_to(str(tmp_path / "store")).count() == 0
