"""Typed loading of export responses on made-up lines covering each malformation."""

import datetime as dt

from feedpulse.sources.schemas import TSV_EXTRACTS
from feedpulse.sources.tsv import parse_extracts

HEADER = "time\tuser_id\tpost_id\taction\tgender\tage\tcountry\tos\tsource\texp_group"
REORDERED = "os\tsource\texp_group\tcountry\tage\tgender\taction\tpost_id\tuser_id\ttime"


def _lines(spark, rows):
    return spark.createDataFrame(rows, TSV_EXTRACTS)


def test_each_malformation_is_quarantined_with_its_reason(spark):
    # Made-up export lines for the test.
    rows = [
        (1, 1, HEADER),
        (1, 2, "2025-03-01 10:00:00\t7\t100\tview\t1\t30\tRussia\tiOS\tads\t2"),
        (1, 3, "2025-03-01 10:00:01\t7\t100\tlike\t1\t30\tRussia\tiOS\tads\t2\r"),
        (1, 4, "0000-00-00 00:00:00\t7\t100\tview\t1\t30\tRussia\tiOS\tads\t2"),
        (1, 5, "2025-03-01 10:00:02\t7\t100\tview\t1\t30\tRussia\tiOS\tads"),
        (1, 6, "2025-03-01 10:00:03\t7\t100\tview\t1\t30\tRussia\tiOS\tads\t2\textra"),
        (1, 7, "2025-03-01 10:00:04\tabc\t100\tview\t1\t30\tRussia\tiOS\tads\t2"),
        (1, 8, "2025-03-01 10:00:05\t7\t100\tview\t1\t\tRussia\tiOS\tads\t2"),
        (1, 9, "2025-03-01 10:00:06\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N"),
        (1, 10, "2025-02-30 10:00:00\t7\t100\tview\t1\t30\tRussia\tiOS\tads\t2"),
        (1, 11, "2025-03-01 10:00:07\t99999999999\t100\tview\t1\t30\tRussia\tiOS\tads\t99999999999"),
        (1, 12, ""),
        (1, 2, "2025-03-01 10:00:00\t7\t100\tview\t1\t30\tRussia\tiOS\tads\t2"),
        (2, 1, REORDERED),
        (2, 2, "Android\torganic\t3\t" + "x" * 5000 + "\t41\t0\tshare\t55\t8\t2025-03-02 23:59:59"),
        (3, 5, HEADER.replace("time", "when")),
    ]
    good, bad = parse_extracts(_lines(spark, rows))
    got = {(r.extract_id, r.line_no): r for r in good.collect()}
    reasons = {(r.extract_id, r.line_no): r.reason for r in bad.collect()}
    assert sorted(got) == [(1, 2), (1, 3), (1, 9), (2, 2)]
    assert reasons[(1, 11)] == "bad_exp_group" and reasons[(3, 5)] == "no_header"
    assert got[(1, 2)].time == dt.datetime(2025, 3, 1, 10, 0, 0) and got[(1, 3)].exp_group == 2
    assert got[(1, 9)].user_id is None and got[(1, 9)].action is None
    assert got[(2, 2)].user_id == 8 and got[(2, 2)].age == 41 and len(got[(2, 2)].country) == 5000
    assert got[(2, 2)].time == dt.datetime(2025, 3, 2, 23, 59, 59) and got[(2, 2)].action == "share"
    assert reasons[(1, 4)] == "bad_time" and reasons[(1, 10)] == "bad_time"
    assert reasons[(1, 5)] == "field_count" and reasons[(1, 6)] == "field_count"
    assert reasons[(1, 7)] == "bad_user_id" and reasons[(1, 8)] == "bad_age"
    assert (1, 12) not in reasons and (1, 12) not in got
    assert sum(1 for k in got if k == (1, 2)) == 1 and good.count() == len(got)


def test_out_of_range_integers_are_rejected(spark):
    rows = [(1, 1, HEADER), (1, 2, "2025-03-01 10:00:07\t7\t100\tview\t1\t30\tRussia\tiOS\tads\t99999999999")]
    good, bad = parse_extracts(_lines(spark, rows))
    assert good.count() == 0 and [r.reason for r in bad.collect()] == ["bad_exp_group"]


def test_lines_without_a_header_are_quarantined(spark):
    rows = [(4, 2, "2025-03-01 10:00:00\t7\t100\tview\t1\t30\tRussia\tiOS\tads\t2")]
    good, bad = parse_extracts(_lines(spark, rows))
    assert good.count() == 0 and [r.reason for r in bad.collect()] == ["no_header"]
