"""Hand-derived results for the dwell, number, ad, text and report logs."""

from __future__ import annotations

import hashlib
import json

import pytest

from loglens.plans import ads, dwell, numbers, reports, words
from loglens.sources.dwell import parse_dwell, quarantine_dwell
from tests.helpers import line_table, rows


# The dwell, number, ad and text lines below are made up for the tests.


def test_needle_filter_runs_before_parsing(spark):
    lines = line_table(spark, ["ann,female,120", "bea,female,121", "cal,male,500", "femalefan,male,200", "junk"])
    assert rows(dwell.dwell_over_threshold(lines)) == [("bea", 121), ("femalefan", 200)]


def test_dwell_totals_use_64_bits(spark):
    lines = line_table(spark, ["ann,female,2147483647", "ann,female,2147483647"])
    assert rows(dwell.dwell_over_threshold(lines)) == [("ann", 4294967294)]


def test_dwell_invalid_minutes_are_quarantined(spark):
    lines = line_table(spark, ["ann,female", "ann,female,1.5", "ann,female, 20", "ann,female,-3,note female"])
    assert rows(parse_dwell(lines)) == [(4, "ann", "female", -3)]
    assert sorted(r.reason for r in quarantine_dwell(lines).collect()) == ["bad_integer", "bad_integer", "too_few_fields"]


def test_remainder_takes_the_dividend_sign(spark):
    lines = line_table(spark, ["-3", "-2", "1", "1", "-0", " 4", "5.0", "x"])
    got = {r.remainder: r.members for r in numbers.group_by_remainder(lines).collect()}
    assert got == {-1: [-3], 0: [-2, 0], 1: [1, 1]}


def test_top_ads_break_ties_by_text(spark):
    lines = line_table(spark, [f"t x g u {ad}" for ad in ("5", "5", "7", "10", "9")] + ["t x g u", "t x  g u 1"])
    expected = [("", 1, "u", 1), ("g", 1, "5", 2), ("g", 2, "10", 1), ("g", 3, "7", 1)]
    assert rows(ads.top_ads_per_city(lines)) == expected
    lists = {r.group_key: [(a.ad_id, a.hits) for a in r.top] for r in ads.top_ads_per_city_lists(lines).collect()}
    assert lists == {"g": [("5", 2), ("10", 1), ("7", 1)], "": [("u", 1)]}


def test_utc_day_of_epoch_millis(spark):
    lines = line_table(spark, ["1741141546011 12 1201 u 42", "-1 1 2 u 3", "x 1 2 u 3"])
    assert rows(ads.daily_city_ad_hits(lines)) == [("1969-12-31", "2", "3", 1), ("2025-03-05", "1201", "42", 1)]


def test_word_count_keeps_empty_tokens(spark):
    lines = line_table(spark, ["a  b", "  ", "", "A a\tb", "a \r"])
    assert rows(words.word_count(lines)) == [("", 2), ("A", 1), ("a", 2), ("a\tb", 1), ("b", 1)]


def test_text_tokens_positions(spark):
    got = rows(words.text_tokens(line_table(spark, [" x y"])))
    assert got == [(1, 0, ""), (1, 1, "x"), (1, 2, "y")]


# Report lines made up for the test.
REPORTS = [
    '{"md5":"a","sha1":"b","sha256":"c","scans":{}}',
    '{"md5":"a","sha1":null,"sha256":"c","scans":{}}',
    '{"md5":"a"}',
    "[1,2]",
    "{broken",
    "42",
    "",
    '{"md5":"a","sha1":"b","sha256":"c","scans":{}} trailing',
    ' {"md5":"x","md5":"y","sha1":"b","sha256":"c","scans":{"E1":{"detected":true},"E2":{"detected":"true"},'
    '"E1":{"detected":false}}} \r',
    '{"md5":123,"sha1":"b","sha256":"c","scans":null}',
]


def test_report_triage_statuses(spark):
    got = [r.status for r in reports.report_triage(line_table(spark, REPORTS)).orderBy("line_id").collect()]
    assert got == ["ok", "ok", "missing_key", "unknown_structure", "parse_failed", "parse_failed",
                   "parse_failed", "parse_failed", "ok", "ok"]


def test_fingerprints_match_hashlib(spark):
    got = {r.line_id: r.fingerprint for r in reports.report_fingerprints(line_table(spark, REPORTS)).collect()}
    assert got[1] == "04f5be0bccdbf812a6640f4b88fd67a0"
    assert got[2] == "79f342077d4d6421122d1bbb78582697"
    assert got[9] == hashlib.md5(b"y+b+c").hexdigest()
    assert got[10] == hashlib.md5(b"123+b+c").hexdigest()
    assert set(got) == {1, 2, 9, 10}


def test_engine_detections_use_last_repeated_member(spark):
    lines = line_table(spark, REPORTS)
    assert rows(reports.report_detections(lines)) == [(1, 0, 0), (2, 0, 0), (9, 2, 0)]
    assert rows(reports.engine_detection_counts(lines)) == [("E1", 1, 0), ("E2", 1, 0)]


def test_text_after_a_document_is_no_report(spark):
    """Made-up lines that close the brackets a parser may have put around them."""
    whole = '{"md5":"a","sha1":"b","sha256":"c","scans":{}}'
    lines = [whole + end for end in ("}", "]", "}} x", "}] x", ",{}", ',"d":{}', " \t")] + ["[1]]", "[1]}", "[1,]", "{'md5':1}", '{"a":01.5}', '{1.5:2}', '{"a":NaN}', '"[a"']
    got = [r.status for r in reports.report_triage(line_table(spark, lines)).orderBy("line_id").collect()]
    assert got == ["parse_failed"] * 6 + ["ok"] + ["parse_failed"] * 8


def test_report_members_as_written(spark):
    """Numbers keep their digits; engines of any JSON type are listed once. Reports are made up."""
    scans = '{"E": {"v":1.10,"w":"x 1.50","detected":true,"k":1,"k":2}, "F":"{\\"a\\":1e5}", "G":[1e999,-2], "E":{"detected":false}, "H":null}'
    typed = '{"A":{"detected":true},"B":"{\\"detected\\":true}","C":{"detected":"true"},"D":5}'
    lines = ['{"md5":1.10,"sha1":[1, 2.50],"sha256":"1.5","scans":%s}' % scans, '{"md5":"\\u00e9","sha1":1,"sha256":2,"scans":%s}' % typed, '{"md5":"a","sha1":1,"sha256":2,"scans":"{}"}']
    first, second, third = reports.parse_reports(line_table(spark, lines)).orderBy("line_id").collect()
    assert (first.md5, first.sha1, first.sha256, first.md5_is_text) == ("1.10", "[1,2.50]", "1.5", False)
    assert '"v":1.10,"w":"x 1.50"' in first.scans and '"G":[1e999,-2]' in first.scans and json.loads(first.scans) == json.loads(scans)
    assert [tuple(e) for e in first.engines] == [("F", False), ("G", False), ("E", False), ("H", False)]
    assert second.md5 == "é" and second.md5_is_text
    assert [tuple(e) for e in second.engines] == [("A", True), ("B", False), ("C", False), ("D", False)]
    assert third.scans == '"{}"' and third.engines is None


def test_load_reports_keeps_objects(spark):
    got = {r.line_id: r for r in reports.load_reports(line_table(spark, REPORTS)).collect()}
    assert set(got) == {1, 2, 3, 9, 10}
    assert got[3].sha1 is None and got[3].scans is None
    assert got[10].md5 == "123" and json.loads(got[10].scans) is None


def test_latest_reports_keep_largest_line(spark):
    lines = line_table(spark, REPORTS + ['{"md5":"a","sha1":"z","sha256":"c","scans":{}}'])
    got = rows(reports.latest_reports(lines))
    assert got == [("a", 11, hashlib.md5(b"a+z+c").hexdigest()), ("y", 9, hashlib.md5(b"y+b+c").hexdigest())]


def test_remainder_groups_on_any_dataframe(spark):
    from loglens.plans.numbers import remainder_groups

    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "n bigint")
    assert rows(remainder_groups(df, "n", 2)) == [(0, [2, 4]), (1, [1, 3])]


def test_heavy_hitters_exact_under_bucket_collisions(spark):
    from collections import Counter

    text = ["a a a a b c", "a b d e f g", "h i j k a b", "l m n o p q"]
    lines = line_table(spark, text)
    counts = Counter(w for line in text for w in line.split(" "))
    total = sum(counts.values())
    for share in (0.05, 0.1, 0.2):
        expected = sorted((w, n) for w, n in counts.items() if n >= share * total)
        for buckets in (1, 3, 1000):
            assert rows(words.heavy_hitters(lines, share, buckets)) == expected
