"""Names of malware samples, compared with votes counted in plain Python."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from loglens import jobs
from loglens.plans.reports import report_triage, sample_names
from tests.conftest import tables_dir
from tests.helpers import line_table, rows


def _expected(lines, statuses) -> list[tuple]:
    votes: dict[tuple[str, str], tuple] = {}
    for line in lines:
        if statuses[line.line_id] != "ok":
            continue
        report = json.loads(line.value)
        md5, date, scans = report["md5"], report.get("scan_date"), report["scans"]
        if not (isinstance(md5, str) and isinstance(date, str) and isinstance(scans, dict)):
            continue
        for engine, verdict in scans.items():
            if isinstance(verdict, dict) and verdict.get("detected") is True and isinstance(verdict.get("result"), str):
                votes[md5, engine] = max(votes.get((md5, engine), ("",)), (date, line.line_id, verdict["result"]))
    names: dict[str, Counter] = {}
    for (md5, _), vote in votes.items():
        names.setdefault(md5, Counter())[vote[2]] += 1
    best = {md5: min(c.items(), key=lambda item: (-item[1], item[0])) for md5, c in names.items()}
    return sorted(((md5, name, n, names[md5].total()) for md5, (name, n) in best.items()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_names_of_the_report_log(spark, data_root, scale):
    folder = tables_dir(data_root, scale)
    lines = spark.read.parquet(f"{folder}/report_lines.parquet")
    statuses = {r.line_id: r.status for r in report_triage(lines).collect()}
    expected = _expected(lines.collect(), statuses)
    assert rows(jobs.malware_names(spark, folder)) == expected and expected


def test_made_up_verdicts(spark):
    """Made-up reports: repeated keys, text that looks like an object or a number, later scans that detect nothing."""
    report = '{"md5":"%s","sha1":"b","sha256":"c","scan_date":"%s","scans":{%s}}'
    found = '"%s":{"detected":true,"result":%s}'
    values = [
        report % ("a", "2024-01-02", ",".join([found % ("A", '"new"'), found % ("B", '"{old"'), found % ("C", "1.5"), found % ("D", "null")])),
        report % ("a", "2024-01-01", ",".join([found % ("A", '"{old"'), found % ("C", '"{old"')])),
        report % ("a", "2024-01-03", '"A":{"detected":false,"result":"none"},"B":"{\\"detected\\":true}"'),
        report % ("b", "2024-01-01", '"A":{"detected":false,"detected":true,"result":"x","result":"{y"},"B":{"detected":true,"result":"2.5"}'),
        report % ("c", "2024-01-01", '"A":{"detected":true,"result":""},"B":{"detected":"true","result":"z"}'),
        report % ("d", "2024-01-01", ""),
        "[1]",
        "",
    ]
    lines = line_table(spark, values)
    assert rows(sample_names(lines)) == [("a", "{old", 2, 3), ("b", "2.5", 1, 2), ("c", "", 1, 1)]
    assert rows(sample_names(lines.limit(0))) == []
