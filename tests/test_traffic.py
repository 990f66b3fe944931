"""Visits, searches, routes and sales, compared with SQL or with plain Python over the same lines."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.plans import routes, searches, traffic_sql as sql
from loglens.plans.actions_sql import ACTION_ROWS
from tests.conftest import duck, duck_rows, spark_rows, tables_dir
from tests.helpers import line_table, rows

CASES = {
    "search_order_attribution": (jobs.search_order_attribution, sql.SEARCH_ORDER_ATTRIBUTION),
    "user_visits": (jobs.user_visits, sql.USER_VISITS),
    "concurrent_sessions": (jobs.concurrent_sessions, sql.CONCURRENT_SESSIONS),
    "unusual_hours": (jobs.unusual_hours, sql.UNUSUAL_HOURS),
    "page_stay_percentiles": (jobs.page_stay_percentiles, sql.PAGE_STAY_PERCENTILES),
    "sales_subtotals": (jobs.sales_subtotals, sql.SALES_SUBTOTALS),
    "customer_segments": (jobs.customer_segments, sql.CUSTOMER_SEGMENTS),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, scale):
    job, query = CASES[name]
    folder = tables_dir(data_root, scale)
    assert spark_rows(job(spark, folder)) == duck_rows(duck(folder), query)


def test_users_of_date_ranges_are_close(spark, data_root):
    folder = tables_dir(data_root, "odd")
    exact = {(a, b): n for a, b, n in duck(folder).execute(sql.USERS_BY_DATE_RANGE).fetchall()}
    found = {(r.first_date, r.last_date): r.users for r in jobs.users_by_date_range(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spellings_match_all_pairs(spark, data_root):
    folder = tables_dir(data_root, "odd")
    counts = dict(duck(folder).execute(ACTION_ROWS + " SELECT search_keyword, count(*) FROM actions WHERE search_keyword IS NOT NULL GROUP BY 1").fetchall())
    group = {k: {k} for k in counts}
    for a, b in combinations([k for k in counts if len(k) >= 4], 2):
        if abs(len(a) - len(b)) < 2 and group[a] is not group[b] and one_edit(a, b):
            group[a] |= group[b]
            for k in group[b]:
                group[k] = group[a]
    expected = sorted((k, n, min(group[k], key=lambda w: (-counts[w], w))) for k, n in counts.items())
    assert sorted(tuple(r) for r in jobs.keyword_spellings(spark, folder).collect()) == expected


def action(line: int, session: str, page: int, keyword: str = "null") -> str:
    return f"2025-03-01_1_{session}_{page}_2025-03-01 10:{line // 60:02}:{line % 60:02}_{keyword}_-1_-1_null_null_null_null_1"


def test_spellings_made_up(spark, tmp_path):
    """Made-up keywords: a chain of single errors, one too short, and errors beyond one character."""
    keywords = ["lamp", "lamp", "lamps", "lamqs", "lmp", "clamp", "chair", "chiar", "desk", "deskß", "漢字かな", "漢字カな"]
    line_table(spark, [action(i, "s", 1, k) for i, k in enumerate(keywords)]).write.parquet(str(tmp_path / "action_lines.parquet"))
    found = {r.keyword: r.spelling for r in jobs.keyword_spellings(spark, str(tmp_path)).collect()}
    lamps = dict.fromkeys(("lamp", "lamps", "lamqs", "clamp"), "lamp")
    assert found == lamps | {"lmp": "lmp", "chair": "chair", "chiar": "chiar", "desk": "desk", "deskß": "desk", "漢字かな": "漢字かな", "漢字カな": "漢字かな"}


def contained(pages: list[int], most: int) -> set[tuple[int, ...]]:
    """All sequences of up to ``most`` pages found in a session, grown place by place."""
    found = {()}
    for page in pages:
        found |= {(*s, page) for s in found if len(s) < most}
    return {s for s in found if len(s) > 1}


@pytest.mark.parametrize("short", [0, 64])
def test_routes_match_all_sequences(spark, data_root, monkeypatch, short):
    monkeypatch.setattr(routes, "SHORT_LIST", short)
    folder = tables_dir(data_root, "sf0.001")
    sessions = duck(folder).execute(ACTION_ROWS + " SELECT list(page_id ORDER BY action_time, line_id) FROM actions GROUP BY session_id").fetchall()
    counts: dict[tuple[int, ...], int] = {}
    for (pages,) in sessions:
        for s in contained(pages, 3):
            counts[s] = counts.get(s, 0) + 1
    expected = {s: n for s, n in counts.items() if n >= 0.02 * len(sessions)}
    found = routes.frequent_page_sequences(jobs.load_action_log(spark, folder), most_pages=3).collect()
    assert {tuple(r.pages): r.sessions for r in found} == expected
    assert all(r.share == r.sessions / len(sessions) for r in found)


def test_needed_pages_keep_every_sequence(spark):
    pick = random.Random(4)
    lists = [pick.choices(range(pick.randint(1, 6)), k=80) for _ in range(20)]
    kept = spark.createDataFrame([(i, p) for i, p in enumerate(lists)], "id int, pages array<bigint>").select("id", routes.needed_pages(F.col("pages"), 3).alias("kept"))
    for row in kept.collect():
        assert contained(row.kept, 3) == contained(lists[row.id], 3)
        assert len(row.kept) < 80


def test_similar_reports_match_all_pairs(spark, data_root):
    folder = tables_dir(data_root, "odd")
    detected: dict[int, set[str]] = {}
    for r in jobs.reports.parse_reports(jobs._lines(spark, folder, "report_lines")).filter("status = 'ok' and engines is not null").collect():
        if names := {e.engine for e in r.engines if e.detected}:
            detected[r.line_id] = names
    expected = {}
    for a, b in combinations(sorted(detected), 2):
        similarity = len(detected[a] & detected[b]) / len(detected[a] | detected[b])
        if similarity >= 0.6:
            expected[a, b] = similarity
    found = {(r.line_a, r.line_b): r.similarity for r in jobs.similar_scan_reports(spark, folder).collect()}
    assert found == expected and found


def test_text_never_counts_as_a_detecting_engine(spark):
    """Made-up reports: text that looks like a result, beside an engine with a repeated key."""
    scans = r'"A":"{\"detected\":true}","B":" {\"detected\":true}","C":{"detected":false,"detected":true},"D":[{"detected":true}],"E":{"detected":"true"}'
    report = '{"md5":"a","sha1":"b","sha256":"c","scans":{%s}}'
    lines = line_table(spark, [report % scans, report % '"A":{"detected":true},"A":{"detected":false}', report % r'"A":"{\"detected\":true}"'])
    assert rows(jobs.reports.report_detections(lines)) == [(1, 5, 1), (2, 1, 0), (3, 1, 0)]


def test_links_of_long_keywords_do_not_repeat_them(spark):
    long = "abcdefghij" * 300
    keywords = [long, long[:1500] + "X" + long[1501:], long[1:], "other"]
    links = searches._links(spark.createDataFrame([(k,) for k in keywords], "keyword string")).where("a != b").collect()
    linked = {hashlib.sha256(k.encode()).hexdigest() for k in keywords[:3]}
    assert {end for link in links for end in link} == linked
