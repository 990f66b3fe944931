"""Analyses of products, sessions, ads, rescans and documents against plain loops over a small table."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.plans import ads as ad_plans
from loglens.plans import funnel, words
from loglens.plans import sessions as session_plans
from loglens.sources.actions import parse_actions
from tests.conftest import tables_dir
from tests.helpers import line_table, rows


@pytest.fixture(scope="module")
def tables(data_root):
    return tables_dir(data_root, "sf0.001")


@pytest.fixture(scope="module")
def actions(spark, tables):
    return sorted(jobs.load_action_log(spark, tables).collect(), key=lambda r: (r.action_time, r.line_id))


def ad_fields(spark, tables):
    for r in spark.read.parquet(f"{tables}/ad_lines.parquet").collect():
        fields = r.value.removesuffix("\r").rstrip(" ").split(" ")
        if len(fields) >= 5 and fields[0].isdecimal():
            yield int(fields[0]), fields[3], fields[4]


def action_line(session: str, minute: int, page: int) -> str:
    """A made-up visit."""
    return f"2024-01-01_1_{session}_{page}_2024-01-01 10:{minute:02d}:00_null_-1_-1_null_null_null_null_3"


def test_funnel_steps_may_have_other_pages_between(spark):
    visits = [("a", 0, 2), ("a", 0, 1), ("a", 0, 9), ("a", 1, 2), ("a", 2, 1), ("b", 0, 2), ("b", 1, 3), ("c", 0, 1), ("c", 0, 2), ("c", 5, 3)]
    log = parse_actions(line_table(spark, [action_line(*v) for v in visits]))
    assert [r.sessions for r in funnel.session_funnel(log).orderBy("step").collect()] == [2, 2, 1, 0, 0, 0, 0]
    empty = funnel.session_funnel(log.limit(0)).collect()
    assert [(r.sessions, r.share) for r in empty] == [(0, None)] * 7


def test_session_funnel(spark, tables, actions):
    reached = defaultdict(int)
    for r in actions:
        reached[r.session_id] += r.page_id == reached[r.session_id] + 1 and reached[r.session_id] < 7
    expected = [(s, n := sum(v >= s for v in reached.values()), n / len(reached)) for s in range(1, 8)]
    assert rows(jobs.session_conversion_funnel(spark, tables)) == expected


def test_crawlers_are_active_for_many_hours(spark, tables, actions):
    hours = defaultdict(set)
    for r in actions:
        hours[r.session_id].add(r.action_time[:13])
    found = {r.session_id: r.active_hours for r in jobs.crawler_sessions(spark, tables).collect()}
    assert found and found == {s: len(h) for s, h in hours.items() if len(h) > 24}
    log = parse_actions(line_table(spark, [action_line("a", m, 1) for m in range(60)]))
    assert session_plans.crawler_sessions(log).count() == 0


def test_order_payment_gaps(spark, tables, actions):
    ordered, paid = Counter(), Counter()
    for r in actions:
        ordered.update((r.user_id, p) for p in r.order_product_ids or ())
        paid.update((r.user_id, p) for p in r.pay_product_ids or ())
    expected = sorted(((*k, ordered[k], paid[k]) for k in ordered.keys() | paid.keys() if ordered[k] != paid[k]), key=repr)
    assert rows(jobs.order_payment_gaps(spark, tables)) == expected


def test_also_bought_products(spark, tables, actions):
    buyers = defaultdict(set)
    for r in actions:
        for p in r.pay_product_ids or ():
            buyers[p].add(r.user_id)
    expected = []
    for p, users in buyers.items():
        others = [(-len(users & u) / len(users | u), o, len(users & u)) for o, u in buyers.items() if o != p and users & u]
        expected += [(p, i, o, common, -share) for i, (share, o, common) in enumerate(sorted(others)[:5], 1)]
    assert rows(jobs.also_bought_products(spark, tables)) == sorted(expected, key=repr)


def test_ad_daily_reach(spark, tables):
    days = defaultdict(list)
    for millis, user, ad in ad_fields(spark, tables):
        days[ad, datetime.fromtimestamp(millis / 1000, timezone.utc).strftime("%Y-%m-%d")].append(user)
    expected = []
    for (ad, day), users in days.items():
        before = {u for (a, d), us in days.items() if a == ad and d < day for u in us}
        expected.append((ad, day, len(users), len(set(users)), len(set(users) - before)))
    assert rows(jobs.ad_daily_reach(spark, tables)) == sorted(expected, key=repr)


def test_ad_trend(spark, tables):
    hits = Counter((m // 600_000 * 600_000 - i * 600_000, ad) for m, _, ad in ad_fields(spark, tables) for i in range(6))
    found = ad_plans.ad_trend(spark.read.parquet(f"{tables}/ad_lines.parquet"))
    assert {(r.window_start, r.ad_id): r.hits for r in found.collect()} == hits


def usable_reports(spark, tables):
    for r in spark.read.parquet(f"{tables}/report_lines.parquet").collect():
        try:
            doc = json.loads(r.value)
        except ValueError:
            continue
        if isinstance(doc, dict) and {"md5", "sha1", "sha256", "scans"} <= doc.keys() and isinstance(doc["scans"], dict):
            yield r.line_id, doc, {e: isinstance(v, dict) and v.get("detected") is True for e, v in doc["scans"].items()}


def test_engine_agreement(spark, tables):
    both, same = Counter(), Counter()
    for _, _, engines in usable_reports(spark, tables):
        for a, b in combinations(sorted(engines), 2):
            both[a, b] += 1
            same[a, b] += engines[a] == engines[b]
    assert rows(jobs.report_engine_agreement(spark, tables)) == sorted(((*k, n, same[k], same[k] / n) for k, n in both.items()), key=repr)


def test_sample_verdict_changes(spark, data_root):
    tables = tables_dir(data_root, "sf0.01")
    reports = [(d["md5"], d["scan_date"], i, any(e.values())) for i, d, e in usable_reports(spark, tables) if isinstance(d["md5"], str) and isinstance(d.get("scan_date"), str)]
    reports.sort()
    expected = [(i, md5, date, found) for (before, _, _, was), (md5, date, i, found) in zip(reports, reports[1:]) if md5 == before and found != was]
    assert expected and rows(jobs.sample_verdict_changes(spark, tables)) == sorted(expected, key=repr)


def test_document_word_weights(spark):
    """Documents are made up."""
    texts = ["a b  a\r\nc\n", "a\rb", None, "", "a b  a\r\nc\n"]
    found = words.document_word_weights(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    two = math.log(4 / 2)
    expected = [(i, w, n, 2, pytest.approx(n * two)) for i in (0, 4) for w, n in (("a", 2), ("b", 1), ("c", 1))] + [(1, "a\rb", 1, 1, pytest.approx(math.log(4)))]
    assert sorted(map(tuple, found.collect())) == sorted(expected, key=lambda r: r[:2])


def test_rows_of_a_word_in_every_document_stay_spread(spark):
    documents = spark.range(4000).selectExpr("id as doc_id", "concat('the word', id) as text")
    coalescing = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        weights = words.document_word_weights(documents)
        tasks = weights.filter("word = 'the'").groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalescing)
    assert sum(r["count"] for r in tasks) == 4000 and max(r["count"] for r in tasks) < 2000
