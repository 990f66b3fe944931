"""Streaming jobs on small made-up arrivals, with a restart in between."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter
from datetime import UTC, datetime

import pytest

from loglens.plans import categories, funnel
from loglens.sources.actions import parse_actions, quarantine_actions
from loglens.streaming import jobs
from tests.helpers import rows
from tests.test_action_cases import LOG

ONCE = {"availableNow": True}


def _land(spark, folder, name, start_id, values):
    data = [(start_id + i, "actions/dt=2024-01-01/part-0.log", v) for i, v in enumerate(values)]
    spark.createDataFrame(data, jobs.LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_streams_restart_and_match_batch_results(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    late_first = [LOG[i] for i in (0, 3, 4, 6, 7)]
    late_second = [LOG[i] for i in (1, 2, 5, 8)]
    _land(spark, landing, "a", 1, late_first)
    starts = {
        "conversion": jobs.page_conversion,
        "counts": jobs.category_counts,
        "load": jobs.load_action_log,
        "daily": jobs.daily_category_counts,
    }

    def run_all():
        for name, start in starts.items():
            q = start(jobs.line_stream(spark, landing, 1), f"{root}/out-{name}", f"{root}/ck-{name}", trigger=ONCE)
            q.awaitTermination()

    run_all()
    _land(spark, landing, "b", 100, late_second)
    run_all()
    run_all()

    everything = spark.createDataFrame(
        [(1 + i, "f", v) for i, v in enumerate(late_first)] + [(100 + i, "f", v) for i, v in enumerate(late_second)],
        jobs.LINE_SCHEMA,
    )
    actions = parse_actions(everything)
    assert rows(jobs.conversion_result(spark, f"{root}/out-conversion")) == rows(funnel.page_conversion(actions))
    assert rows(jobs.latest_result(spark, f"{root}/out-counts")) == rows(categories.category_counts(actions))
    assert rows(jobs.loaded_actions(spark, f"{root}/out-load")) == rows(actions)
    assert rows(jobs.quarantined_actions(spark, f"{root}/out-load")) == rows(quarantine_actions(everything))
    assert rows(jobs.daily_counts_result(spark, f"{root}/out-daily")) == rows(categories.daily_category_counts(actions))


def _arrive(spark, folder, name, start_id, values):
    data = [(start_id + i, "logs/part-0.log", v) for i, v in enumerate(values)]
    spark.createDataFrame(data, jobs.LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _run_twice(spark, root, landing, start, first, second):
    out, checkpoint = f"{root}/out", f"{root}/ck"
    _arrive(spark, landing, "a", 1, first)
    start(jobs.line_stream(spark, landing, 1), out, checkpoint, trigger=ONCE).awaitTermination()
    _arrive(spark, landing, "b", 1000, second)
    start(jobs.line_stream(spark, landing, 1), out, checkpoint, trigger=ONCE).awaitTermination()
    return out


def test_text_dwell_ad_and_report_streams(spark):
    from loglens.plans import ads, dwell, reports, words

    cases = [
        (jobs.word_count, ["a b", "b  c"], ["a", ""], words.word_count, jobs.latest_result),
        # Made-up names and visit minutes.
        (jobs.dwell_totals, ["ann,female,100", "bob,male,200"], ["ann,female,30", "femaleish,male,121"],
         dwell.dwell_over_threshold, jobs.dwell_over_threshold_result),
        (jobs.ad_hits, ["t p c u 1", "t p c u 2"], ["t p c u 2", "t p d u 9"], ads.top_ads_per_city,
         jobs.top_ads_per_city_result),
        # Made-up report lines.
        (jobs.report_triage, ['{"md5":"a","sha1":"b","sha256":"c","scans":{}}', "[1]"], ["{bad", ""],
         reports.report_triage, lambda s, out: s.read.parquet(out)),
    ]
    for start, first, second, batch_job, read in cases:
        root = tempfile.mkdtemp(prefix="stream-case-")
        out = _run_twice(spark, root, os.path.join(root, "landing"), start, first, second)
        everything = spark.createDataFrame(
            [(1 + i, "logs/part-0.log", v) for i, v in enumerate(first)]
            + [(1000 + i, "logs/part-0.log", v) for i, v in enumerate(second)],
            jobs.LINE_SCHEMA,
        )
        assert rows(read(spark, out)) == rows(batch_job(everything))


def test_hot_categories_and_page_visits_streams(spark):
    for start, batch_job, read in (
        (jobs.category_counts, categories.hot_categories, jobs.hot_categories_result),
        (jobs.page_visits, funnel.page_visits, jobs.latest_result),
    ):
        root = tempfile.mkdtemp(prefix="stream-case-")
        out = _run_twice(spark, root, os.path.join(root, "landing"), start, LOG[:5], LOG[5:])
        everything = spark.createDataFrame(
            [(1 + i, "logs/part-0.log", v) for i, v in enumerate(LOG[:5])]
            + [(1000 + i, "logs/part-0.log", v) for i, v in enumerate(LOG[5:])],
            jobs.LINE_SCHEMA,
        )
        assert rows(read(spark, out)) == rows(batch_job(parse_actions(everything)))


def test_future_date_does_not_close_earlier_days(spark):
    root = tempfile.mkdtemp(prefix="stream-future-")
    landing = os.path.join(root, "landing")
    # Made-up lines: a damaged far-future date arrives first, an on-time line later.
    future = "2099-01-01_1_s1_1_2099-01-01 10:00:00_null_7_70_null_null_null_null_3"
    normal = "2025-03-01_1_s2_1_2025-03-01 10:00:00_null_8_80_null_null_null_null_3"
    for name, start_id, value in (("a", 1, future), ("b", 2, normal)):
        data = [(start_id, "actions/dt=2025-03-01/part-0.log", value)]
        spark.createDataFrame(data, jobs.LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
        q = jobs.daily_category_counts(jobs.line_stream(spark, landing, 1), f"{root}/out", f"{root}/ck", trigger=ONCE)
        q.awaitTermination()
    got = rows(jobs.daily_counts_result(spark, f"{root}/out"))
    assert got == [("2025-03-01", "8", 1, 0, 0), ("2099-01-01", "7", 1, 0, 0)]


def test_late_lines_in_a_long_session(spark):
    """Made-up lines of one session over days; later batches fall between, before and after earlier lines."""
    root = tempfile.mkdtemp(prefix="stream-late-")
    landing = os.path.join(root, "landing")
    rng = random.Random(6)
    times = [f"2025-03-{rng.randrange(1, 5):02d} {rng.randrange(2):02d}:{rng.randrange(3):02d}:{rng.randrange(60):02d}" for _ in range(240)]
    log = [f"{t[:10]}_1_s{i % 7 == 0}_{rng.randrange(1, 5)}_{t}_null_7_70_null_null_null_null_3" for i, t in enumerate([*times[:-1], "soon"])]
    batches = [log[:120], log[120:121], log[121:140], log[140:]]
    for i, values in enumerate(batches):
        _arrive(spark, landing, f"b{i}", 1000 * i, values)
        jobs.page_conversion(jobs.line_stream(spark, landing), f"{root}/out", f"{root}/ck", trigger=ONCE).awaitTermination()
    everything = [(1000 * i + k, "f", v) for i, values in enumerate(batches) for k, v in enumerate(values)]
    expected = funnel.page_conversion(parse_actions(spark.createDataFrame(everything, jobs.LINE_SCHEMA)))
    assert rows(jobs.conversion_result(spark, f"{root}/out")) == rows(expected)


def _visits(pages, session="s"):
    return [f"2025-03-01_1_{session}_{page}_2025-03-01 10:{minute:02d}:00_null_7_70_null_null_null_null_3" for minute, page in enumerate(pages)]


def test_conversion_counts_repeated_ids_and_repeated_batches_once(spark, monkeypatch):
    """Made-up lines; one comes twice with the same id, and the second batch is stopped between its two tables."""
    root = tempfile.mkdtemp(prefix="stream-twice-")
    landing, append = os.path.join(root, "landing"), jobs.append_batch

    def run():
        jobs.page_conversion(jobs.line_stream(spark, landing), f"{root}/out", f"{root}/ck", trigger=ONCE).awaitTermination()

    def stopped(rows_, batch_id, path, *partitions):
        if path.endswith("pairs"):
            raise RuntimeError("stopped")
        append(rows_, batch_id, path, *partitions)

    first, second = _visits([1, 2, 1, 2, 3]), [*_visits([4, 1, 2, 3]), "", "broken"]
    _arrive(spark, landing, "a", 1, first)
    _arrive(spark, landing, "a-again", 2, first[1:2])
    run()
    _arrive(spark, landing, "b", 100, second)
    monkeypatch.setattr(jobs, "append_batch", stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(jobs, "append_batch", append)
    run()
    everything = [(start + i, "f", v) for start, values in ((1, first), (100, second)) for i, v in enumerate(values)]
    expected = funnel.page_conversion(parse_actions(spark.createDataFrame(everything, jobs.LINE_SCHEMA)))
    assert rows(jobs.conversion_result(spark, f"{root}/out")) == rows(expected)


def test_conversion_reads_stored_lines_once_per_batch(spark, monkeypatch):
    """A batch's own lines, the ends of earlier ones and the lines between these are each read in one place of the plan."""
    root = tempfile.mkdtemp(prefix="stream-plan-")
    landing, append, plans = os.path.join(root, "landing"), jobs.append_batch, []

    def watched(rows_, batch_id, path, *partitions):
        if path.endswith("pairs"):
            rows_.collect()
            plans.append(rows_._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        append(rows_, batch_id, path, *partitions)

    monkeypatch.setattr(jobs, "append_batch", watched)
    for i in range(2):
        _arrive(spark, landing, f"b{i}", 100 * i, _visits([1, 2, 3], "s") + _visits([1, 1, 1, 2], "t") * 3)
        jobs.page_conversion(jobs.line_stream(spark, landing), f"{root}/out", f"{root}/ck", trigger=ONCE).awaitTermination()
    assert plans[1].count("FileScan") <= 3 and "InMemoryTableScan" not in plans[1]


def test_results_over_several_batches(spark):
    root = tempfile.mkdtemp(prefix="stream-many-")
    landing = os.path.join(root, "landing")
    for i in range(5):
        _arrive(spark, landing, f"b{i}", 100 * i, [f"a w{i}", "b" if i % 2 else "c"])
        jobs.word_count(jobs.line_stream(spark, landing), f"{root}/out", f"{root}/ck", trigger=ONCE).awaitTermination()
        found = {r.word: r.n for r in jobs.latest_result(spark, f"{root}/out").collect()}
        assert found == {"a": i + 1, **{f"w{k}": 1 for k in range(i + 1)}, "c": i // 2 + 1, **({"b": (i + 1) // 2} if i else {})}


def _blacklist(lines: list[tuple[int, str]], limit: int) -> tuple[list[tuple], list[int]]:
    counts, out, passed = Counter(), {}, []
    for line_id, value in sorted(lines):
        millis, _, _, user, _ = value.split(" ")
        day = str(datetime.fromtimestamp(int(millis) / 1000, UTC).date())
        counts[user, day] += 1
        if user not in out and counts[user, day] > limit:
            out[user] = [user, day, line_id, 0]
        if user in out:
            out[user][3] += 1
        else:
            passed.append(line_id)
    return sorted(tuple(u) for u in out.values()), passed


def test_ad_blacklist_over_batches_and_a_repeated_batch(spark, monkeypatch):
    """Made-up ad lines of a few users over three days; the second batch is stopped before it ends and done again."""
    rng = random.Random(3)
    root = tempfile.mkdtemp(prefix="stream-blacklist-")
    landing, out = os.path.join(root, "landing"), f"{root}/out"
    log = [f"{rng.randrange(3) * 86_400_000 + rng.randrange(1000)} p c {rng.choice('aaaabcdefg')} {rng.randrange(3)}" for _ in range(90)]

    def run():
        jobs.ad_blacklist(jobs.line_stream(spark, landing, 1), out, f"{root}/ck", limit=3, trigger=ONCE).awaitTermination()

    append = jobs.append_batch

    def stopped(rows, batch_id, path, *partitions):
        append(rows, batch_id, path, *partitions)
        if path.endswith("users"):
            raise RuntimeError("stopped")

    for i in range(3):
        _arrive(spark, landing, f"b{i}", 100 * i, [*log[30 * i : 30 * i + 30], "no ad line", "x p c a 1"])
        if i == 1:
            monkeypatch.setattr(jobs, "append_batch", stopped)
            with pytest.raises(Exception, match="stopped"):
                run()
            monkeypatch.setattr(jobs, "append_batch", append)
        run()
    users, passed = _blacklist([(100 * (i // 30) + i % 30, value) for i, value in enumerate(log)], 3)
    assert rows(jobs.blacklisted_users(spark, out)) == users and len(users) > 2
    assert sorted(r.line_id for r in jobs.passed_ads(spark, out).collect()) == passed
    assert spark.read.parquet(f"{out}/passed").count() > len(passed)
