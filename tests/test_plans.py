"""Physical plan checks: JVM-only parsing, pruned scans, bounded top-n and no whole-session windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from loglens import jobs
from loglens.plans import pagerank, words
from tests.conftest import tables_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _dir(data_root):
    return tables_dir(data_root, "sf0.001")


def test_action_jobs_run_without_python(spark, data_root):
    for job in (jobs.hot_categories, jobs.page_conversion, jobs.hot_category_top_sessions, jobs.session_summary):
        text = plan(job(spark, _dir(data_root)))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan(jobs.hot_categories(spark, _dir(data_root)))
    assert "ReadSchema: struct<value:string>" in text
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_per_group_top_n_is_limited_before_the_shuffle(spark, data_root):
    for job in (jobs.top_ads_per_city, jobs.hot_category_top_sessions, jobs.city_hot_categories):
        assert "WindowGroupLimit" in plan(job(spark, _dir(data_root)))


def test_only_the_top_k_list_is_broadcast(spark, data_root):
    text = plan(jobs.hot_category_clicks(spark, _dir(data_root)))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_no_window_holds_a_whole_session(spark, data_root):
    text = plan(jobs.page_transitions(spark, _dir(data_root)))
    windows = [line for line in text.splitlines() if "windowspecdefinition(session_id" in line]
    line_level = [w for w in windows if "action_time" in w]
    assert line_level and all("_bucket" in w for w in line_level)


def test_needle_filter_reaches_the_scan(spark, data_root):
    text = plan(jobs.female_dwell_over_threshold(spark, _dir(data_root)))
    assert "StringContains(value,female)" in text


def test_reports_are_parsed_without_python(spark, data_root):
    for job in (jobs.report_fingerprints, jobs.engine_detection_counts, jobs.duplicate_reports, jobs.report_triage):
        text = plan(job(spark, _dir(data_root)))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_successor_levels_share_one_parse(spark, data_root):
    df = jobs.page_conversion(spark, _dir(data_root))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("Generate explode(array(") == 1


def test_successor_shuffles_lines_once_and_joins_nothing(spark, data_root):
    plan = jobs.page_transitions(spark, tables_dir(data_root, "sf0.001"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in text and "RoundRobin" not in text


def test_page_rank_fails_without_convergence(spark):
    actions = spark.createDataFrame(
        [("s", "t1", 1, 1), ("s", "t2", 2, 2), ("s", "t3", 3, 1), ("s", "t4", 4, 3)], "session_id string, action_time string, line_id long, page_id long"
    )
    with pytest.raises(RuntimeError, match="still change"):
        pagerank.page_rank(actions, relative_error=1e-12, steps_per_table=1, max_tables=1)


def test_word_weights_shuffle_texts_and_not_their_words(spark):
    rows = [(1, "b a b\na"), (1, "a\r\n c"), (2, "a"), (3, None), (4, " "), (None, "a")]
    weights = words.document_word_weights(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.word): (r.n, r.documents) for r in weights.collect()}
    assert found == {(1, "a"): (3, 3), (1, "b"): (2, 1), (1, "c"): (1, 1), (2, "a"): (1, 3), (None, "a"): (1, 3)}
    shown = plan(weights)
    assert "hashpartitioning(doc_id" in shown
    assert not re.search(r"hashpartitioning\(doc_id#\w+, word", shown)
