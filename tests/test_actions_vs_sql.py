"""Action-log analyses compared with their DuckDB restatements."""

from __future__ import annotations

import pytest

from loglens import jobs
from loglens.plans import actions_sql as sql
from tests.conftest import duck, duck_rows, spark_rows, tables_dir

CASES = {
    "load_action_log": (jobs.load_action_log, sql.LOAD_ACTION_LOG),
    "action_log_quarantine": (jobs.action_log_quarantine, sql.ACTION_LOG_QUARANTINE),
    "action_log_permissive": (jobs.action_log_permissive, sql.ACTION_LOG_PERMISSIVE),
    "category_counts_exclusive": (jobs.category_counts_exclusive, sql.CATEGORY_COUNTS_EXCLUSIVE),
    "category_counts_independent": (jobs.category_counts_independent, sql.CATEGORY_COUNTS_INDEPENDENT),
    "hot_categories": (jobs.hot_categories, sql.HOT_CATEGORIES),
    "top_ordered_categories": (jobs.top_ordered_categories, sql.TOP_ORDERED_CATEGORIES),
    "top_ordered_categories_independent": (jobs.top_ordered_categories_independent, sql.TOP_ORDERED_CATEGORIES_INDEPENDENT),
    "hot_category_clicks": (jobs.hot_category_clicks, sql.HOT_CATEGORY_CLICKS),
    "hot_category_top_sessions": (jobs.hot_category_top_sessions, sql.HOT_CATEGORY_TOP_SESSIONS),
    "category_session_clicks": (jobs.category_session_clicks, sql.CATEGORY_SESSION_CLICKS),
    "city_hot_categories": (jobs.city_hot_categories, sql.CITY_HOT_CATEGORIES),
    "hot_products": (jobs.hot_products, sql.HOT_PRODUCTS),
    "daily_category_counts": (jobs.daily_category_counts, sql.DAILY_CATEGORY_COUNTS),
    "action_kinds": (jobs.action_kinds, sql.ACTION_KINDS),
    "order_actions": (jobs.order_actions, sql.ORDER_ACTIONS),
    "ordered_category_ids": (jobs.ordered_category_ids, sql.ORDERED_CATEGORY_IDS),
    "category_pairs_ordered_together": (jobs.category_pairs_ordered_together, sql.CATEGORY_PAIRS_ORDERED_TOGETHER),
    "funnel_source_actions": (jobs.funnel_source_actions, sql.FUNNEL_SOURCE_ACTIONS),
    "page_visits": (jobs.page_visits, sql.PAGE_VISITS),
    "page_transitions": (jobs.page_transitions, sql.PAGE_TRANSITIONS),
    "funnel_transition_counts": (jobs.funnel_transition_counts, sql.FUNNEL_TRANSITION_COUNTS),
    "page_conversion": (jobs.page_conversion, sql.PAGE_CONVERSION),
    "daily_page_conversion": (jobs.daily_page_conversion, sql.DAILY_PAGE_CONVERSION),
    "conversion_report_lines": (jobs.conversion_report_lines, sql.CONVERSION_REPORT_LINES),
    "session_summary": (jobs.session_summary, sql.SESSION_SUMMARY),
    "session_length_distribution": (jobs.session_length_distribution, sql.SESSION_LENGTH_DISTRIBUTION),
    "session_paths": (jobs.session_paths, sql.SESSION_PATHS),
    "session_path_segments": (jobs.session_path_segments, sql.SESSION_PATH_SEGMENTS),
    "search_click_through": (jobs.search_click_through, sql.SEARCH_CLICK_THROUGH),
    "hourly_kind_counts": (jobs.hourly_kind_counts, sql.HOURLY_KIND_COUNTS),
    "top_search_keywords": (jobs.top_search_keywords, sql.TOP_SEARCH_KEYWORDS),
    "late_action_lines": (jobs.late_action_lines, sql.LATE_ACTION_LINES),
    "city_page_conversion": (jobs.city_page_conversion, sql.CITY_PAGE_CONVERSION),
    "search_next_click_categories": (jobs.search_next_click_categories, sql.SEARCH_NEXT_CLICK_CATEGORIES),
    "duplicate_action_lines": (jobs.duplicate_action_lines, sql.DUPLICATE_ACTION_LINES),
    "dedup_hot_categories": (jobs.dedup_hot_categories, sql.DEDUP_HOT_CATEGORIES),
    "action_log_quality_by_file": (jobs.action_log_quality_by_file, sql.ACTION_LOG_QUALITY_BY_FILE),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, scale):
    job, query = CASES[name]
    folder = tables_dir(data_root, scale)
    assert spark_rows(job(spark, folder)) == duck_rows(duck(folder), query)
