"""Hand-derived results of the session, search, city and quality reports on the small log of the counting cases."""

from __future__ import annotations

import pytest

from loglens.plans import categories, funnel, quality, sessions
from loglens.sources.actions import parse_actions
from tests.helpers import LINE_SCHEMA, line_table, rows
from tests.test_action_cases import LOG

DAY = "2024-01-01"


@pytest.fixture(scope="module")
def actions(spark):
    return parse_actions(line_table(spark, LOG)).cache()


def test_city_hot_categories(actions):
    got = categories.city_hot_categories(actions).select("city_id", "rank", "category_id", "clicks", "orders", "pays")
    assert sorted(map(tuple, got.collect())) == [
        (3, 1, "7", 2, 1, 0), (3, 2, "9", 0, 2, 0), (5, 1, "10", 1, 1, 0), (5, 2, "7", 1, 0, 1), (5, 3, "9", 1, 0, 1),
    ]


def test_pairs_ordered_together_ignore_repeats_in_a_list(actions):
    assert rows(categories.category_pairs_ordered_together(actions)) == [("7", "9", 1)]


def test_conversion_per_day_and_city(actions):
    assert rows(funnel.daily_page_conversion(actions)) == [(DAY, 1, 2, 2, 4, 0.5), (DAY, 2, 3, 1, 3, 1 / 3)]
    assert rows(funnel.city_page_conversion(actions)) == [(3, 1, 2, 1, 1, 1.0), (3, 2, 3, 1, 1, 1.0), (5, 1, 2, 1, 3, 1 / 3)]


def test_session_summary(actions):
    assert rows(sessions.session_summary(actions)) == [
        ("s1", 3, f"{DAY} 10:00:00", f"{DAY} 10:00:20", 3, 2, 1, 0),
        ("s2", 3, f"{DAY} 11:00:00", f"{DAY} 11:00:09", 3, 1, 1, 2),
        ("s3", 3, f"{DAY} 12:00:00", f"{DAY} 12:00:03", 2, 2, 1, 1),
    ]


def test_searches_and_the_next_click(spark, actions):
    assert rows(sessions.search_click_through(actions)) == [("phone", 1, 1, 1.0)]
    assert rows(sessions.search_next_click_categories(actions)) == [("phone", "9", 1)]
    searches = spark.createDataFrame([(k,) for k in ("b", "a", "b", None, "c", "a")], "search_keyword string")
    assert rows(sessions.top_search_keywords(searches, 2)) == [("a", 2, 1), ("b", 2, 2)]


def test_hourly_kinds(actions):
    assert rows(sessions.hourly_kind_counts(actions)) == [
        (f"{DAY} 10", 3, 0, 2, 1, 0), (f"{DAY} 11", 3, 1, 1, 1, 2), (f"{DAY} 12", 3, 0, 2, 1, 1),
    ]


def test_late_repeated_and_damaged_lines(spark):
    """The damaged lines are made up for the test."""
    on_time, late, undated = "actions/dt=2024-01-01/a.log", "actions/dt=2024-01-03/a.log", "a.log"
    files = [(on_time, LOG[0]), (on_time, ""), (on_time, "bad"), (late, LOG[0]), (late, LOG[1]), (late, LOG[1] + "\r"), (late, "bad"), (late, ""), (undated, LOG[2])]
    lines = spark.createDataFrame([(i, f, v) for i, (f, v) in enumerate(files, 1)], LINE_SCHEMA)
    assert rows(quality.late_action_lines(lines)) == [(i, DAY, "2024-01-03", 2) for i in (4, 5, 6)]
    assert sorted(rows(quality.duplicate_action_lines(lines))) == sorted([(LOG[0], 2, 1), (LOG[1], 2, 5), ("bad", 2, 3)])
    assert rows(quality.action_log_quality_by_file(lines)) == [(undated, 1, 0, 0, 0, 0), (on_time, 3, 2, 1, 0, 0), (late, 5, 2, 1, 3, 3)]
