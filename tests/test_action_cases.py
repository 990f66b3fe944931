"""Hand-derived results on a nine-line action log covering the counting and session rules.

The log covers a repeated id (line 2), out-of-order times (2-3), a line of no
kind (4), an off-funnel page (5), lines of several kinds (5, 9), a reload
(7-8), equal times (8-9) and a trailing comma (9).
"""

from __future__ import annotations

import pytest

from loglens.plans import categories, funnel, sessions
from loglens.sources.actions import parse_actions, parse_actions_permissive, parse_actions_strict, quarantine_actions
from tests.helpers import line_table, rows

# A small action log made up for the test.
LOG = [
    "2024-01-01_1_s1_1_2024-01-01 10:00:00_null_7_70_null_null_null_null_3",
    "2024-01-01_1_s1_3_2024-01-01 10:00:20_null_-1_-1_7,9,9_70,90,91_null_null_3",
    "2024-01-01_1_s1_2_2024-01-01 10:00:10_null_7_71_null_null_null_null_3",
    "2024-01-01_2_s2_1_2024-01-01 11:00:00_phone_-1_-1_null_null_null_null_5",
    "2024-01-01_2_s2_8_2024-01-01 11:00:05_null_9_90_4_40_4_40_5",
    "2024-01-01_2_s2_2_2024-01-01 11:00:09_null_-1_-1_null_null_7,9_70,90_5",
    "2024-01-01_3_s3_1_2024-01-01 12:00:00_null_10_99_null_null_null_null_5",
    "2024-01-01_3_s3_1_2024-01-01 12:00:03_null_7_70_null_null_null_null_5",
    "2024-01-01_3_s3_2_2024-01-01 12:00:03_null_-1_-1_10,_99_10_99_5",
]


@pytest.fixture(scope="module")
def actions(spark):
    return parse_actions(line_table(spark, LOG)).cache()


def test_hot_categories_exclusive(actions):
    got = [tuple(r) for r in categories.hot_categories(actions).orderBy("rank").collect()]
    assert got == [("7", 3, 1, 1, 1), ("9", 1, 2, 1, 2), ("10", 1, 1, 0, 3)]


def test_top_ordered_categories_independent(actions):
    got = [tuple(r) for r in categories.top_ordered_categories(actions, exclusive=False).orderBy("rank").collect()]
    assert got == [("9", 1, 2, 1, 1), ("10", 1, 1, 1, 2), ("4", 0, 1, 1, 3), ("7", 3, 1, 1, 4)]


def test_top_ordered_categories_exclusive(actions):
    got = [tuple(r) for r in categories.top_ordered_categories(actions).orderBy("rank").collect()]
    assert got == [("9", 1, 2, 1, 1), ("10", 1, 1, 0, 2), ("7", 3, 1, 1, 3)]


def test_independent_equals_exclusive_without_multi_kind_lines(spark):
    single = [line for i, line in enumerate(LOG) if i not in (4, 8)]
    acts = parse_actions(line_table(spark, single))
    assert rows(categories.category_counts(acts, True)) == rows(categories.category_counts(acts, False))


def test_hot_category_top_sessions(actions):
    got = rows(categories.hot_category_top_sessions(actions))
    assert got == [("10", 1, "s3", 1), ("7", 1, "s1", 2), ("7", 2, "s3", 1), ("9", 1, "s2", 1)]


def test_session_paths_follow_time_then_line_id(actions):
    got = {r.session_id: r.pages for r in sessions.session_paths(actions).collect()}
    assert got == {"s1": [1, 2, 3], "s2": [1, 8, 2], "s3": [1, 1, 2]}


def test_page_conversion_single_hop(actions):
    got = rows(funnel.page_conversion(actions))
    assert got == [(1, 2, 2, 4, 0.5), (2, 3, 1, 3, 1 / 3)]


def test_page_transitions_one_fewer_per_session(actions):
    got = funnel.page_transitions(actions).groupBy("session_id").count().collect()
    assert sorted((r.session_id, r["count"]) for r in got) == [("s1", 2), ("s2", 2), ("s3", 2)]


def test_report_lines_use_six_decimals(actions):
    got = sorted(r.value for r in funnel.conversion_report_lines(funnel.page_conversion(actions)).collect())
    assert got == ["页面1跳转到页面2的转换率为：0.500000", "页面2跳转到页面3的转换率为：0.333333"]


def test_rate_text_rounds_half_up(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 8), (1, 128), (2, 3), (7, 7)], "t bigint, v bigint")
    got = [r[0] for r in df.select(funnel.rate_text(F.col("t"), F.col("v"))).collect()]
    assert got == ["0.125000", "0.007813", "0.666667", "1.000000"]


def test_trailing_comma_and_sentinels(actions):
    row = actions.filter("line_id = 9").first()
    assert row.order_category_ids == ["10"]
    assert row.click_category_id is None and row.click_product_id is None
    assert actions.filter("line_id = 4").first().search_keyword == "phone"
    assert actions.filter("line_id = 1").first().search_keyword is None


def test_category_ids_are_text(spark):
    log = [
        "2024-01-01_1_s1_1_2024-01-01 10:00:00_null_01_70_null_null_null_null_3",
        "2024-01-01_1_s1_1_2024-01-01 10:00:01_null_1_70_null_null_null_null_3",
    ]
    got = rows(categories.category_counts(parse_actions(line_table(spark, log))))
    assert got == [("01", 1, 0, 0), ("1", 1, 0, 0)]


# Damaged lines, made up for the test.
DAMAGED = [
    "2024-01-01_1_s1_1_2024-01-01 10:00:00_null_7_70_null_null_null_null_3\r",
    "2024-01-01_1_s1_1",
    "",
    "2024-01-01_ 1_s1_1_2024-01-01 10:00:00_null_7_70_null_null_null_null_3",
    "2024-01-01_1_s1_99999999999999999999_2024-01-01 10:00:00_null_7_70_null_null_null_null_3",
    "2024-01-01_1_s1_1_2024-01-01 10:00:00_null_7_70_null_null_null_null_NULL",
    "2024-01-01_1_s1_1_2024-01-01 10:00:00_null_7_70_null_null_null_null_3_extra",
    "2024-01-01_1_s1_1_2024-01-01 10:00:00_key_word_7_70_null_null_null_null_3",
]


def test_quarantine_and_typed_table_partition_the_lines(spark):
    lines = line_table(spark, DAMAGED)
    typed = {r.line_id for r in parse_actions(lines).collect()}
    bad = {r.line_id: r.reason for r in quarantine_actions(lines).collect()}
    assert typed == {1, 7}
    assert bad == {2: "too_few_fields", 3: "too_few_fields", 4: "bad_integer", 5: "bad_integer",
                   6: "bad_integer", 8: "bad_integer"}
    assert quarantine_actions(lines).filter("line_id = 3").first().value == ""


def test_permissive_keeps_non_empty_lines_with_nulls(spark):
    got = {r.line_id: r for r in parse_actions_permissive(line_table(spark, DAMAGED)).collect()}
    assert 3 not in got
    assert got[2].page_id == 1 and got[2].action_time is None and got[2].valid is False
    assert got[4].user_id is None and got[4].valid is False
    assert got[1].valid is True and got[1].city_id == 3


def test_strict_load_fails_naming_a_line(spark):
    with pytest.raises(Exception, match="line_id=2"):
        parse_actions_strict(line_table(spark, DAMAGED[:2])).count()
    assert parse_actions_strict(line_table(spark, LOG)).count() == len(LOG)


def test_empty_input_gives_empty_results_with_schema(spark):
    empty = line_table(spark, [])
    acts = parse_actions(empty)
    assert categories.hot_categories(acts).count() == 0
    assert funnel.page_conversion(acts).columns == ["from_page", "to_page", "transitions", "visits", "rate"]
    assert funnel.page_conversion(acts).count() == 0


def test_absent_click_product_counts_no_product(spark):
    from loglens.sources.actions import parse_actions as parse

    log = [
        "2024-01-01_1_s1_1_2024-01-01 10:00:00_null_7_-1_null_null_null_null_3",
        "2024-01-01_1_s1_1_2024-01-01 10:00:01_null_7_070_null_null_null_null_3",
    ]
    acts = parse(line_table(spark, log), raw_fields={"click_product_text": 7})
    assert rows(categories.hot_products(acts)) == [("070", 1, 0, 0, 1)]


def test_page_stay_time(actions):
    got = {r.page_id: (r.stays, r.seconds, r.average) for r in sessions.page_stay_time(actions).collect()}
    assert got == {1: (4, 18, 4.5), 2: (1, 10, 10.0), 8: (1, 4, 4.0)}


def test_user_retention(spark):
    days = [("2024-02-28", 1), ("2024-02-28", 1), ("2024-03-01", 1), ("2024-02-28", 2), ("2024-03-01", 3), ("2024-02-30", 4), ("later", 1)]
    got = rows(sessions.user_retention(spark.createDataFrame(days, "date string, user_id long")))
    assert got == [("2024-02-28", 0, 2, 2, 1.0), ("2024-02-28", 2, 2, 1, 0.5), ("2024-03-01", 0, 1, 1, 1.0)]


def test_category_click_to_order_rate(actions):
    got = [tuple(r) for r in categories.category_click_to_order_rate(actions).orderBy("rank").collect()]
    assert got == [("10", 1, 1, 1.0, 1), ("7", 3, 1, 1 / 3, 2), ("9", 1, 0, 0.0, 3)]
