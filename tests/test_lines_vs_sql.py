"""Word, dwell, number and ad analyses compared with their DuckDB restatements."""

from __future__ import annotations

import pytest

from loglens import jobs
from loglens.plans import lines_sql as sql
from tests.conftest import duck, duck_rows, spark_rows, tables_dir

CASES = {
    "word_count": (jobs.word_count, sql.WORD_COUNT),
    "text_tokens": (jobs.text_tokens, sql.TEXT_TOKENS),
    "top_words": (jobs.top_words, sql.TOP_WORDS),
    "approx_word_heavy_hitters": (jobs.approx_word_heavy_hitters, sql.APPROX_WORD_HEAVY_HITTERS),
    "load_dwell_log": (jobs.load_dwell_log, sql.LOAD_DWELL_LOG),
    "dwell_totals": (jobs.dwell_totals, sql.DWELL_TOTALS),
    "dwell_lines_containing": (jobs.dwell_lines_containing, sql.DWELL_LINES_CONTAINING),
    "female_dwell_over_threshold": (jobs.female_dwell_over_threshold, sql.FEMALE_DWELL_OVER_THRESHOLD),
    "group_by_remainder": (jobs.group_by_remainder, sql.GROUP_BY_REMAINDER),
    "remainder_value_counts": (jobs.remainder_value_counts, sql.REMAINDER_VALUE_COUNTS),
    "load_ad_log": (jobs.load_ad_log, sql.LOAD_AD_LOG),
    "top_ads_per_city": (jobs.top_ads_per_city, sql.TOP_ADS_PER_CITY),
    "daily_city_ad_hits": (jobs.daily_city_ad_hits, sql.DAILY_CITY_AD_HITS),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, scale):
    job, query = CASES[name]
    folder = tables_dir(data_root, scale)
    assert spark_rows(job(spark, folder)) == duck_rows(duck(folder), query)
