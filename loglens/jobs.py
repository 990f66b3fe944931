"""One entry point per analysis: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the line tables as Parquet
(``action_lines.parquet``, ``dwell_lines.parquet``, ``ad_lines.parquet``,
``text_lines.parquet``, ``report_lines.parquet``, ``number_lines.parquet``),
each with columns ``line_id, file_name, value``. Every job reads the whole
table it needs and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.plans import ads, categories, dwell, funnel, numbers, pagerank, products, quality, reports, routes, sales, searches, sessions, visits, words
from loglens.sources import actions as action_source
from loglens.sources import ads as ad_source
from loglens.sources import dwell as dwell_source
from loglens.session import new_state_dir
from loglens.sources.lines import read_lines, read_table, table_path


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, name))


def _actions(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return action_source.parse_actions(_lines(spark, tables_dir, "action_lines"), **options)


# Loading and validation


def load_action_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed table of the valid action lines."""
    return _actions(spark, tables_dir)


def action_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid action lines with the reason they failed."""
    return action_source.quarantine_actions(_lines(spark, tables_dir, "action_lines"))


def action_log_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty action line parsed leniently, with a ``valid`` flag."""
    return action_source.parse_actions_permissive(_lines(spark, tables_dir, "action_lines"))


def validate_action_log_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table, failing on the first invalid line when evaluated."""
    return action_source.parse_actions_strict(_lines(spark, tables_dir, "action_lines"))


def load_dwell_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed dwell rows of the valid dwell lines."""
    return dwell_source.parse_dwell(_lines(spark, tables_dir, "dwell_lines"))


def load_ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group key and ad id of every valid ad line."""
    return ad_source.parse_ads(_lines(spark, tables_dir, "ad_lines"))


def ad_log_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty ad line parsed leniently, with a ``valid`` flag."""
    return ad_source.parse_ads_permissive(_lines(spark, tables_dir, "ad_lines"))


def validate_ad_log_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed ad log, failing on an invalid line when evaluated."""
    return ad_source.parse_ads_strict(_lines(spark, tables_dir, "ad_lines"))


# Categories and products


def category_counts_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click, order and pay counts per category, first present kind only."""
    return categories.category_counts(_actions(spark, tables_dir), exclusive=True)


def category_counts_independent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click, order and pay counts per category, every present kind."""
    return categories.category_counts(_actions(spark, tables_dir), exclusive=False)


def hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 categories by clicks, orders, pays."""
    return categories.hot_categories(_actions(spark, tables_dir), k=10)


def top_ordered_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 categories by orders, exclusive counting."""
    return categories.top_ordered_categories(_actions(spark, tables_dir), k=5, exclusive=True)


def top_ordered_categories_independent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 categories by orders, independent counting."""
    return categories.top_ordered_categories(_actions(spark, tables_dir), k=5, exclusive=False)


def hot_category_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click lines in the top 10 categories."""
    return categories.hot_category_clicks(_actions(spark, tables_dir), k=10)


def hot_category_top_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 sessions by clicks in each top-10 category."""
    return categories.hot_category_top_sessions(_actions(spark, tables_dir), k=10, n=5)


def hot_category_session_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 sessions of each top-10 category as one list per category."""
    return categories.hot_category_session_lists(_actions(spark, tables_dir), k=10, n=5)


def category_session_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per category and session."""
    return categories.category_session_clicks(_actions(spark, tables_dir))


def city_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 categories of each city."""
    return categories.city_hot_categories(_actions(spark, tables_dir), k=10)


def hot_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 products by clicks, orders, pays."""
    actions = _actions(spark, tables_dir, raw_fields={"click_product_text": 7})
    return categories.hot_products(actions, k=10)


def daily_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive counts per event day and category."""
    return categories.daily_category_counts(_actions(spark, tables_dir))


def action_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line's kind by priority."""
    return categories.action_kinds(_actions(spark, tables_dir))


def order_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines that carry an order."""
    return categories.order_actions(_actions(spark, tables_dir))


def ordered_category_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id in each order list."""
    return categories.ordered_category_ids(_actions(spark, tables_dir))


def category_pairs_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines holding each pair of distinct categories."""
    return categories.category_pairs_ordered_together(_actions(spark, tables_dir))


def approx_distinct_sessions_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clicking sessions per category."""
    return categories.approx_distinct_sessions_per_category(_actions(spark, tables_dir))


# Funnel and sessions


def page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-hop conversion of the funnel 1..7."""
    return funnel.page_conversion(_actions(spark, tables_dir))


def daily_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel conversion per event day."""
    return funnel.daily_page_conversion(_actions(spark, tables_dir))


def city_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel conversion per city."""
    return funnel.city_page_conversion(_actions(spark, tables_dir))


def conversion_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion result as one text line per funnel pair."""
    return funnel.conversion_report_lines(funnel.page_conversion(_actions(spark, tables_dir)))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every in-session page step."""
    return funnel.page_transitions(_actions(spark, tables_dir))


def funnel_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each adjacent funnel pair."""
    return funnel.funnel_transition_counts(_actions(spark, tables_dir))


def funnel_source_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines on funnel pages 1..6."""
    return funnel.funnel_source_actions(_actions(spark, tables_dir))


def page_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per page."""
    return funnel.page_visits(_actions(spark, tables_dir))


def session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of each session in session order."""
    return sessions.session_paths(_actions(spark, tables_dir))


def session_path_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of each session per minute, in session order."""
    return sessions.session_path_segments(_actions(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per session."""
    return sessions.session_summary(_actions(spark, tables_dir))


def session_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per session length."""
    return sessions.session_length_distribution(_actions(spark, tables_dir))


def search_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches immediately followed by a click, per keyword."""
    return sessions.search_click_through(_actions(spark, tables_dir))


def search_next_click_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories clicked right after each search keyword."""
    return sessions.search_next_click_categories(_actions(spark, tables_dir))


def hourly_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per recorded hour by kind."""
    return sessions.hourly_kind_counts(_actions(spark, tables_dir))


def top_search_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent search keywords."""
    return sessions.top_search_keywords(_actions(spark, tables_dir), k=20)


def approx_distinct_users_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per page."""
    return sessions.approx_distinct_users_per_page(_actions(spark, tables_dir))


# Text, dwell, numbers and ads


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token of the text lines."""
    return words.word_count(_lines(spark, tables_dir, "text_lines"))


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every text line."""
    return words.text_tokens(_lines(spark, tables_dir, "text_lines"))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words."""
    return words.top_words(_lines(spark, tables_dir, "text_lines"), k=100)


def approx_word_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens."""
    return words.heavy_hitters(_lines(spark, tables_dir, "text_lines"), share=0.001)


def female_dwell_over_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-person totals over 120 on lines containing 'female'."""
    return dwell.dwell_over_threshold(_lines(spark, tables_dir, "dwell_lines"), "female", 120)


def dwell_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-person totals over all valid dwell lines."""
    return dwell.dwell_totals(_lines(spark, tables_dir, "dwell_lines"))


def dwell_lines_containing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw dwell lines containing 'female'."""
    return dwell.lines_containing(_lines(spark, tables_dir, "dwell_lines"), "female")


def approx_dwell_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-person totals."""
    return dwell.total_quantiles(_lines(spark, tables_dir, "dwell_lines"))


def group_by_remainder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integers of the number log bucketed by signed remainder modulo 2."""
    return numbers.group_by_remainder(_lines(spark, tables_dir, "number_lines"), divisor=2)


def remainder_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integers of the number log with their signed remainder modulo 2 and copy counts."""
    return numbers.remainder_value_counts(_lines(spark, tables_dir, "number_lines"), divisor=2)


def top_ads_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 ads of each city key."""
    return ads.top_ads_per_city(_lines(spark, tables_dir, "ad_lines"), n=3)


def top_ads_per_city_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 ads of each city key as one list per city."""
    return ads.top_ads_per_city_lists(_lines(spark, tables_dir, "ad_lines"), n=3)


def daily_city_ad_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions per UTC day, city key and ad."""
    return ads.daily_city_ad_hits(_lines(spark, tables_dir, "ad_lines"))


# Reports


def report_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every report line."""
    return reports.report_triage(_lines(spark, tables_dir, "report_lines"))


def load_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every report line that is a JSON object."""
    return reports.load_reports(_lines(spark, tables_dir, "report_lines"))


def report_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and scans of every usable report."""
    return reports.report_fingerprints(_lines(spark, tables_dir, "report_lines"))


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints shared by several report lines."""
    return reports.duplicate_reports(_lines(spark, tables_dir, "report_lines"))


def report_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engines and detections per usable report."""
    return reports.report_detections(_lines(spark, tables_dir, "report_lines"))


def engine_detection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and detections per scan engine."""
    return reports.engine_detection_counts(_lines(spark, tables_dir, "report_lines"))


# Data quality


def late_action_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines that arrived after the day they record."""
    return quality.late_action_lines(_lines(spark, tables_dir, "action_lines"))


def duplicate_action_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts occurring more than once."""
    return quality.duplicate_action_lines(_lines(spark, tables_dir, "action_lines"))


def dedup_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot categories counting each distinct line text once."""
    return quality.dedup_hot_categories(_lines(spark, tables_dir, "action_lines"), k=10)


def action_log_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file quality report of the action log."""
    return quality.action_log_quality_by_file(_lines(spark, tables_dir, "action_lines"))


def page_rank_of_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped PageRank of pages under the in-session transition graph."""
    return pagerank.page_rank(_actions(spark, tables_dir))


# Visitors


def page_stay_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays and seconds spent per page before the next action."""
    return sessions.page_stay_time(_actions(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's new users active again on later days."""
    return sessions.user_retention(_actions(spark, tables_dir))


def category_click_to_order_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked by orders per click in the same session."""
    return categories.category_click_to_order_rate(_actions(spark, tables_dir))


def session_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sessions that reach each funnel step in order."""
    return funnel.session_funnel(_actions(spark, tables_dir))


def crawler_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions too long to be a person's."""
    return sessions.crawler_sessions(_actions(spark, tables_dir))


def order_payment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that a user ordered and paid for a different number of times."""
    return products.order_payment_gaps(_actions(spark, tables_dir))


def also_bought_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the five others whose buyers overlap most with its own."""
    return products.also_bought(_actions(spark, tables_dir), n=5)


# Reach, rescans and documents


def ad_daily_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, people reached and people newly reached per ad and day."""
    return ads.ad_daily_reach(_lines(spark, tables_dir, "ad_lines"))


def report_engine_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of scan engines agrees on a report."""
    return reports.engine_agreement(_lines(spark, tables_dir, "report_lines"))


def sample_verdict_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescans that changed the verdict on a sample."""
    return reports.verdict_changes(_lines(spark, tables_dir, "report_lines"))


def document_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of each word in each document, for keyword lists and search."""
    return words.document_word_weights(read_table(spark, tables_dir, "documents"))


# Visits, searches and sales


def user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, ended by 30 minutes without an action."""
    return visits.user_visits(_actions(spark, tables_dir))


def concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions open in each minute."""
    return visits.concurrent_sessions(_actions(spark, tables_dir))


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per hour against the same hour of other weeks."""
    return visits.unusual_hours(_actions(spark, tables_dir))


def users_by_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated users between any two dates, from stored daily summaries."""
    path = new_state_dir(spark, "daily-users")
    visits.store_daily_users(_actions(spark, tables_dir), path)
    return visits.users_by_date_range(spark, path)


def search_order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders credited to the last search before them in the session."""
    return searches.search_order_attribution(_actions(spark, tables_dir))


def keyword_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search keyword with its most used spelling."""
    return searches.keyword_spellings(_actions(spark, tables_dir))


def frequent_page_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of up to five pages that occur in at least 2% of the sessions."""
    return routes.frequent_page_sequences(_actions(spark, tables_dir))


def page_stay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 95th percentile of the stays on each page."""
    return sessions.page_stay_percentiles(_actions(spark, tables_dir))


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and payments by date, city and category, with every subtotal."""
    return sales.sales_subtotals(_actions(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers scored by how recently, how often and how much they bought."""
    return sales.customer_segments(_actions(spark, tables_dir))


def similar_scan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of scan reports flagged by largely the same engines."""
    return reports.similar_reports(_lines(spark, tables_dir, "report_lines"))


def malware_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name that most scan engines agree on for each malware sample."""
    return reports.sample_names(_lines(spark, tables_dir, "report_lines"))
