"""Per-session and per-keyword views of the action log.

Session-wide aggregates (size, time range, distinct pages) are plain
``groupBy`` aggregations with partial aggregation, so a crawler session is
pre-summed in every task instead of gathered into one. Next-action questions
use the two-level successor of :mod:`loglens.operators.sessions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.time import seconds
from loglens.operators.ranking import top_k
from loglens.operators.sessions import ordered_list, with_successor


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: size, first/last time, distinct pages and lines of each kind."""
    return actions.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
        F.countDistinct("page_id").alias("pages"),
        F.count_if(F.col("click_category_id").isNotNull()).alias("click_lines"),
        F.count_if(F.col("order_category_ids").isNotNull()).alias("order_lines"),
        F.count_if(F.col("pay_category_ids").isNotNull()).alias("pay_lines"),
    )


def session_length_distribution(actions: DataFrame) -> DataFrame:
    """Number of sessions having each number of actions."""
    lengths = actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("actions"))
    return lengths.groupBy("actions").agg(F.count(F.lit(1)).alias("sessions"))


def session_paths(actions: DataFrame) -> DataFrame:
    """The pages of each session in session order, repeats kept.

    The list of a session is a single value; a very long session yields a very
    long array that must fit in one task.
    """
    return ordered_list(actions, "session_id", "action_time", ["line_id"], "page_id", "pages")


def session_path_segments(actions: DataFrame, bucket_chars: int = 16) -> DataFrame:
    """The session paths cut into one row per session and minute of ``action_time``.

    ``session_id, segment, pages``: ``segment`` is the time prefix (default
    ``yyyy-MM-dd HH:mm``); the pages of a segment are in session order, and
    concatenating a session's segments in ``segment`` order gives its whole
    path. A row grows with the lines a session has in one minute, so a crawler
    session is spread over many rows and tasks.
    """
    segmented = actions.withColumn("segment", F.coalesce(F.substring("action_time", 1, bucket_chars), F.lit("")))
    entries = F.sort_array(F.collect_list(F.struct("action_time", "line_id", "page_id")))
    return segmented.groupBy("session_id", "segment").agg(entries.alias("_e")).select(
        "session_id", "segment", F.transform(F.col("_e"), lambda x: x["page_id"]).alias("pages")
    )


def search_click_through(actions: DataFrame) -> DataFrame:
    """Per keyword: searches, those immediately followed by a click in the session, and the rate."""
    cols = actions.select("line_id", "session_id", "action_time", "search_keyword", "click_category_id")
    steps = with_successor(cols, "session_id", "action_time", ["line_id"], ["click_category_id"])
    clicked = F.col("has_next") & F.col("next_click_category_id").isNotNull()
    counts = (
        steps.filter(F.col("search_keyword").isNotNull())
        .groupBy(F.col("search_keyword").alias("keyword"))
        .agg(F.count(F.lit(1)).alias("searches"), F.count_if(clicked).alias("clicked"))
    )
    return counts.withColumn("rate", F.col("clicked").cast("double") / F.col("searches").cast("double"))


def search_next_click_categories(actions: DataFrame) -> DataFrame:
    """For each keyword, the categories clicked right after searching it, with counts.

    ``keyword, category_id, clicks``: a search line followed in its session by
    a click line counts once for that click's category.
    """
    cols = actions.select("line_id", "session_id", "action_time", "search_keyword", "click_category_id")
    steps = with_successor(cols, "session_id", "action_time", ["line_id"], ["click_category_id"])
    followed = steps.filter(F.col("search_keyword").isNotNull() & F.col("next_click_category_id").isNotNull())
    return followed.groupBy(
        F.col("search_keyword").alias("keyword"), F.col("next_click_category_id").alias("category_id")
    ).agg(F.count(F.lit(1)).alias("clicks"))


def hourly_kind_counts(actions: DataFrame) -> DataFrame:
    """Lines per recorded hour (first 13 characters of action_time), with kind counts."""
    timed = actions.filter(F.length("action_time") >= 13)
    return timed.groupBy(F.substring("action_time", 1, 13).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("search_keyword").isNotNull()).alias("searches"),
        F.count_if(F.col("click_category_id").isNotNull()).alias("clicks"),
        F.count_if(F.col("order_category_ids").isNotNull()).alias("orders"),
        F.count_if(F.col("pay_category_ids").isNotNull()).alias("pays"),
    )


def top_search_keywords(actions: DataFrame, k: int = 20) -> DataFrame:
    """The k most searched keywords (ties by keyword, code-point order)."""
    counts = (
        actions.filter(F.col("search_keyword").isNotNull())
        .groupBy(F.col("search_keyword").alias("keyword"))
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    return top_k(counts, [F.desc("searches"), F.asc("keyword")], k).select("keyword", "searches", "rank")


def approx_distinct_users_per_page(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per page."""
    return actions.groupBy("page_id").agg(F.approx_count_distinct("user_id", rsd).alias("users"))


def _stays(actions: DataFrame) -> DataFrame:
    """``page_id, stay``: seconds from each line to the next of its session.

    Stays that start or end at something other than a calendar time are left
    out. Every day has 24 hours.
    """
    cols = actions.select("line_id", "session_id", "action_time", "page_id")
    steps = with_successor(cols, "session_id", "action_time", ["line_id"], ["action_time"])
    stays = steps.select("page_id", (seconds("next_action_time") - seconds("action_time")).alias("stay"))
    return stays.filter(F.col("stay").isNotNull())


def page_stay_time(actions: DataFrame) -> DataFrame:
    """Stays per page, their total and average seconds."""
    return _stays(actions).groupBy("page_id").agg(F.count("stay").alias("stays"), F.sum("stay").alias("seconds"), F.avg("stay").alias("average"))


def page_stay_percentiles(actions: DataFrame, shares: Sequence[float] = (0.5, 0.95)) -> DataFrame:
    """``page_id, share, seconds``: the shortest stay that at least this share of a page's stays does not exceed.

    Exact. Stays are counted per length first, so a page has at most one row
    for each length that occurs, however often it is visited.
    """
    lengths = _stays(actions).groupBy("page_id", "stay").agg(F.count("*").alias("stays"))
    page = Window.partitionBy("page_id")
    up_to = lengths.select("page_id", "stay", F.sum("stays").over(page.orderBy("stay")).alias("reached"), F.sum("stays").over(page).alias("all"))
    wanted = up_to.withColumn("share", F.explode(F.array(*(F.lit(float(s)) for s in shares)))).filter(F.col("reached") >= F.col("share") * F.col("all"))
    return wanted.groupBy("page_id", "share").agg(F.min("stay").alias("seconds"))


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active each number of days later.

    ``first_date, days_after, cohort, active, rate``; lines without a calendar
    date are left out.
    """
    day = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date").try_cast("date"))
    days = actions.select("user_id", day.alias("day")).filter(F.col("day").isNotNull()).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    active = days.withColumn("first", first).groupBy("first", F.date_diff("day", "first").alias("days_after"))
    counts = active.agg(F.count(F.lit(1)).alias("active"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort", cohort).select(
        F.col("first").cast("string").alias("first_date"), "days_after", "cohort", "active", (F.col("active") / F.col("cohort")).alias("rate")
    )


def crawler_sessions(actions: DataFrame, most_hours: int = 24) -> DataFrame:
    """Sessions active in more than ``most_hours`` different clock hours, longer than people browse in one session.

    ``session_id, user_id, actions, active_hours, first_time, last_time``;
    ``user_id`` is the smallest of the session.
    """
    hours = actions.groupBy("session_id", F.substring("action_time", 1, 13).alias("hour")).agg(
        F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("actions"), F.min("action_time").alias("first"), F.max("action_time").alias("last")
    )
    sessions = hours.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.sum("actions").alias("actions"), F.count(F.lit(1)).alias("active_hours"),
        F.min("first").alias("first_time"), F.max("last").alias("last_time"),
    )
    return sessions.filter(F.col("active_hours") > most_hours)
