"""Daily figures of the shop: visitors, sessions, what they did and who bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {"searches": "search_keyword", "clicks": "click_category_id", "orders": "order_category_ids", "pays": "pay_category_ids"}


def daily_visits(actions: DataFrame) -> DataFrame:
    """Lines of each kind per ``date, user_id, session_id``."""
    return actions.groupBy("date", "user_id", "session_id").agg(*[F.count_if(F.col(c).isNotNull()).alias(k) for k, c in KINDS.items()])


def first_dates(visits: DataFrame) -> DataFrame:
    """The first ``date`` of each ``user_id``."""
    return visits.groupBy("user_id").agg(F.min("date").alias("date"))


def shop_report(visits: DataFrame, dates: DataFrame) -> DataFrame:
    """The report of the given ``dates``, from the visits of the whole log.

    ``date, users, new_users, sessions, searches, clicks, orders, pays, buyers``;
    users are new on their first date.
    """
    figures = visits.join(dates, "date", "left_semi").groupBy("date").agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("session_id").alias("sessions"),
        *[F.sum(k).alias(k) for k in KINDS], F.count_distinct(F.when(F.col("pays") > 0, F.col("user_id"))).alias("buyers"),
    )
    new = first_dates(visits).groupBy("date").agg(F.count(F.lit(1)).alias("new_users"))
    return figures.join(new, "date", "left").select(
        "date", "users", F.coalesce("new_users", F.lit(0)).alias("new_users"), "sessions", *KINDS, "buyers"
    )
