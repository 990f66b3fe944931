"""Category and product rankings over the action log.

Every function takes the typed action table (see
:func:`loglens.sources.actions.parse_actions`) and returns a lazy DataFrame.
Counts come from one generator plus one partial/final aggregate
(:mod:`loglens.operators.counting`); rankings use ``TakeOrderedAndProject`` or
``WindowGroupLimit`` (:mod:`loglens.operators.ranking`), and the only
broadcast is the top-k category list, whose size is bounded by k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.counting import CLICK, ORDER, action_kind, kind_events, sum_kinds
from loglens.operators.ranking import ranked_lists, top_k, top_n_per_group

COUNT_COLUMNS = ("clicks", "orders", "pays")


def _hot_order(key: str = "category_id"):
    return [F.desc("clicks"), F.desc("orders"), F.desc("pays"), F.asc(key)]


def _order_rank(key: str = "category_id"):
    return [F.desc("orders"), F.asc(key)]


def category_counts(actions: DataFrame, exclusive: bool = True) -> DataFrame:
    """``category_id, clicks, orders, pays`` for every category with a nonzero count."""
    return sum_kinds(kind_events(actions, exclusive=exclusive), ["category_id"])


def hot_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """Top k categories by clicks, orders, pays (all descending), then id; exclusive counting."""
    counts = category_counts(actions, exclusive=True)
    return top_k(counts, _hot_order(), k).select("category_id", *COUNT_COLUMNS, "rank")


def top_ordered_categories(actions: DataFrame, k: int = 5, exclusive: bool = True) -> DataFrame:
    """Top k categories by orders only (ties by id, never by clicks or pays)."""
    counts = category_counts(actions, exclusive=exclusive)
    return top_k(counts, _order_rank(), k).select("category_id", *COUNT_COLUMNS, "rank")


def hot_category_clicks(actions: DataFrame, k: int = 10) -> DataFrame:
    """Click lines whose category is one of the top k: ``line_id, category_id, session_id``."""
    hot = hot_categories(actions, k).select("category_id")
    clicks = actions.filter(F.col("click_category_id").isNotNull()).select(
        "line_id", F.col("click_category_id").alias("category_id"), "session_id"
    )
    return clicks.join(F.broadcast(hot), "category_id", "left_semi").select("line_id", "category_id", "session_id")


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (category, session) for every category."""
    clicks = actions.filter(F.col("click_category_id").isNotNull())
    return clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )


def hot_category_top_sessions(actions: DataFrame, k: int = 10, n: int = 5) -> DataFrame:
    """For each top-k category, its n sessions with most clicks (ties by session id)."""
    counts = hot_category_clicks(actions, k).groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_n_per_group(counts, ["category_id"], [F.desc("clicks"), F.asc("session_id")], n)
    return ranked.select("category_id", "rank", "session_id", "clicks")


def hot_category_session_lists(actions: DataFrame, k: int = 10, n: int = 5) -> DataFrame:
    """The same selection as one ordered ``top`` list of (session_id, clicks) per category."""
    return ranked_lists(hot_category_top_sessions(actions, k, n), ["category_id"], ["session_id", "clicks"])


def city_hot_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """Top k categories of each city by clicks, orders, pays; exclusive counting."""
    counts = sum_kinds(kind_events(actions, exclusive=True, keep=["city_id"]), ["city_id", "category_id"])
    ranked = top_n_per_group(counts, ["city_id"], _hot_order(), k)
    return ranked.select("city_id", "rank", "category_id", *COUNT_COLUMNS)


def hot_products(actions: DataFrame, k: int = 10, click_product: str = "click_product_text") -> DataFrame:
    """Top k products, kinds decided by the category fields, ids counted as written text.

    A click whose product field holds the absent marker ``-1`` counts no product.
    """
    raw = F.col(click_product)
    actions = actions.withColumn(click_product, F.when(raw != F.lit("-1"), raw))
    events = kind_events(
        actions,
        exclusive=True,
        key="product_id",
        click_id=click_product,
        order_ids="order_product_ids",
        pay_ids="pay_product_ids",
    )
    counts = sum_kinds(events, ["product_id"])
    return top_k(counts, _hot_order("product_id"), k).select("product_id", *COUNT_COLUMNS, "rank")


def daily_category_counts(actions: DataFrame) -> DataFrame:
    """Exclusive counts per (event day, category); late lines count on their own day."""
    return sum_kinds(kind_events(actions, exclusive=True, keep=["date"]), ["date", "category_id"])


def action_kinds(actions: DataFrame) -> DataFrame:
    """``line_id, kind``: click, order, pay by priority, else NULL."""
    return actions.select("line_id", action_kind().alias("kind"))


def order_actions(actions: DataFrame) -> DataFrame:
    """Lines carrying an order, whatever else they carry."""
    return actions.filter(F.col("order_category_ids").isNotNull()).select("line_id", "session_id", "order_category_ids")


def ordered_category_ids(actions: DataFrame) -> DataFrame:
    """One row per id of each order list: ``line_id, position, category_id``."""
    orders = actions.filter(F.col("order_category_ids").isNotNull())
    return orders.select("line_id", F.posexplode("order_category_ids").alias("position", "category_id"))


def category_pairs_ordered_together(actions: DataFrame) -> DataFrame:
    """How many order lines hold both ids of each unordered pair of distinct categories.

    Pairs are generated inside one order list (at most a few dozen ids), never
    across lines, then counted with a partial aggregate.
    """
    ids = F.array_distinct(F.col("order_category_ids"))
    pairs = F.flatten(
        F.transform(ids, lambda a: F.transform(F.filter(ids, lambda b: b > a), lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))))
    )
    orders = actions.filter(F.col("order_category_ids").isNotNull())
    return orders.select(F.inline(pairs)).groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("lines"))


def approx_distinct_sessions_per_category(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clicking sessions per category.

    Sketches merge across tasks, so memory per category is fixed by ``rsd``.
    """
    clicks = actions.filter(F.col("click_category_id").isNotNull())
    return clicks.groupBy(F.col("click_category_id").alias("category_id")).agg(
        F.approx_count_distinct("session_id", rsd).alias("sessions")
    )


def category_click_to_order_rate(actions: DataFrame) -> DataFrame:
    """All categories by orders over clicks, counted in the sessions that clicked them.

    ``category_id, clicks, orders, rate, rank``; a session's orders count
    whether they come before or after its click.
    """
    events = kind_events(actions, exclusive=False, keep=["session_id"])
    per_session = events.groupBy("session_id", "category_id").agg(
        F.count_if(F.col("kind") == CLICK).alias("clicks"), F.count_if(F.col("kind") == ORDER).alias("orders")
    )
    totals = per_session.filter(F.col("clicks") > 0).groupBy("category_id").agg(F.sum("clicks").alias("clicks"), F.sum("orders").alias("orders"))
    rated = totals.withColumn("rate", F.col("orders") / F.col("clicks"))
    return rated.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rate"), F.asc("category_id"))))
