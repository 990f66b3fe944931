"""Sales figures: subtotals for dashboards and segments of buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.time import calendar_date

SCORES = 5


def sales_subtotals(actions: DataFrame) -> DataFrame:
    """``date, city_id, category_id, orders, pays`` for each combination, and each subtotal with NULL for what it sums over.

    Every id in an order or pay list counts. Lines are summed up per
    combination first, so subtotals are taken over these few rows.
    """

    def ids(column: str, order: int) -> Column:
        return F.transform(F.coalesce(column, F.array().cast("array<string>")), lambda i: F.struct(i.alias("category_id"), F.lit(order).alias("orders"), F.lit(1 - order).alias("pays")))

    entries = actions.select("date", "city_id", F.inline(F.concat(ids("order_category_ids", 1), ids("pay_category_ids", 0))))
    combinations = entries.groupBy("date", "city_id", "category_id").agg(F.sum("orders").alias("orders"), F.sum("pays").alias("pays"))
    return combinations.cube("date", "city_id", "category_id").agg(F.sum("orders").alias("orders"), F.sum("pays").alias("pays"))


def customer_segments(actions: DataFrame) -> DataFrame:
    """Each buyer's ``recency_score``, ``frequency_score`` and ``volume_score`` from 1 to 5, with the figures behind them.

    A score tells how many fifths of all buyers are strictly worse. They are
    counted from the number of buyers per value, so buyers are never sorted.
    """
    bought = actions.filter(F.col("pay_category_ids").isNotNull()).select("user_id", calendar_date("date").alias("date"), F.coalesce(F.size("pay_product_ids"), F.lit(0)).alias("products"))
    users = bought.filter(F.col("date").isNotNull()).groupBy("user_id").agg(F.max("date").alias("latest"), F.count("*").alias("purchases"), F.sum("products").alias("products"))
    last = users.agg(F.max("latest").alias("last"))
    scored = users.join(F.broadcast(last)).select("user_id", F.datediff("last", "latest").alias("days_since"), "purchases", "products")
    for value, score, worse_first in (("days_since", "recency_score", F.desc), ("purchases", "frequency_score", F.asc), ("products", "volume_score", F.asc)):
        buyers = scored.groupBy(value).agg(F.count("*").alias("buyers"))
        worse = F.sum("buyers").over(Window.orderBy(worse_first(value))) - F.col("buyers")
        scores = buyers.select(value, (1 + F.floor(SCORES * worse / F.sum("buyers").over(Window.partitionBy()))).cast("int").alias(score))
        scored = scored.join(scores, value)
    return scored.select("user_id", "days_since", "purchases", "products", "recency_score", "frequency_score", "volume_score")
