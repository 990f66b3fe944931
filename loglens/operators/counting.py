"""Counting actions by kind.

A line is a *click* when its click id is present, an *order* when its order
list is present and a *pay* when its pay list is present; it may be several or
none. Two counting rules exist:

* exclusive - only the first present kind of click, order, pay counts;
* independent - every present kind counts.

A counted click adds 1 to its click id; a counted order or pay adds 1 to each
id of its list, repeats included. Both rules expand each line into one row per
counted id with a single generator (``explode`` / ``inline``), then one
``groupBy().agg()`` sums the kinds. The aggregate runs partially on the map
side, so hot ids (a crawler clicking one category) are pre-summed per task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLICK, ORDER, PAY = 0, 1, 2


def action_kind(click: str = "click_category_id", order: str = "order_category_ids", pay: str = "pay_category_ids") -> Column:
    """The line's kind by priority: ``click``, ``order``, ``pay``, else NULL."""
    return (
        F.when(F.col(click).isNotNull(), F.lit("click"))
        .when(F.col(order).isNotNull(), F.lit("order"))
        .when(F.col(pay).isNotNull(), F.lit("pay"))
    )


def kind_events(
    actions: DataFrame,
    exclusive: bool = True,
    click: str = "click_category_id",
    order: str = "order_category_ids",
    pay: str = "pay_category_ids",
    key: str = "category_id",
    keep: Sequence[str] = (),
    click_id: str | None = None,
    order_ids: str | None = None,
    pay_ids: str | None = None,
) -> DataFrame:
    """One row per counted id: ``keep..., key, kind`` (kind 0 click, 1 order, 2 pay).

    ``click``/``order``/``pay`` decide the kinds of a line; ``click_id``,
    ``order_ids`` and ``pay_ids`` name the ids that are counted and default to
    the same columns (products are counted by category-decided kinds). An
    absent (NULL) id counts nothing.
    """
    click_id = click_id or click
    order_ids = order_ids or order
    pay_ids = pay_ids or pay
    keep_cols = [F.col(c) for c in keep]
    clicked = F.filter(F.array(F.col(click_id).cast("string")), lambda x: x.isNotNull())
    if exclusive:
        ids = (
            F.when(F.col(click).isNotNull(), clicked)
            .when(F.col(order).isNotNull(), F.col(order_ids))
            .when(F.col(pay).isNotNull(), F.col(pay_ids))
        )
        kind = (
            F.when(F.col(click).isNotNull(), F.lit(CLICK))
            .when(F.col(order).isNotNull(), F.lit(ORDER))
            .when(F.col(pay).isNotNull(), F.lit(PAY))
        )
        return actions.select(*keep_cols, kind.alias("kind"), F.explode(ids).alias(key)).select(*keep, key, "kind")
    empty = F.array().cast("array<string>")

    def tagged(ids: Column, present: Column, tag: int) -> Column:
        return F.transform(
            F.when(present, F.coalesce(ids, empty)).otherwise(empty),
            lambda x: F.struct(x.alias(key), F.lit(tag).alias("kind")),
        )

    events = F.concat(
        tagged(clicked, F.col(click).isNotNull(), CLICK),
        tagged(F.col(order_ids), F.col(order).isNotNull(), ORDER),
        tagged(F.col(pay_ids), F.col(pay).isNotNull(), PAY),
    )
    return actions.select(*keep_cols, F.inline(events)).select(*keep, key, "kind")


def sum_kinds(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., clicks, orders, pays`` summed from :func:`kind_events` rows."""
    return events.groupBy(*keys).agg(
        F.count_if(F.col("kind") == CLICK).alias("clicks"),
        F.count_if(F.col("kind") == ORDER).alias("orders"),
        F.count_if(F.col("kind") == PAY).alias("pays"),
    )


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key combination, as ``keys..., name`` (bigint)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


KIND_COLUMNS = {"click": "click_category_id", "order": "order_category_ids", "pay": "pay_category_ids"}
COUNTERS = ("clicks", "orders", "pays")


def filter_action_kind(actions: DataFrame, kind: str) -> DataFrame:
    """Lines carrying ``kind`` (click, order or pay), whatever else they carry."""
    return actions.filter(F.col(KIND_COLUMNS[kind]).isNotNull())


def kind_ids(actions: DataFrame, kind: str, key: str = "category_id") -> DataFrame:
    """One row per id of ``kind`` on lines carrying it (a click id, or each list element)."""
    column = F.col(KIND_COLUMNS[kind])
    ids = F.array(column) if kind == "click" else column
    return filter_action_kind(actions, kind).select(F.explode(ids).alias(key))


def sum_counters(df: DataFrame, keys: Sequence[str], counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Element-wise sums of several counters per key."""
    return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counters])
