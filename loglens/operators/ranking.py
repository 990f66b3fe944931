"""Global top-k and per-group top-n.

Ties are always broken by an explicit final key so results are deterministic;
ranks come from ``row_number`` (never ``rank``), so a tie is cut, not expanded.

* :func:`top_k` becomes ``TakeOrderedAndProject``: each task keeps its own k
  best rows and only those reach the single final task, so it scales with the
  input while the final step stays k rows.
* :func:`top_n_per_group` becomes a window with ``WindowGroupLimit``: each map
  task keeps at most n rows per group before the shuffle, so a hot group never
  ships more than n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def ranked_lists(
    ranked: DataFrame, group: Sequence[str], items: Sequence[str], rank: str = "rank", name: str = "top"
) -> DataFrame:
    """One row per group holding its items as a list in rank order.

    The input must already be limited to n rows per group, so each list is
    bounded by n.
    """
    collected = F.sort_array(F.collect_list(F.struct(F.col(rank).alias("_r"), *[F.col(c) for c in items])))
    as_items = F.transform(F.col("_l"), lambda x: F.struct(*[x[c].alias(c) for c in items]))
    return ranked.groupBy(*group).agg(collected.alias("_l")).select(*group, as_items.alias(name))
