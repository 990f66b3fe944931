"""Places and running sums within groups of any size.

Rows are dealt to ranges of their order, so a group that is a large part of the
table is spread over many tasks. Each range adds the sums of those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import shared_dir


def in_ranges(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Stores the rows in ranges by ``group`` and ``order``, nulls first; the column ``range`` numbers them."""
    shared_dir(rows.sparkSession)
    return rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()).checkpoint()


def with_running_sums(ranged: DataFrame, group: str, order: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """Adds sums over each row and those before it in its group, for rows from :func:`in_ranges`.

    Sums over the whole group are added too, their names starting with
    ``all_``. ``group`` must not be null. Rows that tie in ``order`` follow one
    another in any order.
    """
    totals = ranged.groupBy("range", group).agg(*(F.sum(value).alias(f"before_{name}") for name, value in sums.items()))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "range",
        group,
        *(F.coalesce(F.sum(f"before_{name}").over(earlier), F.lit(0)).alias(f"before_{name}") for name in sums),
        *(F.sum(f"before_{name}").over(whole).alias(f"all_{name}") for name in sums),
    )
    so_far = Window.partitionBy("range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumns({name: F.sum(value).over(so_far) for name, value in sums.items()})
    joined = within.join(before, ["range", group])
    return joined.withColumns({name: F.col(name) + F.col(f"before_{name}") for name in sums}).drop(*(f"before_{name}" for name in sums))
