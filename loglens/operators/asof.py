"""The last value before each row of its group, however far back, safe for huge groups.

Rows are put in order per group and minute, so a group with a large share of
all rows is spread over many tasks. Across minutes only one value each is
carried on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.sessions import MINUTE_PREFIX


def with_last_before(df: DataFrame, group: str, time: str, tie: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds the last ``value`` that isn't NULL on an earlier row of the same ``group``, or NULL.

    Rows go by ``time`` as text, then ``tie``. ``group`` must not be NULL.
    """
    rows = df.withColumn("_bucket", F.coalesce(F.substring(time, 1, MINUTE_PREFIX), F.lit("")))
    earlier = Window.partitionBy(group, "_bucket").orderBy(time, *tie).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_within", F.last(value, ignorenulls=True).over(earlier))
    last = F.max(F.when(F.col(value).isNotNull(), F.struct(time, *tie, F.col(value).alias("_value"))))
    buckets = rows.groupBy(group, "_bucket").agg(last["_value"].alias("_last"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(group, "_bucket", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    found = within.join(carried, [group, "_bucket"])
    return found.select(*df.columns, F.coalesce("_within", "_carried").alias(name))
