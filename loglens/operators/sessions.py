"""The next action of each action within its session, safe for huge sessions.

A plain ``lead().over(Window.partitionBy(session))`` sends a whole session to
one task; one crawler session can hold a large share of all lines, so that
task would have to sort it alone. Instead the order is split in two levels:

1. Rows are windowed per ``(session, bucket)``, where the bucket is a prefix of
   the time text (by default ``yyyy-MM-dd HH:mm``, one minute). A prefix of a
   text is monotone in the text's order, so buckets are ordered like the times
   inside them, and each window partition holds one session-minute.
2. The first and last row of each bucket are windowed per session. The last
   row of a bucket is followed there by the first row of the next non-empty
   bucket, whatever lies between. A session has at most two rows per minute
   of its time span here, however many lines it holds.

The last row of a bucket takes its successor from level 2, every other row
from level 1; the two parts are put together by a union, so the lines are
shuffled once and nothing is joined. Rows keep their order ties through
``tie`` columns (a unique column such as ``line_id`` makes the order total).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_PREFIX = 16


def with_successor(
    df: DataFrame,
    session: str,
    time: str,
    tie: Sequence[str],
    carry: Sequence[str],
    bucket_chars: int = MINUTE_PREFIX,
) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry`` and ``has_next``.

    The successor of a row is the next row of the same ``session`` in the order
    ``time`` (as text), then ``tie``. The last row of a session has
    ``has_next`` false and NULL ``next_<c>``.
    """
    bucket = F.coalesce(F.substring(F.col(time), 1, bucket_chars), F.lit(""))
    columns = list(dict.fromkeys([*df.columns, session, time, *tie, *carry]))
    order = [F.col(time), *[F.col(c) for c in tie]]
    rows = df.select(*columns, bucket.alias("_bucket")).repartition(session, "_bucket")
    within = Window.partitionBy(session, "_bucket").orderBy(*order)

    def with_next(part: DataFrame, window, has_next: str) -> DataFrame:
        leads = [F.lead(F.col(c)).over(window).alias(f"next_{c}") for c in carry]
        return part.select("*", *leads, F.lead(F.lit(True)).over(window).isNotNull().alias(has_next))

    nexts = [f"next_{c}" for c in carry]
    inner = with_next(rows.withColumn("_head", F.lag(F.lit(True)).over(within).isNull()), within, "has_next")
    ends = inner.filter(F.col("_head") | ~F.col("has_next")).withColumnRenamed("has_next", "_inner").drop(*nexts)
    outer = with_next(ends, Window.partitionBy(session).orderBy("_bucket", F.desc("_head")), "has_next").filter(~F.col("_inner"))
    output = [*df.columns, *nexts, "has_next"]
    return inner.filter(F.col("has_next")).select(*output).unionByName(outer.select(*output))


def ordered_list(
    df: DataFrame, session: str, time: str, tie: Sequence[str], item: str, name: str
) -> DataFrame:
    """One row per session with its ``item`` values as a list in session order.

    The list of a session is one value, so it must fit in one task's memory;
    the aggregation itself is partial (map-side pre-collected).
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(time), *[F.col(c) for c in tie], F.col(item).alias("_item"))))
    return df.groupBy(session).agg(entries.alias("_e")).select(
        session, F.transform(F.col("_e"), lambda x: x["_item"]).alias(name)
    )
