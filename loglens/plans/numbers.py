"""Integer bucketing over the number log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.numbers import parse_numbers


def remainder_groups(df: DataFrame, column: str = "value", divisor: int = 2) -> DataFrame:
    """``remainder, members`` for an integer column of any DataFrame.

    The remainder takes the dividend's sign (-3 gives -1, as ``%`` does, not
    ``pmod``); members are sorted ascending, duplicates kept. Each bucket's list
    is a single value, so a bucket must fit in one task.
    """
    remainder = (F.col(column) % F.lit(divisor)).cast("bigint")
    return df.groupBy(remainder.alias("remainder")).agg(F.sort_array(F.collect_list(column)).alias("members"))


def group_by_remainder(lines: DataFrame, divisor: int = 2) -> DataFrame:
    """Integers of the number log bucketed by signed remainder."""
    return remainder_groups(parse_numbers(lines), "value", divisor)


def remainder_value_counts(lines: DataFrame, divisor: int = 2) -> DataFrame:
    """``remainder, value, copies``: the buckets of :func:`group_by_remainder` as counted rows.

    Expanding each value ``copies`` times, in value order, gives a bucket's
    member list; no row grows with the size of a bucket.
    """
    numbers = parse_numbers(lines)
    remainder = (F.col("value") % F.lit(divisor)).cast("bigint")
    return numbers.groupBy(remainder.alias("remainder"), "value").agg(F.count(F.lit(1)).alias("copies"))
