"""Per-person dwell totals.

The needle filter runs on the raw line before parsing, as a case-sensitive
substring test (``contains`` stays in codegen and would reach a Parquet scan as
a pushed ``StringContains``). Malformed lines without the needle are never
parsed, so they can never fail or distort the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import strip_cr
from loglens.sources.dwell import parse_dwell

NEEDLE = "female"
THRESHOLD = 120
QUANTILES = (0.5, 0.9, 0.99)


def _contains(needle: str):
    """Needle test on the line after the CR rule.

    Dropping a final carriage return cannot create or remove an occurrence of a
    needle without one, so the raw value is tested and the filter reaches the
    Parquet scan as a pushed ``StringContains``.
    """
    if "\r" in needle:
        return strip_cr("value").contains(needle)
    return F.col("value").contains(needle)


def lines_containing(lines: DataFrame, needle: str = NEEDLE) -> DataFrame:
    """Raw lines whose value contains ``needle``: ``line_id, value``."""
    return lines.filter(F.col("value").contains(needle)).select("line_id", "value")


def dwell_totals(lines: DataFrame) -> DataFrame:
    """``name, lines, total`` over the valid dwell lines; names as written."""
    return parse_dwell(lines).groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("minutes").cast("bigint")).alias("total")
    )


def dwell_over_threshold(lines: DataFrame, needle: str = NEEDLE, threshold: int = THRESHOLD) -> DataFrame:
    """Totals strictly above ``threshold`` over valid lines containing ``needle`` anywhere."""
    kept = lines.filter(_contains(needle))
    totals = parse_dwell(kept).groupBy("name").agg(F.sum(F.col("minutes").cast("bigint")).alias("total"))
    return filter_above(totals, "total", threshold)


def filter_above(df: DataFrame, column: str, threshold: int) -> DataFrame:
    """Rows whose aggregate ``column`` is strictly greater than ``threshold`` (a HAVING clause)."""
    return df.filter(F.col(column) > F.lit(threshold))


def total_quantiles(lines: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-person totals: ``quantile, total``.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is
    at most N / ``accuracy``.
    """
    totals = dwell_totals(lines)
    qs = [float(q) for q in quantiles]
    picked = totals.agg(F.percentile_approx("total", qs, accuracy).alias("_p"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_p").alias("total"))
    return picked.select(F.inline(pairs)).select(F.col("quantile").cast("double"), F.col("total").cast("bigint"))
