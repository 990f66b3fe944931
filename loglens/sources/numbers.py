"""Parser for the number log: one 64-bit Integer per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import as_integer, strip_cr


def parse_numbers(lines: DataFrame) -> DataFrame:
    """``line_id, value`` (bigint) for every line that is an Integer after the CR rule."""
    parsed = lines.select("line_id", as_integer(strip_cr("value")).alias("number"))
    return parsed.filter(F.col("number").isNotNull()).withColumnRenamed("number", "value")
