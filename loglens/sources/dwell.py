"""Parser for the comma-separated dwell (visit) log: ``name,gender,minutes``.

A line is valid when it has at least 3 fields and field 2 is a 32-bit Integer;
later fields (free-text notes) are ignored. Name and gender are kept exactly as
written: no trimming, no case folding, no Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import as_integer, is_integer, split_once, strip_cr


def _valid() -> Column:
    return (F.size("_f") >= F.lit(3)) & is_integer(F.get(F.col("_f"), 2), bits=32)


def _split(lines: DataFrame) -> DataFrame:
    return split_once(lines, strip_cr("value"), ",", keep=lines.columns)


def parse_dwell(lines: DataFrame) -> DataFrame:
    """``line_id, name, gender, minutes`` for every valid dwell line."""
    return (
        _split(lines)
        .filter(_valid())
        .select(
            "line_id",
            F.get(F.col("_f"), 0).alias("name"),
            F.get(F.col("_f"), 1).alias("gender"),
            as_integer(F.get(F.col("_f"), 2), bits=32).alias("minutes"),
        )
    )


def load_dwell(lines: DataFrame, mode: str = "DROPMALFORMED") -> DataFrame:
    """Dwell rows under a read mode: drop invalid lines, keep them with NULL
    fields and a ``valid`` flag (``PERMISSIVE``), or fail on the first one (``FAILFAST``)."""
    if mode == "DROPMALFORMED":
        return parse_dwell(lines)
    split = _split(lines)
    columns = [
        "line_id",
        F.get(F.col("_f"), 0).alias("name"),
        F.get(F.col("_f"), 1).alias("gender"),
        as_integer(F.get(F.col("_f"), 2), bits=32).alias("minutes"),
    ]
    if mode == "PERMISSIVE":
        return split.select(*columns, _valid().alias("valid"))
    if mode == "FAILFAST":
        failure = F.raise_error(F.concat(F.lit("invalid dwell line: line_id="), F.col("line_id").cast("string")))
        return split.filter(F.when(_valid(), F.lit(True)).otherwise(failure)).select(*columns)
    raise ValueError("mode must be DROPMALFORMED, PERMISSIVE or FAILFAST")


def quarantine_dwell(lines: DataFrame) -> DataFrame:
    """Invalid dwell lines with ``line_id, file_name, value, reason``."""
    reason = F.when(F.size("_f") < F.lit(3), F.lit("too_few_fields")).otherwise(F.lit("bad_integer"))
    return _split(lines).filter(~_valid()).select("line_id", "file_name", "value", reason.alias("reason"))
