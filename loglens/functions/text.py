"""Line rules as Spark column expressions.

All rules run inside the JVM (no Python UDF), so they stay in whole-stage
codegen and scale with the executors.

* CR: a line may end in one stray carriage return (CRLF files); it is dropped.
* Split: like the JVM's ``String.split``: leading and inner empty fields are
  kept, trailing empty fields are dropped, a separator-only string gives no
  fields and the empty string gives one empty field.
* Integer: an optional sign and digits, nothing else, whose value fits a signed 64-bit (or 32-bit)
  integer; no spaces, decimals or exponents.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return, if any."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a one-character separator, dropping trailing empty fields.

    ``a,b,,`` -> ``[a, b]``; ``,a`` -> ``['', a]``; ``,`` -> ``[]``; ``''`` -> ``['']``.
    """
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    parts = F.split(trimmed, re.escape(sep), -1)
    return F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(parts)


def is_integer(c: Column | str, bits: int = 64) -> Column:
    """True when the text is an Integer that fits ``bits`` (64 or 32) bits; NULL text gives false."""
    c = _col(c)
    target = {64: "bigint", 32: "int"}[bits]
    return F.coalesce(c.rlike(_INTEGER_PATTERN) & c.try_cast(target).isNotNull(), F.lit(False))


def as_integer(c: Column | str, bits: int = 64) -> Column:
    """The Integer value of the text, or NULL when it is not an Integer."""
    c = _col(c)
    target = {64: "bigint", 32: "int"}[bits]
    return F.when(is_integer(c, bits), c.try_cast(target))



def split_once(df, text: Column, sep: str, name: str = "_f", keep=()):
    """Select ``keep`` plus the Split of ``text`` as ``name``, computed once per row.

    Filters on the fields would otherwise be pushed below the projection with
    every field reference replaced by the full split expression (one split of
    the line per field test). Producing the array through a one-element
    ``explode`` keeps those filters above it, so each line is split once.
    """
    return df.select(*[F.col(c) for c in keep], F.explode(F.array(split_fields(text, sep))).alias(name))
