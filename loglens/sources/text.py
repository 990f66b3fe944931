"""Tokenizer for free-text lines: split on one space character.

Leading and inner empty tokens are kept, trailing ones dropped; an empty line
gives one empty token and a line of only spaces none. Tokens are exact text:
case, punctuation, tabs and Unicode form all distinguish words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import split_fields, strip_cr


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_id, position, word``."""
    return lines.select("line_id", F.posexplode(split_fields(strip_cr("value"), " ")).alias("position", "word"))


def words(lines: DataFrame) -> DataFrame:
    """One row per token with just ``word``: the cheapest input for counting."""
    return lines.select(F.explode(split_fields(strip_cr("value"), " ")).alias("word"))

