"""The Split rule against a pure-Python model, on generated strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.functions.text import split_fields


def jvm_split(text: str, sep: str) -> list[str]:
    """``String.split`` with a one-character literal: trailing empty fields dropped."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXTS = st.lists(st.text(alphabet="ab_, \té\r", max_size=12), min_size=1, max_size=25)


@settings(max_examples=20, deadline=None)
@given(TEXTS)
def test_split_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(split_fields("v", "_").alias("u"), split_fields("v", ",").alias("c"), split_fields("v", " ").alias("s")).collect()
    for text, row in zip(texts, got):
        assert row.u == jvm_split(text, "_")
        assert row.c == jvm_split(text, ",")
        assert row.s == jvm_split(text, " ")
