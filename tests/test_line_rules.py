"""The shared line rules: CR, Split and Integer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.functions.text import as_integer, is_integer, split_fields, strip_cr


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a,b", ["a", "b"]),
        ("a,,b", ["a", "", "b"]),
        (",a", ["", "a"]),
        ("a,b,,", ["a", "b"]),
        (",", []),
        ("", [""]),
        (",,,", []),
        ("a", ["a"]),
    ],
)
def test_split_drops_only_trailing_empty_fields(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(split_fields("v", ",")).first()[0]
    assert got == expected


def test_split_on_space_and_underscore(spark):
    df = spark.createDataFrame([("a  b ",), ("  ",), ("x_y__",)], "v string")
    got = df.select(split_fields("v", " ").alias("s"), split_fields("v", "_").alias("u")).collect()
    assert got[0].s == ["a", "", "b"]
    assert got[1].s == []
    assert got[2].u == ["x", "y"]


def test_split_rejects_long_separators():
    with pytest.raises(ValueError):
        split_fields("v", "ab")


@pytest.mark.parametrize(
    "text, expected",
    [("abc\r", "abc"), ("abc\r\r", "abc\r"), ("abc", "abc"), ("\r", ""), ("", "")],
)
def test_strip_cr_drops_one_trailing_carriage_return(spark, text, expected):
    assert spark.createDataFrame([(text,)], "v string").select(strip_cr("v")).first()[0] == expected


@pytest.mark.parametrize(
    "text, value",
    [
        ("+5", 5),
        ("-0", 0),
        ("007", 7),
        ("9223372036854775807", 9223372036854775807),
        ("-9223372036854775808", -9223372036854775808),
        ("9223372036854775808", None),
        (" 20", None),
        ("20 ", None),
        ("1.5", None),
        ("1e3", None),
        ("", None),
        ("+", None),
        ("abc", None),
    ],
)
def test_integer_rule_64_bit(spark, text, value):
    got = spark.createDataFrame([(text,)], "v string").select(is_integer("v"), as_integer("v")).first()
    assert got[0] == (value is not None)
    assert got[1] == value


def test_integer_rule_32_bit(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("-2147483648",)], "v string")
    got = [r[0] for r in df.select(as_integer(F.col("v"), bits=32)).collect()]
    assert got == [2147483647, None, -2147483648]


def test_integer_rule_null_is_not_integer(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(is_integer("v")).first()[0] is False


def test_integer_before_stray_line_ends(spark):
    """Only one trailing carriage return is dropped from a line."""
    texts = spark.createDataFrame([("8",), ("8\r",), ("8\n",), ("+8",)], "t string")
    assert [r[0] for r in texts.select(is_integer("t")).collect()] == [True, False, False, True]
