"""Parser for the underscore-separated clickstream action log.

Fields, zero-based: 0 date, 1 user_id, 2 session_id, 3 page_id, 4 action_time,
5 search_keyword, 6 click_category_id, 7 click_product_id,
8 order_category_ids, 9 order_product_ids, 10 pay_category_ids,
11 pay_product_ids, 12 city_id. Fields after 12 are ignored.

A line is *valid* when it has at least 13 fields and fields 1, 3, 6, 7 and 12
are Integers. Absent values are exact text: ``null`` in field 5, ``-1`` in
fields 6 and 7, ``null`` in fields 8-11; they become SQL NULL here, once, so
every analysis tests presence with ``isNotNull``. Id lists are split on ``,``
and stay text (``07`` and ``7`` differ), as does the click category id.

The whole parse is one ``split`` per line plus column expressions, so it runs
in whole-stage codegen and Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import as_integer, is_integer, split_fields, split_once, strip_cr

ACTION_FIELDS = 13
INTEGER_FIELDS = (1, 3, 6, 7, 12)

ACTION_COLUMNS = (
    "line_id",
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
)


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _absent_if(c: Column, sentinel: str) -> Column:
    return F.when(c != F.lit(sentinel), c)


def _id_list(i: int) -> Column:
    raw = _field(i)
    return F.when(raw != F.lit("null"), split_fields(raw, ","))


_EXPRESSIONS: dict[tuple[int, str], object] = {}


def _once(name: str, build):
    """Build a column expression once per SparkContext; expressions are immutable trees."""
    key = (id(SparkContext._active_spark_context), name)
    if key not in _EXPRESSIONS:
        _EXPRESSIONS[key] = build()
    return _EXPRESSIONS[key]


def _typed_columns() -> list[Column]:
    return list(_once("typed", _build_typed_columns))


def _build_typed_columns() -> list[Column]:
    return [
        F.col("line_id"),
        _field(0).alias("date"),
        as_integer(_field(1)).alias("user_id"),
        _field(2).alias("session_id"),
        as_integer(_field(3)).alias("page_id"),
        _field(4).alias("action_time"),
        _absent_if(_field(5), "null").alias("search_keyword"),
        _absent_if(_field(6), "-1").alias("click_category_id"),
        F.when(_field(7) != F.lit("-1"), as_integer(_field(7))).alias("click_product_id"),
        _id_list(8).alias("order_category_ids"),
        _id_list(9).alias("order_product_ids"),
        _id_list(10).alias("pay_category_ids"),
        _id_list(11).alias("pay_product_ids"),
        as_integer(_field(12)).alias("city_id"),
    ]


def _valid() -> Column:
    return _once("valid", _build_valid)


def _build_valid() -> Column:
    ok = F.size("_f") >= F.lit(ACTION_FIELDS)
    for i in INTEGER_FIELDS:
        ok = ok & is_integer(_field(i))
    return ok


def _reason() -> Column:
    return (
        F.when(F.size("_f") < F.lit(ACTION_FIELDS), F.lit("too_few_fields"))
        .when(~_valid(), F.lit("bad_integer"))
    )


def _split(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    cols = ["line_id", *[c for c in keep if c != "line_id"]]
    return split_once(lines, strip_cr("value"), "_", keep=cols)


def parse_actions(
    lines: DataFrame, keep: Sequence[str] = (), raw_fields: Mapping[str, int] | None = None
) -> DataFrame:
    """Typed table of the valid action lines (repeated lines each give a row).

    ``keep`` names input columns to carry along (such as ``file_name``);
    ``raw_fields`` maps extra output names to field positions kept as raw text
    (for instance product ids, which are counted as written).
    """
    extra = [_field(i).alias(name) for name, i in (raw_fields or {}).items()]
    kept = [F.col(c) for c in keep if c != "line_id"]
    return _split(lines, keep).filter(_valid()).select(*_typed_columns(), *kept, *extra)


def quarantine_actions(lines: DataFrame) -> DataFrame:
    """Invalid action lines with ``reason``: ``too_few_fields`` or ``bad_integer``.

    ``value`` is returned unchanged (a trailing CR is kept). Together with
    :func:`parse_actions` this covers every ``line_id`` exactly once.
    """
    split = _split(lines, keep=["file_name", "value"])
    return split.filter(~_valid()).select("line_id", "file_name", "value", _reason().alias("reason"))


def parse_actions_permissive(lines: DataFrame) -> DataFrame:
    """Every non-empty line, with missing or unreadable fields as NULL and a ``valid`` flag."""
    filled = lines.filter(strip_cr("value") != F.lit(""))
    return _split(filled).select(*_typed_columns(), _valid().alias("valid"))


MODES = ("DROPMALFORMED", "PERMISSIVE", "FAILFAST")


def load_actions(lines: DataFrame, mode: str = "DROPMALFORMED") -> DataFrame:
    """The action table under a read mode.

    ``DROPMALFORMED`` keeps valid lines only; ``PERMISSIVE`` keeps every
    non-empty line with unreadable fields as NULL (plus ``valid``); ``FAILFAST``
    fails on the first invalid line.
    """
    if mode == "DROPMALFORMED":
        return parse_actions(lines)
    if mode == "PERMISSIVE":
        return parse_actions_permissive(lines)
    if mode == "FAILFAST":
        return parse_actions_strict(lines)
    raise ValueError(f"mode must be one of {MODES}")


def classify_action_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``line_id, file_name, text`` (after the CR rule), ``valid`` and ``date`` (field 0).

    One split per line; the basis of per-file quality reports.
    """
    split = lines.select("line_id", "file_name", strip_cr("value").alias("text"))
    split = split_once(split, F.col("text"), "_", keep=["line_id", "file_name", "text"])
    return split.select("line_id", "file_name", "text", _valid().alias("valid"), _field(0).alias("date"))


def parse_actions_strict(lines: DataFrame) -> DataFrame:
    """The typed table, or a job failure naming the first invalid ``line_id`` met.

    The check is a filter, which the optimizer never prunes, so any action on
    the result (count, collect, write) raises when the log holds an invalid line.
    """
    failure = F.raise_error(F.concat(F.lit("invalid action line: line_id="), F.col("line_id").cast("string")))
    checked = _split(lines).filter(F.when(_valid(), F.lit(True)).otherwise(failure))
    return checked.select(*_typed_columns())
