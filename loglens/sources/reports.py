"""Parser for JSON scan reports, one document per line.

A line is judged, after the CR rule and ignoring surrounding JSON white space,
as exactly one JSON document with nothing after it:

* ``ok``                - an object with all of ``md5``, ``sha1``, ``sha256``, ``scans``;
* ``missing_key``       - an object lacking any of them;
* ``unknown_structure`` - an array;
* ``parse_failed``      - anything else (bare values, blank lines, broken or
  truncated JSON, a document followed by more text).

A repeated key does not invalidate an object; its last value counts.

``from_json`` stops at the end of the first complete value, so each line is
read twice: as the only element of an array and as the member of an object.
Text after the document breaks at least one of the two. Objects are read as
maps, which keep repeated keys and tell a JSON null from an absent member.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import strip_cr

REQUIRED_KEYS = ("md5", "sha1", "sha256", "scans")
REPORT_COLUMNS = ("status", "md5", "sha1", "sha256", "scan_date", "scans", "md5_is_text", "scan_date_is_text", "engines")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}

# Spark reads numbers with a fraction or exponent as doubles, which changes how
# they are written. They pass through as strings that start with this mark.
_MARK = "\x01"
_MAY_HOLD_FRACTION = r"[:,\[]\s*-?[0-9]+[.eE]"
_STRINGS_AND_REST = r'"(?:[^"\\]|\\.)*+"|[^"]+|"'
_FRACTION = r"(?<![0-9.eE+-])(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?![0-9.eE+-]|\s*:)"
_ANY_LENGTH = 2**31 - 1
_MARKED = r'^\x01|"\\u0001([^"]*)"'


def _mark_fractions(text: Column) -> Column:
    pieces = F.regexp_extract_all(text, F.lit(_STRINGS_AND_REST), F.lit(0))
    marked = F.transform(pieces, lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, _FRACTION, r'"\\u0001$1"')))
    return F.when(text.rlike(_MAY_HOLD_FRACTION), F.array_join(marked, "")).otherwise(text)


def _as_written(value: Column) -> Column:
    marked = value.startswith(_MARK) | value.contains(r'"\u0001')
    return F.when(marked, F.regexp_replace(value, _MARKED, "$1")).otherwise(value)


def _read(lines: DataFrame) -> DataFrame:
    """``line_id, status, _text, _members``: the compact document and, for objects, its members.

    The columns pass through one-element ``explode`` calls, so filters on them
    stay above and each line is parsed once.
    """
    texts = lines.select("line_id", F.explode(F.array(_mark_fractions(strip_cr("value")))).alias("_line"))
    member = F.concat(F.lit('{"d":'), "_line", F.lit("}"))
    element = F.concat(F.lit("["), "_line", F.lit("]"))
    first = F.substring(F.ltrim("_line", F.lit(" \t\n\r")), 1, 1)
    read = texts.select(
        "line_id",
        F.explode(F.array(F.struct(
            F.from_json(element, "array<string>", _STRICT).alias("whole"),
            F.when(first == "{", F.from_json(member, "d map<string,string>, broken string", _STRICT)).alias("object"),
            F.when(first == "[", F.from_json(member, "d string, broken string", _STRICT)["broken"].isNull()).alias("is_array"),
        ))).alias("_r"),
    )
    alone = F.size("_r.whole") == 1
    members = F.when(alone & F.col("_r.object.broken").isNull(), F.col("_r.object.d"))
    complete = F.lit(True)
    for key in REQUIRED_KEYS:
        complete = complete & F.array_contains(F.map_keys(members), key)
    status = (
        F.when(members.isNotNull(), F.when(complete, "ok").otherwise("missing_key"))
        .when(alone & F.col("_r.is_array"), "unknown_structure")
        .otherwise("parse_failed")
    )
    return read.select("line_id", status.alias("status"), F.get("_r.whole", F.lit(0)).alias("_text"), members.alias("_members"))


def _last(key: str) -> Column:
    """The last value of a member as text, NULL where absent or JSON null."""
    return F.try_element_at(F.filter(F.map_entries("_members"), lambda e: e["key"] == key), F.lit(-1))["value"]


def _typed(key: str) -> Column:
    """The last value of a member with its JSON type."""
    return F.from_json("_text", f"{key} variant", _STRICT)[key]


def _is_text(key: str) -> Column:
    found = F.col("_text").contains(f'"{key}":"') & (F.schema_of_variant(_typed(key)) == "STRING") & ~_last(key).startswith(_MARK)
    return F.col("_members").isNotNull() & F.coalesce(found, F.lit(False))


def _scans() -> Column:
    present = F.array_contains(F.map_keys("_members"), "scans")
    value = F.when(_is_text("scans"), F.to_json(_typed("scans"))).otherwise(F.coalesce(_as_written(_last("scans")), F.lit("null")))
    return F.when(present, value)


def _last_of_each(engines: Column) -> Column:
    names = F.transform(engines, lambda e: e["engine"])
    last = F.filter(engines, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["engine"]))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), engines).otherwise(last)


def _engines(names: bool = False) -> Column:
    """``engine, detected`` per distinct member name of ``scans``; NULL unless it is an object.

    ``names`` adds ``name``, the engine's ``result`` if that is a text. Only an
    object can detect. Mostly all values are objects, of which just the members
    asked for are read. Otherwise they are read with their types. A repeated
    key inside one of them rules that out; then they are read one by one, and a
    mark keeps text that looks like an object from being taken for one.
    """
    scans = F.when(_last("scans").startswith("{") & ~_is_text("scans"), _last("scans"))
    members = "detected: variant, result: variant" if names else "detected: variant"

    def text_of(value: Column) -> Column:
        text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        looks_like_object = text.startswith(_MARK + "{")
        return F.when(looks_like_object, F.substring(text, 2, _ANY_LENGTH)).when(~text.startswith(_MARK), text)

    def listed(text: Column, kind: str, member: Callable[[Column, str], Column]) -> Column:
        entries = F.map_entries(F.from_json(text, f"map<string,{kind}>", _STRICT))

        def verdict(entry: Column) -> Column:
            detected = F.coalesce(F.to_json(member(entry["value"], "detected")) == "true", F.lit(False)).alias("detected")
            name = [text_of(member(entry["value"], "result")).alias("name")] if names else []
            return F.struct(entry["key"].alias("engine"), detected, *name)

        return F.transform(entries, verdict)

    objects = listed(scans, f"struct<{members}>", lambda v, key: v[key])
    typed = listed(scans, "variant", lambda v, key: F.try_variant_get(v, f"$.{key}", "variant"))
    marked = F.replace(scans, F.lit(':"{'), F.lit(r':"\u0001{'))
    one_by_one = listed(marked, "string", lambda v, key: F.from_json(F.when(v.startswith("{"), v), f"struct<{members}>", _STRICT)[key])
    return F.get(F.transform(F.array(F.coalesce(objects, typed, one_by_one)), _last_of_each), F.lit(0))


def triage(lines: DataFrame) -> DataFrame:
    """``line_id, status`` for every line, blank lines included."""
    return _read(lines).select("line_id", "status")


def parse_reports(lines: DataFrame, names: bool = False) -> DataFrame:
    """Every line with its status and members: the input of all report analyses.

    ``names`` adds to each engine the ``name`` that it gives the sample.
    """
    texts = [_as_written(_last(key)).alias(key) for key in ("md5", "sha1", "sha256", "scan_date")]
    return _read(lines).select(
        "line_id", "status", *texts, _scans().alias("scans"), _is_text("md5").alias("md5_is_text"),
        _is_text("scan_date").alias("scan_date_is_text"), _engines(names).alias("engines"),
    )


def fingerprint(md5: Column, sha1: Column, sha256: Column) -> Column:
    """Lowercase hex MD5 of ``md5+sha1+sha256`` (UTF-8), a JSON null written as ``null``."""
    parts = [F.coalesce(c, F.lit("null")) for c in (md5, sha1, sha256)]
    return F.md5(F.concat_ws("+", *parts))
