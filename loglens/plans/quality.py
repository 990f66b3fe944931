"""Data-quality views of the action log: late, repeated and invalid lines.

Repeated lines are found with aggregates keyed by the line text (partial on
the map side, so a line copied a million times is pre-counted per task), and
never with a window over the text: a window would put every copy of a hot line
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import strip_cr
from loglens.plans.categories import hot_categories
from loglens.sources.actions import classify_action_lines, parse_actions

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def arrival_date(file_name: Column) -> Column:
    """The ``yyyy-MM-dd`` after ``dt=`` in a file path, or NULL."""
    found = F.regexp_extract(file_name, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(found != F.lit(""), found)


def _calendar_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def _late(actions: DataFrame) -> DataFrame:
    dated = actions.select(
        "line_id",
        "file_name",
        F.col("date").alias("event_date"),
        arrival_date(F.col("file_name")).alias("arrival_date"),
    )
    event = _calendar_date(F.col("event_date"))
    arrival = _calendar_date(F.col("arrival_date"))
    return dated.withColumn("days_late", F.datediff(arrival, event)).filter(
        event.isNotNull() & arrival.isNotNull() & (event < arrival)
    )


def late_action_lines(lines: DataFrame) -> DataFrame:
    """Valid lines recorded on an earlier day than the folder they arrived in."""
    late = _late(parse_actions(lines, keep=["file_name"]))
    return late.select("line_id", "event_date", "arrival_date", F.col("days_late").cast("int"))


def duplicate_action_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line texts (after the CR rule) that occur two or more times."""
    texts = lines.select("line_id", strip_cr("value").alias("value")).filter(F.col("value") != F.lit(""))
    grouped = texts.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
    return grouped.filter(F.col("copies") >= 2)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``value, line_id`` of each distinct text after the CR rule, with its smallest ``line_id``."""
    return lines.select("line_id", strip_cr("value").alias("value")).groupBy("value").agg(F.min("line_id").alias("line_id"))


def dedup_hot_categories(lines: DataFrame, k: int = 10) -> DataFrame:
    """Hot categories where each distinct line text counts once."""
    return hot_categories(parse_actions(distinct_lines(lines)), k)


def action_log_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, invalid, blank, late and repeated lines.

    One pass classifies every line (valid, blank, late) and sums the flags per
    file. A line is repeated when a line with a smaller ``line_id`` anywhere has
    the same non-empty text; per file that is its non-empty lines minus the
    texts whose first occurrence lies in the file, which a second aggregate
    (keyed by text, partial on the map side) provides. That one carries files as
    64-bit hashes, since Spark aggregates numbers without sorting the texts. No
    line is joined to anything.
    """
    classified = classify_action_lines(lines)
    event = _calendar_date(F.col("date"))
    arrival = _calendar_date(arrival_date(F.col("file_name")))
    late = F.col("valid") & event.isNotNull() & arrival.isNotNull() & (event < arrival)
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("text") == F.lit("")).alias("blank"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("text") != F.lit("")).alias("_filled"),
    )
    firsts = (
        lines.select("line_id", "file_name", strip_cr("value").alias("text"))
        .filter(F.col("text") != F.lit(""))
        .groupBy("text")
        .agg(F.min_by(F.xxhash64("file_name"), F.col("line_id")).alias("_file"))
        .groupBy("_file")
        .agg(F.count(F.lit(1)).alias("_first"))
    )
    joined = counts.withColumn("_file", F.xxhash64("file_name")).join(firsts, "_file", "left")
    repeated = (F.col("_filled") - F.coalesce(F.col("_first"), F.lit(0))).cast("bigint")
    return joined.select("file_name", "lines", "invalid", "blank", "late", repeated.alias("repeated"))
