"""Analyses of JSON scan reports.

All start from :func:`loglens.sources.reports.parse_reports`. Fingerprints are
Spark's ``md5`` over the joined hash members; duplicate and engine counts are
partial aggregates, so a sample scanned again and again is pre-counted in each
task rather than gathered in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.sessions import with_successor
from loglens.operators.similar_sets import similar_sets
from loglens.session import shared_dir
from loglens.sources.reports import fingerprint, parse_reports, triage

LEAST_SIMILARITY = 0.6


def report_triage(lines: DataFrame) -> DataFrame:
    """``line_id, status`` for every report line."""
    return triage(lines)


def load_reports(lines: DataFrame) -> DataFrame:
    """Parsed objects (status ok or missing_key): hash members, scan date and scans as JSON text."""
    parsed = parse_reports(lines)
    return parsed.filter(F.col("status").isin("ok", "missing_key")).select(
        "line_id", "md5", "sha1", "sha256", "scan_date", "scans"
    )


def unparsed_reports(lines: DataFrame) -> DataFrame:
    """Lines that are not JSON objects, kept apart with their status."""
    return (
        triage(lines)
        .filter(F.col("status").isin("unknown_structure", "parse_failed"))
        .join(lines.select("line_id", "file_name", "value"), "line_id")
    )


def _usable(lines: DataFrame, names: bool = False) -> DataFrame:
    return parse_reports(lines, names).filter(F.col("status") == F.lit("ok"))


def report_fingerprints(lines: DataFrame) -> DataFrame:
    """``line_id, fingerprint, scans`` for every ok report."""
    usable = _usable(lines)
    return usable.select("line_id", fingerprint(F.col("md5"), F.col("sha1"), F.col("sha256")).alias("fingerprint"), "scans")


def duplicate_reports(lines: DataFrame) -> DataFrame:
    """Fingerprints carried by two or more lines, with the count and first line id."""
    prints = report_fingerprints(lines)
    grouped = prints.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("reports"), F.min("line_id").alias("first_line_id")
    )
    return grouped.filter(F.col("reports") >= 2)


def report_detections(lines: DataFrame) -> DataFrame:
    """Engines and detecting engines of each ok report whose scans is an object."""
    usable = _usable(lines).filter(F.col("engines").isNotNull())
    return usable.select(
        "line_id",
        F.size("engines").cast("int").alias("engines"),
        F.size(F.filter("engines", lambda e: e["detected"])).cast("int").alias("detections"),
    )


def engine_detection_counts(lines: DataFrame) -> DataFrame:
    """Per engine: ok reports listing it and how many of those it flagged."""
    usable = _usable(lines).filter(F.col("engines").isNotNull())
    listed = usable.select(F.inline("engines"))
    return listed.groupBy("engine").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("detected")).alias("detections")
    )


def latest_reports(lines: DataFrame) -> DataFrame:
    """One row per md5 text: the ok line with the largest line_id and its fingerprint."""
    usable = _usable(lines).filter(F.col("md5_is_text"))
    prints = usable.select("md5", "line_id", fingerprint(F.col("md5"), F.col("sha1"), F.col("sha256")).alias("fingerprint"))
    return latest_per_md5(prints)


def latest_per_md5(prints: DataFrame) -> DataFrame:
    """Keep the row with the largest ``line_id`` per ``md5``.

    The 32 hexadecimal digits of a fingerprint are carried as two numbers,
    which Spark aggregates by hashing; with texts it would sort all rows.
    """

    def half(first: int) -> Column:
        return F.max_by(F.conv(F.substring("fingerprint", first, 16), 16, -10).cast("bigint"), "line_id")

    def digits(number: str) -> Column:
        return F.lower(F.lpad(F.hex(number), 16, "0"))

    best = prints.groupBy("md5").agg(F.max("line_id").alias("line_id"), half(1).alias("_high"), half(17).alias("_low"))
    return best.select("md5", "line_id", F.concat(digits("_high"), digits("_low")).alias("fingerprint"))


def engine_agreement(lines: DataFrame) -> DataFrame:
    """Per pair of engines in the same ok report: reports listing both, those with equal verdicts, and their share.

    Pairs are formed inside one report (some dozens of engines) and counted
    per task before the shuffle.
    """
    listed = _usable(lines).filter(F.col("engines").isNotNull()).select(F.array_sort("engines").alias("engines"))
    first = listed.select("engines", F.posexplode("engines").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("engines", F.col("at") + 2, F.size("engines"))).alias("b"))
    counts = pairs.groupBy(F.col("a.engine").alias("engine_a"), F.col("b.engine").alias("engine_b")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("a.detected") == F.col("b.detected")).alias("agreements")
    )
    return counts.withColumn("rate", F.col("agreements") / F.col("reports"))


def verdict_changes(lines: DataFrame) -> DataFrame:
    """Reports whose verdict differs from the one before it for the same md5, in order of scan date, then line.

    ``line_id, md5, scan_date, detected``. A sample is detected if any engine flags it.
    """
    dated = _usable(lines).filter(F.col("md5_is_text") & F.col("scan_date_is_text") & F.col("engines").isNotNull())
    verdicts = dated.select("line_id", "md5", "scan_date", F.exists("engines", lambda e: e["detected"]).alias("detected"))
    steps = with_successor(verdicts, "md5", "scan_date", ["line_id"], ["line_id", "scan_date", "detected"])
    return steps.filter(F.col("has_next") & (F.col("next_detected") != F.col("detected"))).select(
        F.col("next_line_id").alias("line_id"), "md5", F.col("next_scan_date").alias("scan_date"), F.col("next_detected").alias("detected")
    )


def sample_names(lines: DataFrame) -> DataFrame:
    """The name that most engines give each sample: ``md5, name, votes, engines``.

    An engine votes with the name from its latest detection, by scan date, then
    line. Ties go to the first name in code point order. Votes are reduced in
    each task first, so a sample scanned very often is no single task's work.
    """
    dated = _usable(lines, names=True).filter(F.col("md5_is_text") & F.col("scan_date_is_text") & F.col("engines").isNotNull())
    named = dated.select("md5", "scan_date", "line_id", F.inline(F.filter("engines", lambda e: e["detected"] & e["name"].isNotNull())))
    latest = named.groupBy("md5", "engine").agg(F.max_by("name", F.struct("scan_date", "line_id")).alias("name"))
    counts = latest.groupBy("md5", "name").agg(F.count("*").alias("votes"))
    best = counts.groupBy("md5").agg(F.min(F.struct((-F.col("votes")).alias("votes"), "name")).alias("best"), F.sum("votes").alias("engines"))
    return best.select("md5", "best.name", (-F.col("best.votes")).alias("votes"), "engines")


def similar_reports(lines: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of reports whose detecting engines largely agree: ``line_a, line_b, similarity``.

    Similarity is the number of engines that detect in both reports over the
    number of those that detect in at least one. Equal sets of engines are
    compared once for all their reports.
    """
    shared_dir(lines.sparkSession)
    usable = _usable(lines).filter(F.col("engines").isNotNull())
    detecting = F.transform(F.filter("engines", lambda e: e["detected"]), lambda e: e["engine"])
    reports = usable.select("line_id", F.array_sort(detecting).alias("engines")).filter(F.size("engines") > 0).checkpoint()
    sets = reports.groupBy("engines").agg(F.count("*").alias("reports")).withColumn("set", F.monotonically_increasing_id()).checkpoint()
    members = reports.join(sets, "engines").select("set", "line_id").checkpoint()

    same = sets.filter("reports > 1").select(F.col("set").alias("set_a"), F.col("set").alias("set_b"), F.lit(1.0).alias("similarity"))
    pairs = similar_sets(sets.select("set", F.col("engines").alias("items")), least).unionByName(same)
    one, other = (members.select(F.col("set").alias(f"set_{side}"), F.col("line_id").alias(f"line_{side}")) for side in "ab")
    found = pairs.join(one, "set_a").join(other, "set_b").filter((F.col("set_a") != F.col("set_b")) | (F.col("line_a") < F.col("line_b")))
    return found.select(F.least("line_a", "line_b").alias("line_a"), F.greatest("line_a", "line_b").alias("line_b"), "similarity")
