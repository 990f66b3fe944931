"""Jobs that keep stored tables current as log files arrive.

Each job takes a stream of lines (see :func:`loglens.streaming.jobs.line_stream`)
and a state folder on shared storage. A run takes the files that no earlier run
finished, then ends; the checkpoint in the folder tells which these are. Runs
can stop at any point and be repeated (see :mod:`loglens.streaming.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.counting import sum_counters
from loglens.plans.categories import daily_category_counts
from loglens.plans.reports import latest_per_md5, latest_reports
from loglens.plans.shop_report import daily_visits, first_dates, shop_report
from loglens.sources.actions import parse_actions
from loglens.streaming import jobs
from loglens.streaming.tables import AVAILABLE_NOW, append_batch, each_batch, stored


def load_new_action_files(lines: DataFrame, root: str) -> None:
    """Append the valid lines of newly arrived files to the typed table and quarantine the rest."""
    jobs.load_action_log(lines, f"{root}/table", f"{root}/checkpoint", AVAILABLE_NOW).awaitTermination()


def loaded_actions(spark: SparkSession, root: str) -> DataFrame | None:
    """The typed table: the valid lines of all runs."""
    return jobs.loaded_actions(spark, f"{root}/table")


def quarantined_actions(spark: SparkSession, root: str) -> DataFrame | None:
    """The quarantine: the invalid lines of all runs."""
    return jobs.quarantined_actions(spark, f"{root}/table")


def upsert_new_daily_counts(lines: DataFrame, root: str) -> None:
    """Add the daily category counts of newly arrived files to the stored counts."""

    def add(batch: DataFrame, batch_id: int) -> None:
        append_batch(daily_category_counts(parse_actions(batch)), batch_id, f"{root}/counts")

    each_batch(lines, add, f"{root}/checkpoint", trigger=AVAILABLE_NOW).awaitTermination()


def current_daily_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored daily counts, summed over all runs."""
    counts = stored(spark, f"{root}/counts")
    return counts and sum_counters(counts.distinct(), ["date", "category_id"])


def merge_report_lines(lines: DataFrame, root: str) -> None:
    """Merge arriving report lines into the stored latest-report-per-md5 table.

    Keeps, per md5 text, the usable line with the largest ``line_id``. A run
    writes the latest reports of its own lines only. Merging the same lines
    again gives the same table.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        append_batch(latest_reports(batch), batch_id, f"{root}/latest")

    each_batch(lines, add, f"{root}/checkpoint", trigger=AVAILABLE_NOW).awaitTermination()


def latest_reports_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest report of each md5 over all runs."""
    latest = stored(spark, f"{root}/latest")
    return latest and latest_per_md5(latest)


def restate_shop_report(lines: DataFrame, root: str) -> None:
    """Take newly arrived files into the daily shop report.

    Recomputes the dates that the files hold lines of, and the dates on which
    users were counted as new until an earlier line of theirs arrived. Other
    dates keep their stored row. The figures come from the visits stored by
    each run, a row per date, user and session.
    """

    def restate(batch: DataFrame, batch_id: int) -> None:
        append_batch(daily_visits(parse_actions(batch)), batch_id, f"{root}/visits")
        visits = batch.sparkSession.read.parquet(f"{root}/visits").filter(F.col("batch") <= batch_id).distinct()
        new, before = visits.filter(F.col("batch") == batch_id), visits.filter(F.col("batch") < batch_id)
        was = first_dates(before).withColumnRenamed("date", "was")
        moved = first_dates(new).join(was, "user_id").filter(F.col("date") < F.col("was"))
        dates = new.select("date").unionByName(moved.select(F.col("was").alias("date"))).distinct()
        append_batch(shop_report(visits, dates), batch_id, f"{root}/report")

    each_batch(lines, restate, f"{root}/checkpoint", trigger=AVAILABLE_NOW).awaitTermination()


def daily_shop_report(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored report: the newest row of each date."""
    report = stored(spark, f"{root}/report")
    if report is None:
        return None
    figures = F.struct(*[c for c in report.columns if c != "batch"])
    return report.groupBy("date").agg(F.max_by(figures, "batch").alias("newest")).select("newest.*")
