"""Stored tables: each line counts once across stopped and repeated runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loglens.plans import categories, incremental, reports
from loglens.sources.actions import parse_actions, quarantine_actions
from loglens.sources.sinks import write_all_or_nothing
from loglens.streaming.jobs import line_stream
from tests.helpers import rows

# Action lines made up for the test, one day per arrival folder.
DAY1 = [
    "2025-03-01_1_s1_1_2025-03-01 10:00:00_null_7_70_null_null_null_null_3",
    "2025-03-01_1_s1_2_2025-03-01 10:00:10_null_-1_-1_7,9_70,90_null_null_3",
    "broken line",
]
DAY2 = [
    "2025-03-01_2_s2_1_2025-03-01 23:59:59_null_9_90_null_null_null_null_3",
    "2025-03-02_2_s2_3_2025-03-02 00:00:10_null_-1_-1_null_null_9_90_3",
]


def _lines(spark, days):
    rows_ = []
    line_id = 0
    for day, values in days:
        for v in values:
            line_id += 1
            rows_.append((line_id, f"actions/dt={day}/part-0.log", v))
    return spark.createDataFrame(rows_, "line_id bigint, file_name string, value string")


class Arrivals:
    """A folder where lines land, and a job that takes them into a state folder of its own."""

    def __init__(self, spark, job):
        root = tempfile.mkdtemp(prefix="stored-")
        self.spark, self.job, self.landing, self.root, self.landed = spark, job, os.path.join(root, "landing"), os.path.join(root, "state"), 0

    def land(self, lines) -> None:
        self.landed += 1
        lines.coalesce(1).write.parquet(os.path.join(self.landing, str(self.landed)))

    def run(self) -> None:
        self.job(line_stream(self.spark, self.landing), self.root)


FIRST, SECOND = ("2025-03-01", DAY1), ("2025-03-02", DAY2)


def _stop_after_appending(monkeypatch, table: str) -> None:
    """Makes the next batch fail once its rows of ``table`` are written."""
    append = incremental.append_batch

    def stopped(rows_, batch_id, path, *partitions):
        append(rows_, batch_id, path, *partitions)
        if path.endswith(table):
            monkeypatch.setattr(incremental, "append_batch", append)
            raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "append_batch", stopped)


def test_incremental_load_takes_each_file_once(spark):
    """The later day arrives first; runs without new files change nothing."""
    both = _lines(spark, [SECOND, FIRST])
    arrivals = Arrivals(spark, incremental.load_new_action_files)
    for day in (SECOND, FIRST):
        arrivals.land(both.filter(F.col("file_name").contains(day[0])))
        arrivals.run()
        arrivals.run()
    assert rows(incremental.loaded_actions(spark, arrivals.root)) == rows(parse_actions(both))
    assert rows(incremental.quarantined_actions(spark, arrivals.root)) == rows(quarantine_actions(both))


def test_incremental_load_survives_a_stopped_run(spark):
    """A made-up line whose parsing fails is replaced before the repeated run."""
    lines = _lines(spark, [FIRST, SECOND])
    arrivals = Arrivals(spark, incremental.load_new_action_files)
    arrivals.land(lines.filter("line_id <= 3"))
    arrivals.run()
    arrivals.land(lines.filter("line_id > 3"))
    failing = line_stream(spark, arrivals.landing).withColumn("value", F.when(F.col("line_id") == 5, F.raise_error(F.lit("stopped"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="stopped"):
        incremental.load_new_action_files(failing, arrivals.root)
    assert rows(incremental.loaded_actions(spark, arrivals.root)) == rows(parse_actions(lines.filter("line_id <= 3")))
    arrivals.run()
    assert rows(incremental.loaded_actions(spark, arrivals.root)) == rows(parse_actions(lines))
    assert rows(incremental.quarantined_actions(spark, arrivals.root)) == rows(quarantine_actions(lines))


def test_daily_count_upsert_counts_each_file_once(spark, monkeypatch):
    """The second run is stopped after it has written its counts."""
    both = _lines(spark, [SECOND, FIRST])
    arrivals = Arrivals(spark, incremental.upsert_new_daily_counts)
    arrivals.land(both.filter("line_id <= 2"))
    arrivals.run()
    arrivals.land(both.filter("line_id > 2"))
    _stop_after_appending(monkeypatch, "counts")
    with pytest.raises(Exception, match="stopped"):
        arrivals.run()
    arrivals.run()
    arrivals.run()
    assert rows(incremental.current_daily_counts(spark, arrivals.root)) == rows(categories.daily_category_counts(parse_actions(both)))


def test_merged_reports_equal_the_latest_of_all_lines(spark):
    """Older lines and repeats come later. Reports are made up."""
    values = ['{"md5":"%s","sha1":"%d","sha256":"c","scans":{}}' % ("abcde"[i * 7 % 5], i) for i in range(20)]
    lines = _lines(spark, [("2025-03-01", values)])
    arrivals = Arrivals(spark, incremental.merge_report_lines)
    assert incremental.latest_reports_table(spark, arrivals.root) is None
    for ids in [(11, 15), (1, 5), (16, 20), (16, 20), (6, 10)]:
        arrivals.land(lines.filter(F.col("line_id").between(*ids)))
        arrivals.run()
    assert rows(incremental.latest_reports_table(spark, arrivals.root)) == rows(reports.latest_reports(lines))
    assert "SortAggregate" not in reports.latest_reports(lines)._jdf.queryExecution().executedPlan().toString()


def test_write_all_or_nothing_leaves_nothing_on_failure(spark):
    folder = tempfile.mkdtemp(prefix="once-")
    target = os.path.join(folder, "out")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        write_all_or_nothing(bad, target)
    assert os.listdir(folder) == []
    write_all_or_nothing(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3
    with pytest.raises(FileExistsError):
        write_all_or_nothing(spark.range(3), target)
