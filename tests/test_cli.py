"""The command line writes result lines, quarantines and all-or-nothing tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from loglens.__main__ import main
from tests.conftest import tables_dir


def _out() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="cli-"), "out")


def test_page_conversion_writes_report_lines(spark, data_root):
    out = _out()
    main(["page_conversion", "--input", f"{tables_dir(data_root, 'sf0.001')}/action_lines.parquet", "--output", out])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == 6 and all(v.startswith("页面") and "的转换率为：" in v for v in lines)


def test_page_conversion_reads_text_files(spark):
    folder = tempfile.mkdtemp(prefix="cli-text-")
    # Made-up action lines as a plain text log.
    with open(os.path.join(folder, "part-0.log"), "w", encoding="utf-8") as f:
        f.write("2024-01-01_1_s1_1_2024-01-01 10:00:00_null_7_70_null_null_null_null_3\n")
        f.write("2024-01-01_1_s1_2_2024-01-01 10:00:10_null_7_71_null_null_null_null_3\n")
    out = _out()
    main(["page_conversion", "--text", "--input", folder, "--output", out])
    assert [r.value for r in spark.read.text(out).collect()] == ["页面1跳转到页面2的转换率为：1.000000"]


def test_loaders_write_quarantine(spark, data_root):
    source = tables_dir(data_root, "sf0.001")
    for job, table, parts in (
        ("load_action_log", "action_lines", ("actions", "quarantine")),
        ("load_dwell_log", "dwell_lines", ("rows", "quarantine")),
        ("load_ad_log", "ad_lines", ("rows", "quarantine")),
        ("load_reports", "report_lines", ("reports", "unparsed")),
    ):
        out = _out()
        main([job, "--input", f"{source}/{table}.parquet", "--output", out])
        total = sum(spark.read.parquet(f"{out}/{p}").count() for p in parts)
        assert total == spark.read.parquet(f"{source}/{table}.parquet").count()


def test_validation_leaves_nothing_on_invalid_input(data_root):
    out = _out()
    with pytest.raises(Exception, match="line_id="):
        main(["validate_action_log", "--input", f"{tables_dir(data_root, 'sf0.001')}/action_lines.parquet", "--output", out])
    assert os.listdir(os.path.dirname(out)) == []
