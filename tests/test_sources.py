"""Text-file scanning and the line table shape."""

from __future__ import annotations

import os
import tempfile

from loglens.plans import words
from loglens.sources.lines import scan_text


def test_scan_text_keeps_blank_lines_and_skips_hidden_files(spark):
    folder = tempfile.mkdtemp(prefix="scan-")
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as f:
        f.write("x y\n\nz\n")
    with open(os.path.join(folder, "_SUCCESS"), "w", encoding="utf-8") as f:
        f.write("ignored\n")
    with open(os.path.join(folder, ".hidden"), "w", encoding="utf-8") as f:
        f.write("ignored\n")
    lines = scan_text(spark, folder)
    assert lines.columns == ["line_id", "file_name", "value"]
    assert sorted(r.value for r in lines.collect()) == ["", "x y", "z"]
    assert lines.select("line_id").distinct().count() == 3
    assert sorted(tuple(r) for r in words.word_count(lines).collect()) == [("", 1), ("x", 1), ("y", 1), ("z", 1)]
    single = scan_text(spark, os.path.join(folder, "a.log"))
    assert single.count() == 3


def test_line_order_within_a_file_follows_line_id(spark):
    folder = tempfile.mkdtemp(prefix="scan-order-")
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as f:
        f.write("".join(f"line {i}\n" for i in range(100)))
    got = [r.value for r in scan_text(spark, folder).orderBy("line_id").collect()]
    assert got == [f"line {i}" for i in range(100)]
