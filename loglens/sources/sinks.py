"""Sinks: result lines as text files, parsed tables with their quarantine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from loglens.sources.files import file_system


def write_result_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row (column ``column``) into the folder ``path``.

    Each task writes its own part file, so the sink scales with the result;
    lines appear in no particular order.
    """
    lines.select(column).write.mode("errorifexists").text(path)


def write_with_quarantine(table: DataFrame, quarantine: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write a parsed table and its quarantine of invalid lines as Parquet."""
    table.write.mode("errorifexists").parquet(table_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)


def write_all_or_nothing(table: DataFrame, path: str) -> None:
    """Write ``table`` to ``path`` only if every row can be produced; fail if ``path`` exists.

    The data goes to a sibling staging folder made by this call and is renamed
    into place after the write job has committed. On failure the staging folder
    (and only it) is removed, so no partial output is left behind.
    """
    spark = table.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    fs, target = file_system(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    _, staged = file_system(spark, staging)
    try:
        table.write.mode("errorifexists").parquet(staging)
        if not fs.rename(staged, target):
            raise OSError(f"could not move {staging} to {path}")
    finally:
        if fs.exists(staged):
            fs.delete(staged, True)
