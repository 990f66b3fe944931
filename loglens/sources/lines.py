"""Readers for raw log lines.

Every log is handled as a table of lines with three columns:

* ``line_id``   - unique id; ascending within a file is the order of its lines.
* ``file_name`` - the file the line came from.
* ``value``     - the line as written, without its newline.

``read_lines`` reads such a table from Parquet; ``scan_text`` builds the same
shape from plain text files (a file, a folder or a URI), so every parser and
analysis works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


LINE_COLUMNS = ("line_id", "file_name", "value")


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table (``line_id, file_name, value``)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a line table.

    ``line_id`` is ``monotonically_increasing_id()``, which ascends with the
    line order inside each file split; ``file_name`` is the source file. Files
    whose names start with ``_`` or ``.`` are skipped by Spark, blank lines kept.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value"),
    )

