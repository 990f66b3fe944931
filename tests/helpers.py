"""Small line tables built inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "line_id bigint, file_name string, value string"


def line_table(spark: SparkSession, values: list[str], file_name: str = "test/part-0.log") -> DataFrame:
    """A line table with ids 1..n in the given order."""
    return spark.createDataFrame([(i + 1, file_name, v) for i, v in enumerate(values)], LINE_SCHEMA)


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
