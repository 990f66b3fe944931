"""Tables that micro-batches append to.

A batch that was stopped part-way is done again after a restart, from the same
lines, and appends the same rows with the same batch number. Readers count such
a row once, so no record of finished batches is needed beside the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Takes what has arrived, then ends.
AVAILABLE_NOW = {"availableNow": True}


def each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``handler``."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def append_batch(rows: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Append ``rows`` to the table ``path`` with their ``batch`` number."""
    rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(*partitions).parquet(path)


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of the table ``path``, or None while it has none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
