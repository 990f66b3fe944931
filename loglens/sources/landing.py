"""Lands text log files in a stored line table whose ids follow the order of files and lines.

Files are read in blocks by many tasks, so a line's place in its file is the
number of lines in earlier blocks plus its place in the block. Only the table
of blocks, one row each, is put in order as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import strip_cr
from loglens.sources.files import path_of
from loglens.streaming.tables import AVAILABLE_NOW, append_batch, each_batch, stored

LINES = "lines"


def _relative(uri: Column, base: str) -> Column:
    plain = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.substr(F.regexp_replace(plain, r"^[^:/]+:(//[^/]*)?", ""), F.lit(len(base.rstrip("/")) + 2))


def _last_id_before(table: DataFrame | None, batch_id: int) -> int:
    """The largest id of earlier batches, or -1. The batch before has it, unless that one had no lines."""
    if table is None:
        return -1
    for batches in (F.col("batch") == batch_id - 1, F.col("batch") < batch_id):
        last = table.filter(batches).agg(F.max("line_id")).first()[0]
        if last is not None:
            return last
    return -1


def land_new_files(spark: SparkSession, folder: str, root: str) -> None:
    """Append the lines of files in ``folder`` that no earlier run landed.

    Without new files nothing changes. A run that was stopped is done again
    from the start by the next one and gives the same ids. Lines end at ``\\n``
    or ``\\r\\n``; blank lines are kept.
    """
    base = path_of(spark, folder)
    text = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    arriving = text.select(
        _relative(F.col("_metadata.file_path"), base).alias("file_name"), F.col("_metadata.file_block_start").alias("block"), strip_cr("value").alias("value")
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        last = _last_id_before(stored(batch.sparkSession, f"{root}/{LINES}"), batch_id)
        raw = batch.withColumn("at", F.monotonically_increasing_id())
        blocks = raw.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        earlier = F.sum("n").over(Window.orderBy("file_name", "block")) - F.col("n")
        blocks = blocks.withColumn("before", earlier).withColumn("file_start", F.min("before").over(Window.partitionBy("file_name")))
        place = F.col("before") + F.col("at") - F.col("first")
        lines = raw.join(blocks, ["file_name", "block"]).select(
            "file_name", (place - F.col("file_start")).alias("line_number"), (place + F.lit(last) + 1).alias("line_id"), "value"
        )
        append_batch(lines, batch_id, f"{root}/{LINES}")

    each_batch(arriving, land, f"{root}/checkpoint", trigger=AVAILABLE_NOW).awaitTermination()


def landed_lines(spark: SparkSession, root: str) -> DataFrame | None:
    """``file_name, line_number, line_id, value`` of all landed files."""
    table = stored(spark, f"{root}/{LINES}")
    return table and table.drop("batch").dropDuplicates(["line_id"])
