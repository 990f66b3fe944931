"""Token ids of a corpus as ORC files in document order.

Ids are integer arrays, which ORC run-length encodes. Stripes are read in
parallel; row indexes and Bloom filters on ``doc_id`` let a reader that looks
for some documents skip the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.word_tokens import tokenizer_file, word_tokenizer
from loglens.session import new_state_dir

END_ID = 2
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Writes ``doc_id, part, ids`` in ascending ``doc_id`` order to the new folder ``path``.

    ``part`` numbers the ranges of ids from 0; a file belongs to one part. A
    null text has the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                ids = [i + end for i in words.encode_all(rows["text"].to_pylist())]
                offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), values)], names=["doc_id", "ids"]
                )

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id long, ids array<int>")
    encoded.select("doc_id", F.spark_partition_id().alias("part"), "ids").write.options(**ORC_OPTIONS).orc(path)


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """``doc_id, ids`` of some documents; parts of the files that can't hold them are skipped by index and Bloom filter."""
    return spark.read.orc(path).where(F.col("doc_id").isin(*doc_ids)).select("doc_id", "ids")


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """From the files: each document's first position in the corpus, its number of ids and their checksum.

    Sums per part come first, so no task sees more than one part's documents.
    Repeated ids follow one another in any order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            ends = lists.offsets.to_numpy().astype(np.int64) * 4
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            crcs = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(np.diff(ends) // 4), pa.array(crcs, pa.int64())],
                names=["doc_id", "part", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.orc(path)
    sizes = stored.mapInArrow(digest, "doc_id long, part int, n_tokens long, ids_crc32 long").checkpoint()
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0))
    return (
        sizes.withColumn("_end", within)
        .join(F.broadcast(parts.select("part", before.alias("_before"))), "part")
        .select("doc_id", (F.col("_before") + F.col("_end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
    )


def stored_token_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the token files of all documents to the shared folder and reads positions and checksums back."""
    path = new_state_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, tokenizer_file())
    return token_positions(spark, path)
