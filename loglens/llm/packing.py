"""Packing of tokenised documents into training sequences of a fixed length.

Pieces are dealt to partitions of bounded size and packed best-fit decreasing.
Dual feasible functions bound from below how many sequences any packing needs,
of each partition and of the whole. A partition that meets its bound is as good
as it can be alone and only gives up its emptiest sequence; others give up all
sequences with gaps. Their pieces are exchanged between partitions and packed
again, until the whole meets its bound.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.word_tokens import tokenizer_file, word_tokenizer
from loglens.session import shared_dir

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long, partition long, partition_sequences long, partition_fewest long"


def document_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document's ids (its text's, then an end id).

    Only documents longer than ``size`` are cut. A null or empty text has the
    end id alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.doc_id, words.encode_all(batch.text), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def fewest_sequences(lengths: dict[int, int], size: int = SEQUENCE_TOKENS) -> int:
    """A number of sequences that no packing of these lengths (length: count) can go below.

    For each threshold t up to half a sequence, pieces over ``size - t`` count
    as full, pieces under t as nothing, the others as they are. Each such sum
    of a sequence's pieces is at most ``size``, so the total bounds the count.
    """
    counts = np.zeros(size + 2, dtype=np.int64)
    for length, n in lengths.items():
        counts[length] += n
    tokens = np.cumsum(counts * np.arange(size + 2))
    number = np.cumsum(counts)
    t = np.arange(1, size // 2 + 1)
    full = number[size] - number[size - t]
    middle = tokens[size - t] - tokens[t - 1]
    return int(np.max(full + -(-middle // size)))


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit packing of lengths in descending order: bin and offset of each, free tokens of each bin.

    Open bins are kept by free space, and the bits of one integer tell which
    spaces occur, so the tightest fit is found without a search.
    """
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    occupied, free = 0, []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = occupied >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[space].pop()
            if not open_bins[space]:
                occupied ^= 1 << space
        else:
            space, chosen = size, len(free)
            free.append(size)
        bins[i], offsets[i] = chosen, size - space
        left = free[chosen] = space - length
        if left:
            open_bins[left].append(chosen)
            occupied |= 1 << left
    return bins, offsets, np.array(free, dtype=np.int64)


def _pack_groups(pieces: DataFrame, n_groups: int, level: int, size: int) -> DataFrame:
    """Packs each partition and adds the columns of ``PACKED``; ``loose`` marks the sequences to be exchanged."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, offsets, free = best_fit(group.length.to_numpy(), size)
        fewest = fewest_sequences(dict(zip(*np.unique(group.length, return_counts=True), strict=True)), size)
        loose = free > 0
        if len(free) == fewest:
            loose &= np.arange(len(free)) == np.argmax(free)
        partition = (level << 24) + int(group.pop("part").iloc[0])
        return group.assign(
            sequence_id=(partition << 32) + bins, offset=offsets, partition=partition, partition_sequences=len(free), partition_fewest=fewest, loose=loose[bins]
        )

    # the level is part of the hash, so that every exchange mixes the groups anew
    part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(n_groups)).cast("int")
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(pack, PACKED + ", loose boolean")


def pack_pieces(
    pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES, most_exchanges: int = 4
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    ``partition`` tells where a sequence was packed, in how many sequences
    (``partition_sequences``) and how many any packing of that partition needs
    (``partition_fewest``). Sequences are gapless from offset 0. Repeated rows are packed like others;
    an empty table gives an empty table. Exchanges end when the number of
    sequences meets the lower bound, when one brings no gain, or after
    ``most_exchanges``; every state in between is a whole, valid packing.
    """
    shared_dir(pieces.sparkSession)
    loose = pieces.checkpoint()
    settled: list[DataFrame] = []
    n_settled, before = 0, None
    lengths = {r.length: r["count"] for r in loose.groupBy("length").count().collect()}
    fewest = fewest_sequences(lengths, size)
    for level in range(most_exchanges + 1):
        n_loose = loose.count() if level else sum(lengths.values())
        packed = _pack_groups(loose, max(1, -(-n_loose // group_pieces)), level, size).checkpoint()
        heads = packed.where("offset = 0").agg(F.count("*").alias("n"), F.count_if(~F.col("loose")).alias("kept")).first()
        total = n_settled + heads.n
        if before is not None and total >= before[0]:
            settled.append(before[1])
            break
        if total <= fewest or level == most_exchanges or n_loose <= group_pieces:
            settled.append(packed)
            break
        before = (total, packed.where("loose"))
        settled.append(packed.where("not loose"))
        n_settled += heads.kept
        loose = packed.where("loose").select(pieces.columns)
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.drop("loose")


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The pieces of all documents with their places in the sequences."""
    return pack_pieces(document_pieces(documents, tokenizer or tokenizer_file()))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
