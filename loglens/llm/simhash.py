"""Near-duplicate documents by SimHash and Golay-code fuzzy hashing.

Two fingerprints that differ in at most two bits agree wholly in one of three
segments. In the next segment they differ in at most two bits, and then a
codeword of the binary Golay code lies within four bits of both. A key is
therefore one whole segment and the index of a near codeword of the next one;
each fingerprint has three to eighteen keys, and every link shares one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.components import component_roots
from loglens.session import shared_dir

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
#: Generator polynomial of the [23, 12] Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Buckets over this many fingerprints are linked through common neighbours instead of pairs.
PAIRED_BUCKET = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash over word shingles, A-Z in lower case; 0 without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[first : first + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every document."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "fingerprint": [fingerprint(t, shingle_words) for t in batch.text]})

    return documents.select("doc_id", "text").mapInPandas(compute, "doc_id long, fingerprint long")


def _syndromes(vectors: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit vectors by the generator polynomial."""
    rest = vectors.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def near_patterns() -> np.ndarray:
    """For each of the 2048 syndromes, the errors of up to four bits that lead to a codeword: one or six.

    Rows with one error pattern repeat it.
    """
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for error, syndrome in zip(errors.tolist(), _syndromes(errors).tolist(), strict=True):
            found[syndrome].append(error)
    return np.array([(errors * 6)[:6] for errors in found], dtype=np.int64)


def _with_keys(prints: DataFrame) -> DataFrame:
    """``key, fingerprint``: a row for each fuzzy key of each fingerprint."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = near_patterns()
        for batch in batches:
            prints = batch.fingerprint.to_numpy()
            parts = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
            for i in range(3):
                near = parts[(i + 1) % 3]
                codewords = (near[:, None] ^ patterns[_syndromes(near)]) >> 11
                keys = (i << 40) | (parts[i][:, None] << 12) | codewords
                yield pd.DataFrame({"key": keys.ravel(), "fingerprint": np.repeat(prints, 6)}).drop_duplicates()

    return prints.mapInPandas(compute, "key long, fingerprint long")


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that join all those at most two bits apart, directly or over others.

    Small buckets are compared pair by pair. In a large bucket, fingerprints
    at most two bits apart have a common neighbour at one bit or less; all
    that share one are linked to the smallest of them.
    """
    keys = _with_keys(prints).checkpoint()
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keys.join(sizes, "key").checkpoint()
    small = shared.where(F.col("n") <= PAIRED_BUCKET)
    pairs = (
        small.select("key", F.col("fingerprint").alias("a"))
        .join(small.select("key", F.col("fingerprint").alias("b")), "key")
        .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS))
        .select("a", "b")
    )
    flips = F.array(F.lit(0), *(F.lit(int(np.int64(np.uint64(1 << b)))) for b in range(64))).cast("array<bigint>")
    around = (
        shared.where(F.col("n") > PAIRED_BUCKET)
        .select("fingerprint").distinct()
        .select("fingerprint", F.explode(flips).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    )
    stars = around.groupBy("point").agg(F.min("fingerprint").alias("b"), F.collect_set("fingerprint").alias("near"))
    stars = stars.where(F.size("near") > 1).select(F.explode("near").alias("a"), "b").where("a > b")
    return pairs.unionByName(stars).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is
    the smallest ``doc_id`` reachable over links, the document's own included.
    Documents without words (null, empty or blank) share fingerprint 0. Copies
    are grouped before any comparison.
    """
    if most_bits not in (0, MOST_BITS):
        raise ValueError(f"fingerprints are linked at 0 or up to {MOST_BITS} differing bits")
    shared_dir(documents.sparkSession)
    docs = with_fingerprints(documents, shingle_words).checkpoint()
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    if most_bits == 0:
        groups = prints.select("fingerprint", F.col("first_id").alias("component_id"))
    else:
        roots = component_roots(linked_fingerprints(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
        rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
        lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        groups = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return docs.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``, all columns unchanged.

    Repeated rows of one id and text count as one document; different texts of
    one id stay if any of them does. The rows are shuffled once, by a hash of
    their id, which is never null.
    """
    key = F.xxhash64("doc_id")
    first = near_duplicates(documents).where("doc_id <=> component_id").select(key.alias("_key")).distinct()
    kept = documents.withColumns({"_key": key, "_text_hash": F.xxhash64("text")}).join(first, "_key", "left_semi")
    return kept.dropDuplicates(["_key", "_text_hash"]).select(*documents.columns)
