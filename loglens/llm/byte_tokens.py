"""Byte-level BPE encoding and decoding by a tree over halves of the text.

Encoded texts form a monoid: two neighbours are joined by encoding a window
around their border again. The window grows until both its ends lie between a
visible character and a following space or line end. The split pattern always
ends a match there, whatever follows or precedes, so tokens outside the window
stay as they are. Decoding concatenates the bytes of the parts up the tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: How the tokenizer splits a text before merging bytes; part of its definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
MOST_CHUNKS = 600_000
CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")
#: White space too long for the pattern search, which tries each of its places.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
SAFE_CUT = re.compile(r"\S(?=[ \n])")


def rank_file(folder: str | None = None) -> str:
    """Path of the byte-level ranks in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class ByteTokenizer:
    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._one_piece = tiktoken.Encoding("one piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._leaf_chars = leaf_chars
        self._known: dict[str, list[int]] = {}

    def _ids(self, text: str) -> list[int]:
        """Ids by the library. The pattern leaves the last of several white-space characters to what follows them."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._library.encode_ordinary(text[at : run.start()]) + self._one_piece.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self._library.encode_ordinary(text[at:])

    def _leaf(self, text: str) -> list[int]:
        """Ids of a short text, its chunks between safe cuts looked up where only spaces and line ends part them."""
        if OTHER_SPACE.search(text):
            return self._ids(text)
        ids: list[int] = []
        known = self._known
        if len(known) > MOST_CHUNKS:
            known.clear()
        for chunk in CHUNKS.findall(text):
            found = known.get(chunk)
            if found is None:
                found = known[chunk] = self._ids(chunk)
            ids += found
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids that encoding the whole text at once gives."""
        if len(text) <= self._leaf_chars:
            return self._leaf(text)
        middle = len(text) // 2
        return self.join(text[:middle], self.encode(text[:middle]), text[middle:], self.encode(text[middle:]))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right`` from the ids of both."""
        start, end, reach = 0, len(right), 64
        while reach < len(left):
            if cut := SAFE_CUT.search(left, len(left) - reach):
                start = cut.end()
                break
            reach *= 4
        reach = 64
        while reach < len(right):
            if cut := SAFE_CUT.search(right, 0, reach):
                end = cut.end()
                break
            reach *= 4
        keep = self._without(reversed(left_ids), left[start:])
        skip = self._without(right_ids, right[:end])
        window = self._ids(left[start:] + right[:end])
        return left_ids[: len(left_ids) - keep] + window + right_ids[skip:]

    def _without(self, ids, text: str) -> int:
        """How many of the ids, from the first, spell the text."""
        rest, n = len(text.encode()), 0
        for token in ids:
            if rest <= 0:
                break
            rest -= len(self._bytes[token])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids spell, halves decoded apart and concatenated."""
        if len(ids) <= self._leaf_chars:
            return b"".join([self._bytes[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def round_trip(documents: DataFrame, ranks: str) -> DataFrame:
    """Encodes and decodes every whole text; a null text is empty.

    ``n_tokens``, ``ids_sha256`` of the little-endian 32-bit ids and
    ``decoded_sha256`` of the bytes decoded from them, one row per document.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
                ids = tokenizer.encode(text or "")
                packed = np.array(ids, dtype="<u4").tobytes()
                decoded = tokenizer.decode(ids)
                rows.append((doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInPandas(digest, schema)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return round_trip(spark.read.parquet(f"{tables}/documents.parquet"), rank_file())
