"""Byte-level BPE encoding and decoding by a segment tree over the ranks of adjacent pairs.

The leaves of the tree are the pairs of neighbouring tokens in a word. Its root
tells the leftmost pair of the lowest rank. That pair becomes one token, which
changes three leaves at most, and so on until no pair can be merged. A word of
n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loglens.llm.worker import kept

MOST_KEPT = 600_000
KEPT_CHARS = 64
NO_PAIR = 1 << 62
PLACE = (1 << 32) - 1
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and what follows it. No word of the tokenizer reaches from other characters into white space.
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: A Latin word, then marks other than an apostrophe: the tokenizer splits these between the two only.
PLAIN = re.compile(r"( ?[A-Za-zß-öø-ÿÀ-ÖØ-Þ]+)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the byte-level tokenizer in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The visible letters by which the vocabulary writes bytes: itself where printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def merge_pairs(tokens: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merges neighbours by ``merges`` (pair: rank times 2 ** 32, merged token), lowest rank first and leftmost of equal ones."""
    n = len(tokens)
    if n < 2:
        return tokens
    tokens = list(tokens)
    find = merges.get
    leaves = 1 << (n - 2).bit_length()
    tree = [NO_PAIR] * (2 * leaves)
    for i, pair in enumerate(zip(tokens, tokens[1:], strict=False)):
        if found := find(pair):
            tree[leaves + i] = found[0] + i
    for node in range(leaves - 1, 0, -1):
        one, other = tree[2 * node], tree[2 * node + 1]
        tree[node] = one if one < other else other
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] != NO_PAIR:
        left = tree[1] & PLACE
        right = after[left]
        merged = tokens[left] = merges[tokens[left], tokens[right]][1]
        tokens[right] = -1
        following = after[left] = after[right]
        changes = [(left, NO_PAIR)]
        if following < n:
            before[following] = left
            changes = [(right, NO_PAIR), (left, found[0] + left if (found := find((merged, tokens[following]))) else NO_PAIR)]
        elif right < n - 1:
            changes.append((right, NO_PAIR))
        if (previous := before[left]) >= 0:
            changes.append((previous, found[0] + previous if (found := find((tokens[previous], merged))) else NO_PAIR))
        for place, lowest in changes:
            node = leaves + place
            tree[node] = lowest
            while node > 1:
                other = tree[node ^ 1]
                if other < lowest:
                    lowest = other
                node >>= 1
                if tree[node] == lowest:
                    break
                tree[node] = lowest
    return [t for t in tokens if t >= 0]


class PairMerger:
    """Encodes and decodes with a byte-level BPE tokenizer file, special tokens in the text included."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        vocabulary = definition["model"]["vocab"]
        letters = _byte_letters()
        self._splitter = Tokenizer.from_file(path).pre_tokenizer
        self._byte_tokens = [vocabulary[letter] for letter, _ in sorted(letters.items(), key=lambda item: item[1])]
        self._merges = {
            (vocabulary[a], vocabulary[b]): (rank << 32, vocabulary[a + b]) for rank, (a, b) in enumerate(definition["model"]["merges"])
        }
        self._bytes = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self._special = special
        self._bytes |= {i: content.encode() for content, i in special.items()}
        self.decimal = {i: str(i) for i in self._bytes}
        self._at_special = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})") if special else None
        self._words: dict[str, list[int]] = {}
        self._chunks: dict[str, list[int]] = {}

    def _word(self, word: str) -> list[int]:
        found = self._words.get(word)
        if found is None:
            found = merge_pairs([self._byte_tokens[b] for b in word.encode()], self._merges)
            if len(word) <= KEPT_CHARS:
                self._words[word] = found
        return found

    def _chunk(self, chunk: str) -> list[int]:
        if plain := PLAIN.fullmatch(chunk):
            word, marks = plain.groups()
            found = self._word(word) + self._word(marks) if marks else self._word(word)
        else:
            found = [i for _, (start, end) in self._splitter.pre_tokenize_str(chunk) for i in self._word(chunk[start:end])]
        if len(chunk) <= KEPT_CHARS:
            self._chunks[chunk] = found
        return found

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        for kept_ids in (self._chunks, self._words):
            if len(kept_ids) > MOST_KEPT:
                kept_ids.clear()
        ids: list[int] = []
        known = self._chunks
        for part in self._at_special.split(text) if self._at_special else [text]:
            if part in self._special:
                ids.append(self._special[part])
                continue
            for chunk in CHUNKS.findall(part):
                found = known.get(chunk)
                ids += self._chunk(chunk) if found is None else found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that the ids spell; bytes that are no UTF-8 become replacement characters."""
        spelled = self._bytes
        return b"".join([spelled[i] for i in ids]).decode("utf-8", "replace")


def merged_round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encodes and decodes every whole text; a null text is empty and has no tokens.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` of the decimal ids joined by
    commas and ``decoded_sha256`` of the decoded text, one row per document.
    Repeated rows give repeated rows; other columns are left out.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = kept(("pair merges", tokenizer), lambda: PairMerger(tokenizer))
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch["text"]:
                ids = merger.encode(text.as_py() or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join([merger.decimal[i] for i in ids]).encode()).hexdigest())
                decoded.append(hashlib.sha256(merger.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(digest, schema)


def merged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document, encoded by pair merges and decoded again."""
    return merged_round_trip(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file())
