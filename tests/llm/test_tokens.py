from __future__ import annotations

import base64
import hashlib
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyarrow import orc

from loglens.llm import byte_tokens, packing, token_files
from loglens.llm.word_tokens import WordTokenizer, tokenizer_file


def as_bytes(ids) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@pytest.fixture(scope="module")
def word_library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_library():
    import tiktoken

    with open(byte_tokens.rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(odd_documents, odd_texts, word_library):
    rows = packing.pack_documents(odd_documents).collect()
    whole = {i: [*word_library(t), 1] for i, t in odd_texts.items()}
    assert sum(r.length for r in rows) == sum(map(len, whole.values())) + len(whole[4])
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(as_bytes(whole[r.doc_id][r.start : r.start + r.length]))
        assert r.start == 4096 * r.piece
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096


def test_no_documents_give_no_pieces(no_documents):
    assert packing.pack_documents(no_documents).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(5)
    for _ in range(50):
        lengths = np.sort(rng.integers(1, 101, rng.integers(1, 200)))[::-1]
        bins, offsets, free = packing.best_fit(lengths, 100)
        used = np.bincount(bins, weights=lengths)
        assert (used + free == 100).all() and (offsets + lengths <= 100).all()
        counts = dict(zip(*np.unique(lengths, return_counts=True), strict=True))
        assert -(-lengths.sum() // 100) <= packing.fewest_sequences(counts, 100) <= len(free)
    assert packing.fewest_sequences({51: 7}, 100) == 7


def test_exchange_between_partitions_saves_sequences(spark):
    """Each small partition leaves gaps; exchanged pieces fill them and none is lost."""
    rows = [(i, 0, 0, 1 + i * 37 % 60, i) for i in range(600)]
    pieces = spark.createDataFrame(rows, packing.PIECES)
    apart = packing.pack_pieces(pieces, 100, 40, most_exchanges=0)
    mixed = packing.pack_pieces(pieces, 100, 40)
    count = lambda df: df.select("sequence_id").distinct().count()
    assert count(mixed) < count(apart)
    assert sorted(r[:5] for r in mixed.collect()) == sorted(rows)
    assert all(r["sum(length)"] <= 100 for r in mixed.groupBy("sequence_id").sum("length").collect())


def test_each_partition_has_a_bound(spark):
    rows = [(i, 0, 0, 1 + i * 37 % 60, i) for i in range(600)]
    found: dict[int, list] = {}
    for r in packing.pack_pieces(spark.createDataFrame(rows, packing.PIECES), 100, 40, most_exchanges=0).collect():
        found.setdefault(r.partition, []).append(r)
    assert len(found) > 10
    for members in found.values():
        counts = {n: sum(r.length == n for r in members) for n in {r.length for r in members}}
        assert {(r.partition_sequences, r.partition_fewest) for r in members} == {(len({r.sequence_id for r in members}), packing.fewest_sequences(counts, 100))}


def test_byte_round_trip(odd_documents, odd_texts, byte_library):
    for r in byte_tokens.round_trip(odd_documents, byte_tokens.rank_file()).collect():
        ids = byte_library(odd_texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(as_bytes(ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(odd_texts[r.doc_id].encode()).hexdigest()


def test_joined_halves_equal_the_whole(byte_library):
    tokenizer = byte_tokens.ByteTokenizer(byte_tokens.rank_file(), leaf_chars=5)
    rng = random.Random(3)
    for _ in range(400):
        text = "".join(rng.choices(["a", "the", "'", "s", " ", "  ", "\n", "\t", "　", "\x1c", "1", "!", "é", "🙂"], k=rng.randrange(1, 300)))
        ids = tokenizer.encode(text)
        assert ids == byte_library(text)
        assert tokenizer.decode(ids) == text.encode()


def test_token_files_keep_order_and_ids(spark, odd_documents, odd_texts, word_library, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_documents, path, tokenizer_file())
    rows = sorted(token_files.token_positions(spark, path).collect(), key=lambda r: (r.start))
    at = 0
    assert [r.doc_id for r in rows] == sorted([*odd_texts, 4])
    for r in rows:
        ids = [*word_library(odd_texts[r.doc_id]), 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(as_bytes(ids)))
        at += len(ids)


def test_some_documents_are_read_through_the_indexes(spark, tmp_path):
    """The row index is written, and the ids looked for reach the scan."""
    path = str(tmp_path / "tokens")
    documents = spark.range(5000).selectExpr("id * 2 as doc_id", "concat('word ', id) as text")
    token_files.write_token_files(documents, path, tokenizer_file())
    found = token_files.read_documents(spark, path, [8, 9, 4000])
    assert sorted(r.doc_id for r in found.collect()) == [8, 4000]
    assert "PushedFilters: [In(doc_id" in found._jdf.queryExecution().executedPlan().toString()
    files = [orc.ORCFile(str(f)) for f in (tmp_path / "tokens").glob("*.orc")]
    assert sum(f.nrows for f in files) == 5000 and {f.row_index_stride for f in files} == {1000}


def test_token_files_of_no_documents(spark, no_documents, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(no_documents, path, tokenizer_file())
    assert token_files.token_positions(spark, path).count() == 0


def test_many_texts_are_split_a_few_at_a_time(word_library):
    text = " ".join(f"word{i}" for i in range(300))
    words = WordTokenizer(tokenizer_file())
    assert words.encode_all([text, None]) == [as_bytes(word_library(text)), b""]
    tracemalloc.start()
    try:
        found = words.encode_all([text] * 3000)
        size, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(found) == 3000 and set(found) == {as_bytes(word_library(text))}
    assert peak - size < 20_000_000
