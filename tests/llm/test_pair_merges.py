"""Encoding by pair merges, held against the tokenizer library."""

from __future__ import annotations

import hashlib
import random

import pytest

from loglens.llm import pair_merges


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(pair_merges.tokenizer_file())


@pytest.fixture(scope="module")
def merger():
    return pair_merges.PairMerger(pair_merges.tokenizer_file())


def test_ids_and_texts_match_the_library(library, merger):
    parts = ["a", "the", " ", "  ", "\n", "\t", "　", "\xa0", "\x1c", "\x85", "é", "漢", "<|endoftext|>", "<|end", "'s", "12", "!", "🙂", "\x00", "aaaa", " "]
    pick = random.Random(5)
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert merger.encode(text) == ids
        assert merger.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ["a" * 100_000, " " * 1_000_000, "ab1 " * 50_000, "\n" * 100_000 + "x"])
def test_long_words_and_white_space(library, merger, text):
    assert merger.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_incomplete_characters_are_replaced(library, merger):
    ids = library.encode("漢", add_special_tokens=False).ids[:1]
    assert merger.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_every_row_of_a_table(spark, library, odd_documents, odd_texts, no_documents):
    rows = pair_merges.merged_round_trip(odd_documents, pair_merges.tokenizer_file()).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in odd_documents.collect())
    for row in rows:
        ids = library.encode(odd_texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(odd_texts[row.doc_id].encode()).hexdigest()
    assert pair_merges.merged_round_trip(no_documents, pair_merges.tokenizer_file()).collect() == []
