"""The join over spot signatures, compared with all pairs. All texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from loglens.llm.spot_signatures import _length_bands, likeness, near_copies, signatures

COMMON = ["the", "of", "and", "a", "to", "in", "is"]


def _text(rng: random.Random, words: int) -> list[str]:
    return [rng.choice(COMMON) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(words)]


def _changed(rng: random.Random, words: list[str], share: float) -> list[str]:
    return [f"x{rng.randrange(3000)}" if rng.random() < share else w for w in words]


def _expected(rows: list[tuple], least: float) -> list[tuple]:
    classes: dict[frozenset, list] = {}
    for doc_id, text, *_ in rows:
        classes.setdefault(signatures(text or ""), []).append(doc_id)
    smallest = {signs: min((i for i in ids if i is not None), default=None) for signs, ids in classes.items()}
    links = {signs: set() for signs in classes}
    for one, other in combinations(classes, 2):
        if one and other and likeness(one, other) >= least:
            links[one].add(other)
            links[other].add(one)
    found = []
    for signs, ids in classes.items():
        reached, open_ = {signs}, [signs]
        while open_:
            new = links[open_.pop()] - reached
            reached |= new
            open_ += new
        group = min((smallest[s] for s in reached if smallest[s] is not None), default=None)
        found += [(i, smallest[signs], len(links[signs]), group) for i in ids]
    return sorted(found, key=repr)


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_finds_every_pair(spark, least):
    """Copies, near copies far apart in the table, a passage in all texts, and odd rows."""
    rng = random.Random(5)
    shared = _text(rng, 12)
    texts = []
    for _ in range(25):
        words = shared + _text(rng, rng.choice([5, 30, 200]))
        texts += [words, words, *(_changed(rng, words, share) for share in (0.01, 0.03, 0.08)), words[: len(words) * 9 // 10]]
    rng.shuffle(texts)
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)]
    rows += [(900, None, "x"), (901, "", None), (902, "the", "x"), (903, "the", "x"), (None, " ".join(texts[0]), "x"), (None, "only once here", "x"), (3, rows[3][1], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, set string")
    found = sorted((tuple(r) for r in near_copies(documents, least).collect()), key=repr)
    assert found == _expected(rows, least) and sum(r[2] > 0 for r in found) > 20
    assert near_copies(documents.limit(0), least).count() == 0


def test_alike_sizes_are_in_neighbouring_bands():
    for least in (0.5, 0.6, 0.8, 0.9):
        bands = np.searchsorted(_length_bands(least), np.arange(5000), "right")
        assert all(bands[int(size / least + 1e-9)] - bands[size] <= 1 for size in range(1, 2000))
