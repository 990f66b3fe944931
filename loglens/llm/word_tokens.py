"""Token ids of a word-level BPE tokenizer (``tokenizers`` JSON file).

The tokenizer never merges across white space, so a text's ids are those of
its space-separated chunks in a row. Chunks repeat a lot; each distinct chunk
is encoded once and then looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import islice

import numpy as np

from loglens.llm.worker import kept

RECENT_CHUNKS = 400_000
TEXTS_AT_ONCE = 100
BEYOND_LATIN = re.compile("[^\x00-\xff]")
#: Chunks of one Latin word, then punctuation: the tokenizer splits them between the two only.
PLAIN = re.compile(r"([A-Za-zß-öø-ÿÀ-ÖØ-Þ]*)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the word-level tokenizer in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, with the chunks it has met in earlier tasks."""
    return kept(("word tokenizer", path), lambda: WordTokenizer(path))


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Chunks that were met lately are kept in two generations. When the younger
    one is full it replaces the older, so chunks in use stay.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def _learn(self, chunks: Iterable[str]) -> None:
        """Words are encoded many at a time and told apart by the tokens that end a word."""
        known, older = self._known, self._older
        plain, others = [], []
        words: set[str] = set()
        for chunk in chunks:
            if chunk in older:
                known[chunk] = older[chunk]
            elif match := PLAIN.fullmatch(chunk):
                plain.append((chunk, *match.groups()))
                words.update(match.groups())
            else:
                others.append(chunk)
        words = {w for w in words if w not in known}
        known.update((w, older[w]) for w in words if w in older)
        new = [w for w in words if w not in older]
        for first in range(0, len(new), 200):
            some = new[first : first + 200]
            ids = self._ids([" ".join(some)])[0]
            ends = [0, *(4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()]
            data = ids.tobytes()
            known.update((w, data[a:b]) for w, a, b in zip(some, ends[:-1], ends[1:], strict=True))
        known.update((chunk, known[a] + known[b]) for chunk, a, b in plain)
        known.update(zip(others, (i.tobytes() for i in self._ids(others)), strict=True))

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each whole text; a null text is empty."""
        texts = iter(texts)
        encoded: list[bytes] = []
        # the chunks of a few texts at a time take little memory
        while some := list(islice(texts, TEXTS_AT_ONCE)):
            encoded += self._encode(some)
        return encoded

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self._known) > RECENT_CHUNKS:
            self._known, self._older = {"": b""}, self._known
        known = self._known
        split, found, new = [], [], set()
        for text in texts:
            text = (text or "").replace("\n", " ")
            # the tokenizer ignores case; letters beyond Latin-1 are left to it, since some change with their neighbours
            chunks = (text.lower() if text.isascii() or not BEYOND_LATIN.search(text) else text).split(" ")
            ids = list(map(known.get, chunks))
            missing = [i for i, known_ids in enumerate(ids) if known_ids is None]
            new.update([chunks[i] for i in missing])
            split.append((chunks, missing))
            found.append(ids)
        self._learn(new)
        for ids, (chunks, missing) in zip(found, split, strict=True):
            for i in missing:
                ids[i] = known[chunks[i]]
        return [b"".join(ids) for ids in found]
