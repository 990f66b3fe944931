"""Quality rules: text statistics and a line labeller that tells content from boilerplate.

A linear-chain conditional random field labels each line from its make-up and
its neighbours. A document stays if enough of its text is labelled content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 2000
TRAINING_LINES = 16
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
#: Byte classes: 0 letters and other text, 1 A-Z, 2 digits, 3 symbols, 4 white space, 5 full stops and commas, 6 other ASCII marks, 7 bytes that continue a character.
CLASSES = np.zeros(256, dtype=np.int64)
CLASSES[33:128] = 6
CLASSES[97:123] = 0
CLASSES[65:91] = 1
CLASSES[48:58] = 2
CLASSES[list(SYMBOLS)] = 3
CLASSES[list(SPACES)] = 4
CLASSES[list(b".,")] = 5
CLASSES[128:192] = 7
N_FEATURES = 9


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def describe(text: str | None) -> tuple[tuple[int, int, int, int, int], np.ndarray, np.ndarray]:
    """Statistics of a text, then the features and the length of each line that has a word.

    The statistics are words, characters in words, symbols, lines equal to an
    earlier one, and words in repeated runs. A null text has none of them.
    """
    data = (text or "").encode()
    words = data.split()
    codes = np.frombuffer(data, dtype=np.uint8)
    line_of = np.cumsum(codes == 10)
    lines = data.split(b"\n")
    counts = np.bincount(line_of * 8 + CLASSES[codes], minlength=8 * len(lines)).reshape(-1, 8)[: len(lines)] if data else np.zeros((1, 8), np.int64)
    seen: set[bytes] = set()
    repeated, filled = [], []
    for i, line in enumerate(lines):
        if line.strip():
            filled.append(i)
            repeated.append(line in seen)
            seen.add(line)
    total = counts.sum(axis=0)
    stats = (len(words), int(total[[0, 1, 2, 3, 5, 6]].sum()), int(total[3]), sum(repeated), repeated_words(words))
    counts = counts[filled].astype(float)
    visible = counts[:, [0, 1, 2, 3, 5, 6]].sum(axis=1)
    features = np.ones((len(filled), N_FEATURES))
    if filled:
        features[:, 1:6] = np.minimum(1, counts[:, [1, 2, 3, 5, 6]] / visible[:, None] * [2, 5, 10, 5, 10])
        features[:, 6] = np.minimum(1, visible / 200)
        features[:, 7] = repeated
        features[:, 8] = np.minimum(1, counts[:, 4] / visible)
    return stats, features, visible


class LineLabeller:
    """A linear-chain conditional random field over two labels, boilerplate (0) and content (1)."""

    def __init__(self, weights: np.ndarray, changes: np.ndarray):
        self.weights, self.changes = weights, changes

    @classmethod
    def fit(cls, documents: list[tuple[np.ndarray, int]], steps: int = 150, rate: float = 0.2, decay: float = 1e-5) -> LineLabeller:
        """Fits to line features of documents whose lines all have the document's label.

        Raises the labels' likelihood by gradient steps. Sequences are cut to
        ``TRAINING_LINES`` lines.
        """
        parts = [(x[i : i + TRAINING_LINES], label) for x, label in documents for i in range(0, len(x), TRAINING_LINES)]
        n, longest = len(parts), max(len(x) for x, _ in parts)
        features, there = np.zeros((n, longest, N_FEATURES)), np.zeros((n, longest), bool)
        for i, (x, _) in enumerate(parts):
            features[i, : len(x)], there[i, : len(x)] = x, True
        labels = np.array([label for _, label in parts])
        weight = there / there.sum()
        weights, changes = np.zeros(N_FEATURES), np.zeros((2, 2))
        moments = [np.zeros(N_FEATURES + 4) for _ in range(2)]
        truth = np.zeros((2, 2, n))
        truth[labels, labels, np.arange(n)] = 1
        for step in range(1, steps + 1):
            score = np.zeros((n, longest, 2))
            score[:, :, 1] = features @ weights
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                ahead[:, t] += np.logaddexp(ahead[:, t - 1, :1] + changes[0], ahead[:, t - 1, 1:] + changes[1])
                b = longest - 1 - t
                after = np.where(there[:, b + 1, None], score[:, b + 1] + back[:, b + 1], -np.inf)
                back[:, b] = np.where(there[:, b + 1, None], np.logaddexp(changes[:, 0] + after[:, :1], changes[:, 1] + after[:, 1:]), 0)
            both = ahead + back
            chance = 1 / (1 + np.exp(np.clip(both[:, :, 0] - both[:, :, 1], -500, 500)))
            down = ((labels[:, None] - chance) * weight)[:, :, None] * features
            pairs = ahead[:, :-1, :, None] + changes + (score + back)[:, 1:, None, :]
            pairs = np.exp(pairs - np.logaddexp(both[:, :1, 0], both[:, :1, 1])[:, :, None, None]) if longest > 1 else np.zeros((n, 0, 2, 2))
            of_changes = ((truth.transpose(2, 0, 1)[:, None] - np.where(there[:, 1:, None, None], pairs, 0)) * weight[:, 1:, None, None]).sum(axis=(0, 1))
            slope = np.concatenate([down.sum(axis=(0, 1)), of_changes.ravel()]) - decay * np.concatenate([weights, changes.ravel()])
            moments[0] = 0.9 * moments[0] + 0.1 * slope
            moments[1] = 0.999 * moments[1] + 0.001 * slope**2
            move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
            weights, changes = weights + move[:N_FEATURES], changes + move[N_FEATURES:].reshape(2, 2)
        return cls(weights, changes)

    def label(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of a document's lines (Viterbi); ties go to content."""
        gains = (features @ self.weights).tolist()
        (stay0, to1), (to0, stay1) = self.changes.tolist()
        zero, one, came = 0.0, 0.0, []
        for i, gain in enumerate(gains):
            if i:
                from0, from1 = (zero + stay0 > one + to0, zero + to1 > one + stay1)
                came.append((0 if from0 else 1, 0 if from1 else 1))
                zero, one = max(zero + stay0, one + to0), max(zero + to1, one + stay1)
            one += gain
        labels = [int(one >= zero)] if gains else []
        for pair in reversed(came):
            labels.append(pair[labels[-1]])
        return np.array(labels[::-1], dtype=np.int64)


def fit_labeller(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineLabeller | None:
    """Fits the labeller to at most ``most`` documents that have a ``quality`` label, chosen by a hash of their id.

    Without labelled documents of both kinds there is no labeller.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [describe(t)[1].astype("<f4") for t in batch.text]
            yield pd.DataFrame({"quality": batch.quality, "features": [f.tobytes() for f in found]})

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInPandas(features, "quality int, features binary").toPandas()
    examples = [(np.frombuffer(f, "<f4").reshape(-1, N_FEATURES), int(q)) for q, f in zip(rows.quality, rows.features, strict=True) if len(f)]
    examples.sort(key=lambda e: (e[1], e[0].tobytes()))
    return LineLabeller.fit(examples) if len({q for _, q in examples}) == 2 else None


def verdict(text: str | None, labeller: LineLabeller | None, content_share: float) -> tuple:
    """The statistics of :func:`describe`, whether the base rules fail and whether the text is kept."""
    stats, features, visible = describe(text)
    failed = stats[0] < FEWEST_WORDS or 100 * stats[4] > MOST_REPEATED_PERCENT * stats[0]
    kept = not failed
    if kept and labeller:
        kept = bool(visible @ labeller.label(features) >= content_share * visible.sum())
    return *stats, failed, kept


def judge(documents: DataFrame, labeller: LineLabeller | None, content_share: float = CONTENT_SHARE) -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept`` to ``doc_id``.

    A document fails the base rules with too few words or too many in repeated
    runs; a null, empty or blank text does. Of the others, those stay whose
    lines are content by at least ``content_share`` of the visible characters;
    all of them without a labeller.
    """

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
        for batch in batches:
            rows = [(i, *verdict(t, labeller, content_share)) for i, t in zip(batch.doc_id, batch.text, strict=True)]
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return documents.select("doc_id", "text").mapInPandas(compute, schema)


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return judge(documents, fit_labeller(documents, spark.read.parquet(f"{tables}/labels.parquet")))


def keep_good_documents(documents: DataFrame, labeller: LineLabeller | None, content_share: float = CONTENT_SHARE) -> DataFrame:
    """The rows of ``documents`` that :func:`judge` keeps, all columns unchanged."""

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series([verdict(t, labeller, content_share)[-1] for t in texts], dtype=bool)

    return documents.where(good("text"))
