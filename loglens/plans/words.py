"""Word frequencies over free-text lines.

Tokens are the exact Split of each line on one space (see
:mod:`loglens.sources.text`). Counting is ``explode`` + ``groupBy().count()``;
the partial aggregate sums frequent words inside each task, so heavily skewed
words ship one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.ranking import top_k
from loglens.sources.text import tokens, words

FREQUENT_SHARE = 0.001


def word_count(lines: DataFrame) -> DataFrame:
    """``word, n`` for every distinct token."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def text_tokens(lines: DataFrame) -> DataFrame:
    """``line_id, position, word``: one row per token."""
    return tokens(lines)


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words (ties by word, code-point order)."""
    return top_k(word_count(lines), [F.desc("n"), F.asc("word")], k).select("word", "n", "rank")


def heavy_hitters(lines: DataFrame, share: float = 0.001, buckets: int | None = None) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their exact counts as ``estimate``.

    Two passes, neither shuffling the whole vocabulary:

    1. Tokens are counted per hash bucket of the word (``buckets`` rows, by
       default 20 / share). A word with n >= share * T lies in a bucket whose
       total is >= share * T, and at most 1 / share buckets can reach that,
       so the heavy-bucket list is small by construction and is broadcast.
    2. Only tokens in heavy buckets are counted per word (partial aggregate),
       and words below share * T are dropped.

    The result is exact; only the amount of data counted in pass 2 depends on
    how light words collide with heavy ones. T is a scalar subquery.
    """
    n_buckets = buckets or int(round(20 / share))
    tokens = words(lines).withColumn("_h", F.pmod(F.xxhash64("word"), F.lit(n_buckets)))
    totals = tokens.groupBy("_h").agg(F.count(F.lit(1)).alias("_c"))
    cut = F.lit(share) * totals.select(F.sum("_c")).scalar()
    heavy = totals.filter(F.col("_c") >= cut).select("_h")
    counts = (
        tokens.join(F.broadcast(heavy), "_h", "left_semi")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.filter(F.col("n") >= cut).select("word", F.col("n").alias("estimate"))


def _words_of_documents(texts: DataFrame) -> DataFrame:
    """``doc_id, word, n``: how often each document has each of its words.

    Only texts are shuffled, not their words: sorted, a document's words are
    counted by where each run of equal ones ends.
    """
    lines = F.transform("texts", lambda text: F.split(F.regexp_replace(text, r"\r(\n|\z)", "$1"), r"[ \n]"))
    found = texts.groupBy("doc_id").agg(F.collect_list("text").alias("texts"))
    found = found.select("doc_id", F.sort_array(F.filter(F.flatten(lines), lambda word: word != "")).alias("words"))

    def ends_run(at: Column) -> Column:
        return (at > 0) & ((at == F.size("words")) | (F.get("words", at - 1) != F.get("words", at)))

    found = found.select("doc_id", "words", F.filter(F.sequence(F.lit(0), F.size("words")), ends_run).alias("ends"))
    counts = F.transform(
        "ends", lambda end, i: F.struct(F.get("words", end - 1).alias("word"), (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).cast("long").alias("n"))
    )
    return found.select("doc_id", F.inline(counts))


def document_word_weights(documents: DataFrame) -> DataFrame:
    """How characteristic each word is of each document: ``doc_id, word, n, documents, weight``.

    The weight is the word's count times the logarithm of all documents with
    text over those with the word. Null texts count nowhere.

    Words in at least ``FREQUENT_SHARE`` of the documents are looked up in each
    task, so their rows, which are most, need no shuffle. They are few: at most
    the average number of different words of a document divided by that share,
    however many documents there are.
    """
    texts = documents.filter(F.col("text").isNotNull()).select("doc_id", "text")
    counts = _words_of_documents(texts)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    total = texts.agg(F.count(F.lit(1))).scalar()
    frequent = F.col("documents") >= FREQUENT_SHARE * total
    known = F.broadcast(spread.filter(frequent))
    found = counts.join(known, "word").unionByName(counts.join(known, "word", "left_anti").join(spread.filter(~frequent), "word"))
    return found.select("doc_id", "word", "n", "documents", (F.col("n") * F.ln(total / F.col("documents"))).alias("weight"))
