"""Document fingerprints from spot signatures: the content words that follow common words.

Markup and menus hold few common words, so the signatures stem from prose and
survive changes around it. Likeness is the share of common signatures.

:func:`compare_neighbours` compares each text with the next one,
:func:`near_copies` finds alike texts anywhere in the table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.components import component_roots
from loglens.session import shared_dir

CHAIN_WORDS = 2
#: Common words of English, French, Spanish and German.
ANCHORS = frozenset(
    w.encode()
    for w in """a an and are as at be by for from has he in is it of on or that the this to was were with you
    au aux avec ce dans des du elle en est et il la le les ne ou par pas pour que qui sur un une
    al como con de del el ella es esta lo los las no para por se su y
    als auf aus das dem den der die ein eine er ist mit nicht sich sie und von zu""".split()
)
MARKS = b".,;:!?\"'()[]"
#: More content words than this without a common one are a stretch with anchors of its own, at least one in ``STEP`` words.
STRETCH = 16
STEP = 8
#: Signatures are counted by their first bits, so that the counts have a fixed size.
SLOT_BITS = 18
#: Characters of scripts without spaces between words; each counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")


def _own_anchors(words: list[bytes]) -> set[int]:
    """Places of the words with the lowest hash among any ``STEP`` in a row, which don't depend on words farther away."""
    import xxhash

    hashes = [xxhash.xxh32_intdigest(w) for w in words]
    return {min(range(i, i + STEP), key=hashes.__getitem__) for i in range(len(words) - STEP + 1)}


def signatures(text: str, chain: int = CHAIN_WORDS) -> frozenset[int]:
    """32-bit hashes of each common word with the next ``chain`` content words; the start of the text counts as common.

    Long stretches without common words, as in menus or other languages, have
    anchors chosen by hash. A text of common words alone has one signature, a
    text without words none.
    """
    import xxhash

    content, spots = [], [(b"", 0)]
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    words = text.lower().encode().translate(None, MARKS).split()
    for word in words:
        if word in ANCHORS:
            spots.append((word, len(content)))
        else:
            content.append(word)
    if not content:
        return frozenset([xxhash.xxh32_intdigest(b" ".join(words))] if words else [])
    n = len(content)
    for (_, k), end in zip(spots[:], [*(k for _, k in spots[1:]), n], strict=True):
        if end - k > STRETCH:
            spots += [(content[k + i], k + i + 1) for i in _own_anchors(content[k:end])]
    return frozenset([xxhash.xxh32_intdigest(b" ".join((word, *content[k : k + chain]))) for word, k in spots if k < n])


def likeness(one: frozenset[int], other: frozenset[int], least: float = 0.0) -> float:
    """Jaccard similarity, 1 for two empty sets.

    Sets whose sizes alone keep them below ``least`` are not compared and get 0.
    """
    small, large = sorted((len(one), len(other)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    common = len(one & other)
    return common / (small + large - common)


def written(signs: frozenset[int]) -> str:
    """The fingerprint as text: the signatures in ascending order, eight hexadecimal digits each."""
    return np.sort(np.fromiter(signs, np.uint32, len(signs))).astype(">u4").tobytes().hex()


def _in_ranges(documents: DataFrame, ranges: int) -> DataFrame:
    """Deals documents to ranges of ids and adds to each range a copy of the document after its last.

    ``_after`` marks the copies. Range borders are ids that occur, from
    approximate quantiles; null ids have a range before them. The last range is
    followed by the first document.
    """
    shares = [i / ranges for i in range(ranges)]
    borders = documents.agg(
        F.min("doc_id").alias("low"), F.percentile_approx("doc_id", shares, 10_000).alias("at"), F.count_if(F.col("doc_id").isNull()).alias("nulls")
    ).first()
    found = [] if borders.low is None else sorted({borders.low, *borders.at})
    starts = F.array(*(F.lit(b) for b in found)).cast("array<bigint>")
    # range 0 has the null ids
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(starts, lambda s: s <= F.col("doc_id"))))
    before = F.when(own == (0 if borders.nulls else 1), len(found)).otherwise(own - 1)
    places = F.when(
        F.col("doc_id").isNull() | F.array_contains(starts, F.col("doc_id")),
        F.array(F.struct(own.alias("_range"), F.lit(False).alias("_after")), F.struct(before.alias("_range"), F.lit(True).alias("_after"))),
    ).otherwise(F.array(F.struct(own.alias("_range"), F.lit(False).alias("_after"))))
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.inline(places))


def compare_neighbours(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of each text and of an edited one, and their likeness.

    The edited text has its last quarter replaced by the start of the next
    document, in ascending ``doc_id`` order; after the last comes the first.
    ``near_next`` compares with the next document itself. Null texts are
    empty; null ids come first, and null or repeated ids follow one another by text.
    """
    ranges = ranges or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, part, after in zip(batch.doc_id, batch.text, batch._range, batch._after, strict=True):
                signs = signatures(text)
                if last and last[2] == part and not last[3]:
                    quarter = len(last[1]) // 4
                    edited = last[1][: len(last[1]) - quarter] + text[:quarter]
                    of_edited = signatures(edited)
                    rows.append((last[0], len(last[1]), hashlib.sha256(edited.encode()).hexdigest(), written(last[4]), written(of_edited), likeness(last[4], of_edited), likeness(last[4], signs)))
                last = (doc_id, text, part, after, signs)
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    dealt = _in_ranges(documents, ranges).repartition(ranges, "_range")
    return dealt.sortWithinPartitions("_range", "_after", "doc_id", "text").mapInPandas(compute, schema)


def _length_bands(least: float) -> np.ndarray:
    """First set sizes of bands such that alike sets are in the same or neighbouring bands."""
    starts = [1]
    while starts[-1] < 2**31:
        starts.append(int(starts[-1] / least + 1e-9) + 1)
    return np.array(starts)


def _signed(documents: DataFrame) -> DataFrame:
    """``doc_id, set, size, signs``: the signatures of each text, and a 128-bit hash that stands for them."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for batch in batches:
            sets = [np.sort(np.fromiter(signs, np.uint32, len(signs))) for signs in map(signatures, batch.text)]
            yield pd.DataFrame({
                "doc_id": batch.doc_id, "set": [xxhash.xxh128_digest(s.tobytes()) for s in sets], "size": [len(s) for s in sets],
                "signs": [s.view(np.int32) for s in sets],
            })

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(sign, "doc_id long, set binary, size int, signs array<int>")


def _alike_sets(signed: DataFrame, least: float) -> DataFrame:
    """``a, b, likeness``: all pairs of different sets that are at least ``least`` alike.

    Signatures are put in one order, rare ones first. Two alike sets share one
    of their first signatures, and their sizes are in the same or neighbouring
    bands; so sets meet by band and signature. Sizes are checked before sets
    are compared. How frequent a signature is comes from counts by
    their first ``SLOT_BITS`` bits over all texts, which changes the work but not the result.
    """
    slot = F.shiftrightunsigned("sign", 32 - SLOT_BITS)
    counts = np.zeros(2**SLOT_BITS, np.int64)
    for row in signed.select(F.explode("signs").alias("sign")).groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).collect():
        counts[row.slot] = row.n
    bands = _length_bands(least)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            firsts = []
            for size, signs in zip(batch["size"], batch.signs, strict=True):
                signs = np.asarray(signs, np.int32)
                order = np.lexsort((signs, counts[signs.view(np.uint32) >> (32 - SLOT_BITS)]))
                firsts.append(signs[order[: size - int(np.ceil(size * least - 1e-9)) + 1]])
            yield pd.DataFrame({"set": batch.set, "size": batch["size"], "band": np.searchsorted(bands, batch["size"], "right"), "firsts": firsts})

    firsts = signed.filter("size > 0").select("set", "size", "signs").mapInPandas(place, "set binary, size int, band int, firsts array<int>")
    keyed = firsts.select("set", "size", "band", F.explode("firsts").alias("sign")).distinct()
    large = keyed.select("band", "sign", F.col("set").alias("b"), F.col("size").alias("size_b"))
    small = keyed.select(F.explode(F.array("band", F.col("band") + 1)).alias("band"), "sign", F.col("set").alias("a"), F.col("size").alias("size_a"))
    fits = (F.struct("size_a", "a") < F.struct("size_b", "b")) & (F.col("size_a") >= F.col("size_b") * least - 1e-9)
    met = small.join(large, ["band", "sign"]).filter(fits).select("a", "b").distinct()
    sets = signed.select("set", "signs").dropDuplicates(["set"])
    both = met.join(sets.select(F.col("set").alias("a"), F.col("signs").alias("signs_a")), "a").join(sets.select(F.col("set").alias("b"), F.col("signs").alias("signs_b")), "b")
    common = F.size(F.array_intersect("signs_a", "signs_b"))
    found = both.select("a", "b", (common / (F.size("signs_a") + F.size("signs_b") - common)).alias("likeness"))
    return found.filter(F.col("likeness") >= least - 1e-9)


def near_copies(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """Near copies anywhere in the table, one row per document: ``doc_id, class_id, n_links, group_id``.

    ``class_id`` is the smallest id among texts with the same signatures,
    ``n_links`` the number of other classes at least ``least`` alike, and
    ``group_id`` the smallest id reachable over such links. Copies are compared
    once, as a class. Null texts are empty; texts without words are one class
    without links. Null ids keep their rows and don't count as smallest.
    """
    shared_dir(documents.sparkSession)
    signed = _signed(documents).checkpoint()
    links = _alike_sets(signed, least).select("a", "b").checkpoint()
    ends = links.select(F.explode(F.array("a", "b")).alias("set")).groupBy("set").agg(F.count("*").alias("n_links"))
    roots = component_roots(links).select(F.col("node").alias("set"), "root").distinct()
    classes = signed.groupBy("set").agg(F.min("doc_id").alias("class_id")).join(ends, "set", "left").join(roots, "set", "left")
    classes = classes.select("set", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "set").alias("root"))
    groups = classes.groupBy("root").agg(F.min("class_id").alias("group_id"))
    return signed.select("doc_id", "set").join(classes.join(groups, "root"), "set").select("doc_id", "class_id", "n_links", "group_id")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and neighbours."""
    return compare_neighbours(spark.read.parquet(f"{tables}/documents.parquet"))
