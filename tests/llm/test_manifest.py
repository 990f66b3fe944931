"""Manifest digests and proofs, held against trees built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from loglens.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and what lies left and right of each node's path to it."""
    below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for j in below[i]:
                    paths[j].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
        below = [[j for i in run for j in below[i]] for run in runs]
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    of_source = {}
    for source in sources:
        leaves = sorted((r.doc_id is not None, r.doc_id or 0, leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text), leaf(r.doc_id, r.source, r.lang, r.n_chars, r.copied)) for r in rows if r.source == source)
        of_source[source] = (leaves, *tree([x[2] for x in leaves]))
    root, upper = tree([of_source[s][1] for s in sources])
    found = []
    for source, above in zip(sources, upper, strict=True):
        leaves, subroot, paths = of_source[source]
        for (known, doc_id, original, copy), path in zip(leaves, paths, strict=True):
            folded = copy
            for left, right in path + above:
                folded = digest(left, folded, right)
            proof = digest(*(a + b for a, b in path + above))
            found.append((doc_id if known else None, original, subroot, root, proof, folded, folded == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_digests_proofs_and_changed_copies(spark, monkeypatch, levels):
    """Sources of one, few and many documents, with nulls, an empty name and repeated rows."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", manifest.CHILDREN**levels)
    source = F.when(F.col("id") % 3 > 0, "a").when(F.col("id") % 2 == 0, F.concat(F.lit("é"), F.col("id") % 5)).when(F.col("id") > 50, "")
    text = F.when(F.col("id") % 7 > 0, F.concat(F.lit("line\nünd "), F.col("id")))
    documents = spark.range(130).select(F.when(F.col("id") % 40 > 0, F.col("id")).alias("doc_id"), source.alias("source"), F.lit(None).cast("string").alias("lang"), F.length(text).cast("long").alias("n_chars"), text.alias("text"), F.lit("own").alias("tree"))
    documents = documents.unionByName(documents.where("doc_id < 20")).withColumn("copied", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    got = [tuple(r) for r in manifest.verified_documents(documents, "copied").collect()]
    assert sorted(got, key=str) == expected(documents.collect())
    assert {r[-1] for r in got} == {True, False}


def test_odd_and_no_documents(spark, odd_documents, no_documents):
    got = manifest.verified_documents(odd_documents).collect()
    assert len(got) == odd_documents.count() and all(r.verified for r in got)
    assert manifest.verified_documents(no_documents).collect() == []
