"""Merkle manifest of a dataset, with proofs that tell whether a copy of a document is unchanged.

Each source has a tree over its documents, and one more tree joins the sources'
roots. A parent keeps copies of its hash state from before each child. To fold a
changed child into the root, the state before it is resumed with the new digest
and the digests to its right; nothing to its left is hashed again.

Trees are built in blocks of a bounded number of nodes, whose tops are the nodes
of the next tier. Paths are handed back down the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.ordering import in_ranges, with_running_sums
from loglens.session import shared_dir

CHILDREN = 3
BLOCK_LEVELS = 8
BLOCK = CHILDREN**BLOCK_LEVELS
PATH = "array<struct<left:string,right:string>>"
ABOVE = f"tree string, position long, subroot string, path {PATH}"
VERIFIED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
NODES = "tree string, position long, nodes long, digest string"


class Parent:
    """A node over up to three digests, with its hash state from before each of them."""

    def __init__(self, digests: Sequence[str]):
        self.digests = [d.encode() for d in digests]
        state = hashlib.sha256()
        self.states = []
        for digest in self.digests:
            self.states.append(state.copy())
            state.update(digest)
        self.digest = state.hexdigest()

    def folded(self, slot: int, digest: str) -> str:
        """The node's digest with another one in the slot."""
        state = self.states[slot].copy()
        state.update(digest.encode())
        for right in self.digests[slot + 1 :]:
            state.update(right)
        return state.hexdigest()

    def beside(self, slot: int) -> tuple[str, str]:
        """The digests left and right of the slot."""
        return b"".join(self.digests[:slot]).decode(), b"".join(self.digests[slot + 1 :]).decode()


def block_levels(digests: list[str], nodes: int) -> list[list[Parent]]:
    """The levels of parents over a block of a tree with ``nodes`` nodes in this tier, from below."""
    levels = []
    while len(levels) < BLOCK_LEVELS if nodes > BLOCK else len(digests) > 1:
        levels.append([Parent(digests[i : i + CHILDREN]) for i in range(0, len(digests), CHILDREN)])
        digests = [p.digest for p in levels[-1]]
    return levels


def _tops(nodes: DataFrame) -> DataFrame:
    """One node per block: the nodes of the next tier."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        digests, n = block["digest"].to_pylist(), block["nodes"][0].as_py()
        levels = block_levels(digests, n)
        row = {
            "tree": block["tree"][0].as_py(),
            "position": block["position"][0].as_py() // BLOCK,
            "nodes": -(-n // BLOCK),
            "digest": levels[-1][0].digest if levels else digests[0],
        }
        return pa.Table.from_pylist([row], schema=pa.schema([(c, block.schema.field(c).type) for c in ("tree", "position", "nodes", "digest")]))

    return nodes.select("tree", "position", "nodes", "digest").groupBy("tree", F.expr(f"position div {BLOCK}")).applyInArrow(top, NODES)


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their blocks and so on, up to one node per tree."""
    tiers = [leaves]
    while (tiers[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        tiers.append(_tops(tiers[-1]).checkpoint())
    return tiers


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The digests beside each node and its ancestors, from below, given those of its block's top in ``above``."""

    def down(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        levels = block_levels(block["digest"].to_pylist(), block["nodes"][0].as_py())
        subroot, upper = top["subroot"][0].as_py(), top["path"][0].as_py()
        paths = []
        for i in range(block.num_rows):
            path = []
            for level in levels:
                i, slot = divmod(i, CHILDREN)
                path.append(dict(zip(("left", "right"), level[i].beside(slot), strict=True)))
            paths.append(path + upper)
        columns = [block["tree"], block["position"], pa.array([subroot] * len(paths), pa.string()), pa.array(paths, top.schema.field("path").type)]
        return pa.table(columns, names=["tree", "position", "subroot", "path"])

    blocks = nodes.select("tree", "position", "nodes", "digest").groupBy("tree", F.expr(f"position div {BLOCK}"))
    return blocks.cogroup(above.groupBy("tree", "position")).applyInArrow(down, ABOVE)


def _top_paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the tops of the lowest blocks, given those of the trees' roots."""
    for tier in reversed(tiers[1:-1]):
        above = _paths(tier, above)
    return above


def _folded(leaves: DataFrame, above: DataFrame, root: str) -> DataFrame:
    """Proofs of all leaves, and the roots that their copies lead to."""

    def fold(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        digests = block["digest"].to_pylist()
        levels = block_levels(digests, block["nodes"][0].as_py())
        upper = [(hashlib.sha256(p["left"].encode()), p["right"].encode()) for p in top["path"][0].as_py()]
        beside_top = "".join(p["left"] + p["right"] for p in top["path"][0].as_py()).encode()
        proofs, roots = [], []
        for i, digest in enumerate(block["copy"].to_pylist()):
            proof = hashlib.sha256()
            for level in levels:
                i, slot = divmod(i, CHILDREN)
                proof.update("".join(level[i].beside(slot)).encode())
                digest = level[i].folded(slot, digest)
            for before, right in upper:
                state = before.copy()
                state.update(digest.encode() + right)
                digest = state.hexdigest()
            proof.update(beside_top)
            proofs.append(proof.hexdigest())
            roots.append(digest)
        same = [pa.array([v] * len(roots), pa.string()) for v in (top["subroot"][0].as_py(), root)]
        columns = [block["doc_id"], block["digest"], *same, pa.array(proofs), pa.array(roots), pa.array([r == root for r in roots])]
        return pa.table(columns, names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    blocks = leaves.select("tree", "position", "nodes", "digest", "doc_id", "copy").groupBy("tree", F.expr(f"position div {BLOCK}"))
    return blocks.cogroup(above.groupBy("tree", "position")).applyInArrow(fold, VERIFIED)


def _placed(digests: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each digest's position in its ``tree`` and the tree's number of nodes."""
    places = with_running_sums(in_ranges(digests, "tree", order), "tree", order, {"position": F.lit(1)})
    return places.withColumn("position", F.col("position") - 1).withColumnRenamed("all_position", "nodes").drop("range").checkpoint()


def leaf_digest(text: str = "text") -> Column:
    """SHA-256 over a document's columns, each as its length in bytes and its value, or a dash for null."""

    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(c) for c in ("doc_id", "source", "lang", "n_chars", text))), 256)


def verified_documents(documents: DataFrame, copied_text: str = "text") -> DataFrame:
    """Digests and proofs of all documents, and whether the text in the column ``copied_text`` is still the same.

    Per document: its ``leaf``, the ``subroot`` of its source, the ``root`` of
    the dataset, ``proof_sha256`` over the digests beside its path to the root,
    the root ``folded_root`` that follows from the copied text, and
    ``verified``, whether both roots are equal. Leaves are ordered by
    ``doc_id``, nulls first; those of equal ids by digest. Null values differ
    from empty ones, and a null source is a source of its own, before all
    others. Other columns are left out; an empty table gives an empty table.
    """
    shared_dir(documents.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    hashed = documents.select(tree, F.col("doc_id").cast("long"), leaf_digest().alias("digest"), leaf_digest(copied_text).alias("copy"))
    tiers = _tiers(_placed(hashed.checkpoint(), ["doc_id", "digest", "copy"]))
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    source_tiers = _tiers(_placed(subroots, ["source"]))
    top = source_tiers[-1].first()

    sources = source_tiers[0]
    above = source_tiers[-1].select("tree", "position", F.lit("").alias("subroot"), F.expr(f"cast(array() as {PATH})").alias("path"))
    paths = _paths(sources, _top_paths(source_tiers, above)).select("position", "path")
    above = sources.join(paths, "position").select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "path")
    return _folded(tiers[0], _top_paths(tiers, above), top.digest if top else "")
