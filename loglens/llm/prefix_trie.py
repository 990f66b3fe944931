"""Trie of the conversations' common beginnings, with totals of each subtree.

It shows what a prefix cache would save and where dialogues branch off. A node
stands for a distinct sequence of first turns. It is known by a running sum of
hashes of its turns, so a long conversation needs no single task.

Subtree totals are found by time-forward processing. Conversations are dealt to
shards, long ones cut into bands of turns. A shard sorts its nodes by falling
depth and hands each node's totals to its parent through a priority queue. What
lies below a shard is handed to the shard above as well. A node's own values
belong to one of its conversations alone, so totals of nodes that lie in
several shards add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.ordering import in_ranges, with_running_sums
from loglens.llm.spilling_queue import IN_MEMORY, SpillingQueue
from loglens.session import shared_dir

WORDS = r"[^\x20\x09-\x0D]+"
BAND_TURNS = 512
SHARD_TURNS = 500_000
#: Stands for a null conversation id while grouping.
NO_ID = -(2**63)
HASHES = ("h0", "h1", "h2", "h3")
TOTALS = "node string, n_children long, n_leaves long, saved_tokens long"


def _first_turns(conversations: DataFrame, members: DataFrame) -> DataFrame:
    """``conv, depth, node, parent, words`` for each beginning of each conversation, from the empty one."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        F.coalesce("conv_id", F.lit(NO_ID)).alias("conv"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(64)).alias("start"),
        F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(WORDS)).alias("words"),
    )
    order = ["turn", "role", "start", "digest"]
    placed = with_running_sums(in_ranges(turns, "conv", order), "conv", order, {"depth": F.lit(1)})
    first, second = F.xxhash64("depth", "digest"), F.xxhash64("digest", "depth")
    halves = (first.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(first, 32), second.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(second, 32))
    hashed = placed.drop("all_depth").withColumns({f"_{h}": half for h, half in zip(HASHES, halves, strict=True)})
    summed = with_running_sums(hashed, "conv", ["depth"], {h: F.col(f"_{h}") for h in HASHES})
    node = F.md5(F.concat_ws(",", "depth", *HASHES))
    parent = F.md5(F.concat_ws(",", F.col("depth") - 1, *(F.col(h) - F.col(f"_{h}") for h in HASHES)))
    root = F.md5(F.concat_ws(",", *[F.lit(0)] * (1 + len(HASHES))))
    roots = members.select(
        "conv", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).alias("words")
    )
    return summed.select("conv", "depth", node.alias("node"), parent.alias("parent"), "words").unionByName(roots)


def _ends(firsts: DataFrame) -> DataFrame:
    """``node, n_ends, ends_sha256`` for nodes at which conversations end.

    Ids are joined in blocks before the one task that a digest needs reads them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, state, n = None, hashlib.sha256(), 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": [open_node], "n_ends": [n], "ends_sha256": [state.hexdigest()]})

        for batch in batches:
            for node, ids, count in zip(*(batch[c].to_pylist() for c in ("node", "ids", "n")), strict=True):
                if node != open_node:
                    if open_node is not None:
                        yield row()
                    open_node, state, n = node, hashlib.sha256(), 0
                elif n:
                    state.update(b",")
                state.update(ids.encode())
                n += count
        if open_node is not None:
            yield row()

    last = firsts.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
    written = F.transform(F.array_sort(F.collect_list("conv")), lambda c: F.when(c == NO_ID, "").otherwise(c.cast("string")))
    blocks = last.groupBy("node", F.shiftright("conv", 12).alias("block")).agg(F.array_join(written, ",").alias("ids"), F.count("*").alias("n"))
    return blocks.repartition("node").sortWithinPartitions("node", "block").mapInArrow(digest, "node string, n_ends long, ends_sha256 string")


def _pass_up(batches: Iterator[pa.RecordBatch], in_memory: int) -> Iterator[pa.RecordBatch]:
    """Totals of each shard's nodes, which come in falling depth, then by name.

    Each node takes the totals that its children have left for it in the queue,
    adds its own values and leaves the sum for its parent.
    """
    shard, queue = None, SpillingQueue(in_memory)
    for batch in batches:
        found = []
        for *at, depth, node, parent, own, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != shard:
                shard, queue = at, SpillingQueue(in_memory)
            while (message := queue.first()) and message[:2] == (-depth, node):
                _, _, child, child_leaves, child_saved = queue.pop()
                children, leaves, saved = children + child, leaves + child_leaves, saved + child_saved
            found.append((node, children, leaves, saved))
            if depth % BAND_TURNS:
                queue.push((1 - depth, parent, own, leaves, saved))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["node", "n_children", "n_leaves", "saved_tokens"])


def _subtree_totals(firsts: DataFrame, own: DataFrame, shards: int, in_memory: int) -> DataFrame:
    """Totals of each node's subtree. ``own`` has each node's values at one of its conversations."""
    band = F.expr(f"depth div {BAND_TURNS}").alias("band")
    values = own.select("conv", "depth", F.lit(1).alias("own"), "leaves", "saved")
    rows = firsts.join(values, ["conv", "depth"], "left").select(
        "conv", band, "depth", "node", "parent", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("own", "leaves", "saved"))
    )
    # the last turn of each band takes over what its conversation has in the bands below
    deeper = Window.partitionBy("conv").orderBy(F.desc("band"))
    first_own = F.sum(F.when(F.col("depth") % BAND_TURNS == 0, F.col("own")).otherwise(0)).alias("children")
    bands = rows.where("band > 0").groupBy("conv", "band").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), first_own)
    below = bands.select("conv", (F.col("band") - 1).alias("band"), "children", *(F.sum(c).over(deeper).alias(c) for c in ("leaves", "saved")))
    last = rows.where(F.col("depth") % BAND_TURNS == BAND_TURNS - 1).select("conv", "band", "depth", "node", "parent", F.lit(0).cast("long").alias("own"))
    rows = rows.withColumn("children", F.lit(0).cast("long")).unionByName(last.join(below, ["conv", "band"]))

    sharded = rows.withColumn("shard", F.pmod(F.xxhash64("conv"), F.lit(shards))).repartition("shard", "band")
    nodes = sharded.groupBy("shard", "band", "depth", "node").agg(F.first("parent"), *(F.sum(c) for c in ("own", "children", "leaves", "saved")))
    falling = nodes.sortWithinPartitions("shard", "band", F.desc("depth"), "node")
    passed = falling.mapInArrow(lambda batches: _pass_up(batches, in_memory), TOTALS)
    return passed.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None, in_memory: int = IN_MEMORY) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the
    number of turns and ``parent_conv_id`` the ``conv_id`` of the sequence
    without its last turn. ``n_convs`` conversations start so; ``n_children``
    sequences are one turn longer; ``n_leaves`` in the subtree have none of
    these. ``saved_tokens`` are the words of the subtree's last turns that a
    cache would spare, once for each conversation but the first.
    ``ends_sha256`` is taken over the ids, ascending and joined by commas, of
    the conversations that end here.

    Turns go by ``turn``, nulls first, then by role and text. Null roles and
    texts are empty. Turns without a conversation id form one conversation,
    whose id is null, sorts first and is written as nothing. ``members`` lists
    conversation ids, for conversations without turns. Without any
    conversation there are no rows.
    """
    shared_dir(conversations.sparkSession)
    ids = conversations.select("conv_id") if members is None else members.select("conv_id").unionByName(conversations.select("conv_id"))
    firsts = _first_turns(conversations, ids.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv")).distinct()).checkpoint()
    nodes = firsts.groupBy("node").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *(F.first(c).alias(c) for c in ("depth", "parent", "words"))
    )
    nodes = nodes.join(_ends(firsts), "node", "left").checkpoint()
    leaf = F.coalesce(F.col("n_ends") == F.col("n_convs"), F.lit(False)).cast("int").alias("leaves")
    own = nodes.select("conv", "depth", leaf, ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    shards = max(int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")), firsts.count() // SHARD_TURNS)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))

    def known(column: str) -> Column:
        return F.when(F.col(column) != NO_ID, F.col(column))

    return nodes.join(_subtree_totals(firsts, own, shards, in_memory), "node").join(parents, "parent", "left").select(
        known("conv").alias("conv_id"),
        "depth",
        known("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
