"""Pairs of similar sets, all of them compared, by the share of items in common."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import shared_dir

# executors need numpy and pandas but not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sets in a block, and how many of them or of their items are worked on at once.
BLOCK_SETS = 16_384
STRIP = 1024
#: Blocks are numbered by band, then part; a band has fewer parts than this.
BANDS = 1 << 32


def _similar_in_blocks(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Similar pairs between two blocks of sets, or within one that meets itself."""
    a, b = (group[group.block == group[side]] for side in ("first", "second"))
    itself = group["first"].iat[0] == group["second"].iat[0]
    common = np.intersect1d(np.concatenate(a.numbers.to_numpy()), np.concatenate(b.numbers.to_numpy()))

    def held(sets: pd.DataFrame, items: np.ndarray) -> np.ndarray:
        """Which of some items each set has, as ones and zeros."""
        listed = np.concatenate(sets.numbers.to_numpy())
        row = np.repeat(np.arange(len(sets)), sets["size"])
        at = np.minimum(np.searchsorted(items, listed), len(items) - 1)
        there = items[at] == listed
        matrix = np.zeros((len(sets), len(items)), dtype=np.float32)
        matrix[row[there], at[there]] = 1
        return matrix

    found = []
    for first in range(0, len(a), STRIP):
        some = a.iloc[first : first + STRIP]
        both = np.zeros((len(some), len(b)), dtype=np.float32)
        for at in range(0, len(common), STRIP):
            items = common[at : at + STRIP]
            both += held(some, items) @ held(b, items).T
        # items in both sets that similar ones have at least, a bit less for rounding
        share = least / (1 + least)
        needed = (share * some["size"].to_numpy() - 0.01).astype(np.float32)[:, None] + (share * b["size"].to_numpy()).astype(np.float32)
        i, j = np.nonzero(both >= needed)
        if itself:
            i, j = i[first + i < j], j[first + i < j]
        n = both[i, j].astype(np.int64)
        similarity = n / (some["size"].to_numpy()[i] + b["size"].to_numpy()[j] - n)
        pairs = pd.DataFrame({"set_a": some.set.to_numpy()[i], "set_b": b.set.to_numpy()[j], "similarity": similarity})
        found.append(pairs[similarity >= least])
    return pd.concat(found)


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """``set_a, set_b, similarity`` of different sets, each pair once.

    ``sets`` has a number ``set`` and an array ``items`` without repeats or
    nulls. Similarity is the number of items in both over that in at least one.

    Every set meets all others that aren't too large or small for it. They
    meet in blocks, so a task holds two blocks at most and a set is sent once
    per block and not once per set or item in common.
    """
    shared_dir(sets.sparkSession)
    members = sets.select("set", F.explode("items").alias("item"))
    numbering = members.select("item").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    numbered = members.join(numbering, "item").groupBy("set").agg(F.collect_list("number").alias("numbers")).withColumn("size", F.size("numbers"))
    # sizes of similar sets lie in the same band or the next
    banded = numbered.withColumn("band", F.floor(F.ln("size") * (1 - 1e-9) / -math.log(least)))
    parts = banded.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("parts"))
    placed = banded.join(F.broadcast(parts), "band").withColumn("part", F.pmod(F.xxhash64("set"), "parts"))
    placed = placed.select("set", "size", "numbers", (F.col("band") * BANDS + F.col("part")).alias("block")).checkpoint()

    blocks = placed.select("block").distinct()
    first, second = (blocks.withColumnRenamed("block", side) for side in ("first", "second"))
    near = (F.col("first") <= F.col("second")) & (F.floor(F.col("second") / BANDS) <= F.floor(F.col("first") / BANDS) + 1)
    meetings = first.join(second, near).withColumn("block", F.explode(F.array_distinct(F.array("first", "second"))))
    met = placed.join(F.broadcast(meetings), "block").groupBy("first", "second")
    return met.applyInPandas(lambda group: _similar_in_blocks(group, least), "set_a long, set_b long, similarity double")
