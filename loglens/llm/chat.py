"""Dialogues as training examples, once from the view of each participant.

In each view that participant is the assistant and the others are users with
names. A mask tells which characters the model should learn to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURNS_PER_PART = 128
NOT_A_SPEAKER = "system"


def rotate_perspectives(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``conv_id, perspective, part, text, learned`` for each participant of each dialogue.

    Long dialogues come in parts of ``turns_per_part`` turn numbers, whose
    texts concatenate to the whole. ``learned`` lists the ``start`` and ``end``
    (exclusive) of the characters written by the assistant, its end mark
    included. System turns stay system turns and have no view of their own; a
    dialogue of such turns alone has no rows. Null speakers are called
    ``unknown``, null texts are empty, turns without a number come last and
    repeated turns follow one another by speaker and text. Turns without a
    ``conv_id`` form one dialogue.
    """
    turns = conversations.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(2**62)).alias("_block"),
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("_turn"),
    )
    speakers = turns.where(F.col("_turn.role") != NOT_A_SPEAKER).groupBy("conv_id").agg(F.collect_set("_turn.role").alias("_speakers"))
    parts = turns.groupBy("conv_id", "_block").agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    speakers = speakers.withColumnRenamed("conv_id", "_conv")
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "_block", "_turns", F.explode("_speakers").alias("perspective"))

    def head(turn: Column) -> Column:
        named = F.when(turn["role"] == F.col("perspective"), "assistant").when(turn["role"] == NOT_A_SPEAKER, "system")
        return F.concat(F.lit("<|im_start|>"), named.otherwise(F.concat(F.lit("user name="), turn["role"])), F.lit("\n"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["own"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    rendered = F.transform(
        "_turns",
        lambda t: F.struct(head(t).alias("head"), F.concat(t["text"], F.lit("<|im_end|>")).alias("body"), (t["role"] == F.col("perspective")).alias("own")),
    )
    start = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>))")
    return views.withColumn("_turns", rendered).select(
        "conv_id",
        "perspective",
        F.col("_block").cast("long").alias("part"),
        F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("_turns", start, add, lambda s: s["spans"]).alias("learned"),
    )


def conversation_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """All conversations from the view of each participant."""
    return rotate_perspectives(spark.read.parquet(f"{tables}/conversations.parquet"))
