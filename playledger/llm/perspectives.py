"""Chat samples from every speaker's point of view.

A dialogue of several parties gives one training sample per participant.  In it, that participant
speaks as the assistant and the others appear as named users.  Only what the assistant says is
trained on: ``mask`` lists the character ranges of its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Turns of one sample; longer dialogues continue in further parts under the same system message.
PART_TURNS = 256


def _plain(text: Column) -> Column:
    """Text without the marks that start and end turns, so no one can speak for somebody else."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|im_(start|end)\|>", "")


def rotated(conversations: DataFrame, narrators: tuple[str, ...] = ("system",), part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, participant and part: ``conv_id``, ``speaker``, ``part``, ``piece``, ``n_turns``, ``text``, ``mask``.

    Participants are the distinct values of ``role`` apart from ``narrators``, whose turns stay system
    messages in every sample.  A turn without a role belongs to a user called ``unknown``, who gets
    no sample.  Turns are ordered by ``turn`` (null first), then role and text.  Exactly repeated
    rows count once, other columns are not read, and an empty table gives no rows.

    A part ends where ``turn`` reaches the next multiple of ``part_turns``.  Where many rows share one
    ``turn`` or have none, a part has several pieces of at most ``part_turns`` rows.  Each further part or piece starts with the
    conversation's first narrator message, which counts among its ``n_turns``.  Those without a turn
    of the participant have an empty ``mask``.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").distinct()
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)))
    message = F.struct("turn", "role", "text")
    narrated, speaks = F.col("role").isin(*narrators), F.col("role").isNotNull() & ~F.col("role").isin(*narrators)
    speakers = turns.where(speaks).select(F.col("conv_id").alias("conv"), F.col("role").alias("speaker")).distinct()
    openings = turns.where(narrated).groupBy(F.col("conv_id").alias("opened")).agg(F.min(message).alias("opening"))
    speakers = speakers.join(openings, F.col("conv").eqNullSafe(F.col("opened")), "left")
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text"))
    turns = turns.withColumn("piece", F.floor((place - 1) / part_turns))
    parts = turns.groupBy("conv_id", "part", "piece").agg(F.sort_array(F.collect_list(message)).alias("turns"))
    samples = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("conv")))
    later = F.col("opening").isNotNull() & (F.col("opening") < F.element_at("turns", 1))
    samples = samples.withColumn("turns", F.when(later, F.concat(F.array("opening"), "turns")).otherwise(F.col("turns")))

    def header(turn: Column) -> Column:
        name = F.regexp_replace(F.coalesce(turn["role"], F.lit("unknown")), r"[\s<>|]+", "_")
        return (
            F.when(turn["role"] == F.col("speaker"), F.lit("assistant"))
            .when(turn["role"].isin(*narrators), F.lit("system"))
            .otherwise(F.concat(F.lit("user name="), name))
        )

    def rendered(turn: Column) -> Column:
        head = F.concat(F.lit(TURN_START), header(turn), F.lit("\n"))
        said = F.concat(_plain(turn["text"]), F.lit(TURN_END))
        return F.struct(head.alias("head"), said.alias("said"), F.coalesce(turn["role"] == F.col("speaker"), F.lit(False)).alias("own"))

    samples = samples.withColumn("pieces", F.transform("turns", rendered))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def advance(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["head"])
        end = begin + F.length(piece["said"])
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(state["mask"], own)).otherwise(state["mask"]).alias("mask"))

    return samples.select(
        "conv_id",
        "speaker",
        "part",
        "piece",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["said"])), "").alias("text"),
        F.aggregate("pieces", start, advance, lambda s: s["mask"]).alias("mask"),
    )
