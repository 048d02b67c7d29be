"""Render each dialogue once for every speaker, with that speaker as the assistant.

In a speaker's view their own turns are the assistant's and are marked for training;
everyone else is a named user.  System turns keep their role and have no view of their
own, so a dialogue of system turns alone gives no rows.

A view of a very long dialogue comes in parts of at most ``turns_per_part`` turns, so no
row or task has to hold it whole.  Turns are ordered by number, null last, then by role
and text; repeated turns stay.  A null role speaks as ``unknown``, a null text is empty.
Mask spans count code points of the part's text from 0 and exclude their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.llm.common import read_table, running_total

START, END = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"
TURNS_PER_PART = 256


def number_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Turns without nulls, with their position in the dialogue from 0, and their part."""
    plain = turns.select(
        F.col("conv_id").isNull().alias("no_id"), F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**62)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(1).alias("one"))
    numbered = running_total(plain.withColumn("bucket", F.floor(F.col("turn") / turns_per_part)),
                             ["no_id", "conv_id"], "bucket", ["turn", "role", "text"], "one", "position")
    return (numbered.withColumn("position", F.col("position") - 1)
            .withColumn("part", F.floor(F.col("position") / turns_per_part)).drop("one", "bucket"))


def header(role: Column, speaker: Column) -> Column:
    """What stands before a turn in a speaker's view."""
    user = F.concat(F.lit("user name="), F.regexp_replace(role, r"[\s<>|]+", "_"))
    shown = F.when(role == SYSTEM, SYSTEM).when(role == speaker, "assistant").otherwise(user)
    return F.concat(F.lit(START), shown, F.lit("\n"))


def rotate_views(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Rows of conv_id, speaker, part, n_turns, text and mask, an array of start and end.

    A mask span covers what the speaker says and the end mark after it.  Marks inside a
    text are broken up, so that no turn can pose as another.
    """
    numbered = number_turns(turns, turns_per_part)
    speakers = (numbered.filter(F.col("role") != SYSTEM)
                .select("no_id", "conv_id", F.col("role").alias("speaker")).distinct())
    said = F.concat(F.replace("text", F.lit("<|"), F.lit("< |")), F.lit(END))
    turn = F.struct("position", header(F.col("role"), F.col("speaker")).alias("head"), said.alias("said"),
                    (F.col("role") == F.col("speaker")).alias("own"))
    views = (numbered.join(speakers, ["no_id", "conv_id"])
             .groupBy("no_id", "conv_id", "speaker", "part")
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def extend(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(t["head"])
        end = start + F.length(t["said"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["own"], F.concat(done["mask"], span)).otherwise(done["mask"]).alias("mask"))

    return views.select(
        F.when(~F.col("no_id"), F.col("conv_id")).alias("conv_id"), "speaker", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["said"])), "").alias("text"),
        F.aggregate("turns", empty, extend, lambda done: done["mask"]).alias("mask"))


def conversation_views(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations from the view of each of their speakers."""
    return rotate_views(read_table(spark, folder, "conversations"))
