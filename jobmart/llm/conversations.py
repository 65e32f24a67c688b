"""Conversations rendered from each participant's point of view, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.rows import order_rows
from jobmart.session import checkpoint_dir

SYSTEM = "system"
UNNAMED = "unnamed"
# Turns in one row of the result.
SECTION_TURNS = 64
MARKS = r"<\|(im_start|im_end)\|>"


def _rendered(speaker: Column, message: Column) -> Column:
    """A message with its header, split where training may begin: struct of head and body."""
    own, system = message["name"] == speaker, message["name"] == SYSTEM
    role = F.when(system, SYSTEM).when(own, "assistant").otherwise(F.concat(F.lit("user name="), message["name"]))
    return F.struct(F.concat(F.lit("<|im_start|>"), role, F.lit("\n")).alias("head"), F.concat(message["text"], F.lit("<|im_end|>\n")).alias("body"), (own & ~system).alias("trained"))


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Each conversation once per participant, who becomes the assistant in it.

    Returns the conversation id, `speaker`, `section`, `n_turns`, `text` and `spans`:
    the parts of the text (from and to, in characters) that the speaker wrote, with
    their end marks, to learn from; all else is masked.  Others are users with their
    names.  `system` turns stay system turns, and `system` is no participant.

    A section covers 64 turn numbers, so a long conversation is several rows whose
    texts join in order.  Where numbers repeat or are missing, a section has several
    parts of 64 turns at most (`part`, usually 0).  Marks of the format inside a name
    or message lose their bars, so no message can pass for several.  A turn without a role is by `unnamed`; one without text is
    left out, as are exact repeats; one without a number comes first.  A
    conversation with no participant gives no row.  Turns without a conversation id
    are one conversation, whose id is null.
    """
    checkpoint_dir(turns.sparkSession)
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.regexp_replace(F.coalesce(F.col(role_col), F.lit(UNNAMED)), MARKS, "<$1>").alias("name"), F.regexp_replace(text_col, MARKS, "<$1>").alias("text")
    ).where("text is not null")
    rows = rows.withColumn("section", F.coalesce(F.floor(F.col("turn") / SECTION_TURNS), F.lit(-1)))
    rows = order_rows(rows.distinct(), ["conv", "section"], ["turn", "name", "text"]).withColumn("part", F.floor(F.col("position") / SECTION_TURNS))
    sections = rows.groupBy("conv", "section", "part").agg(F.sort_array(F.collect_set(F.struct("turn", "name", "text"))).alias("messages"))
    speakers = rows.where(F.col("name") != SYSTEM).select(F.col("conv").alias("_conv"), F.col("name").alias("speaker")).distinct()
    seen = sections.join(speakers, F.col("conv").eqNullSafe(F.col("_conv"))).withColumn("parts", F.transform("messages", lambda m: _rendered(F.col("speaker"), m)))
    # Runs along the parts with the length so far and the spans of trained bodies.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,to:int>>").alias("spans"))

    def extend(state: Column, part: Column) -> Column:
        body = state["at"] + F.length(part["head"])
        end = body + F.length(part["body"])
        span = F.struct(body.alias("from"), end.alias("to"))
        return F.struct(end.alias("at"), F.when(part["trained"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "")
    return seen.select(F.col("conv").alias(conv_col), "speaker", "section", "part", F.size("parts").alias("n_turns"), text.alias("text"), F.aggregate("parts", start, extend)["spans"].alias("spans"))
