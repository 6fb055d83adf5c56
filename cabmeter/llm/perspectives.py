"""Render conversations once for each participant, as chat training text.

In each rendering one participant speaks as the assistant and the others as
named users, so a model learns from every side of a dialogue.  Only what the
assistant says is trained on; the spans of these turns come with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_ROW = 256
START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which the template's marks stand for themselves no longer."""
    return F.regexp_replace(text, r"<\|im_(start|end)\|>", "<im_$1>")


def _name(speaker: Column) -> Column:
    """A name without white space or marks of the template; different speakers keep different names."""
    for c in "% \t\n\v\f\r<>|":
        speaker = F.replace(speaker, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return speaker


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text", narrators: tuple[str, ...] = ("system",), turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
    """One rendering of each conversation for each of its participants.

    Returns conv_id, perspective (the participant who speaks as the
    assistant), part, piece, n_turns, text and trained (start and end of what the
    assistant says with its end mark, in code points).  Turns whose numbers
    fall into the same ``turns_per_row`` share a part, and a part in which
    numbers repeat so often that it has more turns than that is cut into pieces.
    So a very long conversation becomes several rows that follow one another;
    their texts in order of part and piece, put together, are the whole
    conversation.

    ``narrators`` keep their own role in every rendering and take no
    perspective.  Turns without a speaker come from a user named unknown, who
    takes none either; null texts count as empty, null turn numbers as 0.
    Turns of equal number are ordered by speaker and text, repeated rows are
    rendered each.  A conversation without participants and an empty table
    give no rows; other columns are ignored.
    """
    said = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.coalesce(F.col(turn_col), F.lit(0)).cast("bigint").alias("turn"),
        F.col(speaker_col).cast("string").alias("speaker"),
        _plain(F.coalesce(F.col(text_col), F.lit(""))).alias("content"),
    )
    narrates = F.coalesce(F.col("speaker").isin(*narrators), F.lit(False))
    said = said.withColumn("part", F.floor(F.col("turn") / turns_per_row))
    nth = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "speaker", "content"))
    said = said.withColumn("piece", F.floor((nth - 1) / turns_per_row))
    people = said.where(F.col("speaker").isNotNull() & ~narrates).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    name = _name(F.coalesce("speaker", F.lit("unknown")))
    role = F.when(narrates, name).when(F.col("speaker") == F.col("perspective"), "assistant").otherwise(F.concat(F.lit("user name="), name))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    line = F.struct("turn", "speaker", "content", head.alias("head"), own.alias("own"))
    parts = said.join(people, "conv_id").withColumn("line", line)
    parts = parts.groupBy("conv_id", "perspective", "part", "piece").agg(F.sort_array(F.collect_list("line")).alias("lines"))

    def step(state: Column, x: Column) -> Column:
        start = state.at + F.length(x.head)
        end = start + F.length(x.content) + len(END)
        span = F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"))
        trained = F.when(x.own, F.concat(state.trained, F.array(span))).otherwise(state.trained)
        return F.struct((end + 1).cast("bigint").alias("at"), trained.alias("trained"))

    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("trained"))
    return parts.select(
        "conv_id",
        "perspective",
        "part",
        "piece",
        F.size("lines").alias("n_turns"),
        F.array_join(F.transform("lines", lambda x: F.concat(x.head, x.content, F.lit(END + "\n"))), "").alias("text"),
        F.aggregate("lines", nothing, step).trained.alias("trained"),
    )
