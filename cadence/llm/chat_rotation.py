"""Training examples from multi-party dialogues by rotating the perspective.

A dialogue with k speakers yields k examples.  In each, one speaker is the assistant, whose
messages are trained on; the others appear as users under their names and are masked.
System messages stay system messages in every perspective.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
#: A null speaker is rendered, and rotated, under this name.
UNNAMED = "unknown"
END = "<|end|>\n"


def _segments(message: Column, assistant: Column) -> Column:
    """A message as its masked header and its body, which is trained on if the assistant spoke."""
    speaker = message["speaker"]
    own = speaker == assistant
    header = (
        F.when(own, F.lit("<|assistant|>\n"))
        .when(speaker == SYSTEM, F.lit("<|system|>\n"))
        .otherwise(F.concat(F.lit("<|user "), speaker, F.lit("|>\n")))
    )
    return F.array(
        F.struct(header.alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(message["text"], F.lit(END)).alias("text"), own.alias("trained")),
    )


def _plain(column: str, default: str) -> Column:
    """A text column without nulls or marker openings."""
    return F.replace(F.coalesce(F.col(column), F.lit(default)), F.lit("<|"), F.lit("< |"))


def rotate(
    conversations: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    part_turns: int = 256,
) -> DataFrame:
    """One row per dialogue, speaker and part: ``text`` and ``mask``.

    ``mask`` lists runs of characters (``length``, ``trained``) that add up to the text.  A part
    holds ``part_turns`` consecutive turn numbers, so usual dialogues are one row with part 0 and
    very long ones are several, to be read in order of ``part``; no task needs a whole dialogue.

    Messages are ordered by turn (null first, in part -1), then speaker and text; exact repeats
    of a message count once.  A null text is empty.  Marker openings ``<|`` inside texts and names
    are broken up so that no message can pose as another.  A dialogue of system messages alone has
    no speaker to train and yields no rows, and neither do messages without a dialogue id.  Other
    columns are ignored.
    """
    turns = conversations.select(
        F.col(conv_col),
        F.coalesce(F.floor(F.col(turn_col) / part_turns), F.lit(-1)).cast("long").alias("part"),
        F.col(turn_col).alias("turn"),
        _plain(speaker_col, UNNAMED).alias("speaker"),
        _plain(text_col, "").alias("text"),
    )
    parts = turns.groupBy(conv_col, "part").agg(
        F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("messages")
    )
    speakers = turns.where(F.col("speaker") != SYSTEM).select(F.col(conv_col), F.col("speaker").alias("assistant"))
    perspectives = turns.select(conv_col, "part").distinct().join(speakers.distinct(), conv_col)
    segments = F.flatten(F.transform("messages", lambda m: _segments(m, F.col("assistant"))))
    return (
        parts.join(perspectives, [conv_col, "part"])
        .select(conv_col, "assistant", "part", segments.alias("segments"))
        .select(
            conv_col,
            "assistant",
            "part",
            F.concat_ws("", F.col("segments.text")).alias("text"),
            F.transform(
                "segments", lambda s: F.struct(F.length(s["text"]).alias("length"), s["trained"].alias("trained"))
            ).alias("mask"),
        )
    )
