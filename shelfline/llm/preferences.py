"""Preference pairs for training: one prompt, a chosen and a rejected answer.

Two conversations that part at some turn share everything before it.  That
longest common run of turns is rendered once, as the prompt; what follows in
each conversation becomes its completion.  A completion comes with a mask: the
character ranges that the model itself has to write, which are the assistant's
turns with their end markers.  Everything else is only read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text import bind, running_starts

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
SPEAKER = "assistant"


def opening(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def content(turn: Column) -> Column:
    """Text and end of a turn.  Markers inside a text get a blank after their
    first character, so that no text can end its own turn."""
    text = F.coalesce(turn["text"], F.lit(""))
    for marker in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return F.concat(text, F.lit(TURN_END + "\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(opening(t), content(t))), "")


def trained_ranges(turns: Column) -> Column:
    """Where the speaker's words stand in the rendered turns (code points, end
    exclusive; the line break after the end marker is left out)."""

    def placed(starts: Column) -> Column:
        def placed_turn(turn: Column, i: Column) -> Column:
            start = F.get(starts, i) + F.length(opening(turn))
            return F.struct(
                F.coalesce(turn["role"] == SPEAKER, F.lit(False)).alias("trained"),
                start.alias("start"), (start + F.length(content(turn)) - 1).alias("end"),
            )

        ranges = F.filter(F.transform(turns, placed_turn), lambda r: r["trained"])
        return F.transform(ranges, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end")))

    return bind(running_starts(F.transform(turns, lambda t: F.length(opening(t)) + F.length(content(t)))), placed)


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation id found in either table of turns.

    Both tables have conv_id, turn, role and text; other columns are ignored.
    Turns follow ``turn``; turns that share a number follow role and text.
    Turns without conv_id belong to no conversation and are left out; a null
    role reads as user, a null text as empty.  An answer that is missing or
    holds nothing beyond the prompt has an empty completion.

    The result has conv_id, n_shared (turns in the prompt), prompt, and
    completion and trained ranges of either side.
    """
    turn = F.struct("turn", "role", "text")
    sides = [
        table.where("conv_id is not null").select("conv_id", turn.alias("turn"), F.lit(is_chosen).alias("is_chosen"))
        for table, is_chosen in ((chosen, True), (rejected, False))
    ]

    def turns_of(side: Column) -> Column:
        found = F.sort_array(F.collect_list(F.when(side, F.col("turn"))))
        return F.transform(found, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    pairs = sides[0].union(sides[1]).groupBy("conv_id").agg(
        turns_of(F.col("is_chosen")).alias("chosen"), turns_of(~F.col("is_chosen")).alias("rejected")
    )
    parting = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    shared = F.when(parting > 0, parting - 1).otherwise(F.size("chosen")).cast("int")
    rest = F.col("n_shared") + 1
    parts = pairs.withColumn("n_shared", shared).select(
        "conv_id", "n_shared",
        F.slice("chosen", F.lit(1), F.col("n_shared")).alias("_prompt"),
        F.slice("chosen", rest, F.size("chosen")).alias("_chosen"),
        F.slice("rejected", rest, F.size("rejected")).alias("_rejected"),
    )
    return parts.select(
        "conv_id", "n_shared", rendered(F.col("_prompt")).alias("prompt"),
        rendered(F.col("_chosen")).alias("chosen"), trained_ranges(F.col("_chosen")).alias("chosen_trained"),
        rendered(F.col("_rejected")).alias("rejected"), trained_ranges(F.col("_rejected")).alias("rejected_trained"),
    )
