"""Preference pairs for training: one prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _before(turn: Column) -> Column:
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _render(turn: Column) -> Column:
    return F.concat(_before(turn), F.coalesce(turn["text"], F.lit("")), F.lit(f"{END}\n"))


def _answers(turns: Column) -> Column:
    """``array<struct<start, end>>``: what to learn, the text and end mark of each assistant turn."""
    walked = F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
                         lambda a, t: F.struct(
        (a["at"] + F.length(_render(t))).alias("at"),
        F.when(t["role"] == "assistant", F.array_append(a["spans"], F.struct(
            (a["at"] + F.length(_before(t))).alias("start"), (a["at"] + F.length(_render(t)) - 1).alias("end")))).otherwise(a["spans"]).alias("spans")))
    return walked["spans"]


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Each row's ``chosen`` and ``rejected`` conversations as a shared prompt and two completions.

    Both columns are ``array<struct<role, text>>``. The prompt is the longest
    run of equal turns that both begin with. ``chosen_mask`` and
    ``rejected_mask`` are spans of code points, end exclusive, that the loss
    counts. A null conversation is an empty one, a null role or text an empty
    string; equal conversations have two empty completions. The other columns
    stay, but for those with the names of new ones, which are replaced.
    """
    new = ["chosen", "rejected", "n_prompt_turns", "prompt", "chosen_mask", "rejected_mask"]
    others = [c for c in pairs.columns if c not in new]
    none = F.array().cast("array<struct<role:string,text:string>>")
    turns = lambda c: F.coalesce(F.transform(c, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))), none)
    p = pairs.select(*others, turns("chosen").alias("chosen"), turns("rejected").alias("rejected"))
    # Where one ends, the other's turn meets a null and differs.
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    p = p.withColumn("n_prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    shared = F.slice("chosen", F.lit(1), F.col("n_prompt_turns"))
    after = lambda c: F.slice(c, F.col("n_prompt_turns") + 1, F.size(c))
    text = lambda ts: F.array_join(F.transform(ts, _render), "")
    return p.select(*others, "n_prompt_turns", text(shared).alias("prompt"),
                    text(after("chosen")).alias("chosen"), _answers(after("chosen")).alias("chosen_mask"),
                    text(after("rejected")).alias("rejected"), _answers(after("rejected")).alias("rejected_mask"))
