"""Format preference pairs for training: a shared prompt and two masked completions.

A chosen and a rejected conversation mostly begin alike. The longest run of equal first turns is
rendered once as the prompt. What follows is rendered for each side, and only what the assistant says in it
is marked to be learned from. The result has a row per rendered turn, so no conversation has to
fit into one row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def header(role: Column) -> Column:
    """What precedes the text of a turn in the common ``<|im_start|>`` chat format."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Split pairs of conversations (``conv_id``, ``turn``, ``role``, ``text``) into prompt and completions.

    Returns ``conv_id``, ``part`` (``prompt``, ``chosen`` or ``rejected``), ``turn``, ``rendered``,
    ``learn`` (true for assistant turns in completions) and ``masked``, the number of leading characters of
    ``rendered`` not to learn from: the role header of a turn with ``learn``, all of any other.
    The ``rendered`` texts of a part, in order of ``turn``, are its text.

    Completions come in pairs. A side that ends with the prompt, or is missing altogether, has an empty one: a row with
    an empty ``rendered``. Equal conversations are all prompt, as there is nothing to prefer. A turn that one side
    lacks ends the prompt. Null roles and texts are empty; rows without ``conv_id`` or ``turn``
    are left out; of several rows for one turn the smallest (role, text) counts.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        return df.where("conv_id IS NOT NULL AND turn IS NOT NULL").select(
            "conv_id", "turn", *(said.alias(n) if n == name else F.lit(None).cast("struct<role:string,text:string>").alias(n)
                                 for n in ("chosen", "rejected")))

    turns = (side(chosen, "chosen").unionByName(side(rejected, "rejected"))
             .groupBy("conv_id", "turn").agg(F.min("chosen").alias("chosen"), F.min("rejected").alias("rejected")))
    parts_at = turns.groupBy("conv_id").agg(
        F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("_split"),
        *(F.max(F.when(F.col(n).isNotNull(), F.col("turn"))).alias(f"_{n}_end") for n in ("chosen", "rejected")))
    shared = F.col("_split").isNull() | (F.col("turn") < F.col("_split"))

    def part(name: str, said: str) -> Column:
        return F.struct(F.lit(name).alias("part"), F.col(said).alias("said"), F.col(f"_{said}_end").alias("end"))

    role, text = F.col("_part.said.role"), F.col("_part.said.text")
    return (turns.join(parts_at, "conv_id")
            .select("conv_id", "turn", F.explode(F.when(shared, F.array(part("prompt", "chosen"))).otherwise(
                F.array(part("chosen", "chosen"), part("rejected", "rejected")))).alias("_part"))
            .where("_part.said IS NOT NULL OR (turn = _split AND coalesce(_part.end < _split, true))")
            .select("conv_id", F.col("_part.part").alias("part"), "turn",
                    F.coalesce(F.concat(header(role), text, F.lit("<|im_end|>\n")), F.lit("")).alias("rendered"),
                    ((F.col("_part.part") != "prompt") & role.eqNullSafe("assistant")).alias("learn"),
                    F.length(header(role)).alias("_header"))
            .select("conv_id", "part", "turn", "rendered", "learn",
                    F.when(F.col("learn"), F.col("_header")).otherwise(F.length("rendered")).alias("masked")))
