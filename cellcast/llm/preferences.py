"""Preference formatting: one shared prompt and two completions per pair of conversations.

Input rows are messages: ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role``
and ``text``. The turns that both sides share from the start are the prompt, rendered once; what
follows on either side is its completion.

The result has one row per rendered message, so that a conversation of any length stays spread
over tasks: ``section`` (``prompt``, ``chosen`` or ``rejected``), the rendered message, and the
span of its characters that a model learns from. Joined in the order of ``turn`` and ``place``,
the messages of a section are its text.

A message that occurs twice in a turn counts once; different messages with one turn number stand
in the order of role and text. Null texts render as empty and null roles as ``user``. Messages
without a turn come first; messages without a pair id form a pair of their own. A pair with only
one side is a completion without prompt, and of two equal sides only the prompt is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")
LEARNED_ROLE = "assistant"


def opening(role: Column) -> Column:
    """The marker before a message."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


CLOSING = "<|end|>\n"


def first_difference(messages: DataFrame) -> DataFrame:
    """Per pair the first turn in which the sides differ, as ``differs_at``; null if they are equal.

    Each side's messages of a turn are combined into a count and a hash, so rows are added up
    before they are sent and no conversation has to meet in one task."""
    content = F.xxhash64("role", "text")
    one_side = {side: F.when(F.col("side") == side, content) for side in SIDES}
    per_turn = messages.groupBy("pair_id", "turn").agg(
        *[F.bit_xor(hashed).alias(side) for side, hashed in one_side.items()],
        *[F.count(hashed).alias(f"{side}_rows") for side, hashed in one_side.items()])
    same = (F.col("chosen").eqNullSafe(F.col("rejected"))
            & (F.col("chosen_rows") == F.col("rejected_rows")))
    return per_turn.groupBy("pair_id").agg(F.min(F.when(~same, F.col("turn"))).alias("differs_at"))


def preference_messages(messages: DataFrame) -> DataFrame:
    """Splits pairs into prompt and completions and renders every message."""
    clean = messages.select(
        "pair_id", "side", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).where(F.col("side").isin(*SIDES)).distinct()
    # Wrapped so that a missing pair id finds its own pair.
    splits = first_difference(clean).select(F.struct("pair_id").alias("pair"), "differs_at")
    shared = F.col("differs_at").isNull() | (F.col("turn") < F.col("differs_at"))
    placed = (clean.withColumn("pair", F.struct("pair_id")).join(splits, "pair")
              .where(~(shared & (F.col("side") == "rejected")))
              .withColumn("section", F.when(shared, "prompt").otherwise(F.col("side"))))
    start, text = opening(F.col("role")), F.col("text")
    learned = (F.col("section") != "prompt") & (F.col("role") == LEARNED_ROLE)
    order = Window.partitionBy("pair_id", "section", "turn").orderBy("role", "text")
    return placed.select(
        "pair_id", "section", "turn", F.row_number().over(order).alias("place"), "role",
        F.concat(start, text, F.lit(CLOSING)).alias("rendered"),
        F.when(learned, F.length(start)).alias("learn_from"),
        F.when(learned, F.length(start) + F.length(text) + len(CLOSING)).alias("learn_to"))
