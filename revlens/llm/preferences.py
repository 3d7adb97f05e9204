"""Preference pairs as training text: one shared prompt, two masked completions.

A pair is a chosen and a rejected version of a conversation. The turns that
both begin with are rendered once, as the prompt; what follows is rendered for
each version, cut into segments that say whether the loss counts them. Only the
assistant's own words (with the closing marker) count. All of it is column
expressions.

A turn stays a row throughout, so a conversation may be longer than a task can
hold. Places in a conversation come from one sort of all turns, whose ranges may
cut a conversation anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources import storage

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
MARKER = r"<\|(im_start|im_end)\|>"


def _placed(turns: DataFrame) -> DataFrame:
    """``key, side, role, text`` and the turn's ``position`` in its version; equal turn numbers go by role and text."""
    spark = turns.sparkSession
    order = ["key", "side", "turn", "role", "text", "row"]  # the row number lets a range end between equal turns
    path = storage.new_scratch_path(spark, "turns")
    ordered = turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("key", "side", "role", "text", F.monotonically_increasing_id().alias("id")).write.parquet(path)
    saved = spark.read.parquet(path)
    task = F.shiftright("id", 33)
    before, offsets = 0, []
    for number, n in sorted(tuple(r) for r in saved.groupBy(task.alias("task")).count().collect()):
        offsets += [before] * (number + 1 - len(offsets))
        before += n
    offset = F.get(F.array(*[F.lit(n).cast("long") for n in offsets]), task.cast("int")) if offsets else F.lit(0)
    ranked = saved.withColumn("rank", F.col("id").bitwiseAND(F.lit((1 << 33) - 1)) + offset).drop("id")
    starts = ranked.groupBy(F.col("key").alias("same"), F.col("side").alias("same_side")).agg(F.min("rank").alias("start"))
    return (
        ranked.join(starts, F.col("key").eqNullSafe(F.col("same")) & (F.col("side") == F.col("same_side")))
        .select("key", "side", "role", "text", (F.col("rank") - F.col("start")).alias("position"))
    )


def _header() -> Column:
    return F.concat(F.lit(TURN_START), F.col("role"), F.lit("\n"))


def _content() -> Column:
    """The turn's text; markers inside it lose their bar, so that they can't open or close a turn."""
    return F.concat(F.regexp_replace("text", MARKER, "<$1>"), F.lit(TURN_END))


def format_pairs(turns: DataFrame, key: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """Prompt and masked completions of every pair, a row per turn.

    ``turns`` has ``key``, ``side`` ('chosen' or 'rejected'), ``turn``, ``role``
    and ``text``. Returns ``key``; ``prompt_turns``, the length of the longest
    common prefix of turns; ``part``: 'prompt', 'chosen' or 'rejected';
    ``position``, the turns before this one in its version; and ``segments``, an
    array of ``(text, trained)``. The texts of a part joined by position follow
    those of the prompt. Equal versions have no completions; a missing one has
    no turns.

    NULL roles and texts are empty, NULL turn numbers come first, and turns
    that repeat stay. Other sides and columns are left out.
    """
    placed = _placed(turns.where(F.col("side").isin("chosen", "rejected")).select(
        F.col(key).alias("key"), "side", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ))
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    places = placed.groupBy("key", "position").agg((F.count("*") == 2).alias("both"), (F.min(said) == F.max(said)).alias("equal"))
    differs = F.when(~(F.col("both") & F.col("equal")), F.col("position"))
    shared = places.groupBy(F.col("key").alias("same")).agg(F.coalesce(F.min(differs), F.count("*")).alias("prompt_turns"))
    in_prompt = F.col("position") < F.col("prompt_turns")
    trained = ~in_prompt & (F.col("role") == trained_role)
    return (
        placed.join(shared, F.col("key").eqNullSafe(F.col("same")))
        .where(~in_prompt | (F.col("side") == "chosen"))
        .select(
            F.col("key").alias(key),
            "prompt_turns",
            F.when(in_prompt, "prompt").otherwise(F.col("side")).alias("part"),
            "position",
            F.array(
                F.struct(_header().alias("text"), F.lit(False).alias("trained")),
                F.struct(_content().alias("text"), trained.alias("trained")),
            ).alias("segments"),
        )
    )
