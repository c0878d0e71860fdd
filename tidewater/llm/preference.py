"""Format preference pairs for training: one shared prompt and two masked completions.

The chosen and the rejected conversation of a pair usually share their first
turns. Their longest common turn prefix is rendered once as the prompt; what
follows on either side is its completion, cut into segments that say whether a
model should learn from them. Only the texts of assistant turns are learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("\n"))


def _completion(turns: Column, shared: Column) -> Column:
    """Two segments a turn: its header, which a model is given, and its text."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
        F.struct(_body(t).alias("text"), (t["role"] == LEARNT_ROLE).alias("learn")))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from its turns (pair_id, chosen, turn, role, text).

    Returns ``pair_id``, ``shared_turns``, ``prompt`` and the completions
    ``chosen`` and ``rejected``, arrays of (text, learn). Turns follow their
    number, equal numbers their role and text; repeated rows count once. Null
    roles and texts are empty, rows whose ``chosen`` is null are left out, and a
    side without turns has an empty completion. Rows without a pair_id form one pair. If one conversation continues
    the other, the shorter one's completion is empty. Other columns play no part.
    """
    rows = turns.filter("chosen is not null").select(
        "pair_id", "chosen", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct("turn", "role", "text")
    sides = rows.groupBy("pair_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("chosen"), turn))).alias("yes"),
        F.array_sort(F.collect_set(F.when(~F.col("chosen"), turn))).alias("no"))
    same = F.transform(F.arrays_zip("yes", "no"), lambda both: F.coalesce(
        (both["yes"]["role"] == both["no"]["role"]) & (both["yes"]["text"] == both["no"]["text"]), F.lit(False)))
    differs = F.array_position(same, False).cast("int")
    shared = F.when(differs > 0, differs - 1).otherwise(F.size(same))
    return sides.withColumn("shared", shared).select(
        "pair_id", F.col("shared").cast("long").alias("shared_turns"),
        F.array_join(F.transform(F.slice("yes", F.lit(1), F.col("shared")), lambda t: F.concat(_header(t), _body(t))), "").alias("prompt"),
        _completion(F.col("yes"), F.col("shared")).alias("chosen"), _completion(F.col("no"), F.col("shared")).alias("rejected"))
