"""Chat formatting for logs that hold the same conversation several times, each time a few turns longer.

A chat service that logs the whole history on every reply leaves cumulative snapshots: the log of turns
1..3 is a prefix of the log of turns 1..5. Training on all of them repeats the early turns. Here every
prefix of every conversation gets a rolling hash; a conversation whose full hash is also a proper prefix
of another one is dropped by an anti-join, of equal conversations the one with the smallest id stays, and
what is left is rendered with a chat template.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row per turn with its 1-based ``position``, the hashes ``a``, ``b`` of the conversation up to it,
    and ``final`` for the last turn."""
    in_order = Window.partitionBy("conversation").orderBy("turn", "a")
    hashed = (turns.select("conversation", "turn", *(
        F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.isnull("role"), F.coalesce("text", F.lit("")),
                   F.isnull("text")).alias(name) for seed, name in ((1, "a"), (2, "b")))).distinct())
    placed = hashed.select("conversation", "turn", "a", "b", F.row_number().over(in_order).alias("position"),
                           F.lead(F.lit(False), 1, True).over(in_order).alias("final"))
    up_to = Window.partitionBy("conversation").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("conversation", "position", "final", *(
        F.bit_xor(F.xxhash64("position", c)).over(up_to).alias(c) for c in ("a", "b")))


def render_maximal_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                                 role: str = "role", text: str = "text",
                                 turn_start: str = "<|im_start|>", turn_end: str = "<|im_end|>\n") -> DataFrame:
    """Render each conversation that no longer one starts with.

    Returns a row per kept conversation: its id, ``n_turns``, ``n_copies`` (how many conversations have
    exactly these turns) and ``text``. Turns are ordered by ``turn`` (null first, equal numbers by content);
    exact repeats of a turn row count once. A null role or text is distinct from an empty one when
    conversations are compared and renders as empty. A null conversation id is an id like any other.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.col(role).alias("role"), F.col(text).alias("text"))
    prefixes = _prefixes(rows)
    key = ["position", "a", "b"]
    whole = (prefixes.where("final").groupBy(*key)
             .agg(F.min(F.struct("conversation")).alias("first"), F.count(F.lit(1)).alias("n_copies")))
    continued = prefixes.where(~F.col("final")).select(*key).distinct()
    kept = whole.join(continued, key, "left_anti").select(
        F.col("first.conversation").alias("kept"), F.col("position").alias("n_turns"), "n_copies")
    spoken = (rows.distinct().join(kept, F.col("conversation").eqNullSafe(F.col("kept")))
              .groupBy("conversation", "n_turns", "n_copies")
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
                  F.xxhash64(F.lit(1), F.coalesce("role", F.lit("")), F.isnull("role"),
                             F.coalesce("text", F.lit("")), F.isnull("text")).alias("tie"),
                  F.coalesce("role", F.lit("")).alias("role"),
                  F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))
    rendered = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit(turn_start), t["role"], F.lit("\n"), t["text"], F.lit(turn_end))), "")
    return spoken.select(F.col("conversation").alias(conversation), F.col("n_turns").cast("long").alias("n_turns"),
                         "n_copies", rendered.alias("text"))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of the logged conversations, cumulative snapshots collapsed."""
    return render_maximal_conversations(spark.read.parquet(os.path.join(folder, "conversations.parquet")))
