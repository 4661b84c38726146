"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.ranks import materialize


def lookup(rows: DataFrame, column: str, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, whose ``key`` (a whole number) is unique, on ``column``.

    The key is computed anew, so Spark shuffles both sides for this join and can split the rows of a hot
    value over several tasks; a table grouped by its key before would tie each value to one task.
    """
    again = table.withColumn("_key", F.col(key).bitwiseXOR(F.lit(0))).drop(key)
    return rows.join(again, F.col(column) == F.col("_key"), "left").drop("_key")


#: Bits of the table that ``likely_among`` sends to every task: 2^20 rows of 64.
FILTER_BITS = 1 << 26


def likely_among(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``column`` is among the ``keys``, and a few others, found without a shuffle of ``rows``.

    For use before a join that shuffles them. Each key sets one bit of a table of fixed size, which is broadcast.
    With more than some 10^8 keys most bits are set: then most rows pass and less is saved, but none is ever lost.
    """
    slot = lambda name: F.xxhash64(name).bitwiseAND(F.lit(FILTER_BITS - 1))
    table = (keys.select(slot(key).alias("slot")).groupBy(F.shiftright("slot", 6).alias("_word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("_bits")))
    has = F.getbit("_bits", slot(column).bitwiseAND(F.lit(63)).cast("int")) == 1
    return rows.join(F.broadcast(table), (F.shiftright(slot(column), 6) == F.col("_word")) & has, "left_semi")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for the nodes of ``edges`` (``a``, ``b``).

    Every round points each node to its smallest neighbour, follows these pointers, and merges nodes that
    point to the same one. At least half of the nodes that still have edges vanish in each round.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct())
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
        while True:  # Pointers lead to ever smaller nodes, so following them ends.
            higher = lookup(parents, "root", parents.select(F.col("node").alias("up"), F.col("root").alias("top")), "up")
            jumped = materialize(higher.select("node", F.coalesce("top", "root").alias("root"),
                                               (F.col("top") < F.col("root")).alias("moved")))
            parents = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        step = parents.select(F.col("node").alias("from"), F.col("root").alias("to"))
        moved = lookup(lookup(edges, "a", step.withColumnRenamed("to", "x"), "from"), "b", step.withColumnRenamed("to", "y"), "from")
        edges = materialize(moved.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        roots = parents if roots is None else materialize(
            lookup(roots, "root", step, "from").select("node", F.coalesce("to", "root").alias("root")))
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
