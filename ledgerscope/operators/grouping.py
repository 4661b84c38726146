"""Grouped totals, top-k lists, shares and unpivots used by the chart and dashboard jobs.

Top-k per group is written as ``row_number() <= k`` over a window partitioned by the group; Spark turns
that into a partial per-task limit before the shuffle, so a group with many keys never lands whole in
one task. Global top-k lists use ``orderBy(...).limit(k)``, which plans a distributed take-ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order and number them 1..k."""
    w = Window.partitionBy(*group_by).orderBy(*[_c(c) for c in order_by])
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))


def top_k(df: DataFrame, order_by: Sequence[str | Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Global top ``k`` rows in ``order_by`` order, numbered 1..k (the window runs on k rows only)."""
    head = df.orderBy(*[_c(c) for c in order_by]).limit(k)
    w = Window.orderBy(*[_c(c) for c in order_by])
    return head.withColumn(rank_name, F.row_number().over(w).cast("int"))


def group_totals(df: DataFrame, key: str | Column, value: str, key_name: str = "key") -> DataFrame:
    """Per key: total (sum), mean and count of rows of ``value``; null keys and null values left out."""
    return (df.select(_c(key).alias(key_name), F.col(value).alias("_v"))
            .where(F.col(key_name).isNotNull() & F.col("_v").isNotNull())
            .groupBy(key_name)
            .agg(F.sum("_v").alias("total"), F.avg("_v").alias("mean"), F.count(F.lit(1)).alias("count")))


def unpivot_columns(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
                    name_col: str = "column_name", value_col: str = "value", cast: str | None = None) -> DataFrame:
    """Long form (ids, column name, value) of ``value_cols`` in one pass over the rows."""
    vals = [F.col(c).cast(cast) if cast else F.col(c) for c in value_cols]
    wide = df.select(*id_cols, *[v.alias(c) for v, c in zip(vals, value_cols)])
    return wide.unpivot(list(id_cols), list(value_cols), name_col, value_col)


def share_pct(part: Column, whole: Column) -> Column:
    """100·part/whole, null when the whole is 0 or null."""
    return F.when(whole != 0, part * 100.0 / whole)
