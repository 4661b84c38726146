"""Tables that keep the latest version of each key, as parquet files that are only ever added.

A load adds the rows whose key is new or whose version is newer; no file is rewritten, so a stop at any
point loses nothing and the same load again adds nothing. Readers take the latest version of each key.
``compact`` writes the current rows to a new folder when many versions have gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOAD = "_load"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _latest(rows: DataFrame, key: str | Sequence[str], order_by: str | None) -> DataFrame:
    newest = [F.col(c).desc_nulls_last() for c in ((order_by, LOAD) if order_by else (LOAD,))]
    place = F.row_number().over(Window.partitionBy(*_keys(key)).orderBy(*newest))
    return rows.withColumn("_place", place).where("_place = 1").drop("_place")


def read_latest(spark: SparkSession, path: str, key: str | Sequence[str], order_by: str | None = None) -> DataFrame:
    """The latest version of every key of the table at ``path``."""
    return _latest(spark.read.parquet(path), key, order_by).drop(LOAD)


def upsert(new: DataFrame, path: str, key: str | Sequence[str], order_by: str | None = None) -> DataFrame:
    """Add the rows of ``new`` (one per key) to the table at ``path`` and return its latest versions.

    With ``order_by`` a row is added if that column is greater than the stored row's; without it, if any
    column differs, and the later load wins.
    """
    spark, keys = new.sparkSession, _keys(key)
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        stored = None
    load = 0
    if stored is not None:
        load = (stored.agg(F.max(LOAD)).first()[0] or 0) + 1
        current = _latest(stored, key, order_by).select(*(F.col(c).alias(f"_old_{c}") for c in new.columns))
        same_key = [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys]
        if order_by:
            known = F.coalesce(F.col(f"_old_{order_by}") >= F.col(order_by), F.col(order_by).isNull())
            new = new.join(current, [*same_key, known], "left_anti")
        else:
            new = new.join(current, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in new.columns], "left_anti")
    new.withColumn(LOAD, F.lit(load).cast("long")).write.mode("append").parquet(path)
    return read_latest(spark, path, key, order_by)


def compact(spark: SparkSession, path: str, target: str, key: str | Sequence[str], order_by: str | None = None) -> None:
    """Write the latest version of every key to the new folder ``target``."""
    _latest(spark.read.parquet(path), key, order_by).write.parquet(target)
