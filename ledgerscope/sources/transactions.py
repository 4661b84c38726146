"""Transactions: the current version of every order line, with NaN turned into null.

Loads can re-send a line unchanged or send a later version of it; the current table keeps, per
``txn_id``, the row with the greatest ``ingested_at``. The shuffle is on ``txn_id`` (near-unique, no hot
key) and only the columns a job asks for travel through it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerscope.sources.tables import read_table

MEASURES = ("quantity", "unit_price", "discount", "revenue", "cost", "profit")
ALL_COLUMNS = ("txn_id", "order_id", "customer_id", "trans_ts", "ingested_at", "region", "country",
               "category", "product", "channel", "quantity", "unit_price", "discount", "revenue", "cost",
               "profit", "payment_method", "status", "notes")


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by null in floating columns so null-skipping aggregates ignore them."""
    wanted = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, (DoubleType, FloatType)) and (wanted is None or name in wanted):
            out.append(F.when(~F.isnan(F.col(name)), F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def latest_versions(tx: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``txn_id``: the version with the greatest ``ingested_at``; NaN as null.

    Rows equal in (txn_id, ingested_at) are identical copies, so the pick among ties is immaterial.
    """
    cols = list(columns) if columns else list(tx.columns)
    keep = ["txn_id", "ingested_at"] + [c for c in cols if c not in ("txn_id", "ingested_at")]
    w = Window.partitionBy("txn_id").orderBy(F.col("ingested_at").desc())
    latest = (tx.select(*keep)
              .withColumn("_version", F.row_number().over(w))
              .where(F.col("_version") == 1)
              .drop("_version"))
    return nan_to_null(latest).select(*cols)


def current_transactions(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current transaction rows of a data folder, restricted to ``columns`` when given."""
    return latest_versions(read_table(spark, base_dir, "transactions"), columns)


def norm_key(col: str | Column) -> Column:
    """Group key as the dashboards compare it: trimmed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
