"""Reading the parquet tables of a data folder by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BUSINESS_TABLES = ("transactions", "accounts", "campaign_daily", "upload_files", "upload_lines",
                   "chat_logs")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters are left to the scan."""
    return spark.read.parquet(table_path(base_dir, name))
