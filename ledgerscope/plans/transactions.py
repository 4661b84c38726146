"""The current-transactions table: merging loads by txn_id and exporting it as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.session import result_folder
from ledgerscope.sources.tables import read_table
from ledgerscope.sources.transactions import latest_versions, nan_to_null
from ledgerscope.sources.upserts import upsert
from ledgerscope.plans.sql_common import with_current


def merge_transaction_load(load: DataFrame, table_dir: str) -> DataFrame:
    """Upsert one load of transaction rows into the current table at ``table_dir``.

    Per txn_id the row with the greatest ingested_at wins, whatever the arrival order; only rows that
    are new or newer are added, and re-merging the same load adds nothing.
    """
    rows = latest_versions(load)
    return upsert(rows, table_dir, "txn_id", order_by="ingested_at")


def merge_transaction_versions(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the transactions into the current table at ``table_dir`` (by default a new shared folder) and
    return it: one row per txn_id, its latest version, NaN as null."""
    tx = read_table(spark, base_dir, "transactions")
    return merge_transaction_load(tx, table_dir or result_folder(spark, "current-transactions")).select(*tx.columns)


EXPORT_COLUMNS = ("txn_id", "customer_id", "trans_ts", "category", "revenue", "notes")


def export_csv(df: DataFrame, out_dir: str) -> None:
    """Comma-separated UTF-8 files with a header line each; null as an empty field; fields with commas,
    quotes or line breaks quoted with doubled inner quotes; timestamps as yyyy-MM-dd HH:mm:ss. Leading and
    trailing spaces of values are kept (Spark's CSV writer trims them unless told otherwise)."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("encoding", "UTF-8").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(out_dir))


def read_exported_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False).option("encoding", "UTF-8").csv(out_dir))


def export_dataset_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the current transactions as CSV files with a header and return them read back as text."""
    cur = nan_to_null(latest_versions(read_table(spark, base_dir, "transactions")))
    out_dir = out_dir or result_folder(spark, "export")
    export_csv(cur, out_dir)
    back = read_exported_csv(spark, out_dir)
    return back.select(*[F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS])


MERGE_TRANSACTION_VERSIONS_SQL = with_current("""
SELECT txn_id, order_id, customer_id, trans_ts, ingested_at, region, country, category, product, channel, quantity,
       unit_price, discount, revenue, cost, profit, payment_method, status, notes FROM cur""")

EXPORT_DATASET_CSV_SQL = with_current("""
SELECT CAST(txn_id AS VARCHAR) AS txn_id, customer_id, strftime(trans_ts, '%Y-%m-%d %H:%M:%S') AS trans_ts, category,
       CAST(revenue AS VARCHAR) AS revenue, notes FROM cur""")
