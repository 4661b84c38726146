"""The current-transactions table kept up to date from a stream of transaction loads.

Each micro-batch is upserted by txn_id (greatest ingested_at wins), adding only rows
that are new or newer; an older version arriving after a newer one loses, and a replayed batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.plans.sql_common import with_current
from ledgerscope.plans.transactions import merge_transaction_load
from ledgerscope.sources.tables import table_path
from ledgerscope.sources.upserts import read_latest
from ledgerscope.streaming.common import parquet_stream, run_available, state_folder

OUTPUT_COLUMNS = ("txn_id", "ingested_at", "status", "quantity", "revenue", "cost", "profit")


def upsert_transactions_stream(spark: SparkSession, source_dir: str, state: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(source_dir).schema
    table_dir = os.path.join(state, "current")
    stream = parquet_stream(spark, source_dir, schema, max_files)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_transaction_load(batch, table_dir)

    run_available(stream.writeStream.foreachBatch(per_batch), os.path.join(state, "checkpoint"))
    return read_latest(spark, table_dir, "txn_id", "ingested_at").select(*OUTPUT_COLUMNS)


def stream_transaction_upserts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the transactions of a data folder into the current table and return it."""
    state = state_folder(spark, "transaction-upserts", state_dir)
    return upsert_transactions_stream(spark, table_path(base_dir, "transactions"), state)


# The final table equals the batch current table restricted to these columns.
STREAM_TRANSACTION_UPSERTS_SQL = with_current("""
SELECT txn_id, ingested_at, status, quantity, revenue, cost, profit FROM cur""")
