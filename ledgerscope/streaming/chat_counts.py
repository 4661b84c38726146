"""Per-day intent counts of chat questions maintained from a stream of chat logs.

Distinct askers cannot be kept by a streaming aggregate, so each micro-batch appends its question
facts (day, intent, log_id, user_id, dataset_id) to a fact table partitioned by day and recomputes the
counts of just the days it touched, overwriting those day partitions of the counts table. Late rows
simply touch an old day; a replayed batch re-appends facts that the recount de-duplicates by log_id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.intents import intent_of
from ledgerscope.plans.engagement import CHAT_INTENT_COUNTS_SQL
from ledgerscope.sources.tables import read_table, table_path
from ledgerscope.streaming.common import parquet_stream, run_available, state_folder


def count_chat_intents_stream(spark: SparkSession, source_dir: str, state: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(source_dir).schema
    facts_dir, counts_dir = os.path.join(state, "facts"), os.path.join(state, "counts")
    stream = parquet_stream(spark, source_dir, schema, max_files).select(
        F.to_date("created_at").alias("day"), intent_of(F.col("message")).alias("intent"), "log_id", "user_id", "dataset_id")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy("day").parquet(facts_dir)
        days = [r["day"] for r in batch.select("day").distinct().collect()]
        if not days:
            return
        facts = spark.read.parquet(facts_dir).where(F.col("day").isin(days)).dropDuplicates(["log_id"])
        counts = facts.groupBy("day", "intent").agg(F.count(F.lit(1)).alias("questions"),
                                                    F.count_distinct("user_id").alias("users"),
                                                    F.count_distinct("dataset_id").alias("datasets"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(counts_dir))

    run_available(stream.writeStream.foreachBatch(per_batch), os.path.join(state, "checkpoint"))
    return spark.read.parquet(counts_dir).select("day", "intent", "questions", "users", "datasets")


def stream_chat_intent_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream chat_logs of a data folder into per-day intent counts and return the final counts."""
    read_table(spark, base_dir, "chat_logs")
    state = state_folder(spark, "chat-intent-counts", state_dir)
    return count_chat_intents_stream(spark, table_path(base_dir, "chat_logs"), state)


# The final counts equal the batch counts.
STREAM_CHAT_INTENT_COUNTS_SQL = CHAT_INTENT_COUNTS_SQL
