"""Plan shapes that keep the jobs cheap on large tables: pruned scans, a txn_id shuffle for versions,
per-task limits before top-k shuffles, broadcast offsets for global positions and one unpivot for many
columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerscope.operators.grouping import top_k_per_group
from ledgerscope.operators.profile import distinct_counts
from ledgerscope.operators.ranks import global_row_number
from ledgerscope.sources.transactions import current_transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_rows_prune_columns_and_shuffle_on_txn_id(spark):
    cur = current_transactions(spark, data_dir("sf0.001"), ["category", "revenue"])
    plan = _plan(cur)
    assert "hashpartitioning(txn_id" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for col in ("notes", "customer_id", "product", "quantity"):
        assert col not in scan


def test_top_k_per_group_limits_before_shuffle(spark):
    cur = current_transactions(spark, data_dir("sf0.001"), ["category", "region", "revenue"])
    g = cur.groupBy("region", "category").agg(F.sum("revenue").alias("s"))
    plan = _plan(top_k_per_group(g, ["region"], [F.desc("s"), "category"], 3))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_positions_use_broadcast_offsets(spark):
    df = spark.range(0, 1000).withColumn("v", F.col("id") % 7)
    plan = _plan(global_row_number(df, ["v", "id"], name="pos"))
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan.split("BroadcastExchange")[0]


def test_many_column_distincts_use_one_expand(spark):
    tx = spark.read.parquet(data_dir("sf0.001") + "/transactions.parquet")
    plan = _plan(distinct_counts(tx, ["region", "category", "channel", "status"]))
    assert plan.count("Expand") == 1 and "Generate" not in plan
