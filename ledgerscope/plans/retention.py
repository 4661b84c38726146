"""Jobs that follow customers, products and months over time: cohort retention, products bought together,
and how a month's revenue changed as late rows and corrections arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.operators.ranks import materialize
from ledgerscope.plans.sql_common import with_current
from ledgerscope.sources.tables import read_table
from ledgerscope.sources.transactions import current_transactions, nan_to_null


def _month(ts: str) -> Column:
    return F.trunc(F.col(ts).cast("date"), "month")


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by the month of their first purchase, with the share still buying in each later month."""
    bought = current_transactions(spark, base_dir, ["customer_id", "trans_ts", "revenue"]).where(
        "customer_id is not null and revenue is not null")
    # A row per customer and month, however hot a customer: the rows combine before the shuffle.
    months = materialize(bought.select("customer_id", _month("trans_ts").alias("month")).distinct())
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.join(first, "customer_id").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = months.agg(F.max("month").alias("last"))
    grid = sizes.crossJoin(F.broadcast(last)).select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"))
    counted = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", counted.alias("active"),
        (100.0 * counted / F.col("cohort_size")).alias("retention_pct"))


COHORT_RETENTION_SQL = with_current("""
, m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', trans_ts) AS DATE) AS month FROM cur
        WHERE customer_id IS NOT NULL AND revenue IS NOT NULL)
, f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1)
, s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
, g AS (SELECT cohort_month, cohort_size, CAST(unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM m)) + 1)) AS INTEGER)
               AS months_since FROM s)
, a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS active
        FROM m JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_size, coalesce(active, 0) AS active, 100.0 * coalesce(active, 0) / cohort_size AS retention_pct
FROM g LEFT JOIN a USING (cohort_month, months_since)""")


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of every business month as it was known at the end of each later month.

    A version of an order line counts from the month it was loaded until a newer version replaces it. Lines
    are therefore turned into changes per pair of months, and the state of a month is their running sum.
    """
    rows = nan_to_null(read_table(spark, base_dir, "transactions").select("txn_id", "ingested_at", "trans_ts", "revenue"))
    rows = rows.groupBy("txn_id", "ingested_at").agg(F.first(F.struct("trans_ts", "revenue")).alias("r")).select(
        "txn_id", "ingested_at", "r.*", _month("ingested_at").alias("known_month"))
    by_line = Window.partitionBy("txn_id").orderBy("ingested_at")
    replaced = F.lead("known_month").over(by_line)
    spans = rows.select(_month("trans_ts").alias("business_month"), "revenue", "known_month", replaced.alias("replaced"))
    change = lambda month, sign: spans.select(
        "business_month", F.col(month).alias("known_month"), F.lit(sign).alias("lines"),
        (sign * F.col("revenue")).alias("revenue"), F.when(F.col("revenue").isNotNull(), F.lit(sign)).otherwise(0).alias("valued"))
    changes = change("known_month", 1).unionByName(change("replaced", -1).where("known_month is not null"))
    monthly = materialize(changes.groupBy("business_month", "known_month").agg(
        *(F.sum(c).alias(c) for c in ("lines", "revenue", "valued"))))
    # From here on there is one row for each pair of months.
    span = monthly.agg(F.min("known_month").alias("low"), F.max("known_month").alias("high"))
    months = span.select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("known_month"))
    grid = monthly.select("business_month").distinct().crossJoin(F.broadcast(months))
    upto = Window.partitionBy("business_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("business_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    state = grid.join(monthly, ["business_month", "known_month"], "left").select("business_month", "known_month", *(
        F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("lines", "revenue", "valued")))
    state = state.withColumn("revenue", F.when(F.col("valued") > 0, F.col("revenue")).otherwise(0.0))
    state = state.withColumn("final_revenue", F.last("revenue").over(whole)).where("lines > 0")
    return state.select("known_month", "business_month", "lines", "revenue", "final_revenue",
                        F.when(F.col("final_revenue") != 0, 100.0 * F.col("revenue") / F.col("final_revenue")).alias("known_pct"))


REVENUE_RESTATEMENT_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id, ingested_at) txn_id, ingested_at, CAST(date_trunc('month', trans_ts) AS DATE) AS business_month,
                  CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END AS revenue FROM transactions)
, k AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS DATE)
               AS known_month FROM t)
, v AS (SELECT known_month, t.*, row_number() OVER (PARTITION BY known_month, txn_id ORDER BY ingested_at DESC) AS n
        FROM k JOIN t ON t.ingested_at < known_month + INTERVAL 1 MONTH)
, s AS (SELECT known_month, business_month, count(*) AS lines, coalesce(sum(revenue), 0) AS revenue FROM v WHERE n = 1 GROUP BY 1, 2)
, f AS (SELECT business_month, revenue AS final_revenue FROM s WHERE known_month = (SELECT max(known_month) FROM k))
SELECT known_month, business_month, lines, revenue, coalesce(final_revenue, 0) AS final_revenue,
       CASE WHEN coalesce(final_revenue, 0) <> 0 THEN 100.0 * revenue / final_revenue END AS known_pct
FROM s LEFT JOIN f USING (business_month)"""


def product_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products in the same order, with support, confidence and lift.

    An order's distinct products form one short list, whose pairs are counted; orders never meet each other.
    """
    lines = current_transactions(spark, base_dir, ["order_id", "product"]).where("order_id IS NOT NULL")
    orders = materialize(lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product")).alias("products")))
    total = orders.agg(F.count(F.lit(1)).alias("orders"))
    single = materialize(orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n")))
    pairs = (orders.where(F.size("products") > 1).select("products", F.posexplode("products").alias("i", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    held = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}"))
    both, a, b, n = (F.col(c) for c in ("orders_together", "n_a", "n_b", "orders"))
    return pairs.join(held("a"), "product_a").join(held("b"), "product_b").crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", (100.0 * both / n).alias("support_pct"), (both / a).alias("confidence_ab"),
        (both / b).alias("confidence_ba"), (both.cast("double") * n / (a.cast("double") * b)).alias("lift"))


PRODUCT_AFFINITY_SQL = with_current("""
, p AS (SELECT DISTINCT order_id, product FROM cur WHERE order_id IS NOT NULL)
, s AS (SELECT product, count(*) AS n FROM p GROUP BY 1)
, o AS (SELECT count(DISTINCT order_id) AS orders FROM p)
, t AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
        FROM p a JOIN p b ON a.order_id = b.order_id AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, 100.0 * orders_together / orders AS support_pct, orders_together / x.n AS confidence_ab,
       orders_together / y.n AS confidence_ba, CAST(orders_together AS DOUBLE) * orders / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM t JOIN s x ON x.product = product_a JOIN s y ON y.product = product_b, o""")
