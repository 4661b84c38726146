"""Customer value: RFM aggregates and scores, segments, churn risk, lifetime value and Pareto facts.

Per-customer aggregation is one hash aggregate with map-side combine, so a walk-in key holding a large
share of rows is summed in every task before the shuffle. Score ranks are global positions computed by
range-partitioned sorts (``ranks``), never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.ranks import global_row_number, materialize, whole_days

SEGMENTS = ("Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Lost Customers",
            "Needs Attention")


def rfm_aggregates(df: DataFrame, customer: str, amount: str, ts: str) -> DataFrame:
    """Per customer: spend, purchases (rows), last_ts and recency_days to the latest timestamp of all rows.

    Rows with a null customer or null amount are left out.
    """
    rows = df.where(F.col(customer).isNotNull() & F.col(amount).isNotNull())
    per = rows.groupBy(F.col(customer).alias("customer_id")).agg(
        F.sum(amount).alias("spend"), F.count(F.lit(1)).alias("purchases"), F.max(ts).alias("last_ts"))
    latest = per.agg(F.max("last_ts").alias("_latest"))
    return (per.crossJoin(F.broadcast(latest))
            .withColumn("recency_days", whole_days("last_ts", "_latest"))
            .drop("_latest"))


def rfm_scores(per_customer: DataFrame) -> DataFrame:
    """Add r, f, m scores to per-customer aggregates.

    Customers in the order spend descending, customer ascending; each of spend, purchases and recency is
    ranked ascending with ties in that order; p = rank/N, m = floor(5p)+1, f = floor(5p)+1 (1..6) and
    r = 5 − floor(5p) (0..5). With fewer than five customers every score is 3.
    """
    base = materialize(per_customer)
    tie = [F.desc("spend"), F.asc("customer_id")]
    ranked = global_row_number(base, [F.asc("spend"), F.asc("customer_id")], name="_rank_m", count_name="_n")
    ranked = global_row_number(ranked, [F.asc("purchases"), *tie], name="_rank_f")
    ranked = global_row_number(ranked, [F.asc("recency_days"), *tie], name="_rank_r")

    def score(rank_col):
        return F.floor((F.col(rank_col) / F.col("_n")) * 5)

    few = F.col("_n") < 5
    return (ranked.withColumn("r", F.when(few, 3).otherwise(5 - score("_rank_r")).cast("int"))
            .withColumn("f", F.when(few, 3).otherwise(score("_rank_f") + 1).cast("int"))
            .withColumn("m", F.when(few, 3).otherwise(score("_rank_m") + 1).cast("int"))
            .drop("_rank_m", "_rank_f", "_rank_r", "_n"))


def segment_of(r, f, m):
    """Ordered segment rules over the RFM scores."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
            .when((r >= 3) & (f >= 2), "Potential Loyalists")
            .when((r <= 2) & ((f >= 3) | (m >= 3)), "At Risk")
            .when((r <= 2) & (f <= 2) & (m <= 2), "Lost Customers")
            .otherwise("Needs Attention"))


def churn_risk(r, purchases):
    r = F.col(r)
    return (F.when(r <= 1, 95).when(r == 2, 75).when(r == 3, 45)
            .when(F.col(purchases) > 1, 15).otherwise(30)).cast("int")


def lifetime_value(spend, purchases):
    return F.col(spend) * (1 + 0.2 * (F.col(purchases) - 1))


def label_customers(scored: DataFrame) -> DataFrame:
    """Add segment, churn_risk and clv to scored customers."""
    return (scored.withColumn("segment", segment_of("r", "f", "m"))
            .withColumn("churn_risk", churn_risk("r", "purchases"))
            .withColumn("clv", lifetime_value("spend", "purchases")))


def pareto_facts(per_customer: DataFrame) -> DataFrame:
    """One row of revenue concentration facts from per-customer (customer_id, spend, purchases) rows:
    customers, total_spend, customers_to_80 (customers whose running spend, largest first, stays within
    80 % of the total, plus one), pareto_pct, top10/top20_share_pct (first max(1, ⌊10 %⌋) and ⌊20 %⌋
    customers), repeat buyers (purchases > 1), their rate and revenue share."""
    from ledgerscope.operators.ranks import global_running_sum

    c = global_running_sum(per_customer, [F.desc("spend"), F.asc("customer_id")], "spend",
                           position_name="position", sum_name="cum_spend")
    total = c.agg(F.sum("spend").alias("T"), F.count(F.lit(1)).alias("N"))
    c = c.crossJoin(F.broadcast(total))
    k10 = F.greatest(F.lit(1), F.floor(0.1 * F.col("N")))
    k20 = F.greatest(F.lit(1), F.floor(0.2 * F.col("N")))
    agg = c.groupBy("N", "T").agg(
        F.count(F.when(F.col("cum_spend") <= 0.8 * F.col("T"), 1)).alias("_le80"),
        F.sum(F.when(F.col("position") <= k10, F.col("spend"))).alias("_top10"),
        F.sum(F.when(F.col("position") <= k20, F.col("spend"))).alias("_top20"),
        F.count(F.when(F.col("purchases") > 1, 1)).alias("repeat_buyers"),
        F.sum(F.when(F.col("purchases") > 1, F.col("spend"))).alias("_repeat_spend"))

    def pct(part, whole):
        return F.when(whole != 0, 100.0 * part / whole)

    return agg.select(
        F.col("N").alias("customers"), F.col("T").alias("total_spend"),
        (F.col("_le80") + 1).alias("customers_to_80"),
        (100.0 * (F.col("_le80") + 1) / F.col("N")).alias("pareto_pct"),
        pct(F.col("_top10"), F.col("T")).alias("top10_share_pct"),
        pct(F.col("_top20"), F.col("T")).alias("top20_share_pct"),
        F.col("repeat_buyers"),
        (100.0 * F.col("repeat_buyers") / F.col("N")).alias("repeat_rate_pct"),
        pct(F.coalesce(F.col("_repeat_spend"), F.lit(0.0)), F.col("T")).alias("repeat_share_pct"))
