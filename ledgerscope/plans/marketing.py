"""Marketing jobs over daily campaign spend: channel efficiency KPIs, return on ad spend and the
spend sequence chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.operators.correlation import pearson_aggs, pearson_from
from ledgerscope.operators.grouping import top_k
from ledgerscope.sources.tables import read_table
from ledgerscope.plans.sql_common import CURRENT_TRANSACTIONS
from ledgerscope.sources.transactions import current_transactions, nan_to_null, norm_key


def campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """campaign_daily with exact re-sent rows counted once (they repeat (campaign_id, day)), NaN as null."""
    cd = read_table(spark, base_dir, "campaign_daily").dropDuplicates(["campaign_id", "day"])
    return nan_to_null(cd)


def _ratio(a, b):
    return F.when(F.coalesce(b, F.lit(0)) != 0, a / b)


def marketing_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: spend, reach, clicks, conversions, revenue, CTR, conversion rate, CPA and ROAS."""
    cd = campaigns(spark, base_dir).withColumn("channel", F.lower(F.trim("channel")))
    g = cd.groupBy("channel").agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
                                  F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
                                  F.sum("attributed_revenue").alias("revenue"))
    return g.select("channel", "spend", "impressions", "clicks", "conversions", "revenue",
                    _ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
                    _ratio(F.col("conversions"), F.col("clicks")).alias("conversion_rate"),
                    _ratio(F.col("spend"), F.col("conversions")).alias("cpa"),
                    _ratio(F.col("revenue"), F.col("spend")).alias("roas"))


_CAMPAIGNS_SQL = """
WITH cd AS (SELECT DISTINCT ON (campaign_id, day) campaign_id, campaign_name, lower(trim(channel)) AS channel, day,
                   CASE WHEN isnan(CAST(CAST(spend AS VARCHAR) AS DOUBLE)) THEN NULL ELSE spend END AS spend, impressions, clicks, conversions,
                   CASE WHEN isnan(CAST(CAST(attributed_revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE attributed_revenue END AS attributed_revenue
            FROM campaign_daily)"""

MARKETING_KPIS_SQL = _CAMPAIGNS_SQL + """
, g AS (SELECT channel, sum(spend) AS spend, sum(impressions) AS impressions, sum(clicks) AS clicks,
               sum(conversions) AS conversions, sum(attributed_revenue) AS revenue FROM cd GROUP BY 1)
SELECT channel, spend, impressions, clicks, conversions, revenue,
       CASE WHEN coalesce(impressions, 0) <> 0 THEN clicks / impressions END AS ctr,
       CASE WHEN coalesce(clicks, 0) <> 0 THEN conversions / clicks END AS conversion_rate,
       CASE WHEN coalesce(conversions, 0) <> 0 THEN spend / conversions END AS cpa,
       CASE WHEN coalesce(spend, 0) <> 0 THEN revenue / spend END AS roas
FROM g"""


def channel_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad channels ranked by return on spend, with budget share and the spend-to-revenue correlation."""
    cd = campaigns(spark, base_dir).withColumn("channel", F.lower(F.trim("channel")))
    g = cd.groupBy("channel").agg(F.sum("spend").alias("spend"), F.sum("attributed_revenue").alias("revenue"))
    tot = g.agg(F.sum("spend").alias("_all"))
    r = cd.agg(*pearson_aggs("spend", "attributed_revenue", "c")).select(pearson_from("c").alias("r"))
    roi = _ratio(F.col("revenue"), F.col("spend"))
    w = Window.orderBy(F.col("roi").desc_nulls_last(), "channel")
    return (g.withColumn("roi", roi).crossJoin(tot).crossJoin(r)
            .select("channel", "spend", "revenue", "roi",
                    F.when(F.col("_all") != 0, 100.0 * F.col("spend") / F.col("_all")).alias("budget_share_pct"),
                    F.row_number().over(w).cast("int").alias("rank"), "r"))


CHANNEL_ROI_SQL = _CAMPAIGNS_SQL + """
, g AS (SELECT channel, sum(spend) AS spend, sum(attributed_revenue) AS revenue FROM cd GROUP BY 1),
c AS (SELECT CASE WHEN count(*) FILTER (WHERE spend IS NOT NULL AND attributed_revenue IS NOT NULL) >= 2
                  AND var_pop(CASE WHEN attributed_revenue IS NOT NULL THEN spend END) > 0
                  AND var_pop(CASE WHEN spend IS NOT NULL THEN attributed_revenue END) > 0
             THEN corr(spend, attributed_revenue) END AS r FROM cd)
SELECT channel, spend, revenue, CASE WHEN coalesce(spend, 0) <> 0 THEN revenue / spend END AS roi,
       100.0 * spend / (SELECT sum(spend) FROM g) AS budget_share_pct,
       CAST(row_number() OVER (ORDER BY CASE WHEN coalesce(spend, 0) <> 0 THEN revenue / spend END DESC NULLS LAST, channel) AS INTEGER) AS rank,
       r
FROM g, c"""


def sequence_trend(spark: SparkSession, base_dir: str, points: int = 35) -> DataFrame:
    """Without a usable date axis: the first records in key order against the overall mean spend."""
    cd = campaigns(spark, base_dir).where(F.col("spend").isNotNull())
    mean = cd.agg(F.avg("spend").alias("overall_mean"))
    head = top_k(cd.select("campaign_id", "day", "spend"), ["campaign_id", "day"], points, rank_name="position")
    return head.crossJoin(mean).select("position", "campaign_id", "day", "spend", "overall_mean")


SEQUENCE_TREND_SQL = _CAMPAIGNS_SQL + """
, k AS (SELECT campaign_id, day, spend FROM cd WHERE spend IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY campaign_id, day) AS INTEGER) AS position, campaign_id, day, spend,
       (SELECT avg(spend) FROM k) AS overall_mean
FROM k QUALIFY position <= 35"""


def spend_response_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of spend against conversions and against revenue for each ad channel, with their correlation."""
    cd = campaigns(spark, base_dir).select("campaign_id", "day", norm_key("channel").alias("channel"), "spend",
                                           F.col("conversions").cast("double").alias("conversions"), "attributed_revenue")
    points = cd.unpivot(["campaign_id", "day", "channel", "spend"], ["conversions", "attributed_revenue"], "target", "value").where(
        "spend is not null and value is not null")
    # One row for each channel and target.
    r = points.groupBy("channel", "target").agg(*pearson_aggs("spend", "value", "c")).select("channel", "target", pearson_from("c").alias("r"))
    return points.join(F.broadcast(r), ["channel", "target"]).select("campaign_id", "day", "target", "channel", "spend", "value", "r")


SPEND_RESPONSE_POINTS_SQL = _CAMPAIGNS_SQL + """
, p AS (SELECT campaign_id, day, 'conversions' AS target, channel, spend, CAST(conversions AS DOUBLE) AS value FROM cd
        UNION ALL SELECT campaign_id, day, 'attributed_revenue', channel, spend, attributed_revenue FROM cd)
, q AS (SELECT * FROM p WHERE spend IS NOT NULL AND value IS NOT NULL)
, r AS (SELECT channel, target, CASE WHEN count(*) > 1 AND min(spend) < max(spend) AND min(value) < max(value) THEN corr(spend, value) END AS r
        FROM q GROUP BY 1, 2)
SELECT campaign_id, day, target, channel, spend, value, r FROM q JOIN r USING (channel, target)"""


def channel_revenue_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of each sales channel and month against the campaign spend for the same channel and month."""
    month = lambda c: F.trunc(F.col(c).cast("date"), "month").alias("month")
    sold = (current_transactions(spark, base_dir, ["channel", "trans_ts", "revenue"])
            .groupBy(norm_key("channel").alias("channel"), month("trans_ts")).agg(F.sum("revenue").alias("revenue")))
    monthly = campaigns(spark, base_dir).groupBy("campaign_id", month("day")).agg(F.sum("spend").alias("spend"))
    served = read_table(spark, base_dir, "campaign_targets").dropDuplicates(["campaign_id", "month"]).select(
        "campaign_id", F.col("month").cast("date").alias("month"), norm_key("sales_channel").alias("channel"))
    spent = (monthly.join(served, ["campaign_id", "month"], "left").groupBy(F.coalesce("channel", F.lit("unassigned")).alias("channel"), "month")
             .agg(F.sum("spend").alias("spend")))
    revenue, spend = F.coalesce("revenue", F.lit(0.0)), F.coalesce("spend", F.lit(0.0))
    return sold.join(spent, ["channel", "month"], "full").select(
        "channel", "month", revenue.alias("revenue"), spend.alias("spend"), _ratio(revenue, spend).alias("return_on_spend"))


CHANNEL_REVENUE_ATTRIBUTION_SQL = _CAMPAIGNS_SQL + ", " + CURRENT_TRANSACTIONS + """
, s AS (SELECT lower(trim(channel)) AS channel, CAST(date_trunc('month', trans_ts) AS DATE) AS month, sum(revenue) AS revenue FROM cur GROUP BY 1, 2)
, t AS (SELECT DISTINCT campaign_id, CAST(month AS DATE) AS month, lower(trim(sales_channel)) AS channel FROM campaign_targets)
, c AS (SELECT coalesce(t.channel, 'unassigned') AS channel, CAST(date_trunc('month', cd.day) AS DATE) AS month, sum(spend) AS spend
        FROM cd LEFT JOIN t ON t.campaign_id = cd.campaign_id AND t.month = date_trunc('month', cd.day) GROUP BY 1, 2)
SELECT channel, month, coalesce(revenue, 0) AS revenue, coalesce(spend, 0) AS spend,
       CASE WHEN coalesce(spend, 0) <> 0 THEN coalesce(revenue, 0) / spend END AS return_on_spend
FROM s FULL JOIN c USING (channel, month)"""
