"""Customer jobs over current transactions: RFM scores, labels, segments, Pareto facts, top customers,
value histograms, the cumulative revenue curve and the segment mix per account profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import customers as cu
from ledgerscope.operators.grouping import share_pct, top_k
from ledgerscope.operators.histograms import equal_width_histogram
from ledgerscope.operators.ranks import global_running_sum
from ledgerscope.plans.sql_common import with_current
from ledgerscope.sources.tables import read_table
from ledgerscope.sources.transactions import current_transactions, norm_key


def customer_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_transactions(spark, base_dir, ["customer_id", "revenue", "trans_ts"])
    return cu.rfm_aggregates(cur, "customer_id", "revenue", "trans_ts")


def scored_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cu.rfm_scores(customer_aggregates(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer scored on recency, frequency and monetary value."""
    return scored_customers(spark, base_dir).select(
        "customer_id", "spend", "purchases", "recency_days", "r", "f", "m")


_RFM_CTE = """
, k AS (SELECT customer_id, revenue, trans_ts FROM cur WHERE customer_id IS NOT NULL AND revenue IS NOT NULL),
p0 AS (SELECT customer_id, sum(revenue) AS spend, count(*) AS purchases, max(trans_ts) AS last_ts FROM k GROUP BY 1),
p AS (SELECT p0.*, CAST(floor(date_diff('microsecond', last_ts, (SELECT max(last_ts) FROM p0)) / 86400000000.0) AS BIGINT)
             AS recency_days, count(*) OVER () AS n FROM p0),
q AS (SELECT *, row_number() OVER (ORDER BY spend, customer_id) AS rm,
             row_number() OVER (ORDER BY purchases, spend DESC, customer_id) AS rf,
             row_number() OVER (ORDER BY recency_days, spend DESC, customer_id) AS rr FROM p),
s AS (SELECT customer_id, spend, purchases, recency_days,
             CAST(CASE WHEN n < 5 THEN 3 ELSE 5 - floor((CAST(rr AS DOUBLE) / n) * 5) END AS INTEGER) AS r,
             CAST(CASE WHEN n < 5 THEN 3 ELSE floor((CAST(rf AS DOUBLE) / n) * 5) + 1 END AS INTEGER) AS f,
             CAST(CASE WHEN n < 5 THEN 3 ELSE floor((CAST(rm AS DOUBLE) / n) * 5) + 1 END AS INTEGER) AS m FROM q),
lab AS (SELECT s.*,
          CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
               WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
               WHEN r >= 3 AND f >= 2 THEN 'Potential Loyalists'
               WHEN r <= 2 AND (f >= 3 OR m >= 3) THEN 'At Risk'
               WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Lost Customers'
               ELSE 'Needs Attention' END AS segment,
          CAST(CASE WHEN r <= 1 THEN 95 WHEN r = 2 THEN 75 WHEN r = 3 THEN 45
                    WHEN purchases > 1 THEN 15 ELSE 30 END AS INTEGER) AS churn_risk,
          spend * (1 + 0.2 * (purchases - 1)) AS clv
        FROM s)"""

RFM_SCORES_SQL = with_current(_RFM_CTE + """
SELECT customer_id, spend, purchases, recency_days, r, f, m FROM s""")


def labelled_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cu.label_customers(scored_customers(spark, base_dir))


def customer_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment, churn risk and lifetime value of every customer."""
    return labelled_customers(spark, base_dir).select("customer_id", "segment", "churn_risk", "clv")


CUSTOMER_LABELS_SQL = with_current(_RFM_CTE + """
SELECT customer_id, segment, churn_risk, clv FROM lab""")


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six segments with customers, spend, average spend and revenue share (empty ones as zero)."""
    lab = labelled_customers(spark, base_dir)
    g = lab.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("spend"))
    names = F.broadcast(lab.sparkSession.createDataFrame([(s,) for s in cu.SEGMENTS], "segment string"))
    total = g.agg(F.sum("spend").alias("_all"))
    out = names.join(g, "segment", "left").crossJoin(F.broadcast(total))
    return out.select(
        "segment", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.when(F.col("customers") > 0, F.col("spend") / F.col("customers")).otherwise(0.0).alias("average_spend"),
        share_pct(F.coalesce("spend", F.lit(0.0)), F.col("_all")).alias("share_pct"))


CUSTOMER_SEGMENTS_SQL = with_current(_RFM_CTE + """
, names AS (SELECT * FROM (VALUES ('Champions'), ('Loyal Customers'), ('Potential Loyalists'), ('At Risk'),
                                  ('Lost Customers'), ('Needs Attention')) v(segment)),
g AS (SELECT segment, count(*) AS customers, sum(spend) AS spend FROM lab GROUP BY 1)
SELECT names.segment, coalesce(customers, 0) AS customers, coalesce(spend, 0.0) AS spend,
       CASE WHEN customers > 0 THEN spend / customers ELSE 0.0 END AS average_spend,
       100.0 * coalesce(spend, 0.0) / (SELECT sum(spend) FROM lab) AS share_pct
FROM names LEFT JOIN g USING (segment)""")


def _curve(spark: SparkSession, base_dir: str) -> DataFrame:
    per = customer_aggregates(spark, base_dir)
    return global_running_sum(per, [F.desc("spend"), F.asc("customer_id")], "spend",
                              position_name="position", sum_name="cum_spend", count_name="_n")


def customer_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue concentration across customers: customers to reach 80 %, top-decile and top-quintile shares
    and repeat buyers, as one row."""
    return cu.pareto_facts(customer_aggregates(spark, base_dir))


CUSTOMER_PARETO_SQL = with_current(_RFM_CTE + """
, c AS (SELECT customer_id, spend, purchases, row_number() OVER (ORDER BY spend DESC, customer_id) AS position,
               sum(spend) OVER (ORDER BY spend DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum FROM p),
t AS (SELECT count(*) AS cnt_all, sum(spend) AS spend_all FROM p)
SELECT cnt_all AS customers, spend_all AS total_spend, count(*) FILTER (WHERE cum <= 0.8 * spend_all) + 1 AS customers_to_80,
       100.0 * (count(*) FILTER (WHERE cum <= 0.8 * spend_all) + 1) / cnt_all AS pareto_pct,
       100.0 * sum(spend) FILTER (WHERE position <= greatest(1, floor(0.1 * cnt_all))) / spend_all AS top10_share_pct,
       100.0 * sum(spend) FILTER (WHERE position <= greatest(1, floor(0.2 * cnt_all))) / spend_all AS top20_share_pct,
       count(*) FILTER (WHERE purchases > 1) AS repeat_buyers,
       100.0 * count(*) FILTER (WHERE purchases > 1) / cnt_all AS repeat_rate_pct,
       100.0 * coalesce(sum(spend) FILTER (WHERE purchases > 1), 0) / spend_all AS repeat_share_pct
FROM c, t GROUP BY cnt_all, spend_all""")


def customer_cumulative_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative revenue curve over customers sorted by spend, for the Pareto chart."""
    c = _curve(spark, base_dir)
    total = c.agg(F.sum("spend").alias("_T"))
    return c.crossJoin(F.broadcast(total)).select(
        "customer_id", F.col("position").cast("long").alias("position"),
        (100.0 * F.col("position") / F.col("_n")).alias("customer_pct"), "cum_spend",
        share_pct(F.col("cum_spend"), F.col("_T")).alias("cum_share_pct"))


CUSTOMER_CUMULATIVE_CURVE_SQL = with_current(_RFM_CTE + """
, c AS (SELECT customer_id, row_number() OVER (ORDER BY spend DESC, customer_id) AS position,
               sum(spend) OVER (ORDER BY spend DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum_spend, n FROM p)
SELECT customer_id, position, 100.0 * position / n AS customer_pct, cum_spend,
       100.0 * cum_spend / (SELECT sum(spend) FROM p) AS cum_share_pct FROM c""")


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten biggest customers with share, lifetime value, churn risk, recency and segment."""
    lab = labelled_customers(spark, base_dir)
    total = lab.agg(F.sum("spend").alias("_all"))
    top = top_k(lab, [F.desc("spend"), F.asc("customer_id")], 10)
    return top.crossJoin(F.broadcast(total)).select(
        "rank", "customer_id", "spend", share_pct(F.col("spend"), F.col("_all")).alias("share_pct"),
        "clv", "churn_risk", "recency_days", "segment")


TOP_CUSTOMERS_SQL = with_current(_RFM_CTE + """
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, customer_id, spend,
       100.0 * spend / (SELECT sum(spend) FROM lab) AS share_pct, clv, churn_risk, recency_days, segment
FROM lab QUALIFY rank <= 10""")


def customer_value_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight-bin histograms of customer spend and lifetime value."""
    per = customer_aggregates(spark, base_dir).withColumn("clv", cu.lifetime_value("spend", "purchases"))
    long = per.select(F.explode(F.array(
        F.struct(F.lit("spend").alias("measure"), F.col("spend").alias("value")),
        F.struct(F.lit("clv").alias("measure"), F.col("clv").alias("value")))).alias("p")).select("p.*")
    h = equal_width_histogram(long, bins=8)
    return h.select("measure", "bin", "lower", "upper", F.col("count").alias("customers"))


def segment_by_account_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment mix per account segment and region: customers and spend."""
    lab = labelled_customers(spark, base_dir).select("customer_id", "segment", "spend")
    acc = read_table(spark, base_dir, "accounts").select(
        "customer_id", norm_key("segment").alias("account_segment"), norm_key("region").alias("region"))
    j = lab.join(acc, "customer_id", "left")
    return (j.select(F.coalesce("account_segment", F.lit("unknown")).alias("account_segment"),
                     F.coalesce("region", F.lit("unknown")).alias("region"), "segment", "spend")
            .groupBy("account_segment", "region", "segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("spend")))


SEGMENT_BY_ACCOUNT_PROFILE_SQL = with_current(_RFM_CTE + """
SELECT coalesce(lower(trim(a.segment)), 'unknown') AS account_segment, coalesce(lower(trim(a.region)), 'unknown') AS region,
       lab.segment, count(*) AS customers, sum(lab.spend) AS spend
FROM lab LEFT JOIN accounts a ON a.customer_id = lab.customer_id GROUP BY 1, 2, 3""")


CUSTOMER_VALUE_HISTOGRAMS_SQL = with_current(_RFM_CTE + """
, l AS (SELECT 'spend' AS measure, spend AS v FROM lab UNION ALL SELECT 'clv', clv FROM lab),
st AS (SELECT measure, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
              CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM l GROUP BY 1),
c AS (SELECT measure, CAST(least(floor((v - lo) / ((hi - lo) / 8)), 7) AS INTEGER) AS bin, count(*) AS cnt
      FROM l JOIN st USING (measure) GROUP BY 1, 2),
sp AS (SELECT measure, lo, hi, CAST(unnest(range(0, 8)) AS INTEGER) AS bin FROM st)
SELECT sp.measure, sp.bin, lo + bin * ((hi - lo) / 8) AS lower, lo + (bin + 1) * ((hi - lo) / 8) AS upper,
       coalesce(cnt, 0) AS customers
FROM sp LEFT JOIN c USING (measure, bin)""")
