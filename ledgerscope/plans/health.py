"""Composite business health: forecast stability, the weighted health score with its breakdown, the
health timeline over five chronological slices, and the executive facts row and overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.correlation import pearson_aggs, pearson_from
from ledgerscope.operators.quality import scorecard
from ledgerscope.operators.ranks import global_row_number, materialize, slices_in_order, tile_ends
from ledgerscope.plans import anomalies, drivers, performance, trends
from ledgerscope.plans.quality import AS_OF
from ledgerscope.plans.sql_common import with_current
from ledgerscope.sources.tables import read_table
from ledgerscope.sources.transactions import MEASURES, current_transactions

WEIGHTS = {"quality": 0.30, "growth": 0.20, "profitability": 0.20, "stability": 0.15, "anomaly_control": 0.15}


def clamp(c, lo=0.0, hi=100.0):
    return F.least(F.lit(hi), F.greatest(F.lit(lo), c))


def stability_of(cur: DataFrame) -> DataFrame:
    """rows, points, r2 and score of the straight-line fit of mean revenue per timestamp."""
    cur = cur.where(F.col("revenue").isNotNull())
    rows = cur.agg(F.count(F.lit(1)).alias("rows"))
    per_ts = cur.groupBy("trans_ts").agg(F.avg("revenue").alias("mean"))
    idx = global_row_number(per_ts, ["trans_ts"], name="_i")
    fit = idx.agg(F.count(F.lit(1)).alias("points"), *pearson_aggs("_i", "mean", "s"))
    fit = fit.withColumn("_r", pearson_from("s"))
    j = rows.crossJoin(fit)
    thin = (F.col("rows") < 10) | (F.col("points") < 5)
    r2 = F.when(thin, F.lit(None).cast("double")).otherwise(F.coalesce(F.col("_r") * F.col("_r"), F.lit(0.0)))
    return j.select("rows", "points", r2.alias("r2"), F.when(thin, 80.0).otherwise(100.0 * r2).alias("score"))


def forecast_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a straight line explains the mean revenue per timestamp (100·r²; 80 on thin data)."""
    return stability_of(current_transactions(spark, base_dir, ["trans_ts", "revenue"]))


FORECAST_STABILITY_SQL = with_current("""
, k AS (SELECT trans_ts, revenue FROM cur WHERE revenue IS NOT NULL),
p AS (SELECT row_number() OVER (ORDER BY trans_ts) - 1 AS i, avg(revenue) AS m FROM k GROUP BY trans_ts),
f AS (SELECT count(*) AS points, CASE WHEN var_pop(i) > 0 AND var_pop(m) > 0 THEN corr(i, m) END AS r FROM p)
SELECT (SELECT count(*) FROM k) AS rows, points,
       CASE WHEN (SELECT count(*) FROM k) < 10 OR points < 5 THEN NULL ELSE coalesce(r * r, 0.0) END AS r2,
       CASE WHEN (SELECT count(*) FROM k) < 10 OR points < 5 THEN 80.0 ELSE 100.0 * coalesce(r * r, 0.0) END AS score
FROM f""")


def profitability_of(cur: DataFrame) -> DataFrame:
    both = cur.where(F.col("revenue").isNotNull() & F.col("profit").isNotNull())
    s = both.agg(F.sum("revenue").alias("rev"), F.sum("profit").alias("prof"))
    return s.select(F.when(F.coalesce(F.col("rev"), F.lit(0.0)) <= 0, 80.0)
                    .otherwise(clamp(500.0 * F.col("prof") / F.col("rev"))).alias("profitability"))


def health_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows with the columns every health component reads, computed once and checkpointed."""
    return materialize(current_transactions(spark, base_dir, ["txn_id", "trans_ts", *MEASURES]))


def component_scores(spark: SparkSession, base_dir: str, cur: DataFrame | None = None) -> DataFrame:
    """One row with the five component scores of the health score."""
    cur = cur if cur is not None else health_inputs(spark, base_dir)
    quality = scorecard(read_table(spark, base_dir, "transactions"), AS_OF).select(F.col("overall").alias("quality"))
    growth = (drivers.growth_by_measure(cur, ("revenue",))
              .select(clamp(50.0 + 5.0 * F.coalesce("growth_pct", F.lit(0.0))).alias("growth")))
    stability = stability_of(cur).select(F.col("score").alias("stability"))
    rate = anomalies.rate_of(cur).select(clamp(100.0 - 10.0 * F.col("rate_pct")).alias("anomaly_control"))
    return quality.crossJoin(growth).crossJoin(profitability_of(cur)).crossJoin(stability).crossJoin(rate)


def health_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted health score with one row per component and the overall row."""
    comps = component_scores(spark, base_dir)
    rows = F.array(*[F.struct(F.lit(n).alias("component"), F.col(n).cast("double").alias("score"),
                              F.lit(w).alias("weight")) for n, w in WEIGHTS.items()])
    long = comps.select(F.explode(rows).alias("p")).select("p.*").withColumn("weighted", F.col("score") * F.col("weight"))
    overall = long.agg(F.sum("weighted").alias("score")).select(
        F.lit("overall").alias("component"), "score", F.lit(1.0).alias("weight"), F.col("score").alias("weighted"))
    return long.unionByName(overall)


def health_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health score of five consecutive chronological slices of the current rows."""
    cur = health_inputs(spark, base_dir)
    sliced = slices_in_order(cur.select("txn_id", "trans_ts", "revenue"), ["trans_ts", "txn_id"], lambda n: tile_ends(n, 5),
                             "slice", coarse=F.to_date("trans_ts")).where("n >= 10")
    total = cur.agg(F.avg("revenue").alias("_tm"))
    per = sliced.groupBy("slice").agg(F.avg("revenue").alias("_sm"), F.max("trans_ts").alias("_last"))
    comps = component_scores(spark, base_dir, cur).select("quality", "profitability")
    j = per.crossJoin(total).crossJoin(comps)
    factor = F.when(F.col("_tm") <= 0, 1.0).otherwise(F.col("_sm") / F.col("_tm"))
    growth = clamp(50.0 + 100.0 * (factor - 1))
    score = clamp(0.35 * F.col("quality") + 0.35 * growth + 0.3 * F.col("profitability"))
    return j.select("slice", F.to_date("_last").alias("period"), score.alias("score"))


def executive_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of headline facts: totals, profit, growth, concentration, strongest correlation, outliers."""
    cur = materialize(current_transactions(spark, base_dir, ["txn_id", "trans_ts", "category", *MEASURES]))
    tot = cur.agg(F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("_p"), F.count("profit").alias("_pn"))
    tot = tot.select("total_revenue", F.when(F.col("_pn") > 0, F.col("_p")).otherwise(0.15 * F.col("total_revenue"))
                     .alias("total_profit"))
    growth = drivers.growth_by_measure(cur, ("revenue",)).select("growth_pct")
    conc = (performance.concentration_of(cur, ["category"])
            .select(F.col("top_key").alias("top_category"), F.col("top_share_pct").alias("top_category_share_pct")))
    pm = trends.ranked_correlations(cur).where(F.col("rank") == 1).select(
        F.concat_ws("~", "a", "b").alias("strongest_pair"), F.col("r").alias("strongest_r"))
    rate = anomalies.rate_of(cur).select(F.col("rate_pct").alias("anomaly_rate_pct"))
    one = F.lit(1)
    out = tot.withColumn("_k", one)
    for part in (growth, conc, pm, rate):
        out = out.join(F.broadcast(part.withColumn("_k", one)), "_k", "left")
    return out.select("total_revenue", "total_profit", "growth_pct", "top_category", "top_category_share_pct",
                      "strongest_pair", "strongest_r", "anomaly_rate_pct")


def executive_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole overview of one dataset as (section, name, value, label) rows: KPIs, health components,
    headline facts, top categories, growth of measures and categorical concentration."""
    from ledgerscope.plans import kpis

    k = kpis.sales_kpis(spark, base_dir).select(F.lit("kpi").alias("section"), F.col("kpi_name").alias("name"),
                                                 "value", F.col("trend").alias("label"))
    h = health_score(spark, base_dir).select(F.lit("health").alias("section"), F.col("component").alias("name"),
                                             F.col("score").alias("value"), F.lit(None).cast("string").alias("label"))
    facts = executive_facts(spark, base_dir)
    f = facts.select(F.explode(F.array(
        F.struct(F.lit("total_revenue").alias("name"), F.col("total_revenue").alias("value"), F.lit(None).cast("string").alias("label")),
        F.struct(F.lit("total_profit").alias("name"), F.col("total_profit").alias("value"), F.lit(None).cast("string").alias("label")),
        F.struct(F.lit("growth_pct").alias("name"), F.col("growth_pct").alias("value"), F.lit(None).cast("string").alias("label")),
        F.struct(F.lit("top_category_share_pct").alias("name"), F.col("top_category_share_pct").alias("value"),
                 F.col("top_category").alias("label")),
        F.struct(F.lit("strongest_r").alias("name"), F.col("strongest_r").alias("value"), F.col("strongest_pair").alias("label")),
        F.struct(F.lit("anomaly_rate_pct").alias("name"), F.col("anomaly_rate_pct").alias("value"), F.lit(None).cast("string").alias("label")),
    )).alias("p")).select(F.lit("facts").alias("section"), "p.*")
    top = performance.top_performers(spark, base_dir).select(
        F.lit("top_category").alias("section"), F.col("category").alias("name"), F.col("total").alias("value"),
        F.col("rank").cast("string").alias("label"))
    growth = drivers.half_over_half_growth(spark, base_dir).select(
        F.lit("growth").alias("section"), F.col("measure").alias("name"), F.col("growth_pct").alias("value"), F.col("status").alias("label"))
    dom = performance.dominant_categories(spark, base_dir).select(
        F.lit("dominant_value").alias("section"), F.col("column_name").alias("name"), F.col("share_pct").alias("value"),
        F.col("top_value").alias("label"))
    return k.unionByName(h).unionByName(f).unionByName(top).unionByName(growth).unionByName(dom)


def _clamp_sql(x: str) -> str:
    return f"least(100.0, greatest(0.0, {x}))"


def _components_sql() -> str:
    from ledgerscope.plans.anomalies import ANOMALY_RATE_SQL
    from ledgerscope.plans.drivers import HALF_OVER_HALF_GROWTH_SQL
    from ledgerscope.plans.quality import QUALITY_SCORECARD_SQL

    return f"""
q AS (SELECT overall AS quality FROM ({QUALITY_SCORECARD_SQL})),
g AS (SELECT {_clamp_sql("50.0 + 5.0 * coalesce((SELECT growth_pct FROM (" + HALF_OVER_HALF_GROWTH_SQL + ") WHERE measure = 'revenue'), 0.0)")} AS growth),
pr AS (SELECT CASE WHEN coalesce(sum(revenue), 0) <= 0 THEN 80.0 ELSE {_clamp_sql("500.0 * sum(profit) / sum(revenue)")} END AS profitability
       FROM ({with_current(" SELECT revenue, profit FROM cur WHERE revenue IS NOT NULL AND profit IS NOT NULL")})),
fs AS (SELECT score AS stability FROM ({FORECAST_STABILITY_SQL})),
ar AS (SELECT {_clamp_sql("100.0 - 10.0 * rate_pct")} AS anomaly_control FROM ({ANOMALY_RATE_SQL}))"""


HEALTH_SCORE_SQL = "WITH " + _components_sql() + """,
c AS (SELECT * FROM q, g, pr, fs, ar),
l AS (SELECT 'quality' AS component, quality AS score, 0.30 AS weight FROM c
      UNION ALL SELECT 'growth', growth, 0.20 FROM c UNION ALL SELECT 'profitability', profitability, 0.20 FROM c
      UNION ALL SELECT 'stability', stability, 0.15 FROM c UNION ALL SELECT 'anomaly_control', anomaly_control, 0.15 FROM c)
SELECT component, CAST(score AS DOUBLE) AS score, CAST(weight AS DOUBLE) AS weight, CAST(score * weight AS DOUBLE) AS weighted FROM l
UNION ALL SELECT 'overall', sum(score * weight), 1.0, sum(score * weight) FROM l"""

HEALTH_TIMELINE_SQL = "WITH " + _components_sql() + """,
k AS (""" + with_current(""" SELECT txn_id, trans_ts, revenue, ntile(5) OVER (ORDER BY trans_ts, txn_id) AS slice,
                                     count(*) OVER () AS n FROM cur""") + """),
tm AS (SELECT avg(revenue) AS total_mean FROM k),
s AS (SELECT slice, avg(revenue) AS sm, max(trans_ts) AS last_ts FROM k WHERE n >= 10 GROUP BY slice)
SELECT CAST(slice AS INTEGER) AS slice, CAST(last_ts AS DATE) AS period,
       """ + _clamp_sql("0.35 * quality + 0.35 * " + _clamp_sql(
    "50.0 + 100.0 * (CASE WHEN total_mean <= 0 THEN 1.0 ELSE sm / total_mean END - 1)") + " + 0.3 * profitability") + """ AS score
FROM s, tm, q, pr"""


def _executive_facts_sql() -> str:
    from ledgerscope.plans.anomalies import ANOMALY_RATE_SQL
    from ledgerscope.plans.drivers import HALF_OVER_HALF_GROWTH_SQL
    from ledgerscope.plans.performance import CONCENTRATION_SHARES_SQL
    from ledgerscope.plans.trends import PEARSON_MATRIX_SQL

    totals = with_current(" SELECT sum(revenue) AS total_revenue, CASE WHEN count(profit) > 0 THEN sum(profit) "
                          "ELSE 0.15 * sum(revenue) END AS total_profit FROM cur")
    return f"""
SELECT t.total_revenue, t.total_profit,
       (SELECT growth_pct FROM ({HALF_OVER_HALF_GROWTH_SQL}) WHERE measure = 'revenue') AS growth_pct,
       c.top_key AS top_category, c.top_share_pct AS top_category_share_pct,
       (SELECT a || '~' || b FROM ({PEARSON_MATRIX_SQL}) WHERE rank = 1) AS strongest_pair,
       (SELECT r FROM ({PEARSON_MATRIX_SQL}) WHERE rank = 1) AS strongest_r,
       (SELECT rate_pct FROM ({ANOMALY_RATE_SQL})) AS anomaly_rate_pct
FROM ({totals}) t LEFT JOIN (SELECT * FROM ({CONCENTRATION_SHARES_SQL}) WHERE dimension = 'category') c ON true"""


EXECUTIVE_FACTS_SQL = _executive_facts_sql()
