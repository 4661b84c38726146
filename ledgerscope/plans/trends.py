"""Trend, correlation and distribution jobs over current transactions.

Daily and bucketed series are aggregated first (one row per day or bucket), so the windows that run
over them see a series bounded by the calendar, not by the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.operators import correlation as co
from ledgerscope.operators.anomaly import to_long
from ledgerscope.operators.histograms import equal_width_histogram
from ledgerscope.operators.ranks import materialize
from ledgerscope.operators.stats import (exact_quantiles, sample_excess_kurtosis, sample_skewness,
                                         t_test_p_value)
from ledgerscope.plans.sql_common import with_current
from ledgerscope.sources.transactions import MEASURES, current_transactions


def daily_revenue_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue with missing days as zero and a seven-day moving average from the seventh day."""
    cur = current_transactions(spark, base_dir, ["trans_ts", "revenue"])
    daily = cur.groupBy(F.to_date("trans_ts").alias("day")).agg(F.sum("revenue").alias("revenue"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = spine.join(daily, "day", "left").select("day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    w = Window.orderBy("day")
    return filled.select("day", "revenue", F.when(F.row_number().over(w) >= 7,
                                                  F.avg("revenue").over(w.rowsBetween(-6, 0))).alias("ma7"))


DAILY_REVENUE_FILLED_SQL = with_current("""
, d AS (SELECT CAST(trans_ts AS DATE) AS day, sum(revenue) AS revenue FROM cur GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT s.day, coalesce(d.revenue, 0.0) AS revenue FROM s LEFT JOIN d USING (day))
SELECT day, revenue, CASE WHEN row_number() OVER (ORDER BY day) >= 7
       THEN avg(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma7 FROM f""")


def revenue_trend_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per day with a five-point rolling mean, start-to-end change and the peak day."""
    cur = current_transactions(spark, base_dir, ["trans_ts", "revenue"])
    daily = (cur.where(F.col("revenue").isNotNull())
             .groupBy(F.to_date("trans_ts").alias("day")).agg(F.sum("revenue").alias("revenue")))
    w = Window.orderBy("day")
    ends = daily.agg(F.min_by("revenue", "day").alias("_first"), F.max_by("revenue", "day").alias("_last"),
                     F.min_by("day", F.struct(-F.col("revenue"), F.col("day"))).alias("_peak"))
    return (daily.crossJoin(F.broadcast(ends))
            .select("day", "revenue", F.avg("revenue").over(w.rowsBetween(-4, 0)).alias("ma5"),
                    F.when(F.col("_first") != 0, 100.0 * (F.col("_last") - F.col("_first")) / F.abs("_first"))
                    .alias("change_pct"),
                    (F.col("day") == F.col("_peak")).alias("is_peak")))


REVENUE_TREND_SERIES_SQL = with_current("""
, d AS (SELECT CAST(trans_ts AS DATE) AS day, sum(revenue) AS revenue FROM cur WHERE revenue IS NOT NULL GROUP BY 1),
e AS (SELECT arg_min(revenue, day) AS f, arg_max(revenue, day) AS l FROM d),
p AS (SELECT day AS peak FROM d ORDER BY revenue DESC, day LIMIT 1)
SELECT day, revenue, avg(revenue) OVER (ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5,
       CASE WHEN f <> 0 THEN 100.0 * (l - f) / abs(f) END AS change_pct, day = peak AS is_peak
FROM d, e, p""")


def bucketed_means(cur: DataFrame, measures=MEASURES) -> DataFrame:
    """Per measure: automatic frequency from the span of its timestamps, then mean and count per bucket."""
    long = to_long(cur.where(F.col("trans_ts").isNotNull()), "txn_id", measures, extra=["trans_ts"])
    span = long.groupBy("measure").agg(
        F.floor(F.timestamp_diff("MICROSECOND", F.min("trans_ts"), F.max("trans_ts")) / F.lit(86_400_000_000)).alias("span"))
    freq = F.when(F.col("span") > 365, "month").when(F.col("span") > 60, "week").otherwise("day")
    j = long.join(F.broadcast(span.withColumn("freq", freq).drop("span")), "measure")
    d = F.to_date("trans_ts")
    bucket = (F.when(F.col("freq") == "month", F.last_day(d))
              .when(F.col("freq") == "week", F.date_add(F.to_date(F.date_trunc("week", "trans_ts")), 6))
              .otherwise(d))
    return (j.groupBy("measure", "freq", bucket.alias("bucket_end"))
            .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")))


def resampled_metric_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each measure resampled to month, week or day (by span) and averaged per bucket."""
    cur = current_transactions(spark, base_dir, ["txn_id", "trans_ts", *MEASURES])
    return bucketed_means(cur)


def _long_ts_sql() -> str:
    return " UNION ALL ".join(f"SELECT '{m}' AS measure, trans_ts, CAST({m} AS DOUBLE) AS value FROM cur "
                              f"WHERE {m} IS NOT NULL AND trans_ts IS NOT NULL" for m in MEASURES)


_BUCKETS = f"""
, l AS ({_long_ts_sql()}),
sp AS (SELECT measure, floor(date_diff('microsecond', min(trans_ts), max(trans_ts)) / 86400000000.0) AS span FROM l GROUP BY 1),
fq AS (SELECT measure, CASE WHEN span > 365 THEN 'month' WHEN span > 60 THEN 'week' ELSE 'day' END AS freq FROM sp),
b AS (SELECT measure, freq,
             CASE WHEN freq = 'month' THEN last_day(CAST(trans_ts AS DATE))
                  WHEN freq = 'week' THEN CAST(date_trunc('week', trans_ts) AS DATE) + 6
                  ELSE CAST(trans_ts AS DATE) END AS bucket_end, value FROM l JOIN fq USING (measure)),
bm AS (SELECT measure, freq, bucket_end, avg(value) AS mean, count(*) AS n FROM b GROUP BY 1, 2, 3)"""

RESAMPLED_METRIC_MEANS_SQL = with_current(_BUCKETS + "\nSELECT measure, freq, bucket_end, mean, n FROM bm")


def trend_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight-line trend of each resampled measure: slope, r², p-value, change and direction."""
    cur = current_transactions(spark, base_dir, ["txn_id", "trans_ts", *MEASURES])
    b = bucketed_means(cur)
    w = Window.partitionBy("measure").orderBy("bucket_end")
    pts = b.withColumn("x", (F.row_number().over(w) - 1).cast("double")).withColumnRenamed("mean", "y")
    g = pts.groupBy("measure").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum("n").alias("rows"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.stddev_pop("y").alias("sy"), F.min_by("y", "x").alias("first"), F.max_by("y", "x").alias("last"))
    g = g.where((F.col("rows") >= 5) & (F.col("buckets") >= 3))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).otherwise(0.0)
    g = g.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx")).withColumn("r", r)
    dof = F.col("buckets") - 2
    t = F.when(F.abs(F.col("r")) >= 1, F.lit(float("inf"))).otherwise(
        F.col("r") * F.sqrt(dof / (1 - F.col("r") * F.col("r"))))
    g = g.withColumn("p_value", t_test_p_value(t.cast("double"), dof.cast("double")))
    first = F.when(F.col("first") == 0, F.lit(1e-9)).otherwise(F.col("first"))
    cv = F.when(F.col("my") != 0, F.col("sy") / F.col("my")).otherwise(0.0)
    direction = (F.when(F.col("p_value") < 0.05, F.when(F.col("slope") > 0, "rising").otherwise("falling"))
                 .when(cv > 0.3, "volatile").otherwise("stable"))
    return g.select("measure", "buckets", "slope", "intercept", (F.col("r") * F.col("r")).alias("r_squared"),
                    "p_value", (100.0 * (F.col("last") - F.col("first")) / F.abs(first)).alias("change_pct"),
                    direction.alias("direction"))


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measures, pairwise complete, with strength bands and rank."""
    return ranked_correlations(current_transactions(spark, base_dir, list(MEASURES)))


def ranked_correlations(cur: DataFrame) -> DataFrame:
    """``pearson_matrix`` of the given rows."""
    m = co.pearson_matrix(cur, MEASURES)
    w = Window.orderBy(F.col("r").isNull(), F.desc(F.abs("r")), "pair_order")
    return m.select("a", "b", "n", "r", co.strength_band(F.col("r")).alias("strength"),
                    F.row_number().over(w).cast("int").alias("rank"))


PEARSON_MATRIX_SQL = with_current("""
, p AS (""" + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {i} AS o, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM cur"
    for i, (a, b) in enumerate(co.measure_pairs(MEASURES))) + """)
SELECT a, b, n, r,
       CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.8 THEN 'very strong' WHEN abs(r) > 0.6 THEN 'strong'
            WHEN abs(r) > 0.4 THEN 'moderate' WHEN abs(r) > 0.2 THEN 'weak' ELSE 'very weak' END AS strength,
       CAST(row_number() OVER (ORDER BY r IS NULL, abs(r) DESC, o) AS INTEGER) AS rank
FROM p""")


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rank correlation of every pair of measures, pairwise complete, ties by average rank."""
    cur = current_transactions(spark, base_dir, list(MEASURES))
    return co.spearman_matrix(cur, MEASURES)


SPEARMAN_MATRIX_SQL = with_current("""
, p AS (""" + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {i} AS o, count(*) AS n, "
    f"CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho "
    f"FROM (SELECT rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS ra, "
    f"rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS rb "
    f"FROM cur WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    for i, (a, b) in enumerate(co.measure_pairs(MEASURES))) + """)
SELECT a, b, n, rho FROM p""")


def correlation_interpretation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business interpretation class of each measure pair's correlation."""
    m = pearson_matrix(spark, base_dir).where(F.col("r").isNotNull())
    a, b, r = F.lower("a"), F.lower("b"), F.col("r")

    def has(c, *words):
        return sum([c.contains(w).cast("int") for w in words[1:]], c.contains(words[0]).cast("int")) > 0

    sales_profit = (has(a, "sales", "revenue") & has(b, "profit", "margin")) | (has(b, "sales", "revenue") & has(a, "profit", "margin"))
    label = (F.when(sales_profit & (r > 0.4), "sales_profit_coupled").when(sales_profit, "sales_profit_diluted")
             .when(has(a, "discount") & has(b, "profit", "margin") & (r < -0.2), "discount_erodes_profit")
             .when(r > 0.4, "aligned").when(r < -0.4, "trade_off").otherwise("independent"))
    return m.select("a", "b", "r", label.alias("label"), F.when(r > 0, "positive").otherwise("negative").alias("sign"))


def distribution_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape of each measure: moments, extremes and five percentiles."""
    cur = current_transactions(spark, base_dir, ["txn_id", *MEASURES])
    long = to_long(cur, "txn_id", MEASURES)
    mom = long.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                      F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                                      F.max("value").alias("max"), F.skewness("value").alias("_g1"),
                                      F.kurtosis("value").alias("_g2"))
    q = exact_quantiles(long, "value", {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}, ["measure"])
    j = mom.join(q, "measure")
    return j.select("measure", "n", "mean", F.col("p50").alias("median"), "std",
                    sample_skewness(F.col("n"), F.col("_g1"), F.col("std")).alias("skew"),
                    sample_excess_kurtosis(F.col("n"), F.col("_g2"), F.col("std")).alias("kurtosis"),
                    "min", "max", "p05", "p25", "p50", "p75", "p95")


DISTRIBUTION_SUMMARY_SQL = with_current("""
, l AS (""" + " UNION ALL ".join(f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM cur WHERE {m} IS NOT NULL"
                                for m in MEASURES) + """)
SELECT measure, count(*) AS n, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std,
       CASE WHEN count(*) >= 3 AND stddev_samp(v) > 0 THEN skewness(v) END AS skew,
       CASE WHEN count(*) >= 4 AND stddev_samp(v) > 0 THEN kurtosis(v) END AS kurtosis,
       min(v) AS min, max(v) AS max, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95
FROM l GROUP BY 1""")


def value_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histograms of each measure (min(30, n) bins), empty bins included, modal bin marked."""
    cur = current_transactions(spark, base_dir, ["txn_id", *MEASURES])
    h = equal_width_histogram(to_long(cur, "txn_id", MEASURES), bins=None, max_bins=30)
    w = Window.partitionBy("measure").orderBy(F.desc("count"), "bin")
    return h.select("measure", "bin", "lower", "upper", "count", (F.row_number().over(w) == 1).alias("is_mode"))


VALUE_HISTOGRAMS_SQL = with_current("""
, l AS (""" + " UNION ALL ".join(f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM cur WHERE {m} IS NOT NULL"
                                for m in MEASURES) + """),
s AS (SELECT measure, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi, least(30, count(*)) AS nb FROM l GROUP BY 1),
c AS (SELECT measure, CAST(least(floor((v - lo) / ((hi - lo) / nb)), nb - 1) AS INTEGER) AS bin, count(*) AS cnt
      FROM l JOIN s USING (measure) GROUP BY 1, 2),
sp AS (SELECT measure, lo, hi, nb, CAST(unnest(range(0, nb)) AS INTEGER) AS bin FROM s),
h AS (SELECT sp.measure, sp.bin, lo + bin * ((hi - lo) / nb) AS lower, lo + (bin + 1) * ((hi - lo) / nb) AS upper,
             coalesce(cnt, 0) AS count FROM sp LEFT JOIN c USING (measure, bin))
SELECT measure, bin, lower, upper, count, row_number() OVER (PARTITION BY measure ORDER BY count DESC, bin) = 1 AS is_mode
FROM h""")

FEATURE_NUMERIC = ("quantity", "unit_price", "discount", "cost")
FEATURE_CATEGORICAL = ("region", "category", "channel", "payment_method")


#: A forest keeps each row with a weight per tree, so a task gets no more rows than this.
FOREST_ROWS_PER_TASK = 100_000


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns ranked by how much they explain revenue in a random forest (50 trees, depth 8, seed 42).

    String features are encoded by their sorted value order and used as ordered numbers; rows with any
    missing feature or target are left out; fewer than 20 rows give no result.
    """
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    cur = current_transactions(spark, base_dir, ["revenue", *FEATURE_NUMERIC, *FEATURE_CATEGORICAL])
    rows = cur.dropna(subset=["revenue", *FEATURE_NUMERIC, *FEATURE_CATEGORICAL])
    n = rows.count()
    if n > FOREST_ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        rows = materialize(rows.repartition(math.ceil(n / FOREST_ROWS_PER_TASK)))
    schema = "feature string, importance double, rank int"
    if n < 20:
        return spark.createDataFrame([], schema)
    indexed = StringIndexer(inputCols=list(FEATURE_CATEGORICAL), outputCols=[f"_i_{c}" for c in FEATURE_CATEGORICAL],
                            stringOrderType="alphabetAsc").fit(rows).transform(rows)
    plain = indexed.select("revenue", *[F.col(c).cast("double").alias(c) for c in FEATURE_NUMERIC],
                           *[(F.col(f"_i_{c}") + 0.0).alias(c) for c in FEATURE_CATEGORICAL])
    features = [*FEATURE_NUMERIC, *FEATURE_CATEGORICAL]
    data = VectorAssembler(inputCols=features, outputCol="features").transform(plain)
    model = RandomForestRegressor(labelCol="revenue", featuresCol="features", numTrees=50, maxDepth=8, seed=42,
                                  featureSubsetStrategy="all").fit(data)
    imp = model.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    ordered = sorted(((f, v / total) for f, v in zip(features, imp)), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ordered)], schema)


CORRELATION_INTERPRETATION_SQL = with_current("""
, p AS (""" + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM cur"
    for a, b in co.measure_pairs(MEASURES)) + """),
k AS (SELECT *, ((a LIKE '%sales%' OR a LIKE '%revenue%') AND (b LIKE '%profit%' OR b LIKE '%margin%'))
              OR ((b LIKE '%sales%' OR b LIKE '%revenue%') AND (a LIKE '%profit%' OR a LIKE '%margin%')) AS sp
      FROM p WHERE r IS NOT NULL)
SELECT a, b, r,
       CASE WHEN sp AND r > 0.4 THEN 'sales_profit_coupled' WHEN sp THEN 'sales_profit_diluted'
            WHEN a LIKE '%discount%' AND (b LIKE '%profit%' OR b LIKE '%margin%') AND r < -0.2 THEN 'discount_erodes_profit'
            WHEN r > 0.4 THEN 'aligned' WHEN r < -0.4 THEN 'trade_off' ELSE 'independent' END AS label,
       CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS sign
FROM k""")


def kendall_tau(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kendall tau-b of every pair of measures over the rows where both are present (exact)."""
    from ledgerscope.operators.kendall import kendall_tau_b_pairs

    cur = current_transactions(spark, base_dir, list(MEASURES))
    rows = [(a, b, int(n), None if tau is None else float(tau))
            for a, b, n, tau in kendall_tau_b_pairs(cur, co.measure_pairs(MEASURES))]
    return spark.createDataFrame(rows, "a string, b string, n bigint, tau_b double")
