"""Dashboard rankings over current transactions: top performers, role top lists, concentration, category
shares, boxplots, benchmarks, regional contribution and Pareto charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.grouping import group_totals, share_pct, top_k, top_k_per_group
from ledgerscope.operators.stats import exact_quantiles
from ledgerscope.plans.sql_common import with_current
from ledgerscope.sources.transactions import current_transactions, norm_key


def top_performers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` categories (trimmed, lower-cased) by total revenue, with mean and row count."""
    cur = current_transactions(spark, base_dir, ["category", "revenue"])
    g = group_totals(cur, norm_key("category"), "revenue", key_name="category")
    ranked = top_k(g, [F.desc("total"), F.asc("category")], n)
    return ranked.select("rank", "category", "total", "mean", "count")


TOP_PERFORMERS_SQL = with_current("""
, g AS (SELECT lower(trim(category)) AS category, sum(revenue) AS total, avg(revenue) AS mean, count(*) AS count
        FROM cur WHERE category IS NOT NULL AND revenue IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, category) AS INTEGER) AS rank, category, total, mean, count
FROM g QUALIFY rank <= 10""")

ROLE_DIMENSIONS = ("product", "customer_id", "category", "region")


def _long_keys(cur: DataFrame, dims, value: str = "revenue") -> DataFrame:
    """(dimension, key, value) rows: one per row and dimension, keys trimmed and lower-cased."""
    wide = cur.select(F.col(value).alias("value"), *[norm_key(d).alias(d) for d in dims])
    return (wide.unpivot(["value"], list(dims), "dimension", "key")
            .select("dimension", "key", "value").where(F.col("key").isNotNull()))


def role_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten products, customers, categories and regions by revenue in one result (one scan)."""
    cur = current_transactions(spark, base_dir, list(ROLE_DIMENSIONS) + ["revenue"])
    long = _long_keys(cur.where(F.col("revenue").isNotNull()), ROLE_DIMENSIONS)
    g = long.groupBy("dimension", "key").agg(F.sum("value").alias("total"), F.avg("value").alias("mean"),
                                              F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(g, ["dimension"], [F.desc("total"), F.asc("key")], 10)
    return top.select("dimension", "rank", "key", "total", "mean", "count")


ROLE_TOP10_SQL = with_current("""
, l AS (SELECT 'product' AS dimension, lower(trim(product)) AS key, revenue FROM cur
        UNION ALL SELECT 'customer_id', lower(trim(customer_id)), revenue FROM cur
        UNION ALL SELECT 'category', lower(trim(category)), revenue FROM cur
        UNION ALL SELECT 'region', lower(trim(region)), revenue FROM cur),
g AS (SELECT dimension, key, sum(revenue) AS total, avg(revenue) AS mean, count(*) AS count
      FROM l WHERE key IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY total DESC, key) AS INTEGER) AS rank,
       key, total, mean, count
FROM g QUALIFY rank <= 10""")

CONCENTRATION_DIMENSIONS = ("category", "customer_id", "region")


def concentration_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of revenue held by the top category, customer and region."""
    return concentration_of(current_transactions(spark, base_dir, [*CONCENTRATION_DIMENSIONS, "revenue"]), CONCENTRATION_DIMENSIONS)


def concentration_of(cur: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """``concentration_shares`` of the given rows for some of their columns."""
    long = _long_keys(cur.where(F.col("revenue").isNotNull()), dimensions)
    g = long.groupBy("dimension", "key").agg(F.sum("value").alias("sum"))
    top = (top_k_per_group(g, ["dimension"], [F.desc("sum"), F.asc("key")], 1)
           .select("dimension", F.col("key").alias("top_key"), F.col("sum").alias("top_total")))
    totals = g.groupBy("dimension").agg(F.sum("sum").alias("total"), F.count(F.lit(1)).alias("groups"))
    return (top.join(totals, "dimension")
            .select("dimension", "top_key", "top_total", "total",
                    share_pct(F.col("top_total"), F.col("total")).alias("top_share_pct"), "groups"))


CONCENTRATION_SHARES_SQL = with_current("""
, l AS (SELECT 'category' AS dimension, lower(trim(category)) AS key, revenue FROM cur
        UNION ALL SELECT 'customer_id', lower(trim(customer_id)), revenue FROM cur
        UNION ALL SELECT 'region', lower(trim(region)), revenue FROM cur),
g AS (SELECT dimension, key, sum(revenue) AS s FROM l WHERE key IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2),
t AS (SELECT dimension, sum(s) AS total, count(*) AS groups FROM g GROUP BY 1),
top AS (SELECT dimension, key, s FROM g QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY s DESC, key) = 1)
SELECT top.dimension, top.key AS top_key, top.s AS top_total, t.total,
       CASE WHEN t.total <> 0 THEN 100.0 * top.s / t.total END AS top_share_pct, t.groups
FROM top JOIN t USING (dimension)""")


def _category_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_transactions(spark, base_dir, ["category", "revenue"])
    return (cur.select(norm_key("category").alias("category"), "revenue")
            .where(F.col("category").isNotNull() & F.col("revenue").isNotNull()))


def category_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treemap (8 largest categories by revenue) and pie (6 most frequent) data with shares."""
    rows = _category_rows(spark, base_dir)
    g = rows.groupBy("category").agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("cnt"))
    totals = g.agg(F.sum("rev").alias("all_rev"), F.sum("cnt").alias("all_cnt"))
    tree = top_k(g, [F.desc("rev"), F.asc("category")], 8).crossJoin(F.broadcast(totals)).select(
        F.lit("treemap").alias("chart"), "rank", "category", F.col("rev").alias("value"),
        share_pct(F.col("rev"), F.col("all_rev")).alias("share_pct"))
    pie = top_k(g, [F.desc("cnt"), F.asc("category")], 6).crossJoin(F.broadcast(totals)).select(
        F.lit("pie").alias("chart"), "rank", "category", F.col("cnt").cast("double").alias("value"),
        share_pct(F.col("cnt"), F.col("all_cnt")).alias("share_pct"))
    return tree.unionByName(pie)


CATEGORY_SHARES_SQL = with_current("""
, r AS (SELECT lower(trim(category)) AS category, revenue FROM cur WHERE category IS NOT NULL AND revenue IS NOT NULL),
g AS (SELECT category, sum(revenue) AS rev, count(*) AS cnt FROM r GROUP BY 1),
t AS (SELECT sum(rev) AS all_rev, sum(cnt) AS all_cnt FROM g)
SELECT 'treemap' AS chart, CAST(row_number() OVER (ORDER BY rev DESC, category) AS INTEGER) AS rank, category,
       rev AS value, 100.0 * rev / all_rev AS share_pct FROM g, t QUALIFY rank <= 8
UNION ALL
SELECT 'pie', CAST(row_number() OVER (ORDER BY cnt DESC, category) AS INTEGER), category, CAST(cnt AS DOUBLE),
       100.0 * cnt / all_cnt FROM g, t QUALIFY row_number() OVER (ORDER BY cnt DESC, category) <= 6""")


def category_boxplots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-number summaries of revenue for the five most frequent categories (at least 5 rows)."""
    rows = _category_rows(spark, base_dir)
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 5)
    top5 = top_k(counts, [F.desc("n"), F.asc("category")], 5).select("category", "n")
    chosen = rows.join(F.broadcast(top5.select("category")), "category")
    q = exact_quantiles(chosen, "revenue", {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0},
                        ["category"])
    return top5.join(q, "category").select("category", "n", "min", "q1", "median", "q3", "max")


CATEGORY_BOXPLOTS_SQL = with_current("""
, r AS (SELECT lower(trim(category)) AS category, revenue FROM cur WHERE category IS NOT NULL AND revenue IS NOT NULL),
c AS (SELECT category, count(*) AS n FROM r GROUP BY 1 HAVING count(*) >= 5 ORDER BY n DESC, category LIMIT 5)
SELECT c.category, c.n, min(revenue) AS min, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
       quantile_cont(revenue, 0.75) AS q3, max(revenue) AS max
FROM r JOIN c USING (category) GROUP BY c.category, c.n""")


def category_vs_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten categories with the highest mean revenue against the overall mean."""
    rows = _category_rows(spark, base_dir)
    overall = rows.agg(F.avg("revenue").alias("overall"))
    g = rows.groupBy("category").agg(F.avg("revenue").alias("mean"))
    top = top_k(g, [F.desc("mean"), F.asc("category")], 10)
    return top.crossJoin(F.broadcast(overall)).select(
        "rank", "category", "mean", "overall",
        F.when(F.col("overall") != 0, 100.0 * (F.col("mean") - F.col("overall")) / F.col("overall")).alias("diff_pct"))


CATEGORY_VS_BENCHMARK_SQL = with_current("""
, r AS (SELECT lower(trim(category)) AS category, revenue FROM cur WHERE category IS NOT NULL AND revenue IS NOT NULL),
o AS (SELECT avg(revenue) AS overall FROM r),
g AS (SELECT category, avg(revenue) AS mean FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean DESC, category) AS INTEGER) AS rank, category, mean, overall,
       CASE WHEN overall <> 0 THEN 100.0 * (mean - overall) / overall END AS diff_pct
FROM g, o QUALIFY rank <= 10""")


def region_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and record volume of the top eight regions with their shares."""
    cur = current_transactions(spark, base_dir, ["region", "revenue"])
    rows = cur.select(norm_key("region").alias("region"), "revenue").where(F.col("region").isNotNull())
    g = rows.groupBy("region").agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("cnt"),
                                   F.count("revenue").alias("rev_rows"))
    totals = g.agg(F.sum("rev").alias("all_rev"), F.sum("cnt").alias("all_cnt"))
    rev = top_k(g.where(F.col("rev_rows") > 0), [F.desc("rev"), F.asc("region")], 8).crossJoin(
        F.broadcast(totals)).select(F.lit("revenue").alias("measure"), "rank", "region",
                                    F.col("rev").alias("value"), share_pct(F.col("rev"), F.col("all_rev")).alias("share_pct"))
    rec = top_k(g, [F.desc("cnt"), F.asc("region")], 8).crossJoin(F.broadcast(totals)).select(
        F.lit("records").alias("measure"), "rank", "region", F.col("cnt").cast("double").alias("value"),
        share_pct(F.col("cnt"), F.col("all_cnt")).alias("share_pct"))
    return rev.unionByName(rec)


REGION_CONTRIBUTION_SQL = with_current("""
, r AS (SELECT lower(trim(region)) AS region, revenue FROM cur WHERE region IS NOT NULL),
g AS (SELECT region, sum(revenue) AS rev, count(*) AS cnt, count(revenue) AS rr FROM r GROUP BY 1),
t AS (SELECT sum(rev) AS all_rev, sum(cnt) AS all_cnt FROM g)
SELECT 'revenue' AS measure, CAST(row_number() OVER (ORDER BY rev DESC, region) AS INTEGER) AS rank, region,
       rev AS value, 100.0 * rev / all_rev AS share_pct FROM g, t WHERE rr > 0 QUALIFY rank <= 8
UNION ALL
SELECT 'records', CAST(row_number() OVER (ORDER BY cnt DESC, region) AS INTEGER), region, CAST(cnt AS DOUBLE),
       100.0 * cnt / all_cnt FROM g, t QUALIFY row_number() OVER (ORDER BY cnt DESC, region) <= 8""")


def pareto_top8(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight largest categories by revenue with the cumulative share of those eight."""
    rows = _category_rows(spark, base_dir)
    g = rows.groupBy("category").agg(F.sum("revenue").alias("revenue"))
    top = top_k(g, [F.desc("revenue"), F.asc("category")], 8)
    from pyspark.sql import Window
    run = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    return top.select("rank", "category", "revenue",
                      share_pct(F.sum("revenue").over(run), F.sum("revenue").over(total)).alias("cum_pct"))


PARETO_TOP8_SQL = with_current("""
, r AS (SELECT lower(trim(category)) AS category, revenue FROM cur WHERE category IS NOT NULL AND revenue IS NOT NULL),
g AS (SELECT category, sum(revenue) AS revenue FROM r GROUP BY 1),
t AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank, category, revenue FROM g
      QUALIFY rank <= 8)
SELECT rank, category, revenue, 100.0 * sum(revenue) OVER (ORDER BY rank) / sum(revenue) OVER () AS cum_pct FROM t""")


def product_pareto_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten largest products by revenue with share of all products and cumulative share capped at 100."""
    from pyspark.sql import Window
    cur = current_transactions(spark, base_dir, ["product", "revenue"])
    g = (cur.where(F.col("revenue").isNotNull() & F.col("product").isNotNull())
         .groupBy("product").agg(F.sum("revenue").alias("revenue")))
    total = g.agg(F.sum("revenue").alias("all_rev"))
    top = top_k(g, [F.desc("revenue"), F.asc("product")], 10).crossJoin(F.broadcast(total)).withColumn(
        "share_pct", share_pct(F.col("revenue"), F.col("all_rev")))
    run = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return top.select("rank", "product", "revenue", "share_pct",
                      F.least(F.lit(100.0), F.sum("share_pct").over(run)).alias("cum_pct"))


PRODUCT_PARETO_TOP10_SQL = with_current("""
, g AS (SELECT product, sum(revenue) AS revenue FROM cur WHERE revenue IS NOT NULL AND product IS NOT NULL GROUP BY 1),
t AS (SELECT sum(revenue) AS all_rev FROM g),
k AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS rank, product, revenue,
             100.0 * revenue / all_rev AS share_pct FROM g, t QUALIFY rank <= 10)
SELECT rank, product, revenue, share_pct, least(100.0, sum(share_pct) OVER (ORDER BY rank)) AS cum_pct FROM k""")

DOMINANT_COLUMNS = ("category", "region", "channel", "payment_method", "status")


def dominant_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the most frequent value of each low-cardinality categorical column."""
    cur = current_transactions(spark, base_dir, list(DOMINANT_COLUMNS))
    rows = cur.agg(F.count(F.lit(1)).alias("rows"))
    long = cur.unpivot([], list(DOMINANT_COLUMNS), "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per_col = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"),
                                                F.sum("cnt").alias("non_null"))
    top = top_k_per_group(counts, ["column_name"], [F.desc("cnt"), F.asc("value")], 1)
    out = (top.join(per_col, "column_name").crossJoin(F.broadcast(rows))
           .where(F.col("distinct_values") <= F.greatest(F.lit(50.0), F.col("rows") / 2)))
    return out.select("column_name", F.col("value").alias("top_value"), F.col("cnt").alias("top_count"),
                      share_pct(F.col("cnt"), F.col("non_null")).alias("share_pct"), "distinct_values")


DOMINANT_CATEGORIES_SQL = with_current("""
, l AS (SELECT 'category' AS column_name, category AS value FROM cur UNION ALL SELECT 'region', region FROM cur
        UNION ALL SELECT 'channel', channel FROM cur UNION ALL SELECT 'payment_method', payment_method FROM cur
        UNION ALL SELECT 'status', status FROM cur),
c AS (SELECT column_name, value, count(*) AS cnt FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
p AS (SELECT column_name, count(*) AS distinct_values, sum(cnt) AS non_null FROM c GROUP BY 1),
n AS (SELECT count(*) AS rows FROM cur),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) = 1)
SELECT t.column_name, t.value AS top_value, t.cnt AS top_count, 100.0 * t.cnt / p.non_null AS share_pct,
       p.distinct_values
FROM t JOIN p USING (column_name), n WHERE p.distinct_values <= greatest(50.0, n.rows / 2.0)""")


ID_COLUMNS = ("txn_id", "order_id")
DATE_COLUMNS = ("trans_ts", "ingested_at")
NUMERIC_COLUMNS = ("quantity", "unit_price", "discount", "revenue", "cost", "profit", "txn_id", "order_id")
ID_LIKE_TEXT = ("customer_id",)
CHART_REQUESTS = (("trans_ts", "revenue"), ("category", "revenue"), ("channel", "customer_id"), ("region", "status"),
                  ("txn_id", "revenue"))


def chart_series(cur: DataFrame, x: str, y: str) -> DataFrame:
    """Aggregated series of one chart request over current rows: (x_col, y_col, label, value).

    y numeric → sum; y id-like text → distinct non-null count; other y → row count. A date x is labelled
    by month when more than 30 distinct days exist, else by day, all labels ascending; a categorical x
    (trimmed, lower-cased, nulls left out) keeps its 15 largest labels. Id columns as x give no rows.
    """
    schema = "x_col string, y_col string, label string, value double"
    if x in ID_COLUMNS:
        return cur.sparkSession.createDataFrame([], schema)
    if y in NUMERIC_COLUMNS:
        value = F.sum(F.col(y)).cast("double")
    elif y in ID_LIKE_TEXT:
        value = F.count_distinct(F.col(y)).cast("double")
    else:
        value = F.count(F.lit(1)).cast("double")
    if x in DATE_COLUMNS:
        days = cur.agg(F.count_distinct(F.to_date(x)).alias("_days"))
        label = F.when(F.col("_days") > 30, F.date_format(x, "yyyy-MM")).otherwise(F.date_format(x, "yyyy-MM-dd"))
        rows = cur.crossJoin(F.broadcast(days)).where(F.col(x).isNotNull()).withColumn("label", label)
        g = rows.groupBy("label").agg(value.alias("value"))
    else:
        rows = cur.withColumn("label", norm_key(x)).where(F.col("label").isNotNull())
        g = rows.groupBy("label").agg(value.alias("value"))
        g = top_k(g, [F.desc_nulls_last("value"), F.asc("label")], 15).drop("rank")
    return g.select(F.lit(x).alias("x_col"), F.lit(y).alias("y_col"), "label", "value")


def custom_chart_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer user-built chart requests (x axis, y measure) with their aggregated series."""
    cols = sorted({c for r in CHART_REQUESTS for c in r})
    cur = current_transactions(spark, base_dir, cols)
    out = None
    for x, y in CHART_REQUESTS:
        part = chart_series(cur, x, y)
        out = part if out is None else out.unionByName(part)
    return out


CUSTOM_CHART_QUERY_SQL = with_current("""
, d AS (SELECT count(DISTINCT CAST(trans_ts AS DATE)) AS days FROM cur)
SELECT 'trans_ts' AS x_col, 'revenue' AS y_col,
       CASE WHEN (SELECT days FROM d) > 30 THEN strftime(trans_ts, '%Y-%m') ELSE strftime(trans_ts, '%Y-%m-%d') END AS label,
       CAST(sum(revenue) AS DOUBLE) AS value
FROM cur GROUP BY 3
UNION ALL
SELECT * FROM (SELECT 'category', 'revenue', lower(trim(category)) AS label, CAST(sum(revenue) AS DOUBLE) AS value FROM cur
               WHERE category IS NOT NULL GROUP BY 3 ORDER BY value DESC NULLS LAST, label LIMIT 15)
UNION ALL
SELECT * FROM (SELECT 'channel', 'customer_id', lower(trim(channel)) AS label, CAST(count(DISTINCT customer_id) AS DOUBLE) AS value
               FROM cur WHERE channel IS NOT NULL GROUP BY 3 ORDER BY value DESC NULLS LAST, label LIMIT 15)
UNION ALL
SELECT * FROM (SELECT 'region', 'status', lower(trim(region)) AS label, CAST(count(*) AS DOUBLE) AS value
               FROM cur WHERE region IS NOT NULL GROUP BY 3 ORDER BY value DESC NULLS LAST, label LIMIT 15)""")
