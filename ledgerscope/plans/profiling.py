"""Profiling jobs over the stored transactions table (every stored row counts): column profile, numeric
statistics, semantic types, key detection, roles, frequent values, completeness and cheap estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import profile as pf
from ledgerscope.sources.tables import read_table
from ledgerscope.sources.transactions import ALL_COLUMNS, current_transactions, norm_key

STRING_COLUMNS = ("customer_id", "region", "country", "category", "product", "channel", "payment_method",
                  "status", "notes")
DOUBLE_COLUMNS = ("unit_price", "discount", "revenue", "cost", "profit")


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transactions")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and distinct counts and percentages of every column."""
    return pf.column_profile(_stored(spark, base_dir))


def _val(c: str) -> str:
    return f"CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END" if c in DOUBLE_COLUMNS else c


COLUMN_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, count(*) AS rows, "
    f"count(*) - count({_val(c)}) AS missing, 100.0 * (count(*) - count({_val(c)})) / count(*) AS missing_pct, "
    f"count(DISTINCT {_val(c)}) AS distinct, 100.0 * count(DISTINCT {_val(c)}) / count(*) AS distinct_pct "
    f"FROM transactions" for i, c in enumerate(ALL_COLUMNS)) + ")"

NUMERIC_STAT_COLUMNS = ("txn_id", "order_id", "quantity", "unit_price", "discount", "revenue", "cost", "profit")


def numeric_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments, extremes and quartiles of every numeric column."""
    return pf.numeric_stats(_stored(spark, base_dir), NUMERIC_STAT_COLUMNS)


NUMERIC_COLUMN_STATS_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std, "
    f"min(v) AS min, max(v) AS max, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75, "
    f"CASE WHEN count(v) >= 3 AND stddev_samp(v) > 0 THEN skewness(v) END AS skew, "
    f"CASE WHEN count(v) >= 4 AND stddev_samp(v) > 0 THEN kurtosis(v) END AS kurtosis "
    f"FROM (SELECT CAST({_val(c)} AS DOUBLE) AS v FROM transactions)" for c in NUMERIC_STAT_COLUMNS) + ")"


def semantic_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Semantic type of every column from its storage type and values."""
    return pf.semantic_types(_stored(spark, base_dir))


def detect_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that identify rows in transactions, accounts and campaign_daily."""
    out = None
    for t in ("transactions", "accounts", "campaign_daily"):
        part = pf.primary_key_flags(read_table(spark, base_dir, t), t)
        out = part if out is None else out.unionByName(part)
    return out


def categorical_top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent values of each categorical column with counts and shares."""
    cols = ("region", "country", "category", "channel", "payment_method", "status")
    return pf.top_values(_stored(spark, base_dir), cols, 10)


CATEGORICAL_TOP_VALUES_SQL = """
WITH l AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM transactions"
    for c in ("region", "country", "category", "channel", "payment_method", "status")) + """),
c AS (SELECT column_name, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
d AS (SELECT column_name, count(*) AS distinct_values FROM c GROUP BY 1)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank,
       value, count, 100.0 * count / (SELECT count(*) FROM transactions) AS pct, distinct_values,
       row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) = 1 AS is_mode
FROM c JOIN d USING (column_name) QUALIFY rank <= 10"""


def audit_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete rows, missing cells and columns with gaps of the stored table."""
    return pf.completeness_audit(_stored(spark, base_dir))


_NULL_FLAGS = " + ".join(f"CASE WHEN {_val(c)} IS NULL THEN 1 ELSE 0 END" for c in ALL_COLUMNS)
AUDIT_COMPLETENESS_SQL = f"""
WITH m AS (SELECT {_NULL_FLAGS} AS miss, {", ".join(f"CASE WHEN {_val(c)} IS NULL THEN 1 ELSE 0 END AS m_{c}" for c in ALL_COLUMNS)}
           FROM transactions)
SELECT count(*) AS rows, CAST(19 AS INTEGER) AS columns, count(*) FILTER (WHERE miss = 0) AS complete_rows,
       CAST(sum(miss) AS BIGINT) AS missing_cells, 100.0 * sum(miss) / (count(*) * 19) AS missing_cell_pct,
       CAST({" + ".join(f"(CASE WHEN sum(m_{c}) > 0 THEN 1 ELSE 0 END)" for c in ALL_COLUMNS)} AS INTEGER) AS columns_with_missing
FROM m"""


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheap distinct-count estimates (HyperLogLog, exact for small cardinalities) and exact missing counts."""
    return pf.approx_distinct_profile(_stored(spark, base_dir))


def approx_revenue_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Revenue percentiles per category from mergeable quantile sketches (rank error ≈ 1/accuracy)."""
    cur = current_transactions(spark, base_dir, ["category", "revenue"])
    rows = cur.select(norm_key("category").alias("category"), "revenue").where(F.col("revenue").isNotNull())
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    g = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile_approx("revenue", probs, accuracy).alias("q"))
    return g.select("category", "n", *[F.col("q")[i].alias(n) for i, n in
                                       enumerate(("p05", "p25", "p50", "p75", "p95"))])


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analytic role of every column (id, metric, dimension, date, target, text) and whether it is
    picked as an analytic measure or a business dimension."""
    return pf.column_roles(_stored(spark, base_dir))


# Columns of the tables whose keys are detected, with whether they are numeric or text.
KEY_CANDIDATES = {
    "transactions": (("txn_id", True), ("order_id", True), ("customer_id", True), ("trans_ts", False),
                     ("ingested_at", False), ("region", True), ("country", True), ("category", True),
                     ("product", True), ("channel", True), ("quantity", True), ("unit_price", True),
                     ("discount", True), ("revenue", True), ("cost", True), ("profit", True),
                     ("payment_method", True), ("status", True), ("notes", True)),
    "accounts": (("customer_id", True), ("account_name", True), ("segment", True), ("region", True),
                 ("country", True), ("signup_date", False), ("email", True), ("is_active", False)),
    "campaign_daily": (("campaign_id", True), ("campaign_name", True), ("channel", True), ("day", False),
                       ("spend", True), ("impressions", True), ("clicks", True), ("conversions", True),
                       ("attributed_revenue", True)),
}


def _key_sql(t: str, c: str, typed: bool) -> str:
    v = f"CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END" if c in (
        "unit_price", "discount", "revenue", "cost", "profit", "spend", "attributed_revenue") else c
    keyish = bool(set(pf.name_tokens(c)) & set(pf.KEY_TOKENS))
    pct = f"100.0 * count(DISTINCT {v}) / count(*)"
    flag = " OR ".join(([f"coalesce({pct} > 90, false)"] if keyish else [])
                       + ([f"(count(DISTINCT {v}) = count(*) AND count(*) > 0)"] if typed else [])) or "false"
    return f"SELECT '{t}' AS table_name, '{c}' AS column_name, {pct} AS distinct_pct, ({flag}) AS is_primary_key FROM {t}"


DETECT_PRIMARY_KEYS_SQL = " UNION ALL ".join(_key_sql(t, c, typed) for t, cols in KEY_CANDIDATES.items() for c, typed in cols)

_TIMESTAMP_COLUMNS = ("trans_ts", "ingested_at")


def _semantic_sql(i: int, c: str) -> str:
    v = _val(c)
    if c in _TIMESTAMP_COLUMNS:
        kind, avg_len = "'datetime'", "CAST(NULL AS DOUBLE)"
    elif c in NUMERIC_STAT_COLUMNS:
        kind = (f"CASE WHEN count(*) FILTER (WHERE {v} < 1900 OR {v} > 2100) = 0 THEN 'datetime' ELSE 'numeric' END")
        avg_len = "CAST(NULL AS DOUBLE)"
    else:
        limit = 0.5 if set(pf.name_tokens(c)) & set(pf.DATE_NAME_TOKENS) else 0.8
        parsed = f"try_strptime(trim({c}), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%d %b %Y'])"
        kind = (f"CASE WHEN count({parsed}) / count({c}) > {limit} THEN 'datetime' "
                f"WHEN avg(length({c})) > 100 THEN 'text' ELSE 'categorical' END")
        avg_len = f"avg(length({c}))"
    return (f"SELECT '{c}' AS column_name, CASE WHEN count({v}) = 0 THEN 'unknown' ELSE {kind} END AS semantic_type, "
            f"{avg_len} AS avg_length FROM transactions")


SEMANTIC_COLUMN_TYPES_SQL = " UNION ALL ".join(_semantic_sql(i, c) for i, c in enumerate(ALL_COLUMNS))
