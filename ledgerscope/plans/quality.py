"""Data-quality jobs: scorecard, issue list, duplicates, casing, negative values, timeliness and
per-column completeness, over tables as stored (every row counts)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from ledgerscope.operators import quality as q
from ledgerscope.operators.profile import value_or_null
from ledgerscope.operators.ranks import whole_days
from ledgerscope.sources.tables import read_table
from ledgerscope.sources.transactions import ALL_COLUMNS

AS_OF = dt.datetime(2025, 6, 30)


def quality_scorecard(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Five quality dimensions of the transactions table, the weighted overall score and its grade."""
    return q.scorecard(read_table(spark, base_dir, "transactions"), as_of)


def quality_issues(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Quality issues of the transactions table, most severe first, at most twenty."""
    return q.issues(read_table(spark, base_dir, "transactions"), as_of)


def per_column_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness score and severity band of every transactions column."""
    return q.per_column_scores(read_table(spark, base_dir, "transactions"))


def _nn(c: str) -> str:
    return f"CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END" if c in ("unit_price", "discount", "revenue", "cost", "profit") else c


PER_COLUMN_QUALITY_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, 100.0 * (1 - (count(*) - count({_nn(c)})) / count(*)) AS score, "
    f"CASE WHEN (count(*) - count({_nn(c)})) / count(*) > 0.5 THEN 'critical' "
    f"WHEN (count(*) - count({_nn(c)})) / count(*) > 0.1 THEN 'warning' ELSE 'ok' END AS band FROM transactions"
    for c in ALL_COLUMNS) + ")"


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of transactions that occur more than once with identical values in every column."""
    tx = read_table(spark, base_dir, "transactions")
    g = tx.groupBy(*tx.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return g.select("txn_id", "ingested_at", "copies")


DUPLICATE_ROWS_SQL = f"""
SELECT txn_id, ingested_at, count(*) AS copies FROM transactions
GROUP BY {", ".join(ALL_COLUMNS)} HAVING count(*) >= 2"""

CASING_TABLES = ("transactions", "accounts", "campaign_daily")


def casing_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of text columns that differ only by case or surrounding spaces, with a per-column score."""
    long = None
    for t in CASING_TABLES:
        df = read_table(spark, base_dir, t)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        part = (df.select(*cols).unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
                .select(F.lit(t).alias("table_name"), "column_name", "value"))
        long = part if long is None else long.unionByName(part)
    raw = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    raw = raw.withColumn("normal_value", F.lower(F.trim("value"))).withColumn("lower_value", F.lower("value"))
    score = raw.groupBy("table_name", "column_name").agg(
        (100.0 * F.least(F.lit(1.0), F.count_distinct("lower_value") / F.count(F.lit(1)))).alias("casing_score"))
    groups = (raw.groupBy("table_name", "column_name", "normal_value")
              .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
              .where(F.col("variants") >= 2))
    return groups.join(score, ["table_name", "column_name"]).select(
        "table_name", "column_name", "normal_value", "variants", "rows", "casing_score")


def negative_value_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative values in numeric columns whose names say they cannot be negative."""
    out = None
    for t in ("transactions", "campaign_daily"):
        df = read_table(spark, base_dir, t)
        cols = [f.name for f in df.schema.fields if q.checks_validity(f.name, f.dataType)]
        if not cols:
            continue
        wide = df.agg(*[F.count(value_or_null(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)],
                      *[F.count_if(value_or_null(df, c) < 0).alias(f"_g{i}") for i, c in enumerate(cols)])
        rows = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(f"_n{i}").alias("non_null"), F.col(f"_g{i}").alias("negatives"))
                         for i, c in enumerate(cols)])
        part = wide.select(F.explode(rows).alias("p")).select("p.*")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("validity", F.when(F.col("non_null") > 0,
                                             100.0 * (1 - F.col("negatives") / F.col("non_null"))).otherwise(100.0))


NEGATIVE_VALUE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT 'transactions' AS table_name, '{c}' AS column_name, count({_nn(c)}) AS non_null, "
    f"count(*) FILTER (WHERE {_nn(c)} < 0) AS negatives, "
    f"CASE WHEN count({_nn(c)}) > 0 THEN 100.0 * (1 - count(*) FILTER (WHERE {_nn(c)} < 0) / count({_nn(c)})) ELSE 100.0 END AS validity "
    f"FROM transactions" for c in ("quantity", "unit_price", "cost"))

TIMELINESS_TABLES = ("transactions", "accounts", "campaign_daily", "upload_files", "chat_logs")


def timeliness_check(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Freshness of the first three date or timestamp columns of each table against ``as_of``."""
    out = None
    for t in TIMELINESS_TABLES:
        df = read_table(spark, base_dir, t)
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))][:3]
        if not cols:
            continue
        wide = df.agg(*[F.max(F.col(c).cast("timestamp_ntz")).alias(f"_m{i}") for i, c in enumerate(cols)])
        rows = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(f"_m{i}").alias("newest")) for i, c in enumerate(cols)])
        part = wide.select(F.explode(rows).alias("p")).select("p.*")
        out = part if out is None else out.unionByName(part)
    age = whole_days(F.col("newest"), F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    return (out.where(F.col("newest").isNotNull()).withColumn("age_days", age)
            .withColumn("score", F.when(F.col("age_days") > 365, 50.0).when(F.col("age_days") > 90, 75.0)
                        .otherwise(100.0)))


def _tl(t: str, c: str) -> str:
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(max({c}) AS TIMESTAMP) AS newest FROM {t}")


TIMELINESS_CHECK_SQL = """
WITH m AS (""" + " UNION ALL ".join(_tl(t, c) for t, c in (
    ("transactions", "trans_ts"), ("transactions", "ingested_at"), ("accounts", "signup_date"),
    ("campaign_daily", "day"), ("upload_files", "uploaded_at"), ("chat_logs", "created_at"))) + """)
SELECT table_name, column_name, newest,
       CAST(floor(date_diff('microsecond', newest, TIMESTAMP '2025-06-30 00:00:00') / 86400000000.0) AS BIGINT) AS age_days,
       CASE WHEN floor(date_diff('microsecond', newest, TIMESTAMP '2025-06-30 00:00:00') / 86400000000.0) > 365 THEN 50.0
            WHEN floor(date_diff('microsecond', newest, TIMESTAMP '2025-06-30 00:00:00') / 86400000000.0) > 90 THEN 75.0
            ELSE 100.0 END AS score
FROM m WHERE newest IS NOT NULL"""


# String columns of the tables whose casing is checked.
STRING_COLUMNS = {
    "transactions": ("customer_id", "region", "country", "category", "product", "channel", "payment_method",
                     "status", "notes"),
    "accounts": ("customer_id", "account_name", "segment", "region", "country", "email"),
    "campaign_daily": ("campaign_name", "channel"),
}

CASING_CONSISTENCY_SQL = """
WITH l AS (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t}"
    for t, cols in STRING_COLUMNS.items() for c in cols) + """),
raw AS (SELECT table_name, column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL),
sc AS (SELECT table_name, column_name, 100.0 * least(1.0, count(DISTINCT lower(value)) / count(*)) AS casing_score
       FROM raw GROUP BY ALL),
g AS (SELECT table_name, column_name, lower(trim(value)) AS normal_value, count(*) AS variants,
             CAST(sum(n) AS BIGINT) AS rows FROM raw GROUP BY ALL HAVING count(*) >= 2)
SELECT table_name, column_name, normal_value, variants, rows, casing_score FROM g JOIN sc USING (table_name, column_name)"""

_NUMERIC_TX = ("txn_id", "order_id", "quantity", "unit_price", "discount", "revenue", "cost", "profit")
_VALIDITY_TX = ("quantity", "unit_price", "cost")
_TS_TX = ("trans_ts", "ingested_at")


def _consistency_sql(c: str) -> str:
    v = _nn(c)
    if c in _NUMERIC_TX:
        return (f"CASE WHEN count({v}) = 0 THEN 100.0 WHEN coalesce(stddev_samp({v}), 0) = 0 THEN 100.0 "
                f"ELSE 100.0 * (1 - count(*) FILTER (WHERE abs({v} - (SELECT avg({v}) FROM transactions)) / "
                f"(SELECT stddev_samp({v}) FROM transactions) > 5) / count({v})) END")
    return (f"CASE WHEN count({v}) = 0 THEN 100.0 ELSE 100.0 * least(1.0, count(DISTINCT lower(CAST({v} AS VARCHAR))) "
            f"/ count(DISTINCT {v})) END")


def _validity_sql(c: str) -> str:
    v = _nn(c)
    if c in _VALIDITY_TX:
        return f"CASE WHEN count({v}) > 0 THEN 100.0 * (1 - count(*) FILTER (WHERE {v} < 0) / count({v})) ELSE 100.0 END"
    return "100.0"


QUALITY_SCORECARD_SQL = """
WITH p AS (SELECT """ + ",\n".join(
    f"(count(*) - count({_nn(c)})) / count(*) AS ns_{c}, {_consistency_sql(c)} AS cs_{c}, {_validity_sql(c)} AS vs_{c}"
    for c in ALL_COLUMNS) + """ FROM transactions),
d AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS dn FROM transactions),
t AS (SELECT max(floor(date_diff('microsecond', m, TIMESTAMP '2025-06-30 00:00:00') / 86400000000.0)) AS age
      FROM (""" + " UNION ALL ".join(f"SELECT max({c}) AS m FROM transactions" for c in _TS_TX) + """)),
s AS (SELECT 100.0 * (1 - (""" + " + ".join(f"ns_{c}" for c in ALL_COLUMNS) + f""") / {len(ALL_COLUMNS)}) AS completeness,
             CASE WHEN n > 0 THEN 100.0 * (1 - (n - dn) / n) ELSE 100.0 END AS uniqueness,
             (""" + " + ".join(f"cs_{c}" for c in ALL_COLUMNS) + f""") / {len(ALL_COLUMNS)} AS consistency,
             (""" + " + ".join(f"vs_{c}" for c in ALL_COLUMNS) + f""") / {len(ALL_COLUMNS)} AS validity,
             CASE WHEN age > 365 THEN 50.0 WHEN age > 90 THEN 75.0 ELSE 100.0 END AS timeliness
      FROM p, d, t)
SELECT *, 0.30 * completeness + 0.20 * uniqueness + 0.20 * consistency + 0.20 * validity + 0.10 * timeliness AS overall,
       CASE WHEN 0.30 * completeness + 0.20 * uniqueness + 0.20 * consistency + 0.20 * validity + 0.10 * timeliness >= 90 THEN 'A'
            WHEN 0.30 * completeness + 0.20 * uniqueness + 0.20 * consistency + 0.20 * validity + 0.10 * timeliness >= 80 THEN 'B'
            WHEN 0.30 * completeness + 0.20 * uniqueness + 0.20 * consistency + 0.20 * validity + 0.10 * timeliness >= 70 THEN 'C'
            WHEN 0.30 * completeness + 0.20 * uniqueness + 0.20 * consistency + 0.20 * validity + 0.10 * timeliness >= 60 THEN 'D'
            ELSE 'F' END AS grade
FROM s"""



def _issue_rows_sql() -> str:
    parts = []
    for pos, c in enumerate(ALL_COLUMNS, start=1):
        v = _nn(c)
        parts.append(f"SELECT CASE WHEN (count(*) - count({v})) / count(*) > 0.5 THEN 'critical' ELSE 'warning' END AS severity, "
                     f"'completeness' AS category, '{c}' AS column_name, count(*) - count({v}) AS affected_rows, {pos} AS position "
                     f"FROM transactions HAVING (count(*) - count({v})) / count(*) > 0.1")
        if c not in _NUMERIC_TX:
            parts.append(f"SELECT 'info', 'consistency', '{c}', count(DISTINCT {v}) - count(DISTINCT lower(CAST({v} AS VARCHAR))), {pos} "
                         f"FROM transactions HAVING count(DISTINCT {v}) > 0 AND "
                         f"100.0 * least(1.0, count(DISTINCT lower(CAST({v} AS VARCHAR))) / count(DISTINCT {v})) < 80")
        if c in _VALIDITY_TX:
            parts.append(f"SELECT 'warning', 'validity', '{c}', count(*) FILTER (WHERE {v} < 0), {pos} FROM transactions "
                         f"HAVING count(*) FILTER (WHERE {v} < 0) > 0")
        if c in _TS_TX:
            parts.append(f"SELECT 'info', 'timeliness', '{c}', 0, {pos} FROM transactions HAVING "
                         f"floor(date_diff('microsecond', max({c}), TIMESTAMP '2025-06-30 00:00:00') / 86400000000.0) > 365")
    parts.append("SELECT CASE WHEN (n - dn) / n > 0.1 THEN 'critical' ELSE 'warning' END, 'uniqueness', NULL, n - dn, 0 "
                 "FROM (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS dn FROM transactions) "
                 "WHERE n > 0 AND (n - dn) / n > 0.01")
    return " UNION ALL ".join(parts)


QUALITY_ISSUES_SQL = """
WITH i AS (""" + _issue_rows_sql() + """)
SELECT CAST(row_number() OVER (ORDER BY list_position(['critical', 'warning', 'info'], severity),
                                        list_position(['completeness', 'uniqueness', 'consistency', 'validity', 'timeliness'], category),
                                        position) AS INTEGER) AS rank,
       severity, category, column_name, CAST(affected_rows AS BIGINT) AS affected_rows
FROM i QUALIFY rank <= 20"""
