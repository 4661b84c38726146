"""KPI jobs: the standard sales KPI set with half-over-half trends, compact labels of amounts, and the KPI boards of
business tables and uploaded datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType

from ledgerscope.functions.formatting import compact_currency, compact_number, percent_label
from ledgerscope.operators.kpi_boards import assign_boards
from ledgerscope.operators.ranks import materialize
from ledgerscope.plans.drivers import growth_by_measure
from ledgerscope.plans.sql_common import with_current
from ledgerscope.plans.uploads import tag_currency, tag_domains, typed_upload_cells
from ledgerscope.sources.tables import read_table
from ledgerscope.sources.transactions import current_transactions

KPI_MEASURES = ("quantity", "revenue", "cost", "profit", "discount")
KPI_UNIQUE = ("customer_id", "category", "region")


def sales_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and averages of the measures, distinct counts of the dimensions and the record count,
    with the half-over-half trend of each measure (n ≥ 10 non-null rows)."""
    cur = materialize(current_transactions(spark, base_dir, ["txn_id", "trans_ts", *KPI_MEASURES, *KPI_UNIQUE]))
    wide = cur.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.sum(m).cast("double").alias(f"_sum_{m}") for m in KPI_MEASURES],
                   *[F.avg(m).alias(f"_avg_{m}") for m in KPI_MEASURES],
                   *[F.count_distinct(c).alias(f"_u_{c}") for c in KPI_UNIQUE])
    items = []
    for m in KPI_MEASURES:
        items.append(F.struct(F.lit(f"Total {m}").alias("kpi_name"), F.lit(m).alias("column_name"),
                              F.lit("sum").alias("agg"), F.col(f"_sum_{m}").alias("value")))
        items.append(F.struct(F.lit(f"Avg {m}").alias("kpi_name"), F.lit(m).alias("column_name"),
                              F.lit("mean").alias("agg"), F.col(f"_avg_{m}").alias("value")))
    for c in KPI_UNIQUE:
        items.append(F.struct(F.lit(f"Unique {c}").alias("kpi_name"), F.lit(c).alias("column_name"),
                              F.lit("nunique").alias("agg"), F.col(f"_u_{c}").cast("double").alias("value")))
    items.append(F.struct(F.lit("Records").alias("kpi_name"), F.lit(None).cast("string").alias("column_name"),
                          F.lit("count").alias("agg"), F.col("_rows").cast("double").alias("value")))
    long = wide.select(F.explode(F.array(*items)).alias("p")).select("p.*")
    g = growth_by_measure(cur, KPI_MEASURES)
    ok = (F.col("n") >= 10) & (F.col("first_mean") != 0)
    tv = F.when(ok, 100.0 * (F.col("second_mean") - F.col("first_mean")) / F.abs("first_mean"))
    trend = g.select(F.col("measure").alias("column_name"), tv.alias("trend_value"))
    j = long.join(F.broadcast(trend), "column_name", "left")
    with_trend = F.col("agg").isin("sum", "mean")
    value = F.when(with_trend, F.col("trend_value"))
    return j.select("kpi_name", "column_name", "agg", "value",
                    F.when(value > 2, "up").when(value < -2, "down").when(value.isNotNull(), "flat").alias("trend"),
                    value.alias("trend_value"))


def compact_amount_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue as compact dollar, rupee and plain labels, and the discount as a percent label."""
    cur = current_transactions(spark, base_dir, ["txn_id", "revenue", "discount"]).where(F.col("revenue").isNotNull())
    v = F.col("revenue")
    return cur.select("txn_id", compact_currency(v, "USD").alias("usd"), compact_currency(v, "INR").alias("inr"),
                      compact_number(v).alias("compact"), percent_label(F.col("discount")).alias("pct"))


def _boards_of_table(df: DataFrame, name: str) -> DataFrame:
    """The boards of one typed table, all values from a single aggregate over its rows."""
    kind = lambda f: "numeric" if isinstance(f.dataType, NumericType) else "datetime" if isinstance(f.dataType, DatetimeType) else "text"
    columns = df.sparkSession.createDataFrame([(name, i, f.name, kind(f)) for i, f in enumerate(df.schema.fields, 1)],
                                              "dataset_id string, position int, column_name string, kind string")
    no_cells = columns.select("dataset_id", F.lit("").alias("raw_value")).limit(0)
    domains = tag_domains(columns.select("dataset_id").distinct(), columns, no_cells)
    # At most twelve indicators for each of a few boards.
    boards = assign_boards(columns, domains).orderBy("board", "priority").collect()
    values = {"sum": F.sum, "mean": F.avg, "nunique": F.count_distinct, "count": F.count}
    asked = {(k.agg, k.column_name): values[k.agg](F.col(k.column_name) if k.column_name else F.lit(1)).cast("double") for k in boards}
    wide = df.agg(*(value.alias(f"_{i}") for i, value in enumerate(asked.values())))
    at = {key: F.col(f"_{i}") for i, key in enumerate(asked)}
    rows = F.array(*(F.struct(*(F.lit(v).cast("string").alias(c) for c, v in (
        ("table_name", name), ("catalogue", k.board), ("kpi_name", k.kpi_name), ("column_name", k.column_name), ("agg", k.agg), ("unit", k.unit))),
        at[k.agg, k.column_name].alias("value")) for k in boards))
    return wide.select(F.explode(rows).alias("k")).select("k.*")


def kpi_catalogue_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The KPI boards of transactions (current rows) and of campaign_daily (re-sent rows once): that of the table's
    domain, and one for each goal. Indicators that don't suit a table, such as the ad spend of a sales table, are absent."""
    from ledgerscope.plans.marketing import campaigns

    return _boards_of_table(current_transactions(spark, base_dir), "transactions").unionByName(
        _boards_of_table(campaigns(spark, base_dir), "campaign_daily"))


def upload_kpi_boards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The KPI boards of every upload: one for its business domain and one for each goal, in order of priority.

    ``value`` is computed over all records, ``trend_pct`` is the change of the column's mean from the first to the second half of
    the file's lines, and ``label`` writes the value in the dataset's currency or as a share or count."""
    cells = typed_upload_cells(spark, base_dir)
    files = read_table(spark, base_dir, "upload_files").select("dataset_id")
    columns = cells.select("dataset_id", "position", "column_name", "kind").distinct()
    present = cells.where(F.col("raw_value").isNotNull())
    boards = assign_boards(columns, tag_domains(files, columns, present))
    middle = cells.groupBy("dataset_id").agg(F.count_distinct("line_no").cast("double").alias("records"), ((F.min("line_no") + F.max("line_no")) / 2).alias("middle"))
    early = F.col("line_no") <= F.col("middle")
    figures = (cells.join(middle.drop("records"), "dataset_id").groupBy("dataset_id", "position").agg(
        F.sum("num_value").alias("sum"), F.avg("num_value").alias("mean"), F.count_distinct("raw_value").cast("double").alias("nunique"),
        F.avg(F.when(early, F.col("num_value"))).alias("_early"), F.avg(F.when(~early, F.col("num_value"))).alias("_late")))
    trend = F.when(F.col("agg") != "nunique", F.try_divide(100 * (F.col("_late") - F.col("_early")), F.abs("_early")))
    value = F.when(F.col("agg") == "sum", F.col("sum")).when(F.col("agg") == "mean", F.col("mean")).when(
        F.col("agg") == "nunique", F.col("nunique")).otherwise(F.coalesce("records", F.lit(0.0)))
    label = (F.when(F.col("unit") == "percent", percent_label(F.col("value")))
             .when((F.col("unit") == "currency") & (F.col("currency") == "INR"), compact_currency(F.col("value"), "INR"))
             .when(F.col("unit") == "currency", compact_currency(F.col("value"))).otherwise(compact_number(F.col("value"))))
    return (boards.join(figures, ["dataset_id", "position"], "left").join(middle, "dataset_id", "left")
            .join(tag_currency(files, columns, present).select("dataset_id", "currency"), "dataset_id")
            .withColumn("value", value).select("dataset_id", "board", "priority", "kpi_name", "column_name", "agg", "unit", "value",
                                               trend.alias("trend_pct"), label.alias("label")))


SALES_KPIS_SQL = with_current("""
, l AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS m, trans_ts, txn_id, CAST({m} AS DOUBLE) AS v FROM cur WHERE {m} IS NOT NULL" for m in KPI_MEASURES) + """),
kk AS (SELECT m, v, row_number() OVER (PARTITION BY m ORDER BY trans_ts, txn_id) AS pos, count(*) OVER (PARTITION BY m) AS n FROM l),
tr AS (SELECT m, CASE WHEN max(n) >= 10 AND avg(v) FILTER (WHERE pos <= floor(n / 2)) <> 0 THEN
              100.0 * (avg(v) FILTER (WHERE pos > floor(n / 2)) - avg(v) FILTER (WHERE pos <= floor(n / 2)))
              / abs(avg(v) FILTER (WHERE pos <= floor(n / 2))) END AS tv FROM kk GROUP BY 1),
vals AS (""" + " UNION ALL ".join(
    [f"SELECT 'Total {m}' AS kpi_name, '{m}' AS column_name, 'sum' AS agg, CAST(sum({m}) AS DOUBLE) AS value FROM cur"
     for m in KPI_MEASURES]
    + [f"SELECT 'Avg {m}', '{m}', 'mean', avg({m}) FROM cur" for m in KPI_MEASURES]
    + [f"SELECT 'Unique {c}', '{c}', 'nunique', CAST(count(DISTINCT {c}) AS DOUBLE) FROM cur" for c in KPI_UNIQUE]
    + ["SELECT 'Records', NULL, 'count', CAST(count(*) AS DOUBLE) FROM cur"]) + """)
SELECT kpi_name, column_name, agg, value,
       CASE WHEN agg IN ('sum', 'mean') THEN CASE WHEN tv > 2 THEN 'up' WHEN tv < -2 THEN 'down' WHEN tv IS NOT NULL THEN 'flat' END END AS trend,
       CASE WHEN agg IN ('sum', 'mean') THEN tv END AS trend_value
FROM vals LEFT JOIN tr ON tr.m = vals.column_name""")


def _scaled_sql(steps) -> tuple[str, str]:
    num = "abs(revenue)"
    suffix = "''"
    for threshold, div, suf in reversed(steps):
        num = f"CASE WHEN abs(revenue) >= {threshold!r} THEN abs(revenue) / {div!r} ELSE {num} END"
        suffix = f"CASE WHEN abs(revenue) >= {threshold!r} THEN '{suf}' ELSE {suffix} END"
    return num, suffix


def _labels_sql() -> str:
    from ledgerscope.functions.formatting import INR_STEPS, USD_STEPS

    un, us = _scaled_sql(USD_STEPS)
    inn, ins = _scaled_sql(INR_STEPS)
    sign = "CASE WHEN revenue < 0 THEN '-' ELSE '' END"
    whole = "abs(revenue) < 1000 AND abs(revenue) = floor(abs(revenue))"
    pct = "CASE WHEN abs(coalesce(discount, 0.0)) <= 1 THEN coalesce(discount, 0.0) * 100.0 ELSE coalesce(discount, 0.0) END"
    return with_current(f"""
SELECT txn_id, {sign} || '$' || printf('%.2f', {un}) || {us} AS usd,
       {sign} || '₹' || printf('%.2f', {inn}) || {ins} AS inr,
       {sign} || CASE WHEN {whole} THEN CAST(CAST(abs(revenue) AS BIGINT) AS VARCHAR) ELSE printf('%.2f', {un}) END || {us} AS compact,
       printf('%.2f', {pct}) || '%' AS pct
FROM cur WHERE revenue IS NOT NULL""")


COMPACT_AMOUNT_LABELS_SQL = _labels_sql()
