"""Jobs over the time series inside uploaded datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.grouping import top_k_per_group
from ledgerscope.operators.period_forecasts import at_horizons, forecast_series, period_series
from ledgerscope.plans.uploads import INGEST_UPLOADED_FILES_SQL, typed_upload_cells
from ledgerscope.session import result_folder

HORIZONS = (7, 30, 90, 365)


def measures_over_time(cells: DataFrame) -> DataFrame:
    """Numeric cells with the time of their record: ``dataset_id``, ``position``, ``column_name``, ``time``, ``value``. The time is that of
    the dataset's first date-time column; datasets without one are left out."""
    first = cells.where("kind = 'datetime'").groupBy("dataset_id").agg(F.min("position").alias("position"))
    times = cells.join(first, ["dataset_id", "position"]).select("dataset_id", "line_no", F.col("ts_value").alias("time"))
    numbers = cells.where("kind = 'numeric' AND num_value IS NOT NULL")
    return numbers.join(times.where("time IS NOT NULL"), ["dataset_id", "line_no"]).select(
        "dataset_id", "position", "column_name", "time", F.col("num_value").alias("value"))


def upload_forecasts(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecasts of every measure of every upload 7, 30, 90 and 365 days ahead, at the series' own frequency.

    The forecasts of all periods up to 365 days ahead are written to ``output_dir``, by default a new shared folder."""
    keys = ["dataset_id", "position", "column_name"]
    output_dir = output_dir or result_folder(spark, "upload-forecasts")
    points = period_series(measures_over_time(typed_upload_cells(spark, base_dir)), keys, "time", "value")
    forecast_series(points, keys, max(HORIZONS)).write.mode("overwrite").parquet(output_dir)
    return at_horizons(spark.read.parquet(output_dir), HORIZONS).select(
        *keys, "horizon_days", "frequency", "periods", "steps", "end_day", "last_value", "model", "value", "lower", "upper")


#: A text column is an axis if no more than this share of its values are distinct; otherwise it names records.
MAX_DISTINCT_SHARE = 0.95
#: Calendar days from which on a date axis is drawn by month.
MAX_DAYS = 30
MAX_LABELS = 15


def chart_series(cells: DataFrame) -> DataFrame:
    """Every chart of every dataset in one pass: each measure, and the record count, along each date and category column.

    ``cells`` are typed cells. The cells of a record are brought together and paired there, so the pairs are summed up before
    they are shuffled, whatever the number of charts. Returns ``dataset_id``, ``x_position``, ``x_column``, ``y_position`` (0 for the record
    count), ``y_column``, ``label`` and ``value``. A category axis keeps the ``MAX_LABELS`` greatest values of each measure."""
    cells = cells.where(F.col("raw_value").isNotNull())
    shape = cells.groupBy("dataset_id", "position", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.when(F.col("kind") == "text", F.col("raw_value"))).alias("values"),
        F.count_distinct(F.to_date("ts_value")).alias("days"))
    axes = shape.where((F.col("kind") == "datetime") | ((F.col("kind") == "text") & (F.col("values") <= MAX_DISTINCT_SHARE * F.col("n"))))
    axes = axes.select("dataset_id", "position", F.lit(True).alias("is_axis"), (F.col("days") > MAX_DAYS).alias("by_month"))
    label = (F.when(F.col("kind") == "text", F.lower(F.trim("raw_value")))
             .when(F.col("by_month"), F.date_format("ts_value", "yyyy-MM")).otherwise(F.date_format("ts_value", "yyyy-MM-dd")))
    axis = F.when(F.col("is_axis"), F.struct("position", "column_name", "kind", label.alias("label")))
    measure = F.when(F.col("num_value").isNotNull(), F.struct("position", "column_name", "num_value"))
    records = cells.join(axes, ["dataset_id", "position"], "left").groupBy("dataset_id", "line_no").agg(
        F.collect_list(axis).alias("axes"), F.collect_list(measure).alias("measures"))
    one = F.array(F.struct(F.lit(0).alias("position"), F.lit(None).cast("string").alias("column_name"), F.lit(1.0).alias("num_value")))
    pairs = records.select("dataset_id", F.explode("axes").alias("x"), F.concat(one, "measures").alias("measures")).where(
        F.col("x.label").isNotNull()).select("dataset_id", "x", F.explode("measures").alias("y"))
    keys = ["dataset_id", "x_position", "y_position"]
    summed = pairs.groupBy("dataset_id", F.col("x.position").alias("x_position"), F.col("x.column_name").alias("x_column"), F.col("x.kind").alias("kind"),
                           F.col("y.position").alias("y_position"), F.col("y.column_name").alias("y_column"), F.col("x.label").alias("label")).agg(
        F.sum("y.num_value").alias("value"))
    kept = top_k_per_group(summed.where("kind = 'text'"), keys, [F.desc("value"), F.asc("label")], MAX_LABELS)
    columns = ["dataset_id", "x_position", "x_column", "y_position", "y_column", "label", "value"]
    return summed.where("kind = 'datetime'").select(*columns).unionByName(kept.select(*columns))


def upload_chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart data of every upload: each measure and the record count along each date and category column."""
    return chart_series(typed_upload_cells(spark, base_dir))


UPLOAD_CHART_SERIES_SQL = f"""
WITH cell AS MATERIALIZED (SELECT * FROM ({INGEST_UPLOADED_FILES_SQL}) WHERE raw_value IS NOT NULL),
shape AS (SELECT dataset_id, position, kind, count(*) AS n, count(DISTINCT raw_value) AS vals, count(DISTINCT CAST(ts_value AS DATE)) AS days
          FROM cell GROUP BY ALL),
x AS (SELECT c.dataset_id, line_no, position, column_name, kind,
             CASE WHEN kind = 'text' THEN lower(trim(raw_value)) ELSE left(strftime(ts_value, '%Y-%m-%d'), CASE WHEN days > {MAX_DAYS} THEN 7 ELSE 10 END) END AS label
      FROM cell c JOIN shape USING (dataset_id, position, kind) WHERE kind = 'datetime' OR (kind = 'text' AND vals <= {MAX_DISTINCT_SHARE} * n)),
y AS (SELECT dataset_id, line_no, position, column_name, num_value FROM cell WHERE num_value IS NOT NULL
      UNION ALL SELECT DISTINCT dataset_id, line_no, 0, NULL, 1.0 FROM cell),
s AS (SELECT dataset_id, x.position AS x_position, x.column_name AS x_column, y.position AS y_position, y.column_name AS y_column, label, kind,
             sum(num_value) AS value FROM x JOIN y USING (dataset_id, line_no) WHERE label IS NOT NULL GROUP BY ALL)
SELECT dataset_id, x_position, x_column, y_position, y_column, label, value FROM s
QUALIFY kind = 'datetime' OR row_number() OVER (PARTITION BY dataset_id, x_position, y_position ORDER BY value DESC, label) <= {MAX_LABELS}"""
