"""Many-series time-series helpers: daily series per key, least-squares fits, validation metrics and
future points, all grouped by series so that every series is one small group of daily points.

A series here is bounded by the calendar (one point per key and day), so windows partitioned by the
series key hold at most a few thousand points each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_series(df: DataFrame, key: Column, ts: str, value: str, how: str = "mean") -> DataFrame:
    """(series, day, y, i): per key and calendar day the mean (or sum) of non-null values; days with no
    value are absent; i = 0, 1, … in day order within the series."""
    rows = df.select(key.alias("series"), F.to_date(ts).alias("day"), F.col(value).alias("_v")).where(
        F.col("series").isNotNull() & F.col("_v").isNotNull())
    agg = F.avg("_v") if how == "mean" else F.sum("_v")
    s = rows.groupBy("series", "day").agg(agg.alias("y"))
    w = Window.partitionBy("series").orderBy("day")
    return s.withColumn("i", (F.row_number().over(w) - 1).cast("long"))


def fit_line(points: DataFrame, x: str = "i", y: str = "y", group: str = "series") -> DataFrame:
    """Least-squares line per group: n, slope, intercept (slope 0 when x has no spread)."""
    g = points.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
                                  F.var_pop(x).alias("_vx"), F.covar_pop(x, y).alias("_cxy"))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx")).otherwise(0.0)
    return g.select(group, "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def split_train_validation(series: DataFrame, share: float = 0.2, min_val: int = 2) -> DataFrame:
    """Add n, val = max(min_val, floor(share·n)) and is_val (the most recent val points)."""
    w = Window.partitionBy("series")
    s = series.withColumn("n", F.count(F.lit(1)).over(w))
    s = s.withColumn("val", F.greatest(F.lit(min_val), F.floor(F.col("n") * share)).cast("long"))
    return s.withColumn("is_val", F.col("i") >= F.col("n") - F.col("val"))


def error_metrics(pred: DataFrame, group_cols, actual: str = "y", predicted: str = "pred") -> DataFrame:
    """mae, rmse, mape (actual 0 read as 1e-5) and r2 = 1 − SSE/SST (null when SST is 0) per group."""
    e = F.col(actual) - F.col(predicted)
    denom = F.when(F.col(actual) == 0, F.lit(1e-5)).otherwise(F.abs(F.col(actual)))
    g = pred.groupBy(*group_cols).agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e) / denom * 100.0).alias("mape"),
        F.sum(e * e).alias("_sse"), (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"))
    return g.withColumn("r2", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))).drop("_sse", "_sst")
