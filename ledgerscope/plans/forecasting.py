"""Forecasting jobs over many series at once: one series per region of daily revenue.

Linear candidates are native aggregates grouped by series. Holt smoothing runs per series inside
``applyInPandas`` (a series is at most one point per day). Tree candidates are pyspark.ml models
trained across all series on lag features; their node tables are read back as data and each series is
rolled forward in Arrow batches, so no driver loop issues one Spark job per forecast step.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerscope.operators.ranks import materialize
from ledgerscope.operators.series import daily_series, error_metrics, fit_line, split_train_validation
from ledgerscope.plans.sql_common import with_current
from ledgerscope.session import ensure_checkpoint_dir, result_folder
from ledgerscope.sources.transactions import MEASURES, current_transactions, norm_key

HORIZON = 30
MODEL_ORDER = ("linear", "boosted", "forest", "holt")


def region_daily(spark: SparkSession, base_dir: str, how: str = "mean") -> DataFrame:
    cur = current_transactions(spark, base_dir, ["region", "trans_ts", "revenue"])
    return daily_series(cur, norm_key("region"), "trans_ts", "revenue", how)


def lag_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag-1..3 feature rows of daily revenue per region (sum per day, days with rows only)."""
    s = region_daily(spark, base_dir, "sum")
    w = Window.partitionBy("series").orderBy("i")
    out = s.select("series", "day", "i", *[F.lag("y", k).over(w).alias(f"lag{k}") for k in (1, 2, 3)],
                   F.col("y").alias("target"))
    return out.where(F.col("i") >= 3).select(F.col("series").alias("region"), "day", "i", "lag1", "lag2", "lag3", "target")


LAG_FEATURE_MATRIX_SQL = with_current("""
, s AS (SELECT lower(trim(region)) AS region, CAST(trans_ts AS DATE) AS day, sum(revenue) AS y
        FROM cur WHERE region IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2),
w AS (SELECT region, day, row_number() OVER (PARTITION BY region ORDER BY day) - 1 AS i, y,
             lag(y, 1) OVER (PARTITION BY region ORDER BY day) AS lag1, lag(y, 2) OVER (PARTITION BY region ORDER BY day) AS lag2,
             lag(y, 3) OVER (PARTITION BY region ORDER BY day) AS lag3 FROM s)
SELECT region, day, i, lag1, lag2, lag3, y AS target FROM w WHERE i >= 3""")


def series_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling frequency of each region series from the average gap between its days."""
    s = region_daily(spark, base_dir)
    g = s.groupBy("series").agg(F.count(F.lit(1)).alias("points"), F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    gap = F.when(F.col("points") >= 3, F.datediff("_hi", "_lo") / (F.col("points") - 1))
    freq = (F.when(gap.isNull(), "D").when(gap >= 360, "Y").when(gap >= 80, "Q").when(gap >= 28, "M")
            .when(gap >= 6, "W").otherwise("D"))
    return g.select(F.col("series").alias("region"), "points", gap.cast("double").alias("gap_days"), freq.alias("freq"))


SERIES_FREQUENCY_SQL = with_current("""
, s AS (SELECT lower(trim(region)) AS region, CAST(trans_ts AS DATE) AS day FROM cur
        WHERE region IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2),
g AS (SELECT region, count(*) AS points, min(day) AS lo, max(day) AS hi FROM s GROUP BY 1)
SELECT region, points, CASE WHEN points >= 3 THEN date_diff('day', lo, hi) / (points - 1) END AS gap_days,
       CASE WHEN points < 3 THEN 'D' WHEN date_diff('day', lo, hi) / (points - 1) >= 360 THEN 'Y'
            WHEN date_diff('day', lo, hi) / (points - 1) >= 80 THEN 'Q' WHEN date_diff('day', lo, hi) / (points - 1) >= 28 THEN 'M'
            WHEN date_diff('day', lo, hi) / (points - 1) >= 6 THEN 'W' ELSE 'D' END AS freq
FROM g""")


def forecastable_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures with enough rows, days and day-to-day variation to be forecast."""
    cur = current_transactions(spark, base_dir, ["trans_ts", *MEASURES])
    wide = cur.select(F.to_date("trans_ts").alias("day"), *[F.col(m).cast("double").alias(m) for m in MEASURES])
    long = wide.unpivot(["day"], list(MEASURES), "measure", "v").where(F.col("v").isNotNull())
    rows = long.groupBy("measure").agg(F.count(F.lit(1)).alias("rows"))
    daily = long.where(F.col("day").isNotNull()).groupBy("measure", "day").agg(F.avg("v").alias("dm"))
    d = daily.groupBy("measure").agg(F.count(F.lit(1)).alias("days"), F.stddev_samp("dm").alias("_s"), F.avg("dm").alias("_m"))
    j = rows.join(d, "measure", "left")
    cv = F.when(F.col("_m") != 0, F.col("_s") / F.abs("_m"))
    return j.select("measure", "rows", F.coalesce("days", F.lit(0)).alias("days"), cv.alias("cv"),
                    F.coalesce((F.col("rows") >= 10) & (F.col("days") >= 5) & (cv > 0.01), F.lit(False)).alias("forecastable"))


FORECASTABLE_COLUMNS_SQL = with_current("""
, l AS (""" + " UNION ALL ".join(f"SELECT '{m}' AS measure, CAST(trans_ts AS DATE) AS day, CAST({m} AS DOUBLE) AS v FROM cur WHERE {m} IS NOT NULL"
                                for m in MEASURES) + """),
r AS (SELECT measure, count(*) AS rows FROM l GROUP BY 1),
dm AS (SELECT measure, day, avg(v) AS m FROM l WHERE day IS NOT NULL GROUP BY 1, 2),
d AS (SELECT measure, count(*) AS days, stddev_samp(m) AS s, avg(m) AS mm FROM dm GROUP BY 1)
SELECT r.measure, rows, coalesce(days, 0) AS days, CASE WHEN mm <> 0 THEN s / abs(mm) END AS cv,
       coalesce(rows >= 10 AND days >= 5 AND CASE WHEN mm <> 0 THEN s / abs(mm) END > 0.01, false) AS forecastable
FROM r LEFT JOIN d USING (measure)""")


def _eligible(spark: SparkSession, base_dir: str, min_points: int = 8) -> DataFrame:
    """Daily series with enough points, kept once so that fits, splits and joins don't scan the rows again."""
    s = materialize(region_daily(spark, base_dir))
    n = s.groupBy("series").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_points)
    return materialize(s.join(n, "series").drop("_n"))


def linear_validation_table(series: DataFrame) -> DataFrame:
    s = split_train_validation(series)
    fit = fit_line(s.where(~F.col("is_val")))
    val = s.where("is_val").join(fit.drop("n"), "series").withColumn(
        "pred", F.col("intercept") + F.col("slope") * F.col("i"))
    m = error_metrics(val, ["series"])
    sizes = s.groupBy("series").agg(F.first("n").alias("n"), F.first("val").alias("val"))
    return sizes.join(fit.drop("n"), "series").join(m, "series")


def linear_forecast_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight-line forecast of each region's daily revenue validated on its most recent fifth."""
    t = linear_validation_table(_eligible(spark, base_dir))
    return t.select(F.col("series").alias("region"), "n", "val", "slope", "intercept", "mae", "rmse", "mape", "r2")


def _future(fit: DataFrame, last: DataFrame, sigma: DataFrame, horizon: int = HORIZON) -> DataFrame:
    j = fit.join(last, "series").join(sigma, "series")
    d = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("d")
    pts = j.select("series", "n", "slope", "intercept", "_last_day", "sigma", d)
    value = F.col("intercept") + F.col("slope") * (F.col("n") + F.col("d"))
    band = 1.96 * F.col("sigma") * F.sqrt(F.col("d"))
    return pts.select("series", F.col("d").cast("int").alias("d"), F.date_add("_last_day", F.col("d")).alias("day"),
                      value.alias("value"), (value - band).alias("lower"), (value + band).alias("upper"))


def linear_points_table(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    fit = fit_line(series)
    res = series.join(fit.drop("n"), "series").withColumn("_r", F.col("y") - F.col("intercept") - F.col("slope") * F.col("i"))
    sigma = res.groupBy("series").agg(F.stddev_pop("_r").alias("sigma"))
    last = series.groupBy("series").agg(F.max("day").alias("_last_day"))
    return _future(fit, last, sigma, horizon)


def linear_forecast_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-day linear forecast of each region's daily revenue with a widening interval."""
    p = linear_points_table(_eligible(spark, base_dir))
    return p.select(F.col("series").alias("region"), "d", "day", "value", "lower", "upper")


_LINEAR_SERIES = """
, s AS (SELECT lower(trim(region)) AS series, CAST(trans_ts AS DATE) AS day, avg(revenue) AS y FROM cur
        WHERE region IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2),
s2 AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY day) - 1 AS i, count(*) OVER (PARTITION BY series) AS n FROM s),
e AS (SELECT * FROM s2 WHERE n >= 8)"""

LINEAR_FORECAST_VALIDATION_SQL = with_current(_LINEAR_SERIES + """
, sp AS (SELECT *, greatest(2, floor(0.2 * n)) AS val FROM e),
tr AS (SELECT series, regr_slope(y, i) AS b0, avg(y) AS my, avg(i) AS mi, var_pop(i) AS vi FROM sp WHERE i < n - val GROUP BY 1),
fit AS (SELECT series, CASE WHEN vi > 0 THEN b0 ELSE 0 END AS slope, my - CASE WHEN vi > 0 THEN b0 ELSE 0 END * mi AS intercept FROM tr),
v AS (SELECT sp.series, n, val, slope, intercept, y, intercept + slope * i AS pred FROM sp JOIN fit USING (series) WHERE i >= n - val)
SELECT series AS region, max(n) AS n, CAST(max(val) AS BIGINT) AS val, max(slope) AS slope, max(intercept) AS intercept,
       avg(abs(y - pred)) AS mae, sqrt(avg((y - pred) * (y - pred))) AS rmse,
       avg(abs(y - pred) / CASE WHEN y = 0 THEN 1e-5 ELSE abs(y) END * 100) AS mape,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - pred) * (y - pred)) / (var_pop(y) * count(*)) END AS r2
FROM v GROUP BY series""")

LINEAR_FORECAST_POINTS_SQL = with_current(_LINEAR_SERIES + """
, f0 AS (SELECT series, max(n) AS n, regr_slope(y, i) AS b0, avg(y) AS my, avg(i) AS mi, var_pop(i) AS vi, max(day) AS last_day
         FROM e GROUP BY 1),
fit AS (SELECT series, n, last_day, CASE WHEN vi > 0 THEN b0 ELSE 0 END AS slope,
               my - CASE WHEN vi > 0 THEN b0 ELSE 0 END * mi AS intercept FROM f0),
sg AS (SELECT series, stddev_pop(y - intercept - slope * i) AS sigma FROM e JOIN fit USING (series) GROUP BY 1),
d AS (SELECT CAST(unnest(range(1, 31)) AS INTEGER) AS d)
SELECT series AS region, d, CAST(last_day + d AS DATE) AS day, intercept + slope * (n + d) AS value,
       intercept + slope * (n + d) - 1.96 * sigma * sqrt(d) AS lower, intercept + slope * (n + d) + 1.96 * sigma * sqrt(d) AS upper
FROM fit JOIN sg USING (series), d""")


def linear_forecast_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direction, percent change and confidence of each region's 30-day linear forecast."""
    series = _eligible(spark, base_dir)
    pts = linear_points_table(series).where(F.col("d") == HORIZON).select("series", F.round("value", 2).alias("last_forecast"))
    last = series.groupBy("series").agg(F.max_by("y", "i").alias("last_actual"))
    val = linear_validation_table(series).select("series", "r2")
    j = last.join(pts, "series").join(val, "series")
    direction = (F.when(F.col("last_forecast") > F.col("last_actual"), "rising")
                 .when(F.col("last_forecast") < F.col("last_actual"), "falling").otherwise("stable"))
    pct = F.when(F.col("last_actual") != 0, 100.0 * (F.col("last_forecast") - F.col("last_actual")) / F.abs("last_actual")).otherwise(0.0)
    conf = F.when(F.col("r2").isNull(), 50.0).otherwise(F.least(F.lit(95.0), F.greatest(F.lit(50.0), 100.0 * F.col("r2"))))
    return j.select(F.col("series").alias("region"), "last_actual", "last_forecast", direction.alias("direction"),
                    pct.alias("pct_change"), conf.alias("confidence"))


# ---------------------------------------------------------------- Holt smoothing, tree models, selection

HOLT_GRID = tuple(round(0.1 + 0.2 * k, 1) for k in range(5))


def holt_fit(y: np.ndarray) -> tuple[float, float, float, float]:
    """Additive-trend exponential smoothing: (level, trend, alpha, beta) minimising the one-step SSE
    over a grid of smoothing weights."""
    if len(y) < 2:
        v = float(y[-1]) if len(y) else 0.0
        return v, 0.0, 0.5, 0.5
    best = None
    for a in HOLT_GRID:
        for b in HOLT_GRID:
            level, trend, sse = y[0], y[1] - y[0], 0.0
            for t in range(1, len(y)):
                f = level + trend
                sse += (y[t] - f) ** 2
                new_level = a * y[t] + (1 - a) * (level + trend)
                trend = b * (new_level - level) + (1 - b) * trend
                level = new_level
            if best is None or sse < best[0]:
                best = (sse, level, trend, a, b)
    return float(best[1]), float(best[2]), best[3], best[4]


HOLT_SCHEMA = StructType([StructField("series", StringType()), StructField("part", StringType()),
                          StructField("i", LongType()), StructField("pred", DoubleType())])


def _holt_predictions(series: DataFrame, val_steps: bool, horizon: int) -> DataFrame:
    """Holt predictions per series: the validation points from a fit on the training part
    (``val_steps``) or ``horizon`` future steps from a fit on all points."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        y = pdf["y"].to_numpy(dtype="float64")
        n = len(y)
        if val_steps:
            val = int(pdf["val"].iloc[0])
            level, trend, _, _ = holt_fit(y[: n - val])
            idx = np.arange(n - val, n)
            pred = level + trend * np.arange(1, val + 1)
            part = "val"
        else:
            level, trend, _, _ = holt_fit(y)
            idx = np.arange(n, n + horizon)
            pred = level + trend * np.arange(1, horizon + 1)
            part = "future"
        return pd.DataFrame({"series": pdf["series"].iloc[0], "part": part, "i": idx.astype("int64"), "pred": pred})

    cols = ["series", "i", "y"] + (["val"] if val_steps else [])
    return series.select(*cols).groupBy("series").applyInPandas(run, HOLT_SCHEMA)


def _tree_nodes(model, spark: SparkSession) -> tuple[list, list]:
    """Node tables of a fitted pyspark.ml tree ensemble, read back from its saved form as data."""
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, f"tree-model-{os.getpid()}-{id(model)}")
    model.write().overwrite().save(path)
    nodes = (spark.read.parquet(os.path.join(path, "data"))
             .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
                     "nodeData.split.featureIndex", F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("thr"))
             .collect())
    weights = list(model.treeWeights)
    trees: dict[int, dict[int, tuple]] = {}
    for r in nodes:
        trees.setdefault(r["treeID"], {})[r["id"]] = (r["prediction"], r["leftChild"], r["rightChild"],
                                                       r["featureIndex"], r["thr"])
    return [trees[t] for t in sorted(trees)], weights


def _predict(x: np.ndarray, trees: list[dict], weights: list[float], average: bool) -> np.ndarray:
    """Ensemble predictions for the rows of ``x``; all rows go down all trees together, level by level."""
    table = np.zeros((5, len(trees), max(max(t) for t in trees) + 1))
    for number, tree in enumerate(trees):
        for node, (value, left, right, feature, threshold) in tree.items():
            table[:, number, node] = value, left, right, max(feature, 0), threshold or 0.0
    value, left, right, feature, threshold = table
    every = np.arange(len(trees))
    at = np.zeros((len(x), len(trees)), np.int64)
    while (inner := left[every, at] >= 0).any():
        chosen = np.take_along_axis(x, feature[every, at].astype(np.int64), axis=1)
        below = np.where(chosen <= threshold[every, at], left[every, at], right[every, at]).astype(np.int64)
        at = np.where(inner, below, at)
    total = value[every, at] @ np.asarray(weights)
    return total / len(trees) if average else total


ROLL_SCHEMA = StructType([StructField("series", StringType()), StructField("i", LongType()),
                          StructField("pred", DoubleType())])


def _rollout(states: DataFrame, trees, weights, average: bool, steps_col: str) -> DataFrame:
    """Recursive multi-step prediction from each series' last three values (newest first) and index."""

    def run(batches):
        for pdf in batches:
            steps = pdf[steps_col].to_numpy(np.int64)
            x = pdf[["l1", "l2", "l3", "last_i"]].to_numpy(np.float64)
            out = [pd.DataFrame({"series": pdf["series"][:0], "i": np.zeros(0, np.int64), "pred": np.zeros(0)})]
            for k in range(1, int(steps.max(initial=0)) + 1):
                x[:, 3] += 1
                predicted = _predict(x, trees, weights, average)
                on = steps >= k
                out.append(pd.DataFrame({"series": pdf["series"][on], "i": x[on, 3].astype(np.int64), "pred": predicted[on]}))
                x[:, :3] = np.column_stack((predicted, x[:, 0], x[:, 1]))
            yield pd.concat(out)

    return states.mapInPandas(run, ROLL_SCHEMA)


def _lag_rows(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("series").orderBy("i")
    return series.select("*", *[F.lag("y", k).over(w).alias(f"l{k}") for k in (1, 2, 3)]).where(F.col("i") >= 3)


def _fit_trees(rows: DataFrame, kind: str, n_trees: int, depth: int):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

    data = VectorAssembler(inputCols=["l1", "l2", "l3", "_x"], outputCol="features").transform(
        rows.withColumn("_x", F.col("i").cast("double"))).select("features", "y").persist()
    if kind == "boosted":
        est = GBTRegressor(labelCol="y", featuresCol="features", maxIter=n_trees, maxDepth=depth, seed=42)
    else:
        est = RandomForestRegressor(labelCol="y", featuresCol="features", numTrees=n_trees, maxDepth=depth, seed=42,
                                    featureSubsetStrategy="all")
    try:
        return est.fit(data)
    finally:
        data.unpersist()


def _states(series: DataFrame, upto: str | None) -> DataFrame:
    """Last three values (newest first) and last index of each series, before the validation part when
    ``upto`` names the boolean validation column."""
    s = series.where(~F.col(upto)) if upto else series
    w = Window.partitionBy("series").orderBy(F.desc("i"))
    top = s.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 3)
    return top.groupBy("series").agg(F.max(F.when(F.col("_r") == 1, F.col("y"))).alias("l1"),
                                     F.max(F.when(F.col("_r") == 2, F.col("y"))).alias("l2"),
                                     F.max(F.when(F.col("_r") == 3, F.col("y"))).alias("l3"),
                                     F.max("i").alias("last_i"))


def _tree_predictions(series: DataFrame, kind: str, validation: bool, horizon: int) -> DataFrame:
    spark = series.sparkSession
    if validation:
        train = series.where(~F.col("is_val"))
        model = _fit_trees(_lag_rows(train), kind, 30, 3)
        states = _states(series, "is_val").join(series.groupBy("series").agg(F.first("val").alias("steps")), "series")
    else:
        model = _fit_trees(_lag_rows(series), kind, 50, 4)
        states = _states(series, None).withColumn("steps", F.lit(horizon))
    trees, weights = _tree_nodes(model, spark)
    states = states.where(F.col("l3").isNotNull())
    return _rollout(states, trees, weights, kind == "forest", "steps")


def _both_tree_kinds(series: DataFrame, validation: bool, horizon: int) -> list[tuple[str, DataFrame]]:
    """Boosted and forest predictions; the two independent model fits are submitted from two threads so
    that their Spark jobs share the cluster instead of running one after the other."""
    from concurrent.futures import ThreadPoolExecutor

    kinds = ("boosted", "forest")
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        futures = [pool.submit(_tree_predictions, series, k, validation, horizon) for k in kinds]
        return [(k, f.result()) for k, f in zip(kinds, futures)]


def _validation_metrics(series: DataFrame) -> DataFrame:
    """(series, model, mae, rmse, mape, r2) of every candidate on the validation part of every series."""
    s = split_train_validation(series)
    fit = fit_line(s.where(~F.col("is_val")))
    lin = s.where("is_val").join(fit.drop("n"), "series").select(
        "series", "i", "y", (F.col("intercept") + F.col("slope") * F.col("i")).alias("pred"), F.lit("linear").alias("model"))
    actual = s.where("is_val").select("series", "i", "y")
    parts = [lin]
    for kind, p in _both_tree_kinds(s, True, 0):
        parts.append(actual.join(p, ["series", "i"]).withColumn("model", F.lit(kind)))
    holt = _holt_predictions(s, True, 0).drop("part")
    parts.append(actual.join(holt, ["series", "i"]).withColumn("model", F.lit("holt")))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p.select("series", "i", "y", "pred", "model"))
    return error_metrics(preds, ["series", "model"])


def _future_predictions(series: DataFrame, horizon: int) -> DataFrame:
    """(series, model, d, pred) for every candidate refitted on all points."""
    fit = fit_line(series)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("d")
    lin = fit.select("series", "n", "slope", "intercept", steps).select(
        "series", "d", (F.col("intercept") + F.col("slope") * (F.col("n") + F.col("d"))).alias("pred"),
        F.lit("linear").alias("model"))
    n = series.groupBy("series").agg(F.count(F.lit(1)).alias("n"))
    parts = [lin]
    for kind, p in _both_tree_kinds(series, False, horizon):
        p = p.join(n, "series")
        parts.append(p.select("series", (F.col("i") - F.col("n") + 1).alias("d"), "pred", F.lit(kind).alias("model")))
    h = _holt_predictions(series, False, horizon).join(n, "series")
    parts.append(h.select("series", (F.col("i") - F.col("n") + 1).alias("d"), "pred", F.lit("holt").alias("model")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("d", F.col("d").cast("int"))


def holt_forecast(spark: SparkSession, base_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Additive-trend exponential smoothing forecast of each region series, fitted per series."""
    series = _eligible(spark, base_dir)
    n = series.groupBy("series").agg(F.count(F.lit(1)).alias("n"), F.max("day").alias("_last"))
    h = _holt_predictions(series, False, horizon).join(n, "series")
    d = (F.col("i") - F.col("n") + 1).cast("int")
    return h.select(F.col("series").alias("region"), d.alias("d"), F.date_add("_last", d).alias("day"),
                    F.col("pred").alias("value"))


def tree_model_forecasts(spark: SparkSession, base_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Recursive forecasts of each region series from boosted-tree and random-forest models trained
    across all series on three lags and the time index."""
    series = _eligible(spark, base_dir)
    n = series.groupBy("series").agg(F.count(F.lit(1)).alias("n"), F.max("day").alias("_last"))
    out = None
    for kind, p in _both_tree_kinds(series, False, horizon):
        p = p.join(n, "series")
        d = (F.col("i") - F.col("n") + 1).cast("int")
        part = p.select(F.col("series").alias("region"), F.lit(kind).alias("model"), d.alias("d"),
                        F.date_add("_last", d).alias("day"), F.col("pred").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def selection_table(series: DataFrame) -> DataFrame:
    m = _validation_metrics(series)
    order = F.array_position(F.array(*[F.lit(x) for x in MODEL_ORDER]), F.col("model"))
    w = Window.partitionBy("series").orderBy(F.col("mae").asc_nulls_last(), order)
    best = m.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    conf = F.when(F.col("r2").isNull(), 50.0).otherwise(F.least(F.lit(95.0), F.greatest(F.lit(50.0), 100.0 * F.col("r2"))))
    return best.withColumn("confidence", conf)


def forecast_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region series: the candidate with the lowest validation MAE (ties: linear, boosted, forest,
    Holt) with its metrics and a confidence of 100·R² clamped to 50..95."""
    t = selection_table(_eligible(spark, base_dir))
    return t.select(F.col("series").alias("region"), "model", "mae", "rmse", "mape", "r2", "confidence")


HORIZONS = (7, 30, 90)


def many_series_forecast(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """For every region series: fit the four candidates, keep the best by validation error and forecast
    7, 30 and 90 days ahead with an interval of ±1.96·σ·√d (σ: population std of validation errors).
    The forecasts are written to ``output_dir`` (by default a new shared folder), partitioned by horizon."""
    series = _eligible(spark, base_dir)
    best = materialize(selection_table(series).select("series", "model", "rmse", "mae"))
    sigma = best.select("series", "model", F.col("rmse").alias("sigma"))
    fut = materialize(_future_predictions(series, max(HORIZONS)).join(sigma, ["series", "model"]))
    last = series.groupBy("series").agg(F.max("day").alias("_last"))
    hz = spark.createDataFrame([(h,) for h in HORIZONS], "horizon int")
    out = fut.join(last, "series").crossJoin(F.broadcast(hz)).where(F.col("d") <= F.col("horizon"))
    band = 1.96 * F.col("sigma") * F.sqrt(F.col("d"))
    res = out.select(F.col("series").alias("region"), "horizon", "model", "d", F.date_add("_last", F.col("d")).alias("day"),
                     F.col("pred").alias("value"), (F.col("pred") - band).alias("lower"), (F.col("pred") + band).alias("upper"))
    output_dir = output_dir or result_folder(spark, "forecasts")
    res.write.mode("overwrite").partitionBy("horizon").parquet(output_dir)
    return spark.read.parquet(output_dir).select(*res.columns)


SCENARIOS = (("base", 1.02), ("optimistic", 1.05), ("conservative", 0.97))


def scenario_projection(spark: SparkSession, base_dir: str, steps: int = 5) -> DataFrame:
    """Monthly revenue projected five months ahead under base, optimistic and conservative growth."""
    cur = current_transactions(spark, base_dir, ["trans_ts", "revenue"])
    monthly = (cur.where(F.col("trans_ts").isNotNull())
               .groupBy(F.trunc(F.to_date("trans_ts"), "month").alias("month")).agg(F.sum("revenue").alias("v")))
    last = monthly.agg(F.max_by(F.coalesce("v", F.lit(0.0)), "month").alias("base"), F.max("month").alias("last"))
    sc = spark.createDataFrame(list(SCENARIOS), "scenario string, rate double")
    st = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    j = last.crossJoin(F.broadcast(sc)).select("scenario", "rate", "base", "last", st)
    return j.select("scenario", F.col("step").cast("int").alias("step"), F.add_months("last", F.col("step")).alias("month"),
                    (F.col("base") * F.pow(F.col("rate"), F.col("step"))).alias("value"))


SCENARIO_PROJECTION_SQL = with_current("""
, m AS (SELECT date_trunc('month', trans_ts)::DATE AS month, coalesce(sum(revenue), 0.0) AS v FROM cur
        WHERE trans_ts IS NOT NULL GROUP BY 1),
l AS (SELECT arg_max(v, month) AS base, max(month) AS last FROM m),
s AS (SELECT * FROM (VALUES ('base', 1.02), ('optimistic', 1.05), ('conservative', 0.97)) t(scenario, rate)),
st AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS step)
SELECT scenario, step, CAST(last + to_months(step) AS DATE) AS month, base * pow(rate, step) AS value FROM l, s, st""")


LINEAR_FORECAST_SUMMARY_SQL = with_current(_LINEAR_SERIES + """
, f0 AS (SELECT series, max(n) AS n, regr_slope(y, i) AS b0, avg(y) AS my, avg(i) AS mi, var_pop(i) AS vi, arg_max(y, i) AS last_actual
         FROM e GROUP BY 1),
fit AS (SELECT series, n, last_actual, CASE WHEN vi > 0 THEN b0 ELSE 0 END AS slope,
               my - CASE WHEN vi > 0 THEN b0 ELSE 0 END * mi AS intercept FROM f0),
pt AS (SELECT series, last_actual, round(intercept + slope * (n + 30), 2) AS last_forecast FROM fit),
sp AS (SELECT *, greatest(2, floor(0.2 * n)) AS val FROM e),
tr AS (SELECT series, regr_slope(y, i) AS b0, avg(y) AS my, avg(i) AS mi, var_pop(i) AS vi FROM sp WHERE i < n - val GROUP BY 1),
vf AS (SELECT series, CASE WHEN vi > 0 THEN b0 ELSE 0 END AS slope, my - CASE WHEN vi > 0 THEN b0 ELSE 0 END * mi AS intercept FROM tr),
vv AS (SELECT sp.series, y, intercept + slope * i AS pred FROM sp JOIN vf USING (series) WHERE i >= n - val),
r2 AS (SELECT series, CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - pred) * (y - pred)) / (var_pop(y) * count(*)) END AS r2
       FROM vv GROUP BY 1)
SELECT series AS region, last_actual, last_forecast,
       CASE WHEN last_forecast > last_actual THEN 'rising' WHEN last_forecast < last_actual THEN 'falling' ELSE 'stable' END AS direction,
       CASE WHEN last_actual <> 0 THEN 100.0 * (last_forecast - last_actual) / abs(last_actual) ELSE 0.0 END AS pct_change,
       CASE WHEN r2 IS NULL THEN 50.0 ELSE least(95.0, greatest(50.0, 100.0 * r2)) END AS confidence
FROM pt JOIN r2 USING (series)""")
