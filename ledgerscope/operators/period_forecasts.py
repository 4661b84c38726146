"""Forecasts of many series, each at its own calendar frequency.

Rows are summed per series and time, then per period; only the points of one series, at most one for each period of its
time span, meet in one place, where several simple models compete on its latest points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.periods import PERIOD_DAYS, frequency_of, period_end, period_number, steps_in
from ledgerscope.operators.ranks import materialize

#: Periods after which a season comes again.
SEASONS = {"D": 7, "W": 52, "M": 12, "Q": 4, "Y": 0}
_GRID = np.array([(a, b) for a in (0.1, 0.3, 0.5, 0.7, 0.9) for b in (0.0, 0.1, 0.3, 0.5, 0.9)])


def period_series(rows: DataFrame, keys: Sequence[str], time: str, value: str, min_rows: int = 10, min_points: int = 8) -> DataFrame:
    """Mean of ``value`` in each calendar period of each series, empty periods left out.

    Returns ``keys``, ``frequency``, ``period`` (see ``period_number``) and ``value``. Rows without a time or value don't count;
    series with fewer than ``min_rows`` rows or ``min_points`` periods are left out."""
    keys = list(keys)
    by_time = materialize(rows.where(F.col(time).isNotNull() & F.col(value).isNotNull()).groupBy(*keys, time)
                          .agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n")))
    series = by_time.groupBy(*keys).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("times"),
                                        F.sum("n").alias("rows")).where(F.col("rows") >= min_rows)
    series = series.select(*keys, frequency_of(F.col("first"), F.col("last"), F.col("times")).alias("frequency"))
    points = (by_time.join(series, keys).groupBy(*keys, "frequency", period_number(F.col(time), F.col("frequency")).alias("period"))
              .agg((F.sum("total") / F.sum("n")).alias("value")))
    long_enough = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("points")).where(F.col("points") >= min_points)
    return points.join(long_enough.select(*keys), keys)


def _last(x: np.ndarray, y: np.ndarray, ahead: np.ndarray, season: int) -> np.ndarray:
    return np.full(len(ahead), y[-1])


def _average(x: np.ndarray, y: np.ndarray, ahead: np.ndarray, season: int) -> np.ndarray:
    return np.full(len(ahead), y.mean())


def _line(x: np.ndarray, y: np.ndarray, ahead: np.ndarray, season: int) -> np.ndarray:
    at = x - x.mean()
    return y.mean() + (at @ (y - y.mean())) / (at @ at) * (x[-1] + ahead - x.mean())


def _smoothed(x: np.ndarray, y: np.ndarray, ahead: np.ndarray, season: int) -> np.ndarray:
    """Exponential smoothing with a trend, all weights of the grid at once; the best one-step errors win."""
    a, b = _GRID.T
    level, trend, errors = np.full(len(a), y[0]), np.full(len(a), y[1] - y[0]), np.zeros(len(a))
    for value in y[1:]:
        expected = level + trend
        errors += (value - expected) ** 2
        new = expected + a * (value - expected)
        trend, level = trend + b * (new - level - trend), new
    best = int(np.argmin(errors))
    return level[best] + trend[best] * ahead


def _season(x: np.ndarray, y: np.ndarray, ahead: np.ndarray, season: int) -> np.ndarray | None:
    """The mean of each place in the season; None for series of less than two seasons."""
    if not season or x[-1] - x[0] < 2 * season:
        return None
    place = x % season
    count = np.bincount(place, minlength=season)
    mean = np.where(count > 0, np.bincount(place, y, season) / np.maximum(count, 1), y.mean())
    return mean[(x[-1] + ahead) % season]


#: Simpler models come first and win ties.
MODELS = {"last value": _last, "average": _average, "line": _line, "season": _season, "smoothing": _smoothed}


def forecast(period: np.ndarray, value: np.ndarray, frequency: str, steps: int) -> tuple[str, np.ndarray, np.ndarray]:
    """Name of the model with the least squared error on the last fifth of the points (two at least), its forecasts
    for the next ``steps`` periods when fitted to all points, and half the width of their 95 % intervals."""
    held = max(2, len(value) // 5)
    season, early = SEASONS[frequency], slice(0, len(value) - held)
    ahead = period[-held:] - period[-held - 1]
    errors = {}
    for name, model in MODELS.items():
        guess = model(period[early], value[early], ahead, season)
        if guess is not None:
            errors[name] = float(np.sqrt(np.mean((guess - value[-held:]) ** 2)))
    best = min(errors, key=errors.__getitem__)
    ahead = np.arange(1, steps + 1)
    return best, MODELS[best](period, value, ahead, season), 1.96 * errors[best] * np.sqrt(1 + ahead / len(value))


def forecast_series(points: DataFrame, keys: Sequence[str], horizon_days: int = 365) -> DataFrame:
    """Forecasts of every series of ``period_series`` for each period up to ``horizon_days`` ahead.

    Returns ``keys``, ``frequency``, ``periods`` (points), ``steps`` (1, 2, ...), ``end_day`` (last day of the period), ``last_value``,
    ``model``, ``value``, ``lower`` and ``upper``."""
    keys = list(keys)

    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("period")
        frequency = series["frequency"].iloc[0]
        steps = max(1, horizon_days // PERIOD_DAYS[frequency])
        period, value = series["period"].to_numpy(np.int64), series["value"].to_numpy(float)
        model, ahead, width = forecast(period, value, frequency, steps)
        return pd.DataFrame({**{k: series[k].iloc[0] for k in keys}, "frequency": frequency, "periods": len(value), "steps": np.arange(1, steps + 1),
                             "period": period[-1] + np.arange(1, steps + 1), "last_value": value[-1], "model": model, "value": ahead,
                             "lower": ahead - width, "upper": ahead + width})

    kinds = ", ".join(f"{k} {points.schema[k].dataType.simpleString()}" for k in keys)
    found = points.groupBy(*keys).applyInPandas(run, f"{kinds}, frequency string, periods long, steps int, period int, last_value double, "
                                                     "model string, value double, lower double, upper double")
    return found.withColumn("end_day", period_end(F.col("period"), F.col("frequency"))).drop("period")


def at_horizons(forecasts: DataFrame, days: Sequence[int]) -> DataFrame:
    """The rows of ``forecast_series`` for the periods that spans of ``days`` reach, with ``horizon_days``."""
    spans = F.array(*(F.struct(F.lit(d).alias("days"), steps_in(d, F.col("frequency")).alias("steps")) for d in days))
    reached = F.transform(F.filter(spans, lambda s: s["steps"] == F.col("steps")), lambda s: s["days"])
    return forecasts.withColumn("horizon_days", F.explode(reached))
