"""Forecasts at a series' own calendar frequency, on small series made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerscope.functions.periods import period_end, period_number
from ledgerscope.operators.period_forecasts import at_horizons, forecast, forecast_series, period_series
from ledgerscope.plans.upload_series import measures_over_time, upload_forecasts
from ledgerscope.plans.uploads import typed_upload_cells


def test_period_numbers_count_on_and_end_on_the_right_day(spark):
    days = [dt.date(1969, 12, 28) + dt.timedelta(days=17 * i) for i in range(1300)]
    rows = spark.createDataFrame([(d, f) for d in days for f in "DWMQY"], "day date, f string")
    found = rows.withColumn("n", period_number(F.col("day"), F.col("f"))).withColumn("end", period_end(F.col("n"), F.col("f")))
    for r in found.withColumn("next", period_number(F.date_add("end", 1), F.col("f"))).collect():
        month_end = lambda m: (dt.date(r.day.year + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1))
        expected = {"D": r.day, "W": r.day + dt.timedelta(days=6 - r.day.weekday()), "M": month_end(r.day.month),
                    "Q": month_end((r.day.month + 2) // 3 * 3), "Y": dt.date(r.day.year, 12, 31)}[r.f]
        assert r.end == expected and r.next == r.n + 1


def test_monthly_series_gives_monthly_points_and_ninety_days_are_three_steps(spark):
    month = lambda i: dt.datetime(2022 + i // 12, i % 12 + 1, 1, 12)
    rows = [("m", month(i), 100.0 + 10 * i) for i in range(24)] + [("m", month(3), 130.0), ("m", None, 5.0), ("m", month(4), None)]
    rows += [("short", month(i), 1.0) for i in range(7)] * 2 + [("few", month(i), 1.0) for i in range(9)]
    points = period_series(spark.createDataFrame(rows, "s string, t timestamp, v double"), ["s"], "t", "v")
    assert {(r.s, r.frequency) for r in points.collect()} == {("m", "M")} and points.count() == 24
    found = {r.horizon_days: r for r in at_horizons(forecast_series(points, ["s"]), (7, 30, 90, 365)).collect()}
    assert {d: r.steps for d, r in found.items()} == {7: 1, 30: 1, 90: 3, 365: 12}
    assert found[90].end_day == dt.date(2024, 3, 31) and found[90].last_value == 330.0
    assert np.isclose(found[365].value, 450.0) and found[365].lower <= found[365].value <= found[365].upper


def test_the_model_with_the_least_error_wins():
    x = np.arange(60)
    assert forecast(x, 5.0 + 2 * x, "D", 3)[0] in ("line", "smoothing")
    week = np.array([9.0, 1, 4, 4, 4, 7, 8])[x % 7]
    model, ahead, width = forecast(x, week, "D", 7)
    assert model == "season" and np.allclose(ahead, np.array([9.0, 1, 4, 4, 4, 7, 8])[(60 + np.arange(7)) % 7]) and np.allclose(width, 0)
    assert forecast(x, np.where(x < 30, 0.0, 50.0), "Y", 1)[0] == "last value"


def test_upload_forecasts_equal_pandas_on_frequency_and_points(spark):
    folder = data_dir("sf0.001")
    rows = measures_over_time(typed_upload_cells(spark, folder)).toPandas()
    expected = {}
    for (dataset, position), g in rows.groupby(["dataset_id", "position"]):
        times = g["time"].drop_duplicates()
        if len(g) < 10:
            continue
        gap = (times.max() - times.min()).days / max(len(times) - 1, 1)
        f = "D" if len(times) < 3 else next((k for k, n in (("Y", 360), ("Q", 80), ("M", 28), ("W", 6)) if gap >= n), "D")
        means = g.groupby(g["time"].dt.to_period({"W": "W-SUN"}.get(f, f)))["value"].mean()
        if len(means) >= 8:
            expected[dataset, position] = (f, len(means), round(means.iloc[-1], 6))
    found = upload_forecasts(spark, folder).toPandas()
    assert len(found) == 4 * len(expected) and found["value"].notna().all()
    assert {(r.dataset_id, r.position): (r.frequency, r.periods, round(r.last_value, 6)) for r in found.itertuples()} == expected
    assert ((found["lower"] <= found["value"]) & (found["value"] <= found["upper"])).all()
