"""Votes of the anomaly detectors on rows made up for the test, counted by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from ledgerscope.operators.anomaly import rolling_scores_by_measure


def test_rolling_scores_of_several_measures_equal_pandas_across_tasks(spark):
    # Few rows a task, so that windows reach over several of them; b is mostly missing.
    rng = np.random.default_rng(3)
    rows = [(i, int(t), float(rng.normal()), float(rng.normal()) if i % 9 == 0 else None, 5.0) for i, t in enumerate(rng.permutation(60))]
    df = spark.createDataFrame(rows, "id int, t int, a double, b double, c double").repartition(4)
    got = rolling_scores_by_measure(df, "id", ["t"], ["a", "b", "c"]).toPandas().set_index(["measure", "id"]).sort_index()
    flat = pd.DataFrame(rows, columns=["id", "t", "a", "b", "c"]).sort_values("t")
    assert len(got) == flat[["a", "b", "c"]].notna().sum().sum()
    for m in "abc":
        v = flat.set_index("id")[m].dropna()
        std = v.rolling(7, min_periods=1).std()
        used = std.fillna(0).replace(0, v.std() or 1.0)
        mean = v.rolling(7, min_periods=1).mean()
        mine = got.loc[m].reindex(v.index)
        assert np.allclose(mine.roll_mean, mean) and np.allclose(mine.roll_std, std, equal_nan=True)
        assert np.allclose(mine.score, (v - mean).abs() / used)
