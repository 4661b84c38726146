"""Seasonality of small series made up for the test."""

from __future__ import annotations

import datetime as dt
import math

from ledgerscope.plans.seasons import season_strength


def test_strength_of_a_weekly_a_flat_and_a_mixed_series(spark):
    monday = dt.date(2024, 1, 1)
    day = lambda i: monday + dt.timedelta(days=i)
    rows = [("weekly", day(i), 70.0) for i in range(0, 28, 7)] + [("flat", day(i), 3.0) for i in range(28)]
    rows += [("mixed", day(0), 6.0), ("mixed", day(7), 2.0), ("nothing", day(3), 0.0)]
    found = {(r.s, r.period): r for r in season_strength(spark.createDataFrame(rows, "s string, d date, v double"), "s", "d", "v").collect()}
    assert len(found) == 8 and math.isclose(found["weekly", "weekly"].strength, 1)
    assert (found["weekly", "weekly"].peak_period, found["weekly", "weekly"].trough_period) == ("Monday", "Tuesday")
    assert found["flat", "weekly"].strength == found["flat", "yearly"].strength == found["nothing", "weekly"].strength == 0
    # Mondays mean 2 over four weeks, the overall mean is 8/28: (4·2² − 8²/28) / (6² + 2² − 8²/28).
    assert math.isclose(found["mixed", "weekly"].strength, (16 - 64 / 28) / (40 - 64 / 28))
    assert found["mixed", "yearly"].peak_period == found["mixed", "yearly"].trough_period == "January"
