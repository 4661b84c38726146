"""Compact business labels for amounts and percentages.

The scale and suffix are chosen with native Column expressions; only the final two-decimal rendering is
a vectorised Pandas UDF, because it must round the exact binary value with ties to even (the rule of
Python's format), which Java's formatter (half-up on the shortest decimal) does not follow.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Dollar scale steps: threshold, divisor, suffix.
USD_STEPS = ((1e9, 1e9, "B"), (1e6, 1e6, "M"), (1e3, 1e3, "K"))
# Rupee scale steps (crore, lakh, thousand) with a space before the suffix.
INR_STEPS = ((1e7, 1e7, " Cr"), (1e5, 1e5, " L"), (1e3, 1e3, " K"))


@pandas_udf(StringType())
def two_decimals(x: pd.Series) -> pd.Series:
    """Render with two decimals, rounding the exact binary value (ties to even)."""
    return x.map(lambda v: None if pd.isna(v) else f"{v:.2f}")


def _scaled(value: Column, steps) -> tuple[Column, Column]:
    a = F.abs(value)
    num, suffix = a, F.lit("")
    for threshold, div, suf in reversed(steps):
        num = F.when(a >= threshold, a / div).otherwise(num)
        suffix = F.when(a >= threshold, F.lit(suf)).otherwise(suffix)
    return num, suffix


def compact_currency(value: Column, currency: str = "USD") -> Column:
    """'-$1.23K', '$4.56M' (USD) or '₹1.20 Cr', '₹3.40 L' (INR)."""
    steps, symbol = (INR_STEPS, "₹") if currency.upper() == "INR" else (USD_STEPS, "$")
    num, suffix = _scaled(value, steps)
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(value.isNotNull(), F.concat(sign, F.lit(symbol), two_decimals(num), suffix))


def compact_number(value: Column) -> Column:
    """Like the dollar label without the symbol; unscaled whole numbers print without decimals."""
    num, suffix = _scaled(value, USD_STEPS)
    sign = F.when(value < 0, "-").otherwise("")
    whole = (F.abs(value) < 1e3) & (F.abs(value) == F.floor(F.abs(value)))
    body = F.when(whole, F.format_string("%d", F.abs(value).cast("long"))).otherwise(two_decimals(num))
    return F.when(value.isNotNull(), F.concat(sign, body, suffix))


def percent_label(value: Column) -> Column:
    """Fractions (|x| ≤ 1) are multiplied by 100; two decimals and '%'; null reads as 0."""
    v = F.coalesce(value, F.lit(0.0))
    scaled = F.when(F.abs(v) <= 1, v * 100.0).otherwise(v)
    return F.concat(two_decimals(scaled), F.lit("%"))
