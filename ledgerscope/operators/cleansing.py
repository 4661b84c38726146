"""Typing of text columns: a column becomes numeric (business-number parse) or date-time when at least
a threshold share of its present values parse, decided from ONE aggregate over all rows; values that do
not parse become null. Missing markers become null and NaN in floating columns becomes null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from ledgerscope.functions.parsing import is_missing, parse_business_number, parse_datetime


def column_kinds(df: DataFrame, threshold: float = 0.8) -> dict[str, str]:
    """Kind ('numeric', 'datetime' or 'text') of every string column; other columns keep their type."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text:
        return {}
    aggs = []
    for i, c in enumerate(text):
        v = F.when(~is_missing(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"n{i}"), F.count(parse_business_number(v)).alias(f"x{i}"),
                 F.count(parse_datetime(v)).alias(f"d{i}")]
    row = df.agg(*aggs).collect()[0]
    kinds = {}
    for i, c in enumerate(text):
        n = row[f"n{i}"]
        if n and row[f"x{i}"] / n >= threshold:
            kinds[c] = "numeric"
        elif n and row[f"d{i}"] / n >= threshold:
            kinds[c] = "datetime"
        else:
            kinds[c] = "text"
    return kinds


def clean(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Typed copy of ``df``: promoted text columns parsed, missing markers and NaN as null."""
    kinds = column_kinds(df, threshold)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(F.when(~F.isnan(c), c).alias(f.name))
        elif f.name in kinds:
            present = F.when(~is_missing(c), c)
            kind = kinds[f.name]
            if kind == "numeric":
                out.append(parse_business_number(present).alias(f.name))
            elif kind == "datetime":
                out.append(parse_datetime(present).alias(f.name))
            else:
                out.append(present.alias(f.name))
        else:
            out.append(c)
    return df.select(*out)
