"""Column profiling: missing and distinct counts, numeric moments and quartiles, semantic types, key
detection and value frequencies, each for all columns of a table in as few scans as possible.

Counts for every column come from ONE aggregate; NaN counts as missing. Distinct counts use Spark's
distinct-aggregate rewrite (one expanded pass) or, for the cheap estimate, HyperLogLog sketches.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, FloatType, NumericType, StringType,
                               TimestampNTZType, TimestampType)

from ledgerscope.functions.parsing import parse_datetime
from ledgerscope.operators.stats import exact_quantiles, sample_excess_kurtosis, sample_skewness

# Name tokens that mark an identifying column.
KEY_TOKENS = ("id", "key", "code", "index", "pk", "uuid", "guid", "number", "no", "num")

# Name tokens that mark a date-like text column.
DATE_NAME_TOKENS = ("date", "time", "day", "month", "year")


def name_tokens(name: str) -> list[str]:
    """Lower-case tokens of a column name split at underscores."""
    return [t for t in name.lower().split("_") if t]


def is_float(dt) -> bool:
    return isinstance(dt, (DoubleType, FloatType))


def present(df: DataFrame, name: str) -> Column:
    """True when the cell holds a value (not null, not NaN)."""
    dt = df.schema[name].dataType
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) if is_float(dt) else c.isNotNull()


def value_or_null(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    c = F.col(name)
    return F.when(~F.isnan(c), c) if is_float(dt) else c


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, with_lower: bool = False) -> DataFrame:
    """(column_name, distinct[, distinct_lower]) of non-null values (NaN as null) for many columns.

    Values are unpivoted to (column, value text) and de-duplicated by one grouped aggregate with
    map-side combine, instead of one distinct aggregate per column (which would copy every row once per
    column). Columns without values are absent.
    """
    columns = list(columns if columns is not None else df.columns)
    wide = df.select(*[value_or_null(df, c).cast("string").alias(c) for c in columns])
    values = (wide.unpivot([], columns, "column_name", "value").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.lit(1).alias("_one")))
    aggs = [F.count(F.lit(1)).alias("distinct")]
    if with_lower:
        aggs.append(F.count_distinct(F.lower("value")).alias("distinct_lower"))
    return values.groupBy("column_name").agg(*aggs)


def missing_counts(df: DataFrame) -> DataFrame:
    """(column_name, position, rows, missing) for every column from one aggregate."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(~present(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                              F.col(f"_m{i}").alias("missing")) for i, c in enumerate(cols)])
    return wide.select("_rows", F.explode(rows).alias("p")).select("p.*", F.col("_rows").alias("rows"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, rows, missing, missing_pct, distinct, distinct_pct."""
    long = (missing_counts(df).join(F.broadcast(distinct_counts(df)), "column_name", "left")
            .withColumn("distinct", F.coalesce("distinct", F.lit(0)).cast("long")))
    return long.select(
        "column_name", F.col("position").cast("int"), "rows", "missing",
        F.when(F.col("rows") > 0, 100.0 * F.col("missing") / F.col("rows")).alias("missing_pct"),
        "distinct",
        F.when(F.col("rows") > 0, 100.0 * F.col("distinct") / F.col("rows")).alias("distinct_pct"))


def numeric_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, median, std, min, max, q25, q75, skew, kurtosis per numeric column (nulls/NaN skipped)."""
    wide = df.select(*[value_or_null(df, c).cast("double").alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "column_name", "v")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _o int")
    mom = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.skewness("v").alias("_g1"),
        F.kurtosis("v").alias("_g2"))
    q = exact_quantiles(long, "v", {"median": 0.5, "q25": 0.25, "q75": 0.75}, ["column_name"])
    out = F.broadcast(names).join(mom, "column_name", "left").join(q, "column_name", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return out.orderBy("_o").select(
        "column_name", n.alias("n"), "mean", "median", "std", "min", "max", "q25", "q75",
        sample_skewness(F.col("n"), F.col("_g1"), F.col("std")).alias("skew"),
        sample_excess_kurtosis(F.col("n"), F.col("_g2"), F.col("std")).alias("kurtosis"))


def semantic_types(df: DataFrame) -> DataFrame:
    """Semantic type of every column (datetime, boolean, numeric, text, categorical, unknown) and the
    mean length of string values, from one aggregate over all rows."""
    aggs = []
    kinds = {}
    for i, f in enumerate(df.schema.fields):
        c, dt = F.col(f.name), f.dataType
        v = value_or_null(df, f.name)
        aggs.append(F.count(v).alias(f"_n{i}"))
        if isinstance(dt, (TimestampType, TimestampNTZType, DateType)):
            kinds[f.name] = "datetime"
        elif isinstance(dt, BooleanType):
            kinds[f.name] = "boolean"
        elif isinstance(dt, NumericType):
            kinds[f.name] = "numeric"
            aggs.append(F.count_if((v < 1900) | (v > 2100)).alias(f"_out{i}"))
        elif isinstance(dt, StringType):
            kinds[f.name] = "string"
            aggs.append(F.count(parse_datetime(c)).alias(f"_dt{i}"))
            aggs.append(F.avg(F.length(c)).alias(f"_len{i}"))
        else:
            kinds[f.name] = "other"
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        n = F.col(f"_n{i}")
        kind = kinds[f.name]
        avg_len = F.lit(None).cast("double")
        if kind == "numeric":
            t = F.when(F.col(f"_out{i}") == 0, "datetime").otherwise("numeric")
        elif kind == "string":
            share = F.col(f"_dt{i}") / n
            limit = 0.5 if set(name_tokens(f.name)) & set(DATE_NAME_TOKENS) else 0.8
            t = (F.when(share > limit, "datetime").when(F.col(f"_len{i}") > 100, "text")
                 .otherwise("categorical"))
            avg_len = F.col(f"_len{i}")
        elif kind == "other":
            t = F.lit("categorical")
        else:
            t = F.lit(kind)
        rows.append(F.struct(F.lit(f.name).alias("column_name"),
                             F.when(n == 0, "unknown").otherwise(t).alias("semantic_type"),
                             avg_len.alias("avg_length")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def primary_key_flags(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: distinct_pct and whether it identifies rows (key-like name and >90 % distinct, or all
    rows distinct in a numeric or string column)."""
    facts = (missing_counts(df).join(F.broadcast(distinct_counts(df)), "column_name", "left")
             .withColumn("distinct", F.coalesce("distinct", F.lit(0))))
    keyish = [f.name for f in df.schema.fields if set(name_tokens(f.name)) & set(KEY_TOKENS)]
    typed = [f.name for f in df.schema.fields if isinstance(f.dataType, (NumericType, StringType))]
    pct = F.when(F.col("rows") > 0, 100.0 * F.col("distinct") / F.col("rows"))
    flag = ((F.col("column_name").isin(keyish) & F.coalesce(pct > 90, F.lit(False)))
            | (F.col("column_name").isin(typed) & (F.col("distinct") == F.col("rows")) & (F.col("rows") > 0)))
    return facts.orderBy("position").select(F.lit(table_name).alias("table_name"), "column_name",
                                            pct.alias("distinct_pct"), flag.alias("is_primary_key"))


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Up to ``k`` most frequent values per column (exact comparison, nulls not values) with count, pct of
    all rows, distinct count and mode flag. One shuffle for all columns."""
    from ledgerscope.operators.grouping import top_k_per_group
    rows = df.agg(F.count(F.lit(1)).alias("_all"))
    wide = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    top = top_k_per_group(counts, ["column_name"], [F.desc("count"), F.asc("value")], k)
    return (top.join(distinct, "column_name").crossJoin(F.broadcast(rows))
            .select("column_name", "rank", "value", "count",
                    (100.0 * F.col("count") / F.col("_all")).alias("pct"), "distinct_values",
                    (F.col("rank") == 1).alias("is_mode")))


def completeness_audit(df: DataFrame) -> DataFrame:
    """rows, columns, complete_rows, missing_cells, missing_cell_pct, columns_with_missing (one scan)."""
    cols = df.columns
    missing = [F.when(~present(df, c), 1).otherwise(0) for c in cols]
    row_missing = sum(missing[1:], missing[0])
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(row_missing == 0).alias("complete_rows")]
    aggs += [F.count_if(~present(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    per_col = [F.col(f"_m{i}") for i in range(len(cols))]
    total = sum(per_col[1:], per_col[0])
    with_missing = sum([F.when(m > 0, 1).otherwise(0) for m in per_col[1:]], F.when(per_col[0] > 0, 1).otherwise(0))
    n = len(cols)
    return wide.select(
        "rows", F.lit(n).alias("columns"), "complete_rows", total.cast("long").alias("missing_cells"),
        F.when(F.col("rows") > 0, 100.0 * total / (F.col("rows") * n)).alias("missing_cell_pct"),
        with_missing.cast("int").alias("columns_with_missing"))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 2000) -> DataFrame:
    """Exact missing counts and a distinct-count estimate per column.

    Values are unpivoted to (column, value text) so that each column keeps one HyperLogLog sketch
    (relative error ``rsd``) in a grouped aggregate. Columns whose estimate is below ``exact_below`` are
    counted exactly from the same long rows (few groups per column, combined map-side), so small
    cardinalities are reported exactly. Nothing is collected to the driver.
    """
    cols = df.columns
    spark = df.sparkSession
    missing = df.agg(*[F.count_if(~present(df, c)).alias(c) for c in cols])
    missing = missing.unpivot([], cols, "column_name", "missing")
    wide = df.select(*[value_or_null(df, c).cast("string").alias(c) for c in cols])
    long = wide.unpivot([], list(cols), "column_name", "value").where(F.col("value").isNotNull())
    est = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("_est"))
    small = F.broadcast(est.where(F.col("_est") < exact_below).select("column_name"))
    exact = (long.join(small, "column_name").groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
             .groupBy("column_name").agg(F.count(F.lit(1)).alias("_exact")))
    names = F.broadcast(spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _o int"))
    out = names.join(missing, "column_name").join(est, "column_name", "left").join(exact, "column_name", "left")
    return out.select("column_name", F.col("missing").cast("long").alias("missing"),
                      F.coalesce(F.col("_exact"), F.col("_est"), F.lit(0)).cast("double").alias("distinct_estimate"))


#: Last words of names that refer to a row of some table.
KEY_WORDS = ("id", "key", "code")


def column_roles(df: DataFrame) -> DataFrame:
    """Role of every column and the analytic picks, from how its values behave over all rows.

    * date: date-times. text: long texts.
    * id: whole numbers or texts without spaces that hardly ever repeat (98 % distinct), or a name that ends
      with a key word, as in references to another table, unless its numbers have fractions.
    * metric: numbers with fractions or signs, or whole numbers with many values; dimension: whole numbers with
      at most 12 values that repeat ten times or more on average, and all other texts and flags.

    ``analytic_measure``: metrics that vary. ``business_dimension``: text dimensions whose values repeat.
    ``target_candidate``: metrics, and dimensions of 2 to 10 values.
    """
    types = semantic_types(df)
    aggs = []
    for i, f in enumerate(df.schema.fields):
        v = value_or_null(df, f.name)
        aggs.append(F.count(v).alias(f"n{i}"))
        if isinstance(f.dataType, NumericType):
            aggs += [F.count_if((v.cast("double") % 1 != 0) | (v.cast("double") < 0)).alias(f"measured{i}"),
                     (F.min(v) != F.max(v)).alias(f"varies{i}")]
        elif isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.trim(v).contains(" ")).alias(f"measured{i}"))
    distinct = {r["column_name"]: int(r["distinct"]) for r in distinct_counts(df).collect()}
    facts = []
    for i, f in enumerate(df.schema.fields):
        numeric = isinstance(f.dataType, NumericType)
        last_word = re.split(r"[\s_-]+", re.sub(r"([a-z0-9])([A-Z])", r"\1 \2", f.name).strip().lower())[-1]
        whole = F.col(f"measured{i}") == 0 if numeric or isinstance(f.dataType, StringType) else F.lit(False)
        facts.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(numeric).alias("numeric"), whole.alias("whole"),
            F.lit(last_word in KEY_WORDS).alias("named_key"), F.lit(distinct.get(f.name, 0)).alias("distinct"),
            F.col(f"n{i}").alias("non_null"),
            (F.coalesce(F.col(f"varies{i}"), F.lit(False)) if numeric else F.lit(True)).alias("varies")))
    j = df.agg(*aggs).select(F.explode(F.array(*facts)).alias("p")).select("p.*").join(types, "column_name")
    uniqueness = F.when(F.col("non_null") > 0, F.col("distinct") / F.col("non_null"))
    is_id = F.col("whole") & (F.col("named_key") | F.coalesce(uniqueness >= 0.98, F.lit(False)))
    few = F.col("whole") & (F.col("distinct") <= 12) & (F.col("non_null") >= 10 * F.col("distinct"))
    kind = F.col("semantic_type")
    role = (F.when(kind == "datetime", "date").when(kind == "text", "text").when(kind == "unknown", "unknown")
            .when(F.col("is_id"), "id").when(F.col("numeric") & ~few, "metric").otherwise("dimension"))
    return j.withColumns({"is_id": is_id, "uniqueness": uniqueness}).withColumn("role", role).select(
        "column_name", "semantic_type", "role", "is_id", "uniqueness",
        ((F.col("role") == "metric") & F.col("varies")).alias("analytic_measure"),
        ((F.col("role") == "dimension") & ~F.col("numeric") & (F.col("distinct") < F.col("non_null"))).alias("business_dimension"),
        ((F.col("role") == "metric") | (F.col("role") == "dimension") & F.col("distinct").between(2, 10)).alias("target_candidate"))
