"""Data-quality checks of a table: completeness, uniqueness, consistency, validity and timeliness.

Per-column facts come from one aggregate over all rows plus one more pass for the z-score outliers (the
one-row statistics are broadcast to it); duplicates come from one aggregation by a hash of each row.
Scores, issues and bands are arithmetic on those small results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from ledgerscope.operators.grouping import top_k
from ledgerscope.operators.profile import distinct_counts, present, value_or_null
from ledgerscope.operators.ranks import whole_days

# Name words of numeric columns that cannot hold negative values (matched as whole words of the
# underscore-separated name, so that "discount" is not read as "count").
NON_NEGATIVE_NAME_PARTS = ("price", "cost", "age", "count", "quantity")

SEVERITY_ORDER = ("critical", "warning", "info")
CHECK_ORDER = ("completeness", "uniqueness", "consistency", "validity", "timeliness")


def kind_of(data_type) -> str:
    if isinstance(data_type, NumericType):
        return "numeric"
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        return "timestamp"
    if isinstance(data_type, StringType):
        return "string"
    return "other"


def checks_validity(name: str, data_type) -> bool:
    words = set(name.lower().split("_"))
    return isinstance(data_type, NumericType) and bool(words & set(NON_NEGATIVE_NAME_PARTS))


def column_facts(df: DataFrame) -> DataFrame:
    """One row per column: position, kind, rows, nulls, non_null, distinct, distinct_lower, outliers_z5
    (non-null values with |x − mean|/std > 5), negatives (validity-checked columns), newest."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        v = value_or_null(df, f.name)
        kind = kind_of(f.dataType)
        aggs.append(F.count_if(~present(df, f.name)).alias(f"_null{i}"))
        if kind == "numeric":
            aggs += [F.avg(v.cast("double")).alias(f"_mean{i}"), F.stddev_samp(v.cast("double")).alias(f"_std{i}")]
            if checks_validity(f.name, f.dataType):
                aggs.append(F.count_if(v < 0).alias(f"_neg{i}"))
        if kind == "timestamp":
            aggs.append(F.max(v.cast("timestamp_ntz")).alias(f"_new{i}"))
    stats = df.agg(*aggs)
    others = [f.name for f in fields if kind_of(f.dataType) != "numeric"]
    distinct = distinct_counts(df, others, with_lower=True) if others else None
    numeric = [(i, f) for i, f in enumerate(fields) if kind_of(f.dataType) == "numeric"]
    if numeric:
        joined = df.crossJoin(F.broadcast(stats.select(*[c for i, _ in numeric for c in (f"_mean{i}", f"_std{i}")])))
        z = joined.agg(*[F.count_if(
            (F.col(f"_std{i}") > 0)
            & (F.abs(value_or_null(df, f.name).cast("double") - F.col(f"_mean{i}")) / F.col(f"_std{i}") > 5)
        ).alias(f"_z{i}") for i, f in numeric])
        stats = stats.crossJoin(z)
    rows = []
    for i, f in enumerate(fields):
        kind = kind_of(f.dataType)
        nul = F.col(f"_null{i}")
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(kind).alias("kind"),
            F.col("_rows").alias("rows"), nul.alias("nulls"), (F.col("_rows") - nul).alias("non_null"),

            (F.col(f"_std{i}") if kind == "numeric" else F.lit(None).cast("double")).alias("std"),
            (F.col(f"_z{i}") if kind == "numeric" else F.lit(None).cast("long")).alias("outliers_z5"),
            F.lit(checks_validity(f.name, f.dataType)).alias("validity_checked"),
            (F.col(f"_neg{i}") if checks_validity(f.name, f.dataType) else F.lit(None).cast("long")).alias("negatives"),
            (F.col(f"_new{i}") if kind == "timestamp" else F.lit(None).cast("timestamp_ntz")).alias("newest")))
    facts = stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
    if distinct is None:
        return facts.withColumn("distinct", F.lit(None).cast("long")).withColumn("distinct_lower", F.lit(None).cast("long"))
    facts = facts.join(F.broadcast(distinct), "column_name", "left")
    zero = F.when(F.col("kind") != "numeric", F.lit(0))
    return (facts.withColumn("distinct", F.coalesce(F.col("distinct"), zero))
            .withColumn("distinct_lower", F.coalesce(F.col("distinct_lower"), zero)))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows and dups = rows minus distinct full rows (null equals null, NaN equals NaN).

    Rows are told apart by 128 bits of hash, so 16 bytes of each are shuffled whatever its width. Hashes skip nulls, which is why
    the places of the nulls are hashed too."""
    nulls = [F.isnull(c) for c in df.columns]
    hashes = (F.xxhash64(F.lit(seed), *df.columns, *nulls).alias(f"_h{seed}") for seed in (1, 2))
    distinct = df.select(*hashes).groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_c"))
    return distinct.agg(F.sum("_c").alias("rows"), (F.sum("_c") - F.count(F.lit(1))).alias("dups"))


def _column_scores(facts: DataFrame, as_of: dt.datetime) -> DataFrame:
    null_share = F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).otherwise(0.0)
    consistency = (F.when(F.col("non_null") == 0, 100.0)
                   .when(F.col("kind") == "numeric",
                         F.when(F.coalesce(F.col("std"), F.lit(0.0)) == 0, 100.0)
                         .otherwise(100.0 * (1 - F.col("outliers_z5") / F.col("non_null"))))
                   .otherwise(100.0 * F.least(F.lit(1.0), F.col("distinct_lower") / F.col("distinct"))))
    validity = F.when(F.col("validity_checked") & (F.col("non_null") > 0),
                      100.0 * (1 - F.col("negatives") / F.col("non_null"))).otherwise(100.0)
    age = whole_days(F.col("newest"), F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    return (facts.withColumn("null_share", null_share).withColumn("consistency", consistency)
            .withColumn("validity", validity).withColumn("age_days", age))


def scorecard(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """completeness, uniqueness, consistency, validity, timeliness, overall and grade (one row)."""
    facts = _column_scores(column_facts(df), as_of)
    per = facts.agg(
        (100.0 * (1 - F.avg("null_share"))).alias("completeness"),
        F.avg("consistency").alias("consistency"), F.avg("validity").alias("validity"))
    timeliness_age = facts.where(F.col("kind") == "timestamp").agg(F.max("age_days").alias("_age"))
    dups = duplicate_count(df)
    j = per.crossJoin(timeliness_age).crossJoin(dups)
    uniq = F.when(F.col("rows") > 0, 100.0 * (1 - F.col("dups") / F.col("rows"))).otherwise(100.0)
    timely = F.when(F.col("_age") > 365, 50.0).when(F.col("_age") > 90, 75.0).otherwise(100.0)
    j = j.select("completeness", uniq.alias("uniqueness"), "consistency", "validity", timely.alias("timeliness"))
    overall = (0.30 * F.col("completeness") + 0.20 * F.col("uniqueness") + 0.20 * F.col("consistency")
               + 0.20 * F.col("validity") + 0.10 * F.col("timeliness"))
    return j.withColumn("overall", overall).withColumn("grade", grade(F.col("overall")))


def grade(score):
    return (F.when(score >= 90, "A").when(score >= 80, "B").when(score >= 70, "C").when(score >= 60, "D")
            .otherwise("F"))


def issues(df: DataFrame, as_of: dt.datetime, limit: int = 20) -> DataFrame:
    """Quality issues, most severe first (then check order, then column position), at most ``limit``."""
    facts = _column_scores(column_facts(df), as_of)
    dups = duplicate_count(df)
    completeness = facts.where(F.col("null_share") > 0.10).select(
        F.when(F.col("null_share") > 0.5, "critical").otherwise("warning").alias("severity"),
        F.lit("completeness").alias("category"), "column_name", F.col("nulls").alias("affected_rows"), "position")
    dup_share = F.when(F.col("rows") > 0, F.col("dups") / F.col("rows")).otherwise(0.0)
    uniqueness = dups.where(dup_share > 0.01).select(
        F.when(dup_share > 0.10, "critical").otherwise("warning").alias("severity"),
        F.lit("uniqueness").alias("category"), F.lit(None).cast("string").alias("column_name"),
        F.col("dups").alias("affected_rows"), F.lit(0).alias("position"))
    casing = facts.where((F.col("kind") != "numeric") & (F.col("distinct") > 0)
                         & (100.0 * F.least(F.lit(1.0), F.col("distinct_lower") / F.col("distinct")) < 80)).select(
        F.lit("info").alias("severity"), F.lit("consistency").alias("category"), "column_name",
        (F.col("distinct") - F.col("distinct_lower")).alias("affected_rows"), "position")
    validity = facts.where(F.col("validity_checked") & (F.col("negatives") > 0)).select(
        F.lit("warning").alias("severity"), F.lit("validity").alias("category"), "column_name",
        F.col("negatives").alias("affected_rows"), "position")
    timely = facts.where((F.col("kind") == "timestamp") & (F.col("age_days") > 365)).select(
        F.lit("info").alias("severity"), F.lit("timeliness").alias("category"), "column_name",
        F.lit(0).cast("long").alias("affected_rows"), "position")
    allx = completeness.unionByName(uniqueness).unionByName(casing).unionByName(validity).unionByName(timely)
    sev = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity"))
    chk = F.array_position(F.array(*[F.lit(s) for s in CHECK_ORDER]), F.col("category"))
    ranked = top_k(allx.withColumn("_s", sev).withColumn("_k", chk), ["_s", "_k", "position"], limit)
    return ranked.select("rank", "severity", "category", "column_name",
                         F.col("affected_rows").cast("long").alias("affected_rows"))


def per_column_scores(df: DataFrame) -> DataFrame:
    """Completeness score and severity band of every column."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(~present(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.when(F.col("_rows") > 0, F.col(f"_n{i}") / F.col("_rows")).otherwise(0.0).alias("s"))
                     for i, c in enumerate(cols)])
    long = wide.select(F.explode(rows).alias("p")).select("p.*")
    return long.select("column_name", (100.0 * (1 - F.col("s"))).alias("score"),
                       F.when(F.col("s") > 0.5, "critical").when(F.col("s") > 0.1, "warning").otherwise("ok").alias("band"))
