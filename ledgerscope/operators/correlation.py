"""Pairwise-complete correlations of many measures in one aggregate, and rank correlations.

Pearson r is built from population covariance and variances over the rows where both values are
present (ANSI-safe: no division when a variance is zero). Spearman ranks are average ranks computed on
distinct values with a distributed running count, and the correlation of ranks is a weighted Pearson over
distinct value pairs, so repeated values never multiply work. All pairs come from ONE scan: each row is
exploded into one (pair, a, b) row per measure pair and grouped once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.ranks import global_running_sum, materialize


def pearson_aggs(a: str | Column, b: str | Column, prefix: str) -> list[Column]:
    """Aggregates giving n (rows with both values) and r (null when n < 2 or a variance is 0)."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    both = ca.isNotNull() & cb.isNotNull()
    xa, xb = F.when(both, ca.cast("double")), F.when(both, cb.cast("double"))
    return [F.count_if(both).alias(f"{prefix}_n"), F.covar_pop(xa, xb).alias(f"{prefix}_cov"),
            F.var_pop(xa).alias(f"{prefix}_va"), F.var_pop(xb).alias(f"{prefix}_vb")]


def pearson_from(prefix: str) -> Column:
    n, cov, va, vb = (F.col(f"{prefix}_{s}") for s in ("n", "cov", "va", "vb"))
    r = F.when((n >= 2) & (va > 0) & (vb > 0), cov / F.sqrt(va * vb))
    return F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))  # greatest() skips nulls


def measure_pairs(measures: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(measures) for b in measures[i + 1:]]


def pearson_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(a, b, n, r) for every pair a before b, in ONE aggregate over the rows."""
    pairs = measure_pairs(measures)
    aggs = [x for i, (a, b) in enumerate(pairs) for x in pearson_aggs(a, b, f"p{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(i).alias("pair_order"),
                              F.col(f"p{i}_n").alias("n"), pearson_from(f"p{i}").alias("r"))
                     for i, (a, b) in enumerate(pairs)])
    return wide.select(F.explode(rows).alias("p")).select("p.*")


def strength_band(r: Column) -> Column:
    ar = F.abs(r)
    return (F.when(r.isNull(), None).when(ar > 0.8, "very strong").when(ar > 0.6, "strong")
            .when(ar > 0.4, "moderate").when(ar > 0.2, "weak").otherwise("very weak"))


def spearman_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(a, b, n, rho) per pair: Pearson correlation of average ranks over the rows where both are present."""
    pairs = measure_pairs(measures)
    rows = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("va"), F.col(b).cast("double").alias("vb"))
                     for i, (a, b) in enumerate(pairs)])
    combos = (df.select(F.explode(rows).alias("p")).select("p.*")
              .where(F.col("va").isNotNull() & F.col("vb").isNotNull())
              .groupBy("pair", "va", "vb").agg(F.count(F.lit(1)).alias("w")))
    combos = materialize(combos)
    sides = combos.select("pair", F.explode(F.array(
        F.struct(F.lit("a").alias("side"), F.col("va").alias("value"), F.col("w").alias("w")),
        F.struct(F.lit("b").alias("side"), F.col("vb").alias("value"), F.col("w").alias("w")))).alias("s")).select("pair", "s.*")
    counts = sides.groupBy("pair", "side", "value").agg(F.sum("w").alias("cnt"))
    cum = global_running_sum(counts, ["pair", "side", "value"], "cnt", group_by=["pair", "side"],
                             position_name="_pos", sum_name="_cum")
    ranks = cum.select("pair", "side", "value", (F.col("_cum") - F.col("cnt") + (F.col("cnt") + 1) / 2.0).alias("rank"))
    ra = ranks.where(F.col("side") == "a").select("pair", F.col("value").alias("va"), F.col("rank").alias("ra"))
    rb = ranks.where(F.col("side") == "b").select("pair", F.col("value").alias("vb"), F.col("rank").alias("rb"))
    sizes = F.broadcast(counts.where(F.col("side") == "a").groupBy("pair").agg(F.sum("cnt").alias("_n")))
    j = combos.join(ra, ["pair", "va"]).join(rb, ["pair", "vb"]).join(sizes, "pair")
    w = F.col("w").cast("double")
    mid = (F.col("_n") + 1) / 2.0
    ca, cb = F.col("ra") - mid, F.col("rb") - mid
    g = j.groupBy("pair").agg(F.sum(w).alias("n"), F.sum(w * ca * ca).alias("saa"),
                              F.sum(w * cb * cb).alias("sbb"), F.sum(w * ca * cb).alias("sab"))
    rho = F.when((F.col("n") >= 2) & (F.col("saa") > 0) & (F.col("sbb") > 0),
                 F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb")))
    names = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, a string, b string")
    out = F.broadcast(names).join(g.select("pair", F.col("n").cast("long").alias("n"),
                                           F.least(F.lit(1.0), F.greatest(F.lit(-1.0), rho)).alias("rho")), "pair", "left")
    return out.select("a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rho", "pair").orderBy("pair").drop("pair")
