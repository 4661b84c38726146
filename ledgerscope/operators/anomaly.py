"""Outlier voters over measures in long form (id, measure, value) and their consensus.

Each voter needs per-measure statistics (mean/std, quartiles, median/MAD): those are a small table with
one row per measure, joined back by broadcast, so the cell pass stays a narrow scan. Quantiles are exact
(see ``stats``). The rolling voter of one column uses the block-wise rolling window of ``ranks``; for several
columns the rows are sorted once. Voters over the same cells can share their statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.ranks import global_row_number, materialize, rolling_over_position
from ledgerscope.operators.stats import exact_quantiles


def to_long(df: DataFrame, id_col: str, measures: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(id, measure, value) rows for the non-null cells of ``measures``."""
    wide = df.select(F.col(id_col), *extra, *[F.col(m).cast("double").alias(m) for m in measures])
    return (wide.unpivot([id_col, *extra], list(measures), "measure", "value")
            .where(F.col("value").isNotNull()))


def moments(long: DataFrame) -> DataFrame:
    return long.groupBy("measure").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                                       F.count(F.lit(1)).alias("n"))


def zscore_votes(long: DataFrame, threshold: float = 3.0, stats: DataFrame | None = None) -> DataFrame:
    """Cells with |value − mean|/std > threshold; measures with std 0 or < 2 values flag nothing.
    ``stats`` are the ``moments`` of ``long``, if known."""
    st = (moments(long) if stats is None else stats).where((F.col("n") >= 2) & (F.col("std") > 0))
    j = long.join(F.broadcast(st), "measure")
    score = F.abs(F.col("value") - F.col("mean")) / F.col("std")
    return j.withColumn("score", score).where(F.col("score") > threshold).drop("mean", "std", "n")


def quartiles(long: DataFrame) -> DataFrame:
    """q1, med and q3 of every measure."""
    return exact_quantiles(long, "value", {"q1": 0.25, "med": 0.5, "q3": 0.75}, ["measure"])


def iqr_votes(long: DataFrame, k: float = 1.5, quarters: DataFrame | None = None) -> DataFrame:
    """Cells outside [q1 − k·iqr, q3 + k·iqr]; score = distance beyond the nearer fence / iqr.
    ``quarters`` are the ``quartiles`` of ``long``, if known."""
    q = exact_quantiles(long, "value", {"q1": 0.25, "q3": 0.75}, ["measure"]) if quarters is None else quarters.select("measure", "q1", "q3")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).where(F.col("iqr") != 0)
    j = long.join(F.broadcast(q), "measure")
    lo = F.col("q1") - k * F.col("iqr")
    hi = F.col("q3") + k * F.col("iqr")
    dist = F.when(F.col("value") < lo, lo - F.col("value")).otherwise(F.col("value") - hi)
    return (j.where((F.col("value") < lo) | (F.col("value") > hi))
            .withColumn("score", dist / F.col("iqr")).drop("q1", "q3", "iqr"))


def mad_votes(long: DataFrame, threshold: float = 3.0, quarters: DataFrame | None = None) -> DataFrame:
    """Cells with |value − median|/(1.4826·MAD) > threshold; measures with MAD 0 flag nothing.
    ``quarters`` are the ``quartiles`` of ``long``, if known."""
    med = exact_quantiles(long, "value", {"med": 0.5}, ["measure"]) if quarters is None else quarters.select("measure", "med")
    dev = long.join(F.broadcast(med), "measure").withColumn("_dev", F.abs(F.col("value") - F.col("med")))
    mad = exact_quantiles(dev, "_dev", {"mad": 0.5}, ["measure"]).where(F.col("mad") != 0)
    j = dev.join(F.broadcast(mad), "measure")
    return (j.withColumn("score", F.col("_dev") / (1.4826 * F.col("mad")))
            .where(F.col("score") > threshold).drop("med", "mad", "_dev"))


def rolling_scores(df: DataFrame, id_col: str, order_by: Sequence[str], value: str, window: int = 7) -> DataFrame:
    """Score of each non-null value against the mean and sample std of the ``window`` rows ending at it
    (global order ``order_by``; fewer rows at the start). A zero or undefined rolling std is replaced by
    the std of all values (1 when that is zero or undefined)."""
    rows = df.where(F.col(value).isNotNull()).select(id_col, *[c for c in order_by if c != id_col], value)
    ranked = global_row_number(rows, list(order_by), name="_pos")
    rolled = rolling_over_position(ranked, "_pos", value, window - 1)
    overall = rows.agg(F.stddev_samp(value).alias("_all_std"))
    fallback = F.when(F.coalesce(F.col("_all_std"), F.lit(0.0)) == 0, 1.0).otherwise(F.col("_all_std"))
    used = F.when(F.coalesce(F.col("roll_std"), F.lit(0.0)) == 0, fallback).otherwise(F.col("roll_std"))
    return (rolled.crossJoin(F.broadcast(overall))
            .withColumn("score", F.abs(F.col(value) - F.col("roll_mean")) / used)
            .drop("_all_std", "_pos", "roll_n"))


def window_stats(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample std of each value and up to ``window`` - 1 values before it; the first has std 0."""
    n = len(values)
    padded = np.concatenate([np.zeros(window - 1), values])
    count = np.minimum(np.arange(n) + 1, window)
    mean = sum(padded[k:k + n] for k in range(window)) / count
    squares = np.zeros(n)
    for k in range(window):
        off = padded[k:k + n] - mean
        off[:window - 1 - k] = 0.0
        squares += off * off
    return mean, np.sqrt(squares / np.maximum(count - 1, 1))


def rolling_scores_by_measure(df: DataFrame, id_col: str, order_by: Sequence[str], measures: Sequence[str], window: int = 7,
                              stats: DataFrame | None = None) -> DataFrame:
    """``rolling_scores`` of every measure of ``df`` at once, as (id, measure, value, roll_mean, roll_std, score) rows.

    Rows are sorted once for all measures. Each task runs through its part of the order in batches and starts with the
    last values of the parts before it, of which there are at most ``window`` - 1 per task and measure. ``stats`` are the
    ``moments`` of the measures, if known.
    """
    measures, before = list(measures), window - 1
    order_by = list(order_by)
    rows = df.select(*dict.fromkeys([id_col, *order_by]), *[F.col(m).cast("double").alias(f"_v_{m}") for m in measures])
    ordered = materialize(rows.orderBy(*order_by).select(id_col, *[f"_v_{m}" for m in measures])).withColumn("_part", F.spark_partition_id())

    def present(batch: pa.RecordBatch, measure: str) -> np.ndarray:
        return batch.column(f"_v_{measure}").drop_null().to_numpy(zero_copy_only=False)

    def last_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = [np.zeros(0)] * len(measures), None
        for batch in batches:
            if batch.num_rows:
                part = batch.column("_part")[0].as_py()
                last = [np.concatenate([v, present(batch, m)])[-before:] for v, m in zip(last, measures, strict=True)]
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "last": pa.array([[v.tolist() for v in last]], pa.list_(pa.list_(pa.float64())))})

    ahead, last = {}, [np.zeros(0)] * len(measures)
    for r in sorted(ordered.mapInArrow(last_values, "part int, last array<array<double>>").collect(), key=lambda r: r["part"]):
        ahead[r["part"]] = last
        last = [np.concatenate([a, b])[-before:] for a, b in zip(last, r["last"], strict=True)]

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            if not batch.num_rows:
                continue
            carried = carried or list(ahead[batch.column("_part")[0].as_py()])
            out = {id_col: batch.column(id_col)}
            for i, m in enumerate(measures):
                missing = batch.column(f"_v_{m}").is_null().to_numpy(zero_copy_only=False)
                values = np.concatenate([carried[i], present(batch, m)])
                stats_of = [np.zeros(len(missing)), np.zeros(len(missing))]
                for full, found in zip(stats_of, window_stats(values, window), strict=True):
                    full[~missing] = found[len(carried[i]):]
                alone = missing.copy()
                if not len(carried[i]):
                    alone[np.flatnonzero(~missing)[:1]] = True
                carried[i] = values[-before:]
                out |= {f"_v_{m}": batch.column(f"_v_{m}"), f"_mean_{m}": pa.array(stats_of[0], mask=missing, from_pandas=False),
                        f"_std_{m}": pa.array(stats_of[1], mask=alone, from_pandas=False)}
            yield pa.RecordBatch.from_pydict(out)

    kind = df.schema[id_col].dataType.simpleString()
    fields = ", ".join(f"`_v_{m}` double, `_mean_{m}` double, `_std_{m}` double" for m in measures)
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"_v_{m}").alias("value"), F.col(f"_mean_{m}").alias("roll_mean"),
                               F.col(f"_std_{m}").alias("roll_std")) for m in measures])
    rolled = ordered.mapInArrow(roll, f"`{id_col}` {kind}, {fields}").select(id_col, F.inline(cells)).where(F.col("value").isNotNull())
    overall = (moments(to_long(df, id_col, measures)) if stats is None else stats).select("measure", F.col("std").alias("_all_std"))
    fallback = F.when(F.coalesce(F.col("_all_std"), F.lit(0.0)) == 0, 1.0).otherwise(F.col("_all_std"))
    used = F.when(F.coalesce(F.col("roll_std"), F.lit(0.0)) == 0, fallback).otherwise(F.col("roll_std"))
    return (rolled.join(F.broadcast(overall), "measure").withColumn("score", F.abs(F.col("value") - F.col("roll_mean")) / used)
            .select(id_col, "measure", "value", "roll_mean", "roll_std", "score"))


def severity(votes):
    return (F.when(votes >= 4, "critical").when(votes == 3, "high").when(votes == 2, "medium")
            .otherwise("low"))
