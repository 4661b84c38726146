"""Equal-width histograms for many measures in one pass, empty bins included.

The range of each measure comes from one small aggregate (one row per measure), joined back by
broadcast; counts are a grouped aggregate; the bin spine is generated from that small table, so its
size is measures × bins, independent of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(long: DataFrame, bins: int | None = None, max_bins: int = 30,
                          measure: str = "measure", value: str = "value") -> DataFrame:
    """Histogram of (measure, value) rows with null values skipped.

    Range [min, max] per measure, [min − 0.5, max + 0.5] when equal. ``bins`` fixed, or min(max_bins, n)
    per measure when None. Value v goes to floor((v − lo)/width), the maximum into the last bin.
    Returns measure, bin, lower, upper, count.
    """
    vals = long.where(F.col(value).isNotNull()).select(F.col(measure).alias("measure"),
                                                      F.col(value).cast("double").alias("v"))
    stats = vals.groupBy("measure").agg(F.min("v").alias("mn"), F.max("v").alias("mx"),
                                        F.count(F.lit(1)).alias("n"))
    nb: Column = F.lit(bins) if bins else F.least(F.lit(max_bins), F.col("n")).cast("int")
    stats = (stats.withColumn("nb", nb)
             .withColumn("lo", F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")))
             .withColumn("hi", F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")))
             .withColumn("width", (F.col("hi") - F.col("lo")) / F.col("nb")))
    small = F.broadcast(stats.select("measure", "lo", "width", "nb"))
    binned = (vals.join(small, "measure")
              .withColumn("bin", F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")),
                                         F.col("nb") - 1).cast("int"))
              .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count")))
    spine = stats.select("measure", "lo", "width", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bin"))
    out = spine.join(binned, ["measure", "bin"], "left")
    return out.select("measure", F.col("bin").cast("int").alias("bin"),
                      (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
