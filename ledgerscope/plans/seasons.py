"""Seasonality of products: how strongly revenue follows the weekday and the month of the year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.plans.sql_common import with_current
from ledgerscope.sources.transactions import current_transactions

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")


def season_strength(daily: DataFrame, series: str, day: str, value: str) -> DataFrame:
    """Share of each series' variance that lies between weekdays (``weekly``) and between calendar months (``yearly``).

    ``daily`` has at most one row per series and day; other days between the first and last day of all series count as 0, through the
    number of days in each group instead of rows for them. Returns ``series``, ``period``, ``strength``, ``peak_period`` and ``trough_period``; ties go to the
    earlier weekday or month, and a series of equal values has strength 0."""
    span = daily.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    groups = lambda d: F.array(F.struct(F.lit("weekly").alias("period"), (F.weekday(d) + 1).alias("place")),
                               F.struct(F.lit("yearly").alias("period"), F.month(d).alias("place")))
    # One row for each weekday and month.
    calendar = (span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("d")).select(F.explode(groups(F.col("d"))).alias("g"))
                .groupBy("g.period", "g.place").agg(F.count(F.lit(1)).alias("days")))
    totals = daily.groupBy(series).agg(F.sum(value).alias("total"), F.sum(F.col(value) * F.col(value)).alias("squares"),
                                       F.min(value).alias("low"), F.max(value).alias("high"), F.count(F.lit(1)).alias("n"))
    sums = daily.select(series, value, F.explode(groups(F.col(day))).alias("g")).groupBy(series, "g.period", "g.place").agg(F.sum(value).alias("sum"))
    every = totals.join(F.broadcast(calendar)).join(sums, [series, "period", "place"], "left").withColumn(
        "mean", F.coalesce("sum", F.lit(0.0)) / F.col("days"))
    found = every.groupBy(series, "period").agg(
        F.sum(F.col("days") * F.col("mean") * F.col("mean")).alias("between"), F.sum("days").alias("days"), *(F.first(c).alias(c) for c in (
            "total", "squares", "low", "high", "n")),
        F.max_by("place", F.struct("mean", -F.col("place"))).alias("peak"), F.min_by("place", F.struct("mean", "place")).alias("trough"))
    middle = F.col("total") * F.col("total") / F.col("days")
    equal = (F.col("low") == F.col("high")) & ((F.col("n") == F.col("days")) | (F.col("low") == 0))
    name = lambda place: F.when(F.col("period") == "weekly", F.get(F.array(*map(F.lit, WEEKDAYS)), F.col(place) - 1)).otherwise(
        F.get(F.array(*map(F.lit, MONTHS)), F.col(place) - 1))
    return found.select(series, "period", F.when(equal, 0.0).otherwise((F.col("between") - middle) / (F.col("squares") - middle)).alias("strength"),
                        name("peak").alias("peak_period"), name("trough").alias("trough_period"))


def seasonal_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each product's daily revenue follows the weekday and the month, and the best and worst of each."""
    current = current_transactions(spark, base_dir, ["product", "trans_ts", "revenue"])
    daily = current.groupBy("product", F.to_date("trans_ts").alias("day")).agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return season_strength(daily, "product", "day", "revenue")


SEASONAL_PATTERNS_SQL = with_current(f"""
, span AS (SELECT CAST(min(trans_ts) AS DATE) AS a, CAST(max(trans_ts) AS DATE) AS b FROM cur),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
s AS (SELECT product, day, coalesce(sum(revenue), 0.0) AS v FROM (SELECT DISTINCT product FROM cur) CROSS JOIN days
      LEFT JOIN (SELECT product, CAST(trans_ts AS DATE) AS day, revenue FROM cur) USING (product, day) GROUP BY 1, 2),
g AS (SELECT product, 'weekly' AS period, isodow(day) AS place, v FROM s UNION ALL SELECT product, 'yearly', month(day), v FROM s),
m AS (SELECT *, avg(v) OVER (PARTITION BY product, period, place) AS own, avg(v) OVER (PARTITION BY product, period) AS mean FROM g),
p AS (SELECT DISTINCT product, period, place, own FROM m),
r AS (SELECT product, period, first(place ORDER BY own DESC, place) AS hi, first(place ORDER BY own, place) AS lo FROM p GROUP BY 1, 2)
SELECT product, period, CASE WHEN min(v) = max(v) THEN 0.0 ELSE sum((own - mean) ** 2) / sum((v - mean) ** 2) END AS strength,
       CASE WHEN period = 'weekly' THEN {list(WEEKDAYS)}[any_value(hi)] ELSE {list(MONTHS)}[any_value(hi)] END AS peak_period,
       CASE WHEN period = 'weekly' THEN {list(WEEKDAYS)}[any_value(lo)] ELSE {list(MONTHS)}[any_value(lo)] END AS trough_period
FROM m JOIN r USING (product, period) GROUP BY product, period""")
