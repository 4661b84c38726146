"""Period-over-period jobs over current transactions: half totals, driver attribution, the change
waterfall, growth of measures, correlation drivers and the variation profile.

Chronological halves come from row counts per day; only the day that holds the middle is sorted; per-customer totals are aggregated before the account join, so a walk-in key
that holds many rows reaches the join as one row per half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.operators.anomaly import to_long
from ledgerscope.operators.correlation import pearson_aggs, pearson_from
from ledgerscope.operators.ranks import chronological_halves, global_row_number, materialize
from ledgerscope.plans.sql_common import with_current
from ledgerscope.sources.tables import read_table
from ledgerscope.sources.transactions import MEASURES, current_transactions, norm_key

CHRONO = ("trans_ts", "txn_id")


def _halves(rows: DataFrame, group_by=()) -> DataFrame:
    return chronological_halves(rows, list(CHRONO), group_by, coarse=F.to_date("trans_ts"))


def _halved_rows(spark: SparkSession, base_dir: str, extra) -> DataFrame:
    cur = current_transactions(spark, base_dir, ["txn_id", "trans_ts", "revenue", *extra])
    return _halves(materialize(cur.where(F.col("revenue").isNotNull())))


def _totals(halved: DataFrame) -> DataFrame:
    t = halved.groupBy().agg(F.count(F.lit(1)).alias("n"),
                             F.sum(F.when(F.col("half") == 1, F.col("revenue"))).alias("prior_total"),
                             F.sum(F.when(F.col("half") == 2, F.col("revenue"))).alias("current_total"))
    t = t.select("n", F.coalesce("prior_total", F.lit(0.0)).alias("prior_total"),
                 F.coalesce("current_total", F.lit(0.0)).alias("current_total"))
    t = t.withColumn("change", F.col("current_total") - F.col("prior_total"))
    valid = (F.col("n") >= 8) & (F.col("prior_total") != 0)
    pct = F.when(valid, 100.0 * F.col("change") / F.col("prior_total"))
    return (t.withColumn("change_pct", pct)
            .withColumn("direction", F.when(pct < -2, "decline").when(pct > 2, "growth").when(pct.isNotNull(), "stable")))


def period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of the earlier and later chronological halves, the change and its direction."""
    return _totals(_halved_rows(spark, base_dir, []))


PERIOD_TOTALS_SQL = with_current("""
, k AS (SELECT revenue, row_number() OVER (ORDER BY trans_ts, txn_id) AS pos, count(*) OVER () AS n
        FROM cur WHERE revenue IS NOT NULL),
t AS (SELECT count(*) AS n, coalesce(sum(revenue) FILTER (WHERE pos <= floor(n / 2)), 0.0) AS prior_total,
             coalesce(sum(revenue) FILTER (WHERE pos > floor(n / 2)), 0.0) AS current_total FROM k)
SELECT n, prior_total, current_total, current_total - prior_total AS change,
       CASE WHEN n >= 8 AND prior_total <> 0 THEN 100.0 * (current_total - prior_total) / prior_total END AS change_pct,
       CASE WHEN n >= 8 AND prior_total <> 0 THEN
            CASE WHEN 100.0 * (current_total - prior_total) / prior_total < -2 THEN 'decline'
                 WHEN 100.0 * (current_total - prior_total) / prior_total > 2 THEN 'growth' ELSE 'stable' END END AS direction
FROM t""")

DRIVER_DIMENSIONS = ("category", "region", "product")


def driver_table(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(drivers, totals): ranked drivers of the half-over-half revenue change and the period totals."""
    cur = current_transactions(spark, base_dir, ["txn_id", "trans_ts", "revenue", *DRIVER_DIMENSIONS, "customer_id",
                                                 "discount", "quantity"])
    return attribute_change(cur, read_table(spark, base_dir, "accounts"))


def attribute_change(rows: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(drivers, totals) from rows with txn_id, trans_ts, revenue, category, region, product, customer_id,
    discount and quantity, and accounts with customer_id and segment."""
    halved = _halves(materialize(rows.where(F.col("revenue").isNotNull())))
    totals = _totals(halved)
    valid = totals.where((F.col("n") >= 8) & (F.col("prior_total") != 0) & (F.col("change") != 0)).select("change")
    dims = (halved.select("half", "revenue", *[norm_key(d).alias(d) for d in DRIVER_DIMENSIONS])
            .unpivot(["half", "revenue"], list(DRIVER_DIMENSIONS), "dimension", "key")
            .where(F.col("key").isNotNull()))
    by_dim = dims.groupBy("dimension", "key").agg(
        F.sum(F.when(F.col("half") == 1, F.col("revenue"))).alias("pr"),
        F.sum(F.when(F.col("half") == 2, F.col("revenue"))).alias("cr"))
    per_customer = (halved.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum(F.when(F.col("half") == 1, F.col("revenue"))).alias("pr"),
                                                F.sum(F.when(F.col("half") == 2, F.col("revenue"))).alias("cr")))
    acc = accounts.select("customer_id", norm_key("segment").alias("key"))
    by_seg = (per_customer.join(acc, "customer_id").where(F.col("key").isNotNull())
              .groupBy("key").agg(F.sum("pr").alias("pr"), F.sum("cr").alias("cr"))
              .withColumn("dimension", F.lit("segment")))
    groups = by_dim.unionByName(by_seg).select("dimension", "key", F.coalesce("pr", F.lit(0.0)).alias("pr"),
                                               F.coalesce("cr", F.lit(0.0)).alias("cr"))
    g = groups.crossJoin(F.broadcast(valid)).withColumn("diff", F.col("cr") - F.col("pr"))
    g = g.where(F.signum("diff") == F.signum("change"))
    dim_drivers = g.select("dimension", "key", F.abs("diff").alias("abs_change"),
                           F.when(F.col("pr") <= 0, 100.0).otherwise(100.0 * F.col("diff") / F.col("pr")).alias("pct_change"),
                           (100.0 * F.abs("diff") / F.abs("change")).alias("contribution_pct"))
    side = halved.groupBy().agg(
        F.avg(F.when(F.col("half") == 1, F.col("discount"))).alias("d1"),
        F.avg(F.when(F.col("half") == 2, F.col("discount"))).alias("d2"),
        F.sum(F.when(F.col("half") == 1, F.col("quantity"))).alias("q1"),
        F.sum(F.when(F.col("half") == 2, F.col("quantity"))).alias("q2")).crossJoin(valid)
    dd = F.col("d2") - F.col("d1")
    disc = side.where(dd > 0.01).select(F.lit("discount").alias("dimension"), F.lit("increased discounting").alias("key"),
                                        dd.alias("abs_change"), (100.0 * dd).alias("pct_change"),
                                        F.least(F.lit(30.0), 200.0 * dd).alias("contribution_pct"))
    q = F.when(F.col("q1") > 0, 100.0 * (F.coalesce("q2", F.lit(0)) - F.col("q1")) / F.col("q1"))
    qty = side.where((F.col("q1") > 0) & (F.signum(q) == F.signum("change"))).select(
        F.lit("quantity").alias("dimension"), F.lit("order volume").alias("key"),
        F.abs(F.coalesce("q2", F.lit(0)) - F.col("q1")).cast("double").alias("abs_change"), q.alias("pct_change"),
        F.abs(q).alias("contribution_pct"))
    alld = dim_drivers.unionByName(disc).unionByName(qty)
    ranked = global_row_number(alld, [F.desc("abs_change"), F.asc("dimension"), F.asc("key")], name="rank")
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    drivers = ranked.select("dimension", "key", "abs_change", "pct_change", "contribution_pct", "rank",
                            F.least(F.lit(0.95), F.col("contribution_pct") / 100.0 + 0.35).alias("confidence"))
    return drivers, totals


def driver_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-over-half revenue change attributed to categories, regions, products, account segments,
    discounting and order volume, ranked by absolute change."""
    return driver_table(spark, base_dir)[0]


def change_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waterfall from prior-half revenue to current-half revenue through the three largest drivers."""
    drivers, totals = driver_table(spark, base_dir)
    top = drivers.where(F.col("rank") <= 3).crossJoin(F.broadcast(totals.select("change")))
    steps = top.select(F.col("rank").alias("step"), F.concat_ws(": ", "dimension", "key").alias("name"),
                       F.when(F.col("change") > 0, F.col("abs_change")).otherwise(-F.col("abs_change")).alias("value"))
    cnt = top.agg(F.count(F.lit(1)).alias("k"))
    first = totals.select(F.lit(0).alias("step"), F.lit("prior period total").alias("name"), F.col("prior_total").alias("value"))
    last = totals.crossJoin(cnt).select((F.col("k") + 1).cast("int").alias("step"), F.lit("current period total").alias("name"),
                                        F.col("current_total").alias("value"))
    return first.unionByName(steps.select(F.col("step").cast("int"), "name", "value")).unionByName(last)


GROWTH_MEASURES = ("revenue", "quantity", "profit")


def growth_by_measure(cur: DataFrame, measures=GROWTH_MEASURES) -> DataFrame:
    """Mean of each measure in the earlier and later chronological half of its non-null rows. Reads ``cur``
    three times, so it should be a table or checkpointed."""
    long = to_long(cur, "txn_id", measures, extra=["trans_ts"])
    halved = _halves(long, ["measure"])
    g = halved.groupBy("measure").agg(F.first("n").alias("n"),
                                      F.avg(F.when(F.col("half") == 1, F.col("value"))).alias("first_mean"),
                                      F.avg(F.when(F.col("half") == 2, F.col("value"))).alias("second_mean"))
    ok = (F.col("n") >= 4) & (F.col("first_mean") != 0)
    pct = F.when(ok, 100.0 * (F.col("second_mean") - F.col("first_mean")) / F.abs("first_mean"))
    return g.select("measure", F.col("n").cast("long").alias("n"), "first_mean", "second_mean", pct.alias("growth_pct"),
                    F.when(pct > 2, "growing").when(pct < -2, "declining").when(pct.isNotNull(), "stable").alias("status"))


def half_over_half_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of revenue, quantity and profit in the earlier versus the later chronological half."""
    cur = current_transactions(spark, base_dir, ["txn_id", "trans_ts", *GROWTH_MEASURES])
    return growth_by_measure(materialize(cur))


HALF_OVER_HALF_GROWTH_SQL = with_current("""
, l AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, trans_ts, txn_id, CAST({m} AS DOUBLE) AS v FROM cur WHERE {m} IS NOT NULL"
    for m in GROWTH_MEASURES) + """),
k AS (SELECT measure, v, row_number() OVER (PARTITION BY measure ORDER BY trans_ts, txn_id) AS pos,
             count(*) OVER (PARTITION BY measure) AS n FROM l),
g AS (SELECT measure, max(n) AS n, avg(v) FILTER (WHERE pos <= floor(n / 2)) AS first_mean,
             avg(v) FILTER (WHERE pos > floor(n / 2)) AS second_mean FROM k GROUP BY 1)
SELECT measure, n, first_mean, second_mean,
       CASE WHEN n >= 4 AND first_mean <> 0 THEN 100.0 * (second_mean - first_mean) / abs(first_mean) END AS growth_pct,
       CASE WHEN n >= 4 AND first_mean <> 0 THEN
            CASE WHEN 100.0 * (second_mean - first_mean) / abs(first_mean) > 2 THEN 'growing'
                 WHEN 100.0 * (second_mean - first_mean) / abs(first_mean) < -2 THEN 'declining' ELSE 'stable' END END AS status
FROM g""")

DRIVER_MEASURES = ("quantity", "unit_price", "discount", "cost", "profit")


def correlation_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures ranked as drivers of revenue by their correlation with it."""
    cur = current_transactions(spark, base_dir, list(MEASURES))
    wide = cur.agg(*[x for i, m in enumerate(DRIVER_MEASURES) for x in pearson_aggs(m, "revenue", f"c{i}")])
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), pearson_from(f"c{i}").alias("r")) for i, m in enumerate(DRIVER_MEASURES)])
    long = wide.select(F.explode(rows).alias("p")).select("p.*").where(F.col("r").isNotNull())
    total = long.agg(F.sum(F.abs("r")).alias("_t"))
    w = Window.orderBy(F.desc(F.abs("r")), "measure")
    return long.crossJoin(total).select(
        "measure", "r", F.when(F.col("_t") > 0, 100.0 * F.abs("r") / F.col("_t")).alias("share_pct"),
        F.least(F.lit(0.95), F.abs("r") + 0.15).alias("confidence"),
        F.when(F.col("r") > 0, "up").otherwise("down").alias("direction"),
        F.row_number().over(w).cast("int").alias("rank"))


def correlation_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps from a baseline, half of all revenue, to the total through the three measures that correlate most with revenue.

    The other half is dealt out by the measures' shares, downward for those that revenue falls with; the last one takes what is
    left, so that the steps add up. Without any such measure the other half is unexplained."""
    total = current_transactions(spark, base_dir, ["revenue"]).agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total"))
    share = F.when(F.col("direction") == "down", -F.col("share_pct")).otherwise(F.col("share_pct"))
    top = correlation_drivers(spark, base_dir).where("rank <= 3").agg(
        F.array_sort(F.collect_list(F.struct("rank", "measure", share.alias("share")))).alias("top"))
    half = F.col("total") / 2
    worth = lambda t: half * t["share"] / 100
    before_last = F.aggregate(F.slice("top", 1, F.greatest(F.size("top") - 1, F.lit(0))), F.lit(0.0), lambda s, t: s + worth(t))
    step = lambda number, name, value: F.struct(number.cast("int").alias("step"), name.alias("name"), value.alias("value"))
    drivers = F.transform("top", lambda t, i: step(i + 1, F.concat(F.lit("Corr: "), t["measure"]), F.when(
        i == F.size("top") - 1, half - before_last).otherwise(worth(t))))
    drivers = F.when(F.size("top") > 0, drivers).otherwise(F.array(step(F.lit(1), F.lit("Unexplained Variance"), half)))
    steps = F.concat(F.array(step(F.lit(0), F.lit("Baseline Est."), half)), drivers,
                     F.array(step(F.greatest(F.size("top"), F.lit(1)) + 1, F.lit("Total revenue"), F.col("total"))))
    return total.crossJoin(top).select(F.explode(steps).alias("s")).select("s.*")  # one row each


def measure_variation_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, spread and coefficient of variation of each measure."""
    cur = current_transactions(spark, base_dir, ["txn_id", *MEASURES])
    g = to_long(cur, "txn_id", MEASURES).groupBy("measure").agg(
        F.avg("value").alias("mean"), F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std"))
    return g.select("measure", "mean", "std",
                    F.when(F.col("mean") != 0, 100.0 * F.col("std") / F.col("mean")).otherwise(0.0).alias("cv_pct"))


MEASURE_VARIATION_PROFILE_SQL = with_current("""
, l AS (""" + " UNION ALL ".join(f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM cur WHERE {m} IS NOT NULL"
                                for m in MEASURES) + """)
SELECT measure, avg(v) AS mean, coalesce(stddev_samp(v), 0.0) AS std,
       CASE WHEN avg(v) <> 0 THEN 100.0 * coalesce(stddev_samp(v), 0.0) / avg(v) ELSE 0.0 END AS cv_pct
FROM l GROUP BY 1""")


CORRELATION_DRIVERS_SQL = with_current("""
, r AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, CASE WHEN count(*) FILTER (WHERE {m} IS NOT NULL AND revenue IS NOT NULL) >= 2 "
    f"AND var_pop(CASE WHEN revenue IS NOT NULL THEN {m} END) > 0 AND var_pop(CASE WHEN {m} IS NOT NULL THEN revenue END) > 0 "
    f"THEN corr({m}, revenue) END AS r FROM cur" for m in DRIVER_MEASURES) + """),
k AS (SELECT * FROM r WHERE r IS NOT NULL)
SELECT measure, r, 100.0 * abs(r) / (SELECT sum(abs(r)) FROM k) AS share_pct, least(0.95, abs(r) + 0.15) AS confidence,
       CASE WHEN r > 0 THEN 'up' ELSE 'down' END AS direction,
       CAST(row_number() OVER (ORDER BY abs(r) DESC, measure) AS INTEGER) AS rank
FROM k""")

CORRELATION_WATERFALL_SQL = f"""
WITH d AS (SELECT rank, measure, CASE WHEN direction = 'down' THEN -share_pct ELSE share_pct END AS share FROM ({CORRELATION_DRIVERS_SQL}) WHERE rank <= 3),
t AS ({with_current("SELECT coalesce(sum(revenue), 0.0) AS total FROM cur")}), n AS (SELECT count(*) AS n FROM d)
SELECT 0 AS step, 'Baseline Est.' AS name, total / 2 AS value FROM t
UNION ALL SELECT rank, 'Corr: ' || measure, CASE WHEN rank < n THEN total / 2 * share / 100
    ELSE total / 2 - coalesce((SELECT sum(total / 2 * e.share / 100) FROM d e WHERE e.rank < n), 0) END FROM d, t, n
UNION ALL SELECT 1, 'Unexplained Variance', total / 2 FROM t, n WHERE n = 0
UNION ALL SELECT CAST(greatest(n, 1) + 1 AS INTEGER), 'Total revenue', total FROM t, n"""

_DRIVERS_CTE = """
, k AS (SELECT txn_id, trans_ts, revenue, category, region, product, customer_id, discount, quantity,
               row_number() OVER (ORDER BY trans_ts, txn_id) AS pos, count(*) OVER () AS n
        FROM cur WHERE revenue IS NOT NULL),
h AS (SELECT *, CASE WHEN pos <= floor(n / 2) THEN 1 ELSE 2 END AS half FROM k),
t AS (SELECT count(*) AS n, coalesce(sum(revenue) FILTER (WHERE half = 1), 0.0) AS prior_total,
             coalesce(sum(revenue) FILTER (WHERE half = 2), 0.0) AS current_total FROM h),
v AS (SELECT current_total - prior_total AS change FROM t WHERE n >= 8 AND prior_total <> 0 AND current_total - prior_total <> 0),
dl AS (SELECT 'category' AS dimension, lower(trim(category)) AS key, half, revenue FROM h
       UNION ALL SELECT 'region', lower(trim(region)), half, revenue FROM h
       UNION ALL SELECT 'product', lower(trim(product)), half, revenue FROM h
       UNION ALL SELECT 'segment', lower(trim(a.segment)), half, revenue FROM h JOIN accounts a ON a.customer_id = h.customer_id),
g AS (SELECT dimension, key, coalesce(sum(revenue) FILTER (WHERE half = 1), 0.0) AS pr,
             coalesce(sum(revenue) FILTER (WHERE half = 2), 0.0) AS cr FROM dl WHERE key IS NOT NULL GROUP BY 1, 2),
dd AS (SELECT dimension, key, abs(cr - pr) AS abs_change, CASE WHEN pr <= 0 THEN 100.0 ELSE 100.0 * (cr - pr) / pr END AS pct_change,
              100.0 * abs(cr - pr) / abs(change) AS contribution_pct
       FROM g, v WHERE sign(cr - pr) = sign(change)),
sd AS (SELECT avg(discount) FILTER (WHERE half = 1) AS d1, avg(discount) FILTER (WHERE half = 2) AS d2,
              sum(quantity) FILTER (WHERE half = 1) AS q1, sum(quantity) FILTER (WHERE half = 2) AS q2 FROM h),
disc AS (SELECT 'discount' AS dimension, 'increased discounting' AS key, d2 - d1 AS abs_change, 100.0 * (d2 - d1) AS pct_change,
                least(30.0, 200.0 * (d2 - d1)) AS contribution_pct FROM sd, v WHERE d2 - d1 > 0.01),
qty AS (SELECT 'quantity' AS dimension, 'order volume' AS key, CAST(abs(coalesce(q2, 0) - q1) AS DOUBLE) AS abs_change,
               100.0 * (coalesce(q2, 0) - q1) / q1 AS pct_change, abs(100.0 * (coalesce(q2, 0) - q1) / q1) AS contribution_pct
        FROM sd, v WHERE q1 > 0 AND sign(100.0 * (coalesce(q2, 0) - q1) / q1) = sign(change)),
al AS (SELECT * FROM dd UNION ALL SELECT * FROM disc UNION ALL SELECT * FROM qty),
rk AS (SELECT *, CAST(row_number() OVER (ORDER BY abs_change DESC, dimension, key) AS INTEGER) AS rank FROM al)"""

DRIVER_CONTRIBUTIONS_SQL = with_current(_DRIVERS_CTE + """
SELECT dimension, key, abs_change, pct_change, contribution_pct, rank,
       least(0.95, contribution_pct / 100.0 + 0.35) AS confidence FROM rk""")

CHANGE_WATERFALL_SQL = with_current(_DRIVERS_CTE + """
, top AS (SELECT * FROM rk WHERE rank <= 3)
SELECT 0 AS step, 'prior period total' AS name, prior_total AS value FROM t
UNION ALL
SELECT rank, dimension || ': ' || key, CASE WHEN (SELECT current_total - prior_total FROM t) > 0 THEN abs_change ELSE -abs_change END
FROM top
UNION ALL
SELECT CAST((SELECT count(*) FROM top) + 1 AS INTEGER), 'current period total', current_total FROM t""")
