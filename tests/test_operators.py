"""Operators checked against brute-force versions on small rows built here, odd rows included
(nulls, ties, repeated keys, block edges)."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerscope.functions.formatting import compact_currency, compact_number, percent_label
from ledgerscope.functions.intents import intent_of
from ledgerscope.operators.ranks import (chronological_halves, equal_tiles, global_row_number, slices_in_order, tile_ends,
                                         global_running_sum, rolling_over_position)
from ledgerscope.sources.uploads import name_tokens, split_fields


def test_global_row_number_matches_sort_under_any_partitioning(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    expected = sorted(rows, key=lambda r: (r[1], r[2]))
    want = {r[2]: i + 1 for i, r in enumerate(expected)}
    for parts in (1, 7):
        got = global_row_number(df.repartition(parts), ["v", "id"], name="pos").collect()
        assert {r["id"]: r["pos"] for r in got} == want
    grouped = global_row_number(df.repartition(5), ["v", "id"], ["g"], name="pos", count_name="n").collect()
    for g in ("a", "b", None):
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        pos = {r[2]: i + 1 for i, r in enumerate(members)}
        got = {r["id"]: (r["pos"], r["n"]) for r in grouped if r["g"] == g}
        assert got == {k: (v, len(members)) for k, v in pos.items()}


def test_running_sum_restarts_per_group(spark):
    rows = [("x", i, float(i)) for i in range(1, 51)] + [("y", i, None if i % 4 == 0 else 2.0) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "g string, k int, v double").repartition(6)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = global_running_sum(df, ["g", "k"], "v", group_by=["g"], position_name="pos", sum_name="cum").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    for r in got:
        if r["g"] == "x":
            assert r["pos"] == r["k"] and r["cum"] == r["k"] * (r["k"] + 1) / 2
        else:
            assert r["pos"] == r["k"] and r["cum"] == 2.0 * (r["k"] - r["k"] // 4)


def test_halves_and_tiles(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(11)], "t int, m int")
    h = {r["t"]: r["half"] for r in chronological_halves(df, ["t"]).collect()}
    assert [h[i] for i in range(11)] == [1] * 5 + [2] * 6
    n = 12
    tiles = spark.range(1, n + 1).select(equal_tiles(F.col("id"), F.lit(n), 5).alias("s")).collect()
    assert [r["s"] for r in tiles] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5]


def test_rolling_window_across_blocks_matches_pandas(spark):
    rnd = random.Random(3)
    vals = [rnd.uniform(-5, 5) for _ in range(40)]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(vals)], "pos long, v double")
    s = pd.Series(vals)
    exp_mean = s.rolling(7, min_periods=1).mean()
    exp_std = s.rolling(7, min_periods=1).std()
    for block in (2, 6, 9, 1 << 20):
        got = rolling_over_position(df, "pos", "v", 6, block_rows=block).orderBy("pos").toPandas()
        assert np.allclose(got["roll_mean"], exp_mean)
        assert np.allclose(got["roll_std"].fillna(-1), exp_std.fillna(-1))


def test_split_fields_honours_quotes(spark):
    # made-up lines for the test: quoted separators, doubled quotes, empty fields
    rows = [('a,"b,c",d', ","), ('"x ""y""",,', ","), ("p|q", "|"), ("", ","), ("one\ttwo\t", "\t")]
    df = spark.createDataFrame(rows, "line string, sep string")
    got = [r[0] for r in df.select(split_fields(F.col("line"), F.col("sep"))).collect()]
    assert got == [["a", "b,c", "d"], ['x "y"', "", ""], ["p", "q"], [""], ["one", "two", ""]]
    toks = [r[0] for r in spark.createDataFrame([("orderDate",), ("Unit Price",), ("SKU_ID",)], "n string")
            .select(name_tokens(F.col("n"))).collect()]
    assert toks == [["order", "date"], ["unit", "price"], ["sku", "id"]]


def test_labels_round_like_python(spark):
    vals = [0.125, 1.005, 2.675, -1234.5, 1_500_000.0, 250.0, 12_000_000.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = df.select(compact_currency(F.col("v")).alias("usd"), compact_currency(F.col("v"), "INR").alias("inr"),
                    compact_number(F.col("v")).alias("c"), percent_label(F.col("v")).alias("p")).collect()
    assert [r["usd"] for r in got] == [f"${0.125:.2f}", f"${1.005:.2f}", f"${2.675:.2f}", "-$1.23K", "$1.50M",
                                       "$250.00", "$12.00M", None]
    assert got[4]["inr"] == "₹15.00 L" and got[6]["inr"] == "₹1.20 Cr"
    assert got[5]["c"] == "250" and got[0]["c"] == f"{0.125:.2f}"
    assert got[0]["p"] == f"{12.5:.2f}%" and got[7]["p"] == "0.00%"


def test_intents_first_rule_wins(spark):
    # made-up chat questions for the test
    qs = ["Hello there", "thanks!", "Can you forecast revenue?", "why did sales drop", "show customer segments",
          "  ANOMALY in march ", "what is the trend", "", "bonjour"]
    df = spark.createDataFrame([(q,) for q in qs], "q string")
    got = [r[0] for r in df.select(intent_of(F.col("q"))).collect()]
    assert got == ["Greeting", "Thanks", "Forecast Analysis", "Revenue Drivers", "Customer Insights",
                   "Anomaly Investigation", "Trend Analysis", "Executive Summary", "Executive Summary"]


def test_slices_by_day_equal_slices_by_full_order(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.choice("ab"), rnd.choice([None, *range(6)])) for i in range(83)] + [(100, "one", 3)]
    df = spark.createDataFrame(rows, "id long, g string, hour int").withColumn("day", F.floor(F.col("hour") / 3))
    for tiles in (2, 5):
        got = slices_in_order(df, ["hour", "id"], lambda n: tile_ends(n, tiles), "s", ["g"], F.col("day")).collect()
        assert len(got) == len(rows)
        for g in ("a", "b", "one"):
            mine = sorted((r for r in got if r["g"] == g), key=lambda r: (-1 if r["hour"] is None else r["hour"], r["id"]))
            expected = np.repeat(np.arange(1, tiles + 1), [len(x) for x in np.array_split(np.arange(len(mine)), tiles)])
            assert [r["s"] for r in mine] == list(expected) and {r["n"] for r in mine} == {len(mine)}
    assert slices_in_order(df.limit(0), ["hour", "id"], lambda n: tile_ends(n, 2), "s").collect() == []


def test_duplicates_are_told_apart_by_the_place_of_nulls(spark):
    from ledgerscope.operators.quality import duplicate_count

    nan = float("nan")
    rows = [(None, "a", 1.0), ("a", None, 1.0), ("a", "", 1.0), ("", "a", 1.0), (None, "a", 1.0), ("x", "y", nan), ("x", "y", nan), ("x", "y", None),
            ("x", "y", 0.0), ("x", "y", -0.0), (None, None, None)]
    assert duplicate_count(spark.createDataFrame(rows, "a string, b string, c double")).first() == (11, 3)


def test_kendall_slices_stay_small_beside_frequent_values(spark, monkeypatch):
    from ledgerscope.operators import kendall

    rng = np.random.default_rng(5)
    a = np.where(rng.random(900) < 0.5, 3.0, rng.normal(3, 1, 900))
    b = np.where(rng.random(900) < 0.1, np.nan, np.round(a + rng.normal(0, 1, 900), 1))
    c = rng.integers(0, 4, 900).astype(float)
    rows = spark.createDataFrame(pd.DataFrame({"a": a, "b": b, "c": c}))
    monkeypatch.setattr(kendall, "MIN_BLOCK_ROWS", 90)
    counted = kendall._slices(a, np.quantile(a, np.arange(11) / 10))
    assert max(np.bincount(counted[counted % 2 == 0])) <= 100
    values = {"a": a, "b": b, "c": c}
    for x, y, n, tau in kendall.kendall_tau_b_pairs(rows, [("a", "b"), ("c", "a"), ("b", "c")]):
        both = ~np.isnan(values[x]) & ~np.isnan(values[y])
        p, q = (np.sign(v[both][:, None] - v[both][None, :]) for v in (values[x], values[y]))
        assert n == both.sum() and abs(tau - (p * q).sum() / np.sqrt((p * p).sum() * (q * q).sum())) < 1e-12
