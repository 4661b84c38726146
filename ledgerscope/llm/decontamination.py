"""Benchmark decontamination by winnowing.

Every run of ``window`` words of a benchmark item is looked for in every text. Comparing all windows would
shuffle a row per word of the corpus. Winnowing keeps, from each window, only the smallest hash of its
``gram``-word runs. A text and an item that share a whole window share that smallest hash too, so joining
the kept hashes finds every shared window, and the hits are then extended to whole windows and compared.

Before the join, a bit table of the benchmark's hashes (of fixed size, whatever the benchmark's) removes
hashes that no item has. With a very large benchmark the table passes more rows, never fewer than needed.
Items shorter than a window are one window each and are looked for by the hash of all their words.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.ranks import materialize

#: What separates words: ASCII characters other than digits and letters (texts are lower-cased first).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The bit table has 2^14 words of 64 bits.
TABLE_WORDS = 1 << 14


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text in order (null has none). Only A-Z are lower-cased."""
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
    words = F.filter(F.split(lowered, SEPARATORS, -1), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _runs(hashes: Column, n: int) -> Column:
    """Hash of every run of ``n`` words, by the position of its first word."""
    return F.when(F.size(hashes) >= n, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - n),
        lambda i: F.xxhash64(F.lit(n), *(F.get(hashes, i + k) for k in range(n))))).otherwise(
            F.array().cast("array<bigint>"))


def _minima(grams: Column, width: int) -> Column:
    """The smallest of each ``width`` consecutive gram hashes."""
    return F.transform(F.sequence(F.lit(1), F.size(grams) - (width - 1)),
                       lambda i: F.array_min(F.slice(grams, i, width)))


def _bit_table(fingerprints: DataFrame) -> DataFrame:
    """One row: an array of TABLE_WORDS longs with a bit set for each fingerprint."""
    bits = (fingerprints.select(F.pmod("fingerprint", F.lit(TABLE_WORDS)).cast("int").alias("slot"),
                                F.expr("shiftleft(1L, cast(pmod(shiftright(fingerprint, 40), 64) as int))").alias("bit"))
            .groupBy("slot").agg(F.bit_or("bit").alias("bits")))
    slots = fingerprints.sparkSession.range(TABLE_WORDS).select(F.col("id").cast("int").alias("slot"))
    filled = slots.join(bits, "slot", "left").select("slot", F.coalesce("bits", F.lit(0)).alias("bits"))
    return filled.agg(F.array_sort(F.collect_list(F.struct("slot", "bits")))["bits"].alias("table"))


def _may_match(table: Column, fingerprint: Column) -> Column:
    bits = F.get(table, F.pmod(fingerprint, F.lit(TABLE_WORDS)).cast("int"))
    return F.getbit(bits, F.pmod(F.shiftright(fingerprint, 40), F.lit(64)).cast("int")) == 1


def find_benchmark_windows(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           item_id: str = "item_id", item_text: str = "text", window: int = 10,
                           gram: int = 5) -> DataFrame:
    """Words of every text that lie in an occurrence of a benchmark window.

    Returns for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence) and
    ``items`` (sorted ids, as strings, of the items with an occurring window). Texts and items that are null
    or have no words match nothing. Items with equal texts are all reported; a null item id is left out of
    the ids, though its words still count as hit.
    """
    width = window - gram + 1
    item_words = items.select(F.col(item_id).cast("string").alias("item"), word_hashes(F.col(item_text)).alias("h"))
    item_words = materialize(item_words.where(F.size("h") > 0))
    lengths = [r.n for r in item_words.where(F.size("h") < window).select(F.size("h").alias("n")).distinct().collect()]

    long_items = item_words.where(F.size("h") >= window)
    fingerprints = long_items.select(F.explode(F.array_distinct(_let(
        _runs(F.col("h"), gram), lambda g: _minima(g, width)))).alias("fingerprint"))
    windows = long_items.select("item", F.explode(F.array_distinct(_runs(F.col("h"), window))).alias("window"))
    for n in lengths:
        short = item_words.where(F.size("h") == n).select("item", F.explode(_runs(F.col("h"), n)).alias("window"))
        windows = windows.unionByName(short)
        fingerprints = fingerprints.union(short.select("window"))
    fingerprints = fingerprints.distinct()
    windows = windows.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))

    hit = "array<struct<fingerprint:bigint,windows:array<struct<start:int,words:int,window:bigint>>>>"

    def extended(h: Column, grams: Column, i: Column) -> Column:
        """The gram at word i and the windows around it."""
        starts = F.sequence(F.greatest(i - (width - 1), F.lit(0)), F.least(i, F.size(h) - window))
        around = F.transform(starts, lambda s: F.struct(
            s.alias("start"), F.lit(window).alias("words"),
            F.xxhash64(F.lit(window), *(F.get(h, s + k) for k in range(window))).alias("window")))
        return F.struct(F.get(grams, i).alias("fingerprint"), around.alias("windows"))

    def winnowed(h: Column, grams: Column, table: Column) -> Column:
        known = F.filter(F.transform(grams, lambda g, i: F.when(_may_match(table, g), i)), lambda i: i.isNotNull())
        least = lambda i: F.exists(
            F.sequence(F.greatest(i - (width - 1), F.lit(0)), F.least(i, F.size(grams) - width)),
            lambda s: F.array_min(F.slice(grams, s + 1, width)) == F.get(grams, i))
        return F.transform(F.filter(known, least), lambda i: extended(h, grams, i))

    def hits(h: Column, table: Column) -> Column:
        found = [F.when(F.size(h) >= window, _let(_runs(h, gram), lambda g: winnowed(h, g, table))).otherwise(
            F.array().cast(hit)).cast(hit)]
        for n in lengths:
            found.append(_let(_runs(h, n), lambda runs: F.filter(
                F.transform(runs, lambda w, i: F.when(_may_match(table, w), F.struct(
                    w.alias("fingerprint"), F.array(F.struct(i.alias("start"), F.lit(n).alias("words"), w.alias("window")))
                    .alias("windows")))), lambda x: x.isNotNull())).cast(hit))
        return F.concat(*found)

    table = _bit_table(fingerprints)
    scanned = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body")).crossJoin(F.broadcast(table))
    scanned = materialize(scanned.select(
        F.monotonically_increasing_id().alias("row_no"), "doc",
        _let(word_hashes(F.col("body")), lambda h: F.struct(
            F.size(h).cast("long").alias("n_words"), hits(h, F.col("table")).alias("hits"))).alias("found"))
        .select("row_no", "doc", "found.*"))

    # Keys computed anew make Spark shuffle the benchmark's side too, so that it can split a hot passage's rows.
    known = fingerprints.select(F.col("fingerprint").bitwiseXOR(F.lit(0)).alias("known"))
    wanted = windows.select(F.col("window").bitwiseXOR(F.lit(0)).alias("wanted"), "items")
    candidates = scanned.select("row_no", F.explode("hits").alias("hit")).select("row_no", "hit.*")
    occurring = (candidates.join(known, F.col("fingerprint") == F.col("known"))
                 .select("row_no", F.explode("windows").alias("w")).distinct()
                 .join(wanted, F.col("w.window") == F.col("wanted"))
                 .groupBy("row_no").agg(F.array_sort(F.collect_set(F.struct("w.start", "w.words"))).alias("spans"),
                                        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))
    covered = F.aggregate("spans", start, lambda s, x: F.struct(
        (s["covered"] + F.greatest(x["start"] + x["words"] - F.greatest(x["start"], s["upto"]), F.lit(0))).alias("covered"),
        F.greatest(x["start"] + x["words"], s["upto"]).alias("upto")), lambda s: s["covered"])
    return scanned.drop("hits").join(occurring, "row_no", "left").select(
        F.col("doc").alias(doc_id), "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def documents_with_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = find_benchmark_windows(spark.read.parquet(os.path.join(folder, "documents.parquet")),
                                   spark.read.parquet(os.path.join(folder, "benchmark.parquet")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
