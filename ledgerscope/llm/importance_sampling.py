"""Selection of training texts by importance resampling.

Two generative models over hashed n-grams are compared: one of texts labelled as wanted, one of the whole raw
corpus. The log ratio of what they give a text is its importance weight. Texts are then sampled without
replacement in proportion to their weights by adding Gumbel noise to each log weight and keeping the top k.

Most n-grams are too rare for their ratio to mean anything, and in a long text their noise would drown the few
that matter. N-grams therefore count only if labelled unwanted texts have them significantly and several times more often
than wanted ones. Buckets of n-grams only narrow the search for these: they are counted and found by their full
hashes, so that a long text doesn't meet one by collision. Some it does meet by chance, the more the longer it is, so
what wanted texts meet for their length is forgiven. How many texts to keep follows from the labels too: as many as have a weight above the
cut that best separates labelled wanted and unwanted texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.hashing import Words, mix, pieces, words
from ledgerscope.operators.ranks import materialize

#: Hashed n-grams fall into 2^20 buckets.
BUCKET_BITS = 20
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def ngrams(texts: pa.Array) -> Words:
    """Every text's words, pairs of adjacent words and runs of symbols, by row and full hash."""
    row, h = words(texts, ~_LETTERS)
    pair = row[1:] == row[:-1]
    marks = words(texts, _LETTERS | _SPACE)
    return Words(np.concatenate([row, row[1:][pair], marks.row]),
                 np.concatenate([h, mix(h[:-1][pair] * np.uint64(3) + h[1:][pair]), mix(marks.hash + np.uint64(5))]))


def _bucket(h: np.ndarray) -> np.ndarray:
    return h >> np.uint64(64 - BUCKET_BITS)


def ngram_buckets(found: Words) -> Words:
    """Distinct buckets of every row's n-grams."""
    keys = np.sort((found.row.astype(np.uint64) << np.uint64(BUCKET_BITS)) | _bucket(found.hash))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return Words((keys >> np.uint64(BUCKET_BITS)).astype(np.int64), (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64))


def ngrams_within(found: Words, buckets: np.ndarray) -> Words:
    """Distinct n-grams of every row that fall into the ``buckets`` marked true."""
    inside = buckets[_bucket(found.hash)]
    row, h = found.row[inside], found.hash[inside]
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1])
    return Words(row[new], h[new])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the task that have each bucket: all, labelled wanted, labelled unwanted."""
    counts = np.zeros((3, 1 << BUCKET_BITS), np.int64)
    for batch in pieces(batches, "text"):
        row, bucket = ngram_buckets(ngrams(batch.column("text")))
        label = batch.column("wanted").fill_null(-1).to_numpy(zero_copy_only=False)[row]
        for i, part in enumerate((bucket, bucket[label == 1], bucket[label == 0])):
            counts[i] += np.bincount(part, minlength=counts.shape[1])
    used = np.flatnonzero(counts[0])
    for at in range(0, len(used), 1 << 16):
        some = used[at:at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(c[some]) for c in counts)],
                                         ["bucket", "raw", "wanted", "unwanted"])


def _count_within(buckets: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of each piece that have each n-gram of the buckets: all, labelled wanted, labelled unwanted."""
        for batch in pieces(batches, "text"):
            row, h = ngrams_within(ngrams(batch.column("text")), buckets.value)
            label = batch.column("wanted").fill_null(-1).to_numpy(zero_copy_only=False)[row]
            some, at = np.unique(h, return_inverse=True)
            counts = (np.bincount(at[of], minlength=len(some)) for of in (label > -2, label == 1, label == 0))
            yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64)), *(pa.array(c) for c in counts)],
                                             ["ngram", "raw", "wanted", "unwanted"])
    return run


def ngram_weights(texts: DataFrame, significance: float = 4.0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (ascending) of the telling n-grams and the log ratio of the wanted and the raw model for each.

    ``texts`` has ``text`` and ``wanted`` (1, 0 or null where unlabelled); all rows count for the raw model.
    At most one number for each bucket and the few telling n-grams come to the driver.
    """
    total = texts.agg(F.count(F.lit(1)).alias("raw"), F.count_if(F.col("wanted") == 1).alias("wanted"),
                      F.count_if(F.col("wanted") == 0).alias("unwanted")).first()
    n_raw, n_wanted, n_unwanted = (max(int(x), 1) for x in total)
    share = (F.col("wanted") + F.col("unwanted")) / (n_wanted + n_unwanted)
    spread = F.sqrt(share * (1 - share) * (1 / n_wanted + 1 / n_unwanted))
    excess = F.col("unwanted") / n_unwanted - F.col("wanted") / n_wanted
    ratio = F.log(((F.col("wanted") + 0.5) / n_wanted) / ((F.col("raw") + 0.5) / n_raw))

    def counts(of: str, count) -> DataFrame:
        return (texts.select("text", "wanted").mapInArrow(count, f"{of} long, raw long, wanted long, unwanted long")
                .groupBy(of).agg(*(F.sum(c).alias(c) for c in ("raw", "wanted", "unwanted"))))

    # Other n-grams of its bucket blur a telling one, so half the significance is enough for a bucket.
    likely = counts("bucket", _count).where(excess > significance / 2 * spread).select("bucket").toPandas()
    buckets = np.zeros(1 << BUCKET_BITS, bool)
    buckets[likely["bucket"].to_numpy(np.int64)] = True
    within = _count_within(texts.sparkSession.sparkContext.broadcast(buckets))
    telling = counts("ngram", within).where((excess > significance * spread) & (ratio < -1.5)).select(
        "ngram", ratio.alias("weight")).toPandas()
    hashes = telling["ngram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], telling["weight"].to_numpy(np.float64)[order]


def _best_cut(weights: np.ndarray, wanted: np.ndarray) -> float:
    """The weight from which on labelled texts are best taken as wanted, errors of both kinds counted alike."""
    if not len(weights) or wanted.all() or not wanted.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    w, good = weights[order], wanted[order]
    lost = np.concatenate(([0], np.cumsum(good))) / good.sum()
    kept = 1 - np.concatenate(([0], np.cumsum(~good))) / (~good).sum()
    between = np.concatenate(([True], w[1:] != w[:-1], [True]))
    at = int(np.argmin(np.where(between, lost + kept, np.inf)))
    return -np.inf if at == 0 else (w[at - 1] + w[at]) / 2 if at < len(w) else np.inf


def _kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting values in ever narrower ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    for _ in range(6):
        step = (high - low) / 1024
        if not step > 0:
            break
        bins = (values.where(F.col(column).between(low, high))
                .groupBy(F.least(F.floor((F.col(column) - low) / step), F.lit(1023)).alias("bin"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for b in sorted(bins, reverse=True):
            if above + b.n >= k:
                low, high = b.low, b.high
                break
            above += b.n
    return low


def resample_by_importance(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           wanted: str = "wanted", max_labelled: int = 50_000, seed: int = 7) -> DataFrame:
    """The sampled rows of ``docs``, all columns, with ``log_weight`` added (or replaced).

    ``labels`` has ``doc_id`` and ``wanted`` (1 or 0; null counts as no label). Of the labels, ``max_labelled``
    rows chosen by a hash of the id are used; the raw model, the weights and the sampling cover every row.
    A null or empty text has the neutral weight 0. Without labels of both kinds every row is kept.
    """
    spark = docs.sparkSession
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(wanted).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.min(F.col(wanted).cast("int")).alias("_wanted"))
              .orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(max_labelled))
    # At most max_labelled rows.
    labelled = docs.join(F.broadcast(chosen), docs[doc_id] == chosen["_id"], "left").drop("_id")
    weights = spark.sparkContext.broadcast(ngram_weights(labelled.select(F.col(text).alias("text"), F.col("_wanted").alias("wanted"))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, weight = weights.value
        buckets = np.zeros(1 << BUCKET_BITS, bool)
        buckets[_bucket(hashes)] = True
        for batch in pieces(batches, "text"):
            found = ngrams(batch.column("text"))
            row, h = ngrams_within(found, buckets)
            told = np.isin(h, hashes)
            total = np.bincount(row[told], weight[np.searchsorted(hashes, h[told])], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("wanted"), pa.array(total.astype(np.float64)),
                 pa.array(np.bincount(found.row, minlength=batch.num_rows))], ["id", "wanted", "total", "size"])

    kind = docs.schema[doc_id].dataType.simpleString()
    noise = -F.log(-F.log((F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)))
    weighed = materialize(
        labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col("_wanted").alias("wanted"))
        .mapInArrow(weigh, f"id {kind}, wanted int, total double, size long"))
    met = weighed.where("wanted = 1").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).first()
    by_chance = met["total"] / met["size"] if met["size"] else 0.0
    scored = weighed.withColumn("log_weight", F.least(F.lit(0.0), F.col("total") - F.col("size") * by_chance)).withColumn(
        "key", F.col("log_weight") + noise)
    known = scored.where(F.col("wanted").isNotNull()).select("log_weight", "wanted").limit(max_labelled).toPandas()
    cut = _best_cut(known["log_weight"].to_numpy(), known["wanted"].to_numpy() == 1)
    k = scored.where(F.col("log_weight") >= F.lit(float(cut))).count()
    least = _kth_largest(scored, "key", k) if k else float("inf")
    sampled = scored.where(F.col("key") >= F.lit(least)).groupBy(F.col("id").alias("_sampled")).agg(F.max("log_weight").alias("log_weight"))
    return docs.drop("log_weight").join(sampled, docs[doc_id].eqNullSafe(sampled["_sampled"])).drop("_sampled")


def wanted_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; those of good quality that aren't toxic are wanted."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("wanted"))


def sample_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that resampling towards the labelled good ones keeps, with their log weights."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return resample_by_importance(docs, wanted_labels(spark, folder)).select("doc_id", "log_weight")
