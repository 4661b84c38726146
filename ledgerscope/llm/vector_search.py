"""Exact top-k search by inner product, with vectors grouped by their length.

The product of two vectors is at most the product of their lengths, so long vectors are looked at first:
the best k among them give every query a score to beat, and groups too short to beat it are never compared
with that query. Within a group that score is a bound on the cosine. If the bound is high, only vectors whose
value in the query's largest coordinate lies in a narrow band can reach it; if it is low, only their length
is tested. What remains is multiplied out, so results are exact.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.operators.ranks import materialize


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of at least ``least``, ties to smaller ids, without the query's own row."""
    keep = np.flatnonzero((scores >= least) & (ids != own))
    if len(keep) > k:
        keep = keep[scores[keep] >= np.partition(scores[keep], len(keep) - k)[len(keep) - k]]
    keep = keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
    return ids[keep], scores[keep]


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """Best k of one group's block of vectors for a block of queries."""
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            order = np.argsort(-vectors["norm"].to_numpy(), kind="stable")
            norms, ids = vectors["norm"].to_numpy()[order], vectors["vec_id"].to_numpy()[order]
            v, q = _matrix(vectors["vector"])[order], _matrix(queries["vector"])
            q_ids, q_norms, to_beat = (queries[c].to_numpy() for c in ("vec_id", "norm", "to_beat"))
            # A little slack keeps rounding of the bounds from losing a vector; scores themselves are exact.
            least_norm = np.where(to_beat > 0, to_beat / np.maximum(q_norms, 1e-300) * (1 - 1e-9), -np.inf)
            reach = np.searchsorted(-norms, -least_norm, "right")
            rest = []
            for i in np.flatnonzero(reach):
                n, cosine = reach[i], to_beat[i] / max(q_norms[i] * norms[0], 1e-300)
                if cosine > 0.5:
                    f = int(np.argmax(np.abs(q[i])))
                    share = q[i, f] / q_norms[i]
                    band = np.sqrt(max(1 - min(cosine, 1) ** 2, 0) * max(1 - share ** 2, 0)) + 1e-9
                    at = v[:n, f] / np.maximum(norms[:n], 1e-300)
                    near = np.flatnonzero(at >= share * cosine - band if share > 0 else at <= share * cosine + band)
                    if len(near) * 4 < n:
                        got = _best(v[near] @ q[i], ids[near], q_ids[i], k, to_beat[i])
                        found["query_id"] += [q_ids[i]] * len(got[0])
                        found["vec_id"] += got[0].tolist()
                        found["score"] += got[1].tolist()
                        continue
                rest.append(i)
            for at in range(0, len(rest), 256):
                some = rest[at:at + 256]
                products = q[some] @ v[:reach[some].max()].T
                for i, scores in zip(some, products, strict=True):
                    got = _best(scores, ids[:len(scores)], q_ids[i], k, to_beat[i])
                    found["query_id"] += [q_ids[i]] * len(got[0])
                    found["vec_id"] += got[0].tolist()
                    found["score"] += got[1].tolist()
        return pa.table({c: pa.array(x, pa.int64()) for c, x in found.items()})
    return run


def top_products(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "vector", k: int = 20,
                 group_rows: int = 8192, query_rows: int = 2048) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for every query row.

    ``vector`` is an array of whole numbers whose products stay below 2^53. Rows with a null vector or a null
    in it take no part. Vectors are compared with those of the same number of components. Returns
    ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id``, ``score``. ``group_rows`` and
    ``query_rows`` size the blocks of vectors and queries that one task multiplies.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("is_query")).where(
        F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))
    rows = rows.withColumns({"norm": F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)),
                             "dims": F.size("vector")})
    # Lengths in steps of about 9 %; a group of many vectors is split into blocks of equal size.
    rows = materialize(rows.withColumn("length_class", F.floor(F.log2(F.col("norm") + 1) * 8).cast("int")))
    classes = rows.groupBy("dims", "length_class").agg(
        F.ceil(F.count(F.lit(1)) / group_rows).cast("int").alias("blocks"), F.max("norm").alias("longest"))
    first = classes.groupBy("dims").agg(F.max("length_class").alias("length_class"))
    n_queries = rows.where("is_query").count()
    query_blocks = max(1, -(-n_queries // query_rows))
    # The classes are few: their number grows with the logarithm of the longest vector.
    placed = rows.join(F.broadcast(classes), ["dims", "length_class"]).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    queries = rows.where("is_query").drop("length_class", "is_query").withColumn(
        "query_block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int"))
    cell = ["dims", "length_class", "block", "query_block"]
    out = "query_id long, vec_id long, score long"
    to_blocks = placed.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).select(
        *cell, "vec_id", "vector", "norm")

    def searched(asked: DataFrame, among: DataFrame) -> DataFrame:
        # New names for the columns keep Spark from taking the two sides, which come from the same rows, for one.
        asked = asked.select(*(F.col(c).alias(c) for c in (*cell, "vec_id", "vector", "norm", "to_beat")))
        return asked.groupBy(*cell).cogroup(among.groupBy(*cell)).applyInArrow(_search(k), out)

    start = queries.withColumn("to_beat", F.lit(float("-inf"))).join(F.broadcast(first), "dims").withColumn("block", F.lit(0))
    opening = searched(start, to_blocks.join(F.broadcast(first), ["dims", "length_class"], "left_semi").where("block = 0"))
    bar = opening.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") >= k)
    asked = (queries.join(bar, F.col("vec_id") == F.col("query_id"), "left")
             .withColumn("to_beat", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))))
             .join(F.broadcast(classes), "dims").where(F.col("norm") * F.col("longest") * (1 + 1e-9) >= F.col("to_beat"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    ranked = searched(asked, to_blocks).withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th embedding, the 20 others with the largest product, in whole steps of 1/64."""
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)))
    return top_products(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)
