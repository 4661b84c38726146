"""Removal of boilerplate lines, told by the number of distinct sites that have them.

A line on many sites (a licence notice, a cookie banner) is boilerplate; a line that one site repeats is
not. A line can't be on more sites than it has occurrences, so plain counts first leave the few frequent
lines. A HyperLogLog sketch of each one's sites, merged by aggregation, then tells how many it has; only for
lines near the threshold are distinct sites counted exactly.

Copies of a whole document repeat all its lines too, and removing those would empty every copy. So the texts
that hold lines of many sites are grouped by the words they share, and near copies aren't taken as different
documents: a line is boilerplate if that many sites have it in texts that are no copies of each other, however
many copies one of them has besides. Where a line stands in its text, and next to what, doesn't matter.
"""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.components import likely_among, lookup
from ledgerscope.llm.jaccard_groups import jaccard_groups
from ledgerscope.operators.ranks import materialize

#: Each sketch has 2^10 registers, a standard error of about 3 %.
SKETCH_BITS = 10
#: Estimates this near the threshold don't decide: over six standard errors.
SKETCH_ERROR = 0.2


def _line_hashes(text: Column, least_chars: int) -> Column:
    """Hash of every line without its outer blanks; null where it is too short to judge."""
    return F.transform(F.split(text, "\n", -1), lambda x: F.when(F.length(F.trim(x)) >= least_chars, F.xxhash64(F.trim(x))))


def _widespread(places: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` values of ``places`` that have ``min_sites`` or more distinct values of ``site``."""
    # Computed anew, lines aren't tied to the tasks they are in, so a hot line is first aggregated where it is.
    places = places.select(F.col("line").bitwiseXOR(F.lit(0)).alias("line"), F.xxhash64("site").alias("site"))
    spread = materialize(places.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")))
    near = spread.where(F.col("sites").between(min_sites * (1 - SKETCH_ERROR), min_sites * (1 + SKETCH_ERROR)))
    exact = (places.join(near.select(F.col("line").alias("of")), F.col("line") == F.col("of"), "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites))
    return spread.where(F.col("sites") > min_sites * (1 + SKETCH_ERROR)).select("line").union(exact.select("line"))


def _apart(edges: list[tuple[int, int]], least: int) -> bool:
    """Whether ``least`` of the ``edges`` (site, copies) have neither a site nor a group of copies in common."""
    groups, holds, taken = defaultdict(list), {}, {}
    for site, copies in edges:
        groups[site].append(copies)
    for site in groups:
        # Look for a free group breadth first, by letting sites that hold one take another.
        came, queue, free = {}, [site], None
        for at in queue:
            new = [g for g in groups[at] if g not in came]
            came.update(dict.fromkeys(new, at))
            free = next((g for g in new if g not in taken), None)
            if free is not None:
                break
            queue.extend(taken[g] for g in new)
        while free is not None:
            holder = came[free]
            taken[free], holds[holder], free = holder, free, holds.get(holder)
        if len(taken) >= least:
            return True
    return False


def _copy_groups(docs: DataFrame, doc_id: str, text: str, held: DataFrame) -> DataFrame:
    """``of`` (hash of a text in ``held``) and ``copies``, which near copies of one text have in common."""
    one = held.groupBy("text_hash").agg(F.min("doc").alias("doc"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    texts = likely_among(texts, "hash", one, "text_hash")
    texts = texts.join(one, texts["id"].eqNullSafe(one["doc"]) & (texts["hash"] == one["text_hash"])).select("text_hash", "text")
    return jaccard_groups(texts, "text_hash", "text", n_words=5, percent=80).select(
        F.col("text_hash").alias("of"), F.col("component_id").alias("copies")).distinct()


def boilerplate_lines(docs: DataFrame, doc_id: str, text: str, site: str, min_sites: int, min_chars: int = 10) -> DataFrame:
    """Documents' boilerplate lines: a row (``doc_id``, ``line``) for each document that has one, ``line`` being its hash.

    A line is boilerplate if ``min_sites`` documents that have it are of distinct sites and no near copies of
    each other. Null sites don't count. Lines of fewer than ``min_chars`` characters are never boilerplate.
    """
    hashes = F.array_distinct(F.array_compact(_line_hashes(F.col(text), min_chars)))
    lines = docs.select(F.col(doc_id).alias("doc"), F.col(site).alias("site"), F.xxhash64(text).alias("text_hash"),
                        F.explode(hashes).alias("line"))
    frequent = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites)
    # A key computed anew makes Spark shuffle the small side too, so that it can split a hot line's rows.
    key = F.col("line").bitwiseXOR(F.lit(0)).alias("key")
    having = lambda rows, some: rows.join(some.select(key), F.col("line") == F.col("key")).drop("key")
    repeated = materialize(having(lines, frequent))
    wide = _widespread(repeated.where(F.col("site").isNotNull()).select("line", "site"), min_sites)
    held = materialize(having(repeated, wide))
    grouped = lookup(held, "text_hash", _copy_groups(docs, doc_id, text, held), "of")
    edges = grouped.where(F.col("site").isNotNull()).select(
        key.alias("line"), F.xxhash64("site").alias("site"), "copies").distinct()
    # If a site has min_sites groups of copies, one is always free for it, and likewise for a group's sites. With so
    # few for each, min_sites^2 pairs are enough to decide, and Spark drops the others before it shuffles.
    for of, by, most in ((["line", "site"], ["copies"], min_sites), (["line", "copies"], ["site"], min_sites),
                         (["line"], ["site", "copies"], min_sites ** 2)):
        edges = edges.withColumn("nth", F.row_number().over(Window.partitionBy(*of).orderBy(*by))).where(F.col("nth") <= most)
    apart = F.udf(lambda pairs: _apart(pairs, min_sites), "boolean")
    found = edges.groupBy("line").agg(F.collect_list(F.struct("site", "copies")).alias("pairs")).where(apart("pairs"))
    return having(held, found).select(F.col("doc").alias(doc_id), "line")


def remove_boilerplate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                       min_sites: int = 10, min_chars: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text`` and ``n_removed_lines`` added.

    Every row stays, also one whose text becomes empty. Null texts stay null. Rows are told apart by
    ``doc_id``; rows that share one are cleaned of the boilerplate found in any of them.
    """
    found = boilerplate_lines(docs, doc_id, text, site, min_sites, min_chars)
    by_doc = found.groupBy(F.col(doc_id).alias("_doc")).agg(F.collect_set("line").alias("_boilerplate"))
    marked = docs.join(by_doc, docs[doc_id].eqNullSafe(by_doc["_doc"]), "left")
    judged = F.arrays_zip(F.split(docs[text], "\n", -1).alias("line"), _line_hashes(docs[text], min_chars).alias("hash"))
    kept = F.filter(judged, lambda x: ~F.coalesce(F.array_contains("_boilerplate", x["hash"]), F.lit(False)))
    cleaned = F.when(F.col("_boilerplate").isNull(), docs[text]).otherwise(F.array_join(kept["line"], "\n"))
    removed = F.when(F.col("_boilerplate").isNull(), F.lit(0)).otherwise(F.size(judged) - F.size(kept))
    return marked.select(*(cleaned.alias(c) if c == text else docs[c] for c in docs.columns),
                         removed.cast("long").alias("n_removed_lines"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "source", "text")
    return remove_boilerplate(docs)
