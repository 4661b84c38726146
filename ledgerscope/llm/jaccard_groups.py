"""Groups of near-duplicate texts: an exact Jaccard join of their word shingles, split by set size.

Two texts link when the shingles they share are at least a given part of all shingles they have together.
Texts with equal sets are one set from the start. Then two ways find the linked pairs:

* Light sets are so small that linked ones differ by one shingle at most. Each gives the keys of its subsets
  with one shingle less, and a set whose own key is among them is linked. No pair is ever compared.
* Heavy sets are dealt into parts by shingle hash, more parts than linked sets can differ in, so linked sets
  agree in whole parts. Sets that agree in a part meet at the smallest of them, and there lists of the texts
  that hold each shingle are scanned to count the overlaps exactly. Large meetings are split into blocks.

The boundary is the set size with the least estimated work. Links are reduced to a forest where they are
found, so a group of n near copies gives about n rows, not n^2.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.components import connected_components, likely_among, lookup
from ledgerscope.llm.hashing import mix, pieces, shingles, words
from ledgerscope.operators.ranks import materialize

#: Sizes of one class differ by less than this factor; all sets of a class have the same number of parts.
CLASS_WIDTH = 1.5
#: Parts beyond the number in which linked sets can differ.
SPARE_PARTS = 3
#: From so many parts on, parts of under half the expected shingles, which unrelated texts share, aren't needed.
MANY_PARTS = 30
#: Linked small sets can differ in every part that isn't empty. Classes below these (sizes up to 11 and 57) are
#: dealt into parts several times, independently, which makes the small chance of missing a pair far smaller.
DEALINGS = ((6, 4), (10, 2))
#: Sets compared in one block of a large meeting.
BLOCK_SETS = 256


def _class_of(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(size) / np.log(CLASS_WIDTH) + 1e-9).astype(np.int64)


def _parts_of(size_class: np.ndarray, percent: int) -> np.ndarray:
    """Linked sets, the smaller of which is in this class or below, differ in fewer parts than this."""
    largest = np.ceil(CLASS_WIDTH ** (size_class + 1))
    return np.floor(largest * (100 - percent) / percent).astype(np.int64) + SPARE_PARTS


def _dealings_of(size_class: int) -> int:
    return next((n for below, n in DEALINGS if size_class < below), 1)


def _part_keys(row: np.ndarray, h: np.ndarray, size_class: np.ndarray, percent: int,
               dealing: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys of the parts, for elements ``h`` of the rows whose class isn't negative and is dealt so often."""
    last = max((below for below, n in DEALINGS if n > dealing), default=0)
    size_class = np.where((dealing == 0) | (size_class < last), size_class, -1)
    used = size_class[row] >= 0
    row, h = row[used], h[used]
    parts = np.where(size_class >= 0, _parts_of(np.maximum(size_class, 0), percent), 0)
    base = np.cumsum(parts) - parts
    slot = base[row] + (mix(h + np.uint64(11 + dealing)) % parts[row].astype(np.uint64)).astype(np.int64)
    n = np.bincount(slot, minlength=int(parts.sum()))
    sums = np.zeros(len(n), np.uint64)
    np.add.at(sums, slot, mix(h))
    owner = np.repeat(np.arange(len(parts)), parts)
    half = np.ceil(percent / (100 - percent) / CLASS_WIDTH / 2)
    full = np.flatnonzero(n >= np.where(parts[owner] >= MANY_PARTS, half, 1))
    place = (np.arange(len(n)) - base[owner])[full].astype(np.uint64)
    return owner[full], mix(sums[full] + mix((place * np.uint64(8) + np.uint64(dealing)) * np.uint64(1000)
                                             + size_class[owner[full]].astype(np.uint64)))


def _sketch(n_words: int, percent: int, light: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: size and key of its set, keys of its parts, and for small sets the subset keys."""
        for batch in pieces(batches, "text", 2 << 20):
            m = batch.num_rows
            row, h = shingles(words(batch.column("text")), n_words, m)
            size = np.bincount(row, minlength=m)
            begin = np.cumsum(size) - size
            weight = mix(h)
            upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(weight)))
            key = upto[begin + size] - upto[begin]
            own = np.where(size > 0, _class_of(np.maximum(size, 1)), -1)
            above = np.where((size > 0) & (size * 100 >= percent * np.floor(CLASS_WIDTH ** (own + 1.0))), own + 1, -1)
            owners, keys = zip(*(_part_keys(row, h, c, percent, dealing)
                                  for c in (own, above) for dealing in range(DEALINGS[0][1])), strict=True)
            owner, part = np.concatenate(owners), np.concatenate(keys)
            order = np.argsort(owner, kind="stable")
            small = size[row] <= light
            as_lists = lambda of, values: pa.ListArray.from_arrays(
                np.concatenate(([0], np.cumsum(np.bincount(of, minlength=m)))).astype(np.int32), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("text_hash"), pa.array(size, pa.int64()), pa.array(key.view(np.int64)),
                 as_lists(owner, part[order]), as_lists(row[small], (key[row] - weight)[small])],
                ["doc", "text_hash", "size", "set_key", "parts", "subsets"])
    return run


def _compare(n_words: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        """Links between the sets of one block, as (set, smallest set linked with it)."""
        key = group["set_key"].to_numpy()
        m = len(key)
        root = np.arange(m)
        if m > 1:
            batches = group.select(["text"]).combine_chunks().to_batches()
            rows, values, at = [], [], 0
            for piece in pieces(iter(batches), "text"):
                row, h = shingles(words(piece.column("text")), n_words, piece.num_rows)
                rows.append(row + at)
                values.append(h)
                at += piece.num_rows
            row, h = np.concatenate(rows), np.concatenate(values)
            size = np.bincount(row, minlength=m)
            order = np.argsort(h, kind="stable")
            row, h = row[order], h[order]
            token = np.cumsum(np.diff(h, prepend=h[:1]) != 0)
            shared = np.bincount(token)[token] > 1
            row, token = row[shared], token[shared]
            common = np.zeros((m, m), np.float32)
            if len(token):
                token = np.cumsum(np.diff(token, prepend=token[:1]) != 0)
                for first in range(0, int(token[-1]) + 1, 4096):  # the lists of 4096 shingles at a time
                    a, b = np.searchsorted(token, [first, first + 4096])
                    holds = np.zeros((m, 4096), np.float32)
                    holds[row[a:b], token[a:b] - first] = 1
                    common += holds @ holds.T
            common = common.astype(np.int64)
            linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
            np.fill_diagonal(linked, True)
            while True:  # spread the smallest row number through each component
                lower = np.where(linked, root[None, :], m).min(axis=1)
                lower = np.minimum(lower, lower[lower])
                if (lower == root).all():
                    break
                root = lower
        joined = np.flatnonzero(root != np.arange(m))
        return pa.table({"a": pa.array(key[joined]), "b": pa.array(key[root[joined]])})
    return run


def _lightest_work(sizes: dict[int, int], percent: int) -> int:
    """The boundary with the fewest rows: subsets of light sets against parts and shingles of heavy ones."""
    most = -(-(100 + percent) // (100 - percent)) - 1  # larger linked sets can differ by two shingles

    def work(boundary: int) -> float:
        light = sum(n * (s + 1) for s, n in sizes.items() if s <= boundary)
        heavy = sum(n * (s + _dealings_of(c) * float(_parts_of(np.array([c]), percent)[0]))
                    for s, n in sizes.items() if 100 * s > percent * boundary for c in _class_of(np.array([s])))
        return light + heavy

    return min((0, *range(100 // (100 - percent), most + 1)), key=work)


def jaccard_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n_words: int = 5,
                   percent: int = 80) -> DataFrame:
    """Group every row of ``docs`` with all rows reachable over links of at least ``percent`` % similarity.

    Returns ``doc_id``, ``n_shingles`` (distinct ``n_words``-word shingles; a shorter text is one shingle) and
    ``component_id``, the smallest id of the group. Words are separated by white space and compared with A-Z
    lower-cased. A text without words, or null, links with nothing. A null id never names a group of others.
    """
    most = -(-(100 + percent) // (100 - percent)) - 1
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    kind = rows.schema["doc"].dataType.simpleString()
    sketch = materialize(rows.mapInArrow(
        _sketch(n_words, percent, most),
        f"doc {kind}, text_hash long, size long, set_key long, parts array<long>, subsets array<long>"))
    filled = sketch.where("size > 0")
    sizes = {r["size"]: r["n"] for r in filled.where(F.col("size") <= 2 * most).groupBy("size").agg(
        F.count_distinct("set_key").alias("n")).collect()}
    boundary = _lightest_work(sizes, percent)

    # Light: a set is linked with its subsets of one shingle less, if they are large enough.
    light = filled.where(F.col("size") <= boundary)
    less_one = (light.where(100 * (F.col("size") - 1) >= percent * F.col("size"))
                .select("set_key", F.explode("subsets").alias("subset")).distinct())
    links = lookup(less_one, "subset", light.select("set_key").distinct().select(
        F.col("set_key").alias("b"), F.col("set_key").alias("own")), "own").where("b is not null").select(
            F.col("set_key").alias("a"), "b")

    # Heavy: sets that agree in a part meet at the smallest of them.
    parts = filled.where(100 * F.col("size") > percent * boundary).select("set_key", F.explode("parts").alias("part"))
    agreed = materialize(parts.groupBy("part").agg(F.min("set_key").alias("center"), F.max("set_key").alias("last"))
                         .where("center < last").select("part", "center"))
    # Most parts belong to one set alone.
    met = materialize(lookup(likely_among(parts, "part", agreed, "part"), "part", agreed.select(F.col("part").alias("of"), "center"), "of")
                      .where("center is not null").select("center", "set_key").distinct())
    blocks = met.groupBy(F.col("center").alias("at")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), "blocks").cast("int")
    cells = lookup(met, "center", blocks, "at").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "center", "set_key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    first = filled.groupBy("set_key").agg(F.min(F.struct("doc", "text_hash")).alias("first"))
    wanted = materialize(met.select("set_key").distinct().join(first, "set_key").select(
        F.col("set_key").alias("of"), F.col("first.doc").alias("its_doc"), F.col("first.text_hash").alias("its_hash")))
    texts = likely_among(rows, "text_hash", wanted, "its_hash").join(
        wanted, F.col("doc").eqNullSafe(F.col("its_doc")) & (F.col("text_hash") == F.col("its_hash"))).select(
            "of", "text").dropDuplicates(["of"])
    compared = (lookup(cells, "set_key", texts, "of").groupBy("center", "i", "j")
                .applyInArrow(_compare(n_words, percent), "a long, b long"))

    roots = connected_components(links.union(compared))
    sets = lookup(filled.groupBy("set_key").agg(F.min("doc").alias("doc")), "set_key", roots, "node").select(
        "set_key", "doc", F.coalesce("root", "set_key").alias("root"))
    named = lookup(sets, "root", sets.groupBy("root").agg(F.min("doc").alias("component_id")).select(
        F.col("root").alias("of"), "component_id"), "of").select(F.col("set_key").alias("of"), "component_id")
    return lookup(sketch.select("doc", "size", "set_key"), "set_key", named, "of").select(
        F.col("doc").alias(doc_id), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return jaccard_groups(docs, n_words=3, percent=90)
