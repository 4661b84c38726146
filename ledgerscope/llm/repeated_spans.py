"""Removal of byte strings that occur earlier in the corpus, found in suffix order.

A position's longest previous factor is the longest string that starts there and also starts at an earlier
position. With all suffixes sorted, and equal ones in corpus order, an earlier match of a suffix stands right
before it. Positions whose longest previous factor reaches ``length`` bytes lose those bytes; the first
occurrence stays.

Sorting every suffix of a corpus is out of reach, and needless, since most text occurs once. Each string of
``length`` bytes is represented by its anchor, the ``GRAM`` bytes in it with the smallest hash. Equal strings
have equal anchors, and neighbouring strings mostly share theirs, so the text falls into runs of about 35
strings with one anchor. Runs that are equal as a whole need only a comparison of hashes. Suffixes are sorted
just for runs that share an anchor but differ, which lie at the edges of repeated passages.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.hashing import mix, pieces, range_hash, range_sums, utf8
from ledgerscope.operators.ranks import materialize

GRAM = 32
#: Stands for the hash of a run that its own text has had before.
SEEN = 0
#: Runs whose suffixes are sorted together.
SORTED_RUNS = 4096


def _place(texts_hash: np.ndarray, start: np.ndarray, n: np.ndarray, back: np.ndarray) -> np.ndarray:
    """A run in one number: 17 bits of its text's hash (which tell apart texts with one id), the byte it
    starts at, its strings, and the bytes from its start to its anchor."""
    return ((texts_hash & 0x1FFFF) << 46) | (start << 14) | (n << 7) | back


def _unplace(place: np.ndarray) -> tuple[np.ndarray, ...]:
    return place >> 46, (place >> 14) & 0xFFFFFFFF, (place >> 7) & 127, place & 127


def _runs(length: int):
    window = length - GRAM + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every maximal run of strings with one anchor: hashes of the anchor and the run, and its place."""
        for batch in pieces(batches, "text", 2 << 20):
            data, bounds = utf8(batch.column("text"))
            n = len(data)
            if n < length:
                continue
            sums = range_sums(data)
            at = np.arange(n - GRAM + 1)
            bits = np.uint64(n.bit_length())
            least = (mix(range_hash(sums, at, at + GRAM)) >> bits << bits) | at.astype(np.uint64)
            width = 1
            while width * 2 <= window:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
            anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[:len(anchor)]
            fits = np.arange(len(anchor)) + length <= bounds[row + 1]
            edge = ~fits
            edge[0] = True
            edge[1:] |= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            change = np.flatnonzero(edge)
            count = np.diff(change, append=len(anchor))
            start, count = change[fits[change]], count[fits[change]]
            anchor, row = anchor[start], row[start]
            back = anchor - start
            shape = mix((back * 128 + count).astype(np.uint64))
            whole = mix(range_hash(sums, start, start + count + length - 1) + shape)
            place = _place(batch.column("text_hash").to_numpy()[row], start - bounds[row], count, back)
            gram = range_hash(sums, anchor, anchor + GRAM)
            # Texts that say one thing over and over would make its anchor a hot key. What a text repeats of
            # itself needs no comparison with others, so those runs go anywhere.
            order = np.lexsort((whole, row))
            again = order[1:][(whole[order[1:]] == whole[order[:-1]]) & (row[order[1:]] == row[order[:-1]])]
            whole[again] = SEEN
            gram[again] = mix(gram[again] + place[again].astype(np.uint64) * np.uint64(3))
            yield pa.RecordBatch.from_pydict({
                "gram": gram.view(np.int64), "run": whole.view(np.int64),
                "doc": batch.column("doc").take(pa.array(row)), "place": place})
    return run


def _contexts(length: int):
    half = (length - GRAM + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bytes of the runs to compare. A string of ``length`` bytes reaches at least ``half`` bytes beyond
        its anchor on one side, so equal strings also meet under the longer key of that side."""
        for batch in pieces(batches, "text", 2 << 20):
            out: dict[str, list] = {"key": [], "row": [], "place": [], "bytes": []}
            data, bounds = utf8(batch.column("text"))
            sums = range_sums(data)
            own = batch.column("text_hash").to_numpy() & 0x1FFFF
            lists = batch.column("unsure")
            place = lists.flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            text, start, n, back = _unplace(place)
            mine = text == own[row]
            place, row, start, n, back = (x[mine] for x in (place, row, start, n, back))
            begin = bounds[row] + start
            anchor, end = begin + back, begin + n + length - 1
            for side, used in ((0, back >= half), (1, back - n + 1 <= length - GRAM - half)):
                a, b = (anchor - half, anchor + GRAM) if side == 0 else (anchor, anchor + GRAM + half)
                out["key"].append(mix(range_hash(sums, a[used], b[used]) + np.uint64(side)).view(np.int64))
                out["row"].append(row[used])
                out["place"].append(place[used])
                out["bytes"] += [data[i:j].tobytes() for i, j in zip(begin[used].tolist(), end[used].tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({
                "key": np.concatenate(out["key"]), "doc": batch.column("doc").take(pa.array(np.concatenate(out["row"]))),
                "place": np.concatenate(out["place"]), "bytes": pa.array(out["bytes"], pa.binary())})
    return run


def earlier_matches(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts`` (ascending), whether its longest previous factor among them has ``length`` bytes.

    Suffixes are sorted by prefix doubling: the order by 2n bytes follows from the orders by n bytes of a
    position and of the position n further on. Equal suffixes stay in text order, so the neighbour before a
    suffix is its earlier match if it has one.
    """
    padded = np.concatenate((data, np.zeros(2 * length, np.uint8))).astype(np.uint64)
    key, depth = padded[:len(data) + length], 1
    while depth < 8:
        key = (key << np.uint64(8 * depth)) | np.concatenate((key[depth:], np.zeros(depth, np.uint64)))
        depth *= 2

    def ranked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        return order, rank

    while depth < length:
        _, rank = ranked(key)
        step = min(depth, length - depth)
        key = (rank << np.uint64(32)) | np.concatenate((rank[step:], np.zeros(step, np.uint64)))
        depth += step
    order, rank = ranked(key[starts])
    matched = np.zeros(len(starts), bool)
    matched[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    return matched


def _previous_factors(length: int):
    def run(group: pa.Table) -> pa.Table:
        """Strings of the group's runs that occur earlier, as runs of such strings."""
        group = group.sort_by([("doc", "ascending"), ("place", "ascending")]).combine_chunks()
        place = group["place"].to_numpy()
        data, bounds = utf8(group["bytes"].combine_chunks())
        n = np.diff(bounds) - length + 1
        doc = group["doc"].combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
        # A run comes under two keys, and a repeated row brings its runs again: each counts once.
        n[1:][(place[1:] == place[:-1]) & (doc[1:] == doc[:-1])] = 0
        run_no = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(run_no)) - np.repeat(np.cumsum(n) - n, n)
        matched = earlier_matches(data, bounds[run_no] + offset, length) if len(run_no) else np.zeros(0, bool)
        follows = np.zeros(len(matched), bool)
        follows[1:] = matched[1:] & matched[:-1] & (run_no[1:] == run_no[:-1])
        first = np.flatnonzero(matched & ~follows)
        count = np.add.reduceat(matched, np.flatnonzero(~follows))[np.searchsorted(np.flatnonzero(~follows), first)] \
            if len(first) else first
        of = run_no[first]
        text, start, _, _ = _unplace(place[of])
        found = ((text & 0x1FFFF) << 46) | ((start + offset[first]) << 14) | (count.astype(np.int64) << 7)
        return pa.table({"doc": group["doc"].take(pa.array(of)), "place": pa.array(found, pa.int64())})
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts without the bytes of their repeated strings."""
        for batch in pieces(batches, "text"):
            data, bounds = utf8(batch.column("text"))
            own = batch.column("text_hash").to_numpy() & 0x1FFFF
            lists = batch.column("repeated").fill_null([])
            places, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            text, start, n, _ = _unplace(places)
            mine = text == own[row]
            begin = (bounds[row] + start)[mine]
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + n[mine] + length - 1, -1)
            gone = np.cumsum(depth)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = bounds[:-1][bounds[:-1] < len(data)]
            opens[inner] = gone[inner]
            total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])
            removed = total(gone)
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [
                None, pa.py_buffer(np.concatenate(([0], np.cumsum(np.diff(bounds) - removed))).astype(np.int64)),
                pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc"), "n_bytes": pa.array(np.diff(bounds), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(total(opens), pa.int64()),
                "kept": kept.cast(pa.binary())})
    return run


def remove_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a text with a smaller ``doc_id`` (null comes last), or further to the front of the same
    text. Strings never cross texts, and are judged on the texts as given. Returns for each row: ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (unbroken removed stretches) and ``kept``, the remaining
    bytes, which may begin or end inside a character. A null text is empty. Exactly repeated rows count as
    one text and get equal results; different texts with one id are ordered by their hashes. ``length`` is
    from 64 to 150.
    """
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"),
                       F.xxhash64(text).bitwiseAND(F.lit(0x1FFFF)).alias("text_hash"))
    kind = rows.schema["doc"].dataType.simpleString()
    runs = rows.mapInArrow(_runs(length), f"gram long, run long, doc {kind}, place long")
    in_order = Window.partitionBy("gram", "run").orderBy(F.asc_nulls_last("doc"), "place")
    alike = Window.partitionBy("gram")
    marked = (runs.withColumn("repeated", (F.rank().over(in_order) > 1) | (F.col("run") == SEEN))
              .withColumn("shared", F.min("run").over(alike) != F.max("run").over(alike)).where("repeated or shared"))
    marks = materialize(marked.groupBy("doc").agg(
        F.collect_list(F.when(F.col("repeated"), F.col("place"))).alias("repeated"),
        F.collect_list(F.when(~F.col("repeated"), F.col("place"))).alias("unsure")).withColumnRenamed("doc", "of"))

    n_unsure = marks.agg(F.coalesce(F.sum(F.size("unsure")), F.lit(0))).first()[0]
    groups = max(1, -(-n_unsure // SORTED_RUNS))
    unsure = marks.where(F.size("unsure") > 0).select("of", "unsure")
    contexts = (rows.join(unsure, rows["doc"].eqNullSafe(unsure["of"])).select("doc", "text", "text_hash", "unsure")
                .mapInArrow(_contexts(length), f"key long, doc {kind}, place long, bytes binary"))
    matched = (contexts.groupBy(F.pmod("key", F.lit(groups)).alias("group"))
               .applyInArrow(_previous_factors(length), f"doc {kind}, place long")
               .groupBy(F.col("doc").alias("of")).agg(F.collect_list("place").alias("repeated"), F.array().cast("array<long>").alias("unsure")))
    repeated = marks.unionByName(matched).groupBy("of").agg(F.flatten(F.collect_list("repeated")).alias("repeated"))
    removed = (rows.join(repeated, rows["doc"].eqNullSafe(repeated["of"]), "left").select("doc", "text", "text_hash", "repeated")
               .mapInArrow(_remove(length), f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
    return removed.withColumnRenamed("doc", doc_id)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return remove_repeated_spans(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
