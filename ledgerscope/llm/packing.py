"""Packing of tokenized documents into training sequences of fixed length.

All documents are thought of as one long row of tokens, each ending with an end token, and that row is cut
every ``length`` tokens. A document's place in it needs only sums: the first pass encodes the texts, notes
each document's place within its task and adds up the tokens of each task; the running sum of those few
totals gives every task its global offset, and the second pass cuts the documents there. Only the last
sequence can be short.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.hashing import pieces as cut
from ledgerscope.llm.pretokens import PieceEncoder, read_tokenizer
from ledgerscope.operators.ranks import materialize


def _packed_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_documents(docs: DataFrame, doc_id: str, text: str, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of every text followed by ``end_id``: ``doc``, ``part`` (the task), ``start`` (tokens before
    it in that task), ``n_tokens`` and ``ids`` (little-endian, 2 bytes each if they all fit, else 4)."""
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(spec.value, _packed_ids)
        part, start, end = TaskContext.get().partitionId(), 0, _packed_ids([end_id])
        for batch in cut(batches, "text", 1 << 20):
            split = [encoder.pieces(t or "") for t in batch.column("text").to_pylist()]
            encoder.learn(split)
            ids = [b"".join(map(encoder.encoded.__getitem__, p)) + end for p in split]
            n = np.array([len(x) // 4 for x in ids])
            stored = []
            for x in ids:
                wide = np.frombuffer(x, "<u4")
                stored.append(wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else x)
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc"), "part": pa.array(np.full(len(n), part), pa.int32()),
                "start": pa.array(start + np.cumsum(n) - n, pa.int64()), "n_tokens": pa.array(n, pa.int64()),
                "ids": pa.array(stored, pa.binary())})
            start += int(n.sum())

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc {kind}, part int, start long, n_tokens long, ids binary")


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            begin = batch.column("begin").to_numpy()
            n = batch.column("n_tokens").to_numpy()
            first, last = begin // length, (begin + n - 1) // length
            count = last - first + 1
            row = np.repeat(np.arange(len(n)), count)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = np.maximum(sequence * length, begin[row]) - begin[row]
            stop = np.minimum((sequence + 1) * length, begin[row] + n[row]) - begin[row]
            checks, ids = [], batch.column("ids")
            for r, a, b in zip(row.tolist(), start.tolist(), stop.tolist(), strict=True):
                stored = ids[r].as_buffer()
                wide = np.frombuffer(stored, "<u2" if stored.size < 4 * n[r] else "<u4")[a:b].astype("<u4")
                checks.append(zlib.crc32(wide))
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc").take(pa.array(row)), "start": start, "length": stop - start,
                "ids_crc32": pa.array(checks, pa.int64()), "doc_tokens": n[row], "sequence_id": sequence,
                "offset": start + begin[row] - sequence * length})
    return run


def pack_documents(docs: DataFrame, doc_id: str, text: str, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Boundary records of the packed sequences: a row for each part of a document in a sequence.

    Returns ``doc_id``, ``start`` (the document's tokens before the part), ``length``, ``ids_crc32`` (of the
    part's ids as 32-bit little-endian numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A null or empty text is only an end token. Documents keep their order within an input split.
    """
    encoded = materialize(encode_documents(docs, doc_id, text, tokenizer, end_id))
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_begin"))
    # One row for each task of the first pass.
    placed = encoded.join(F.broadcast(offsets), "part").select(
        "doc", (F.col("part_begin") + F.col("start")).alias("begin"), "n_tokens", "ids")
    kind = placed.schema["doc"].dataType.simpleString()
    packed = placed.mapInArrow(_cut(length), f"doc {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                             "sequence_id long, offset long")
    return packed.withColumnRenamed("doc", doc_id)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")), "doc_id", "text",
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
