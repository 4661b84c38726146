"""Which tokens of one tokenizer stand for which tokens of another, counted over a corpus.

Both tokenizers encode every text in full. Places where tokens of both sides end cut the text into groups; two tokens are
linked if they share a group. A link counts once for each document that has it.

The counts of links are looked up twice: those of the ``n_frequent`` most frequent links, a table of bounded size, are
sent to every task; links outside it are rare, and only these are joined by a shuffle.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.hashing import pieces as cut
from ledgerscope.llm.pretokens import BYTE_LEVEL_SPLIT, byte_characters, read_tokenizer
from ledgerscope.operators.ranks import materialize

#: A link is one number: the first tokenizer's id times 2^32 plus the second's.
_SIDE = 32
#: Words that a worker remembers; when there are more, it starts anew.
MAX_REMEMBERED = 500_000
_NONE = np.zeros(0, np.int64)
#: Spaces and the word after them; the last word keeps the spaces at the end of the text.
_SPACED_WORDS = re.compile(r" +[^ ]+(?: +\Z)?| +\Z").findall
_workers: dict[int, Aligner] = {}


def _link_groups(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between token ids ``a`` and ``b``, whose groups take ``n_a`` and ``n_b`` of them in turn, and how often each stands there.

    In wide groups, equal tokens are linked once and counted."""
    first_a, first_b, size = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b, n_a * n_b
    wide = np.flatnonzero(size >= 100)
    size[wide] = 0
    group = np.repeat(np.arange(len(size)), size)
    at_a, at_b = np.divmod(np.arange(len(group)) - (np.cumsum(size) - size)[group], n_b[group])
    links = [(a[first_a[group] + at_a].astype(np.int64) << _SIDE) + b[first_b[group] + at_b]]
    times = [np.ones(len(group), np.int64)]
    for g in wide:
        own_a, often_a = np.unique(a[first_a[g]:first_a[g] + n_a[g]], return_counts=True)
        own_b, often_b = np.unique(b[first_b[g]:first_b[g] + n_b[g]], return_counts=True)
        links.append(np.add.outer(own_a.astype(np.int64) << _SIDE, own_b.astype(np.int64)).ravel())
        times.append(np.outer(often_a, often_b).ravel())
    return np.concatenate(links), np.concatenate(times)


class Aligner:
    """Encodes texts with both tokenizers and aligns them; lives as long as its worker."""

    def __init__(self, byte_level: str, sentence_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        original = {c: bytes([i]) for i, c in enumerate(byte_characters())}
        vocabulary = self.first.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = b"".join(original.get(c, c.encode()) for c in token)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=sentence_model)
        names = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.sizes = [np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b)]
        # Ids as text with what follows them: inside a group, and at the end of its first and its second side.
        self.written = [b"%d%b" % (i, after) for x, end in ((self.bytes_a, b"|"), (self.bytes_b, b";")) for after in (b",", end) for i in range(len(x))]
        self.whole_words = not any("▁" in p.lstrip("▁") for p in names)
        self.fast = self._rank_encoder()
        self.words: dict[str, bytes | None] = {}

    def _rank_encoder(self) -> Any:
        """The same byte-pair merges in a library that runs them several times faster. A byte-level vocabulary is
        numbered in the order of its merges, which makes ids ranks."""
        import tiktoken

        special = set(self.first.get_added_tokens_decoder())
        ranks = {t: i for i, t in enumerate(self.bytes_a) if i not in special}
        return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode_first(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of the byte-level tokenizer, whose tokens spell any text. Libraries differ on characters newer than their Unicode
        tables, so texts with characters that Python doesn't know either go to the tokenizer's own library."""
        new = [not t.isascii() and any(unicodedata.category(c) == "Cn" for c in set(t)) for t in texts]
        return [np.array(self.first.encode(t, add_special_tokens=False).ids, np.uint32) if n else self.fast.encode_to_numpy(t)
                for t, n in zip(texts, new, strict=True)]

    def encode_second(self, spaced: list[str]) -> list[np.ndarray | None]:
        """Ids of the sentence tokenizer; None where its tokens don't spell the text. No piece of its goes on past a space,
        so each word is encoded once."""
        split = [_SPACED_WORDS(t) if self.whole_words else [t] for t in spaced]
        if len(self.words) > MAX_REMEMBERED:
            self.words = {}
        known = self.words
        new = list(set().union(*split).difference(known))
        # The library puts a space before what it encodes.
        for word, ids in zip(new, self.second.encode([w[1:] for w in new], num_threads=1), strict=True):
            spelt = b"".join(map(self.bytes_b.__getitem__, ids)) == word.encode()
            known[word] = array("I", ids).tobytes() if spelt else None
        found = [list(map(known.__getitem__, words)) for words in split]
        return [None if None in ids else np.frombuffer(b"".join(ids), np.uint32) for ids in found]

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray, np.ndarray]:
        """Groups of ids ``a`` and ``b`` that spell the same text: their number, the digest of their text, their links, and how often
        each of these stands there."""
        ends_a, ends_b = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        place = np.searchsorted(ends_b, ends_a)
        shared_a, shared_b = ends_b[place] == ends_a, np.zeros(len(b), bool)
        last_a = np.flatnonzero(shared_a)
        last_b = place[last_a]
        shared_b[last_b] = True
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        # The ids of a group stand together, those of the first side before those of the second.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)] = a + len(self.bytes_a) * shared_a
        order[np.arange(len(b)) + np.repeat(np.cumsum(n_a), n_b)] = b + len(self.bytes_b) * shared_b + 2 * len(self.bytes_a)
        text = b"".join(map(self.written.__getitem__, order.tolist()))
        return len(n_a), hashlib.sha256(text[:-1]).hexdigest(), *_link_groups(a, b, n_a, n_b)

    def documents(self, texts: list[str]) -> Iterator[tuple]:
        """Token and group counts, links in all, digest of the groups, and packed links of every text."""
        spaced = [" " + t for t in texts]
        for t, a, b in zip(texts, self.encode_first(spaced), self.encode_second(spaced), strict=True):
            if not t or b is None:
                yield 0, 0, 0, 0, "", _pack(_NONE, _NONE)
                continue
            n_groups, digest, links, times = self.align(a, b)
            own, which = np.unique(links, return_inverse=True)
            often = np.bincount(which, times).astype(np.int64)
            yield len(a), len(b), n_groups, int(often.sum()), digest, _pack(own, often)


def _pack(*columns: np.ndarray) -> bytes:
    """Equally long arrays of whole numbers, the first ascending, compressed byte plane by byte plane."""
    first, *rest = columns
    planes = np.stack([np.diff(first, prepend=0), *rest]).astype("<i8").view(np.uint8).reshape(len(columns), -1, 8)
    return len(first).to_bytes(8, "little") + pa.compress(planes.transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpack(stored: bytes, n_columns: int = 2) -> np.ndarray:
    n = int.from_bytes(stored[:8], "little")
    if not n:
        return np.zeros((n_columns, 0), np.int64)
    planes = np.frombuffer(pa.decompress(stored[8:], n * 8 * n_columns, "zstd"), np.uint8).reshape(n_columns, 8, n)
    columns = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8").reshape(n_columns, n)
    return np.concatenate((np.cumsum(columns[:1], axis=1), columns[1:]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of the task that have each link, added up as often as memory asks for it."""
    def added(links: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        every, place = np.unique(np.concatenate(links), return_inverse=True)
        return every, np.bincount(place, np.concatenate(counts)).astype(np.int64)

    links, counts, size = [_NONE], [_NONE], 0

    def rows() -> Iterator[pa.RecordBatch]:
        every, n = added(links, counts)
        for at in range(0, len(every), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(every[at:at + (1 << 16)]), pa.array(n[at:at + (1 << 16)])], ["link", "n"])

    for batch in batches:
        for stored in batch.column("links").to_pylist():
            own = _unpack(stored)[0]
            links.append(own)
            counts.append(np.ones(len(own), np.int64))
            size += len(own)
            if size > 4_000_000:
                every, n = added(links, counts)
                links, counts, size = [every], [n], len(every)
                if size > 2_000_000:
                    yield from rows()
                    links, counts, size = [_NONE], [_NONE], 0
    yield from rows()


def _look_up(table: Any):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the frequent links of each document, and its other links."""
        known, counts, best = table.value
        for batch in batches:
            sums, n_best, rare, rare_times = [], [], [], []
            for stored in batch.column("links").to_pylist():
                links, times = _unpack(stored)
                place = np.searchsorted(known, links)
                place[place == len(known)] = 0
                here = known[place] == links if len(known) else np.zeros(len(links), bool)
                sums.append(int((counts[place[here]] * times[here]).sum()))
                n_best.append(int(times[here][best[place[here]]].sum()))
                rare.append(links[~here])
                rare_times.append(times[~here])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sums, pa.int64()), pa.array(n_best, pa.int64()), pa.array(rare, pa.list_(pa.int64())),
                 pa.array(rare_times, pa.list_(pa.int64()))], ["row", "count_sum", "n_best", "rare", "times"])
    return run


def _frequent(counts: DataFrame, n_frequent: int) -> int:
    """The least count from which on there are at most ``n_frequent`` links, give or take a step of an eighth."""
    step = F.floor(F.log2("n") * 8)
    steps = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("links"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    total, least = 0, 1 << 62
    for s in steps:
        total += s.links
        if total > n_frequent:
            break
        least = s.least
    return least


def align_tokenizers(docs: DataFrame, doc_id: str, text: str, byte_level: str, sentence_model: str,
                     n_frequent: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Alignment of every text, and the corpus-wide table of links.

    The first frame has for each row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens in
    one group), ``n_best`` (those whose link is the most frequent of its first id, ties included), ``count_sum`` (the links' document
    counts added up) and ``groups_sha256`` (digest of the groups written as ``a1,a2|b1;a3|b2``). The second has ``a``, ``b`` (ids),
    ``n`` (documents with that link) and ``best``.

    ``byte_level`` and ``sentence_model`` are tokenizer files. A space is put before each text. Texts that are null or empty, or whose
    tokens don't spell them out in full, have no tokens: zeros and an empty digest. Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    with open(sentence_model, "rb") as f:
        files = spark.sparkContext.broadcast((read_tokenizer(byte_level), f.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(files.value)
        aligner = _workers.get(key) or _workers.setdefault(key, Aligner(*files.value))
        for batch in cut(batches, "text", 1 << 20):
            columns = zip(*aligner.documents([t or "" for t in batch.column("text").to_pylist()]), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *map(pa.array, columns)],
                                             ["doc", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    encoded = materialize(rows.mapInArrow(
        encode, f"doc {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary")
        .withColumn("row", F.monotonically_increasing_id()))

    counted = materialize(encoded.select("links").mapInArrow(_count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")))
    first = F.shiftright("link", _SIDE)
    # One row for each token of the first vocabulary.
    highest = counted.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    counts = counted.withColumn("a", first).join(F.broadcast(highest), "a").select("link", "n", (F.col("n") == F.col("most")).alias("best"))
    least = _frequent(counted, n_frequent)
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values("link")
    table = spark.sparkContext.broadcast((frequent["link"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), frequent["best"].to_numpy(bool)))

    summed = materialize(encoded.select("row", "links").mapInArrow(
        _look_up(table), "row long, count_sum long, n_best long, rare array<long>, times array<long>"))
    rare = (summed.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", "x.times", F.col("x.rare").alias("link"))
            .join(counts.where(F.col("n") < least), "link").groupBy("row")
            .agg(F.sum(F.col("n") * F.col("times")).alias("more_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")))
    total = summed.select("row", "count_sum", "n_best").join(rare, "row", "left").select(
        "row", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
    result = encoded.drop("links").join(total, "row").select(
        F.col("doc").alias(doc_id), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return result, counts.select(first.alias("a"), F.col("link").bitwiseAND((1 << _SIDE) - 1).alias("b"), "n", "best")


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document in two public vocabularies correspond."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(os.path.join(folder, "documents.parquet")), "doc_id", "text",
                            os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))[0]
