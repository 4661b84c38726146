"""Trie of the prefixes that conversations share, from union-find over neighbours in sorted order.

Conversations are sorted by their turns, so that those with a common beginning stand together and the trie follows from
how many turns each one shares with its neighbour. Taking these links from the deepest to the shallowest, every
merge of components makes a branching node; the nodes between two branchings lie on one chain and follow from
sums. Each task builds the forest of a run of conversations. What reaches over the edge of a run is a single
path of nodes; these partial nodes are added up by their key, which joins the forests.

A task holds the hashes of a run of at most ``run_length`` conversations, never their texts. Of one conversation all hashes
(28 bytes a turn) are held together, as is done with a long text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.hashing import mix
from ledgerscope.operators.ranks import materialize

_SEEDS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_NODE = ("open boolean, depth long, a long, b long, up_open boolean, up_a long, up_b long, conversation long, up_conversation long, "
         "n_convs long, n_children long, n_leaves long, linked_words long, words_above long, ends string, piece long")


class Run(NamedTuple):
    """Consecutive sorted conversations: ids, turn counts, and all turns' prefix keys and words so far."""

    ids: np.ndarray
    size: np.ndarray
    first: np.ndarray
    a: np.ndarray
    b: np.ndarray
    words: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Run:
        turns = batch.column("turns")
        size = np.diff(turns.offsets.to_numpy())
        flat = turns.flatten()
        first = np.concatenate(([0], np.cumsum(size)))
        depth = np.arange(len(flat)) - np.repeat(first[:-1], size)
        keys = []
        for name, seed in zip(("a", "b"), _SEEDS, strict=True):
            h = mix(flat.field(name).to_numpy().view(np.uint64) + (depth.astype(np.uint64) + np.uint64(1)) * seed)
            upto = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(h)))
            keys.append((upto[1:] ^ np.repeat(upto[first[:-1]], size)).view(np.int64))
        total = np.concatenate(([0], np.cumsum(flat.field("words").to_numpy())))
        words = total[1:] - np.repeat(total[first[:-1]], size)
        one = cls(batch.column("conversation").to_numpy(), size, first, *keys, words, np.zeros(len(size), np.int64))
        for i in range(1, len(size)):
            one.shared[i] = one.common(i - 1, one, i)
        return one

    def common(self, i: int, other: Run, j: int) -> int:
        """Turns that conversation ``i`` shares with ``j`` of ``other`` from the start."""
        n = min(self.size[i], other.size[j])
        x, y = slice(self.first[i], self.first[i] + n), slice(other.first[j], other.first[j] + n)
        differ = np.flatnonzero((self.a[x] != other.a[y]) | (self.b[x] != other.b[y]))
        return int(differ[0]) if len(differ) else int(n)

    def key(self, i: int, depth: int) -> tuple[int, int]:
        at = self.first[i] + depth - 1
        return (int(self.a[at]), int(self.b[at])) if depth else (0, 0)

    def words_upto(self, i: int, depth: int) -> int:
        return int(self.words[self.first[i] + depth - 1]) if depth > 0 else 0


def _forest(run: Run, before: int, after: int, piece: int) -> Iterator[tuple]:
    """Rows of ``_NODE`` for the trie of ``run``, whose first and last conversation share ``before`` and ``after`` turns
    with the conversations next to the run (-1: there is none)."""
    n = len(run.ids)
    following = np.append(run.shared[1:], after)
    # A component is a node of the trie: [depth, parent, smallest id, conversations, children, leaves, words of its links, a member]
    nodes = [[int(run.size[i]), -1, int(run.ids[i]), 1, 0, int(following[i] < run.size[i]), 0, i] for i in range(n)]
    nodes[0][6] = run.words_upto(0, before)
    above = list(range(n))  # union-find over conversations, by the left end of each component
    top = list(range(n))  # the node at the top of the component whose left end this is

    def find(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    for j in (np.argsort(-run.shared[1:], kind="stable") + 1).tolist():
        depth = int(run.shared[j])
        left, right = find(j - 1), find(j)
        x, y = top[left], top[right]
        if nodes[x][0] != depth:  # the link leaves the middle of a chain: a new branching node
            nodes.append([depth, -1, nodes[x][2], nodes[x][3], 1, nodes[x][5], nodes[x][6], nodes[x][7]])
            nodes[x][1] = len(nodes) - 1
            x = len(nodes) - 1
        into, from_ = nodes[x], nodes[y]
        if from_[0] == depth:  # both end here: one node
            into[4] += from_[4]
            from_[1] = -2 - x
        else:
            into[4] += 1
            from_[1] = x
        into[2], into[3] = min(into[2], from_[2]), into[3] + from_[3]
        into[5], into[6] = into[5] + from_[5], into[6] + from_[6] + run.words_upto(j, depth)
        above[right], top[left] = left, x

    def final(x: int) -> int:
        while nodes[x][1] < -1:
            x = -2 - nodes[x][1]
        return x

    root = final(top[0])
    if nodes[root][0]:
        nodes.append([0, -1, *nodes[root][2:4], 1, *nodes[root][5:]])
        nodes[root][1] = len(nodes) - 1

    ends: dict[int, list[int]] = {}
    for i in range(n):
        ends.setdefault(final(i), []).append(int(run.ids[i]))

    def is_open(member_left: bool, member_right: bool, depth: int) -> bool:
        return depth == 0 or (member_left and depth <= before) or (member_right and depth <= after)

    lefts, rights = set(), set()
    for end, seen in ((0, lefts), (n - 1, rights)):
        x = final(end)
        while x >= 0:
            seen.add(x)
            x = nodes[x][1]
            x = final(x) if x >= 0 else -1
    for x, (depth, parent, least, members, children, leaves, linked, member) in enumerate(nodes):
        if parent < -1:
            continue
        parent = final(parent) if parent >= 0 else -1
        left, right = x in lefts, x in rights
        for d in range(depth, nodes[parent][0] if parent >= 0 else -1, -1):
            own = is_open(left, right, d)
            up_here = parent >= 0 and d - 1 == nodes[parent][0]
            up_open = d > 0 and (is_open(parent in lefts, parent in rights, d - 1) if up_here else is_open(left, right, d - 1))
            up = None if d == 0 else nodes[parent][2] if up_here else least
            n_children = children if d == depth else 1
            if left and d < before:  # this child is counted in the run before
                n_children -= 1
            words_above = run.words_upto(member, d - 1)
            # Links of a chain that reach in from the run before count for the nodes that they reach.
            inside = linked - (run.words_upto(0, before) if left and d > before else 0)
            names = ",".join(map(str, ends[x])) if d == depth and x in ends else ""
            if not own:
                names = hashlib.sha256(names.encode()).hexdigest()
            yield (own, d, *run.key(member, d), up_open, *(run.key(member, d - 1) if d else (None, None)), least, up, members,
                   n_children, leaves, inside, words_above, names, piece)


def _forests(run_length: int):
    names = [c.split()[0] for c in _NODE.split(", ")]
    kinds = {"open": pa.bool_(), "up_open": pa.bool_(), "ends": pa.string()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(k, pa.int64())) for k, c in zip(
            names, zip(*rows, strict=True), strict=True)], names)

    def built(run: Run, before: int, after: int, piece: int) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _forest(run, before, after, piece):
            rows.append(row)
            if len(rows) == 1 << 16:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, after, piece = None, -1, -1, 0
        for whole in batches:
            for at in range(0, whole.num_rows, run_length):
                batch = whole.slice(at, run_length)
                run = Run.of(batch)
                if held is None:
                    before, after = batch.column("before")[0].as_py(), batch.column("after")[0].as_py()
                    piece = batch.column("part")[0].as_py() << 32
                else:
                    link = held.common(len(held.ids) - 1, run, 0)
                    yield from built(held, before, link, piece)
                    before, piece = link, piece + 1
                held = run
        if held is not None:
            yield from built(held, before, after, piece)

    return build


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ``ends`` of each node; the rows of a node follow one another."""
    key, digest, rows = None, None, []
    for batch in batches:
        for a, b, ends in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ends")), strict=True):
            if (a, b) != key:
                if key is not None:
                    rows.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["a", "b", "digest"])
            rows = []
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, digest.hexdigest())], ["a", "b", "digest"])


def _common(x: str, y: str) -> F.Column:
    """Elements that two arrays share from the start; -1 if one is null."""
    place = F.array_position(F.zip_with(x, y, lambda a, b: F.coalesce(a == b, F.lit(False))), False)
    return F.when(F.col(x).isNull() | F.col(y).isNull(), -1).when(place == 0, F.size(x)).otherwise(place - 1).cast("long")


def conversation_trie(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", every: DataFrame | None = None, run_length: int = 10_000) -> DataFrame:
    """A row for each distinct beginning of a conversation, from the empty one (depth 0) to whole conversations.

    Returns, all long but the last: ``conversation`` (the smallest id of those that begin so), ``depth`` (turns), ``parent``
    (that id for the beginning one turn shorter; null at the root), ``n_convs``, ``n_children``, ``n_leaves`` (longest
    beginnings at or below), ``saved_tokens`` (words that needn't be read again when the beginnings at or below are read once for all
    conversations) and ``ends_sha256`` (digest of the ascending, comma-joined ids of conversations that end here).

    Turns follow ``turn``, null first; equal numbers follow a hash of their content, and repeated rows are turns of their
    own. A null role or text is empty. Ids are whole numbers; rows without one are left out. ``every`` may list conversations
    (by the same id column) that have no turns. Without any conversation there are no rows.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    hashed = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conversation"), F.struct(
            F.col(turn).alias("turn"), F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
            F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("said"))
    if every is not None:
        hashed = hashed.unionByName(every.where(F.col(conversation).isNotNull()).select(
            F.col(conversation).cast("long").alias("conversation")).distinct(), allowMissingColumns=True)
    whole = hashed.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said")).select("conversation", F.transform(
        "said", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words"))).alias("turns"))
    placed = materialize(whole.repartitionByRange("turns", "conversation").sortWithinPartitions("turns", "conversation")
                         .withColumn("part", F.spark_partition_id()))
    # One row for each task, with the conversations at its edges.
    edge = F.struct("turns", "conversation")
    in_order = Window.orderBy("part")
    edges = (placed.groupBy("part").agg(F.min(edge)["turns"].alias("first"), F.max(edge)["turns"].alias("last"))
             .select("part", "first", "last", F.lag("last").over(in_order).alias("left"), F.lead("first").over(in_order).alias("right"))
             .select("part", _common("left", "first").alias("before"), _common("last", "right").alias("after")))
    nodes = materialize(placed.join(F.broadcast(edges), "part").mapInArrow(_forests(run_length), _NODE))

    reaching = nodes.where("open")
    digests = (reaching.where("ends <> ''").select("a", "b", "piece", "ends").repartition("a", "b")
               .sortWithinPartitions("a", "b", "piece").mapInArrow(_digests, "a long, b long, digest string"))
    joined = (reaching.groupBy("a", "b", "depth").agg(
        F.min("conversation").alias("conversation"), F.max(F.struct("up_a", "up_b")).alias("up"), *(F.sum(c).alias(c) for c in (
            "n_convs", "n_children", "n_leaves", "linked_words")), F.min("words_above").alias("words_above"))
        .join(digests, ["a", "b"], "left"))
    joined = materialize(joined.select("a", "b", "depth", "conversation", "up.up_a", "up.up_b", F.lit(True).alias("up_open"),
                                       F.lit(None).cast("long").alias("up_conversation"), "n_convs", "n_children", "n_leaves", "linked_words",
                                       "words_above", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends")))
    settled = nodes.where("NOT open").select(*joined.columns).unionByName(joined)
    parents = joined.select(F.col("a").alias("of_a"), F.col("b").alias("of_b"), F.col("conversation").alias("known"))
    linked = settled.join(parents, F.col("up_open") & (F.col("up_a") == F.col("of_a")) & (F.col("up_b") == F.col("of_b")), "left")
    return linked.select("conversation", "depth", F.coalesce("known", "up_conversation").alias("parent"), "n_convs", "n_children",
                         "n_leaves", (F.col("linked_words") - (F.col("n_convs") - 1) * F.col("words_above")).alias("saved_tokens"),
                         F.col("ends").alias("ends_sha256"))
