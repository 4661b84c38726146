"""Token counts of every prefix of a text, from one pass over it.

The count of a prefix is the count of the pieces before its last one plus the tokens of that piece as far as it
reaches. Merging never crosses the end of a token, so what a piece has up to any character follows from shorter
beginnings of it: the last token is the one that stays as it is next to the token before. How many tokens a text has,
whether it fits a budget and where to cut it are then lookups; nothing is encoded again.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerscope.llm.hashing import pieces as cut
from ledgerscope.llm.pretokens import MAX_KEPT, PieceEncoder, byte_characters, read_tokenizer

#: Longer pieces are read one by one.
LONG_PIECE = 64
#: What may be a contraction, whose beginnings are split further.
_CONTRACTION = regex.compile(r"'..?", regex.DOTALL).fullmatch
#: Kinds of characters; those of special strings are a kind of their own.
LETTER, NUMBER, OTHER, SPACE, SPECIAL = range(5)
_KINDS = regex.compile(r"(\p{L}+)|(\p{N}+)|([^\p{White_Space}\p{L}\p{N}]+)|(\p{White_Space}+)")


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for found in _KINDS.finditer("".join(map(chr, range(len(kinds))))):
        kinds[found.start():found.end()] = found.lastindex - 1
    return kinds


def byte_level_starts(codes: np.ndarray, kinds: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Where the pieces of ``BYTE_LEVEL_SPLIT`` begin in characters ``codes``; none crosses an ``edge``, the start of a text."""
    start = edge.copy()
    start[1:-1] |= kinds[1:] != kinds[:-1]
    # The last white space before a word is apart from the white space before it. A blank begins the word's piece.
    last = np.flatnonzero((kinds == SPACE) & start[1:] & ~edge[1:])
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    quote = np.flatnonzero((codes == 39) & start[:-1] & (kinds == OTHER) & ~edge[1:])
    one, two = codes[quote + 1].astype(np.int64), codes[np.minimum(quote + 2, len(codes) - 1)]
    short = np.isin(one, [*map(ord, "stmd")])
    long = np.isin((one << 32) + two, [(ord(x) << 32) + ord(y) for x, y in ("re", "ve", "ll")]) & ~edge[quote + 2]
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    return np.flatnonzero(start[:-1])


def _character_ends(words: list[bytes]) -> np.ndarray:
    """Which bytes of the joined words end a character."""
    return np.append(np.frombuffer(b"".join(words), np.int8)[1:] >= -64, True)


class PrefixCounts(NamedTuple):
    """Tokens up to each character of several texts, where each text begins among them, and the tokens of each text."""

    counts: np.ndarray
    bounds: np.ndarray
    totals: np.ndarray


class TokenEnds:
    """Finds how many tokens each beginning of a word has, for many words at once, one character after the other.

    The last token of a beginning is the longest one it ends with that stays as it is next to the last token before it.
    Words and tokens are bytes here. A state is the longest end of what was read that begins a token, and tokens go by their state."""

    def __init__(self, tokenizer: Tokenizer):
        self.model, characters = tokenizer.model, byte_characters()
        vocabulary = set(filter(set(characters).issuperset, tokenizer.get_vocab(with_added_tokens=False)))
        self.names = sorted({t[:n] for t in vocabulary for n in range(len(t) + 1)}, key=len)
        state, code = {h: i for i, h in enumerate(self.names)}, {c: i for i, c in enumerate(characters)}
        self.size = np.fromiter(map(len, self.names), np.int32, len(state))
        parent = np.array([state[h[:-1]] for h in self.names])
        byte = np.array([code[h[-1]] if h else 0 for h in self.names])
        shorter = np.zeros(len(state), np.int32)
        self.follow = np.zeros((len(state), 256), np.int32)
        level = np.searchsorted(self.size, np.arange(self.size[-1] + 3))
        for own, end, after in zip(level, level[1:], level[2:], strict=False):
            self.follow[own:end] = self.follow[shorter[own:end]]
            longer = slice(end, after)
            shorter[longer] = self.follow[parent[longer], byte[longer]]
            self.follow[parent[longer], byte[longer]] = np.arange(end, after)
        is_token = np.fromiter(map(vocabulary.__contains__, self.names), bool, len(state))
        #: The longest token that a state ends with, and the next shorter one that a token ends with.
        self.token, self.next = np.where(is_token, np.arange(len(state), dtype=np.int32), 0), np.zeros(len(state), np.int32)
        for own, end in zip(level[1:], level[2:], strict=False):
            self.next[own:end] = self.token[shorter[own:end]]
            self.token[own:end] = np.where(is_token[own:end], self.token[own:end], self.next[own:end])
        # Pairs of tokens seen before and whether the second stays; a new pair takes the place of an older one.
        self.pairs, self.stay = np.full(1 << 20, -1), np.zeros(1 << 20, bool)

    def _tried(self, before: int, token: int) -> bool:
        both = [self.names[i] for i in (before, token) if i]
        return [t.value for t in self.model.tokenize("".join(both))] == both

    def _stays(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token is still a token of its own when it follows the one before it."""
        pair = before.astype(np.int64) << 32 | token
        place = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        stay, new = self.stay[place], np.flatnonzero(self.pairs[place] != pair)
        if len(new):
            _, first, which = np.unique(pair[new], return_index=True, return_inverse=True)
            first = new[first]
            found = np.array(list(map(self._tried, before[first].tolist(), token[first].tolist())))
            stay[new] = found[which]
            self.pairs[place[first]] = pair[first]
            self.stay[place[first]] = found
        return stay

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Tokens up to each byte of each word, one word after the other."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-size, kind="stable")
        column = np.empty_like(order)
        column[order] = np.arange(len(order))
        column, row = np.repeat(column, size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        letters = np.zeros((size.max(), len(words)), np.uint8)
        letters[row, column] = np.frombuffer(b"".join(words), np.uint8)
        last, counts = np.zeros((2, len(letters) + 1, len(words)), np.int32)
        state = np.zeros(len(words), np.int32)
        for end, n in enumerate(np.searchsorted(-size[order], -np.arange(1, len(letters) + 1), "right"), 1):
            state = self.follow[state[:n], letters[end - 1, :n]]
            token, open_ = self.token[state], np.arange(n)
            while len(open_):
                tried = token[open_]
                if not tried.all():
                    raise ValueError("the vocabulary lacks a byte of the text")
                open_ = open_[~self._stays(last[end - self.size[tried], open_], tried)]
                token[open_] = self.next[token[open_]]
            last[end, :n] = token
            counts[end, :n] = counts[end - self.size[token], np.arange(n)] + 1
        return counts[row + 1, column]

    def long_counts(self, word: bytes) -> np.ndarray:
        """The same for a single long word."""
        last, counts, state = [0], [0], 0
        known: dict[tuple[int, int], bool] = {}
        for end, byte in enumerate(word, 1):
            state = self.follow.item(state, byte)
            token = self.token.item(state)
            while token:
                pair = last[end - self.size.item(token)], token
                if known[pair] if pair in known else known.setdefault(pair, self._tried(*pair)):
                    break
                token = self.next.item(token)
            else:
                raise ValueError(f"the vocabulary lacks byte {byte}")
            last.append(token)
            counts.append(counts[end - self.size.item(token)] + 1)
        return np.array(counts[1:])


class PrefixEncoder(PieceEncoder):
    """``encoded[piece]`` is where ``upto`` holds the tokens of the piece up to each of its characters."""

    def __init__(self, spec: str, value):
        super().__init__(spec, value)
        tokenizer, rules = Tokenizer.from_str(spec), json.loads(spec)
        self.ends = TokenEnds(tokenizer)
        self.kinds = character_kinds()
        self.byte_level = rules["pre_tokenizer"]["type"] == "ByteLevel" and not rules["normalizer"]
        self.forget()

    def forget(self) -> None:
        self.encoded, self.upto, self.totals = {}, array("i"), {}
        for special in self.special:
            # What it has before its end depends on the text before it, see ``prefix_counts``.
            self._keep([special], np.ones(len(special), np.int32))

    def _keep(self, pieces: list[str], counts: np.ndarray) -> None:
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.encoded.update(zip(pieces, (len(self.upto) + np.cumsum(size) - size).tolist(), strict=True))
        self.upto.frombytes(counts.astype(np.int32).tobytes())

    def _tokens(self, piece: str) -> int:
        return len(self.model.tokenize(piece.encode().decode("latin-1").translate(self.characters)))

    def places(self, pieces: list[str]) -> np.ndarray:
        """Where ``upto`` holds the tokens of distinct ``pieces``; those not met before are added."""
        if max(len(self.encoded), len(self.upto) // 32, len(self.totals)) > MAX_KEPT:
            self.forget()
        found = list(map(self.encoded.get, pieces))
        unknown = [i for i, at in enumerate(found) if at is None]
        new = [pieces[i] for i in unknown]
        short = [p for p in new if len(p) <= LONG_PIECE and not _CONTRACTION(p)]
        if short:
            words = [p.encode() for p in short]
            self._keep(short, self.ends.counts(words)[_character_ends(words)])
        for piece in [p for p in new if len(p) > LONG_PIECE or _CONTRACTION(p)]:
            if _CONTRACTION(piece):
                self._keep([piece], np.array([self._total(piece[:n]) for n in range(1, len(piece) + 1)]))
            else:
                self._keep([piece], self.ends.long_counts(piece.encode())[_character_ends([piece.encode()])])
        for i, piece in zip(unknown, new, strict=True):
            found[i] = self.encoded[piece]
        return np.array(found)

    def _total(self, text: str) -> int:
        """Tokens of a short text without special strings."""
        if text not in self.totals:
            self.totals[text] = sum(map(self._tokens, self.split(text)))
        return self.totals[text]

    def _cut(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """All texts as one, where each begins in it, the kinds of its characters, and where its pieces begin."""
        split = None if self.byte_level else list(map(self.pieces, texts))
        if split:
            texts = list(map("".join, split))
        text = "".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        edge = np.zeros(len(text) + 1, bool)
        edge[bounds] = True
        for i in [i for i, t in enumerate(texts) if any(s in t for s in self.special)]:
            at = bounds[i]
            for part in self.around_special(texts[i]):
                edge[at] = True
                if part in self.special:
                    kinds[at:at + len(part)] = SPECIAL
                at += len(part)
        if split:
            length = np.array([len(p) for some in split for p in some], np.int64)
            return text, bounds, kinds, np.cumsum(length) - length
        return text, bounds, kinds, byte_level_starts(codes, kinds, edge) if text else np.zeros(0, np.int64)

    def prefix_counts(self, texts: list[str]) -> PrefixCounts:
        """Tokens of each prefix of each text, by its characters."""
        text, bounds, kinds, start = self._cut(texts)
        if not text:
            return PrefixCounts(np.zeros(0, np.int32), bounds, np.zeros(len(texts), np.int64))
        data, length = text.encode(), np.diff(start, append=len(text))
        begin = start if len(data) == len(text) else np.flatnonzero(np.frombuffer(data, np.int8) >= -64)[start]
        offsets = pa.py_buffer(np.append(begin, len(data)).astype(np.int64))
        pieces = pa.LargeStringArray.from_buffers(len(start), offsets, pa.py_buffer(data)).dictionary_encode()
        number = pieces.indices.to_numpy()
        one = np.zeros(len(pieces.dictionary), np.int64)
        one[number] = np.arange(len(start))
        names = [text[i:j] for i, j in zip(start[one].tolist(), (start + length)[one].tolist(), strict=True)]
        shift = np.repeat(self.places(names)[number] - start, length)
        upto = np.frombuffer(self.upto, np.int32)[shift + np.arange(len(text))]
        sums = np.concatenate(([0], np.cumsum(upto[start + length - 1], dtype=np.int64)))
        first = np.searchsorted(start, bounds)
        before = (sums[:-1] - np.repeat(sums[first[:-1]], np.diff(first))).astype(np.int32)
        counts = upto + np.repeat(before, length)
        # White space at the end of a text is one piece, but its last character is apart when a word follows.
        inside = np.ones(len(start), bool)
        inside[first[:-1][np.diff(first) > 0]] = False
        space = kinds[start] == SPACE
        for i in np.flatnonzero(space[1:] & space[:-1] & (kinds[start[1:] - 1] == SPACE) & inside[1:]) + 1:
            counts[start[i]] = before[i - 1] + self._total(text[start[i - 1]:start[i] + 1])
        for i in np.flatnonzero(kinds[start] == SPECIAL):
            # Cut off before its end, a special string is plain text and can join the piece before it.
            joined = text[start[i - 1]:start[i]] if inside[i] and kinds[start[i - 1]] != SPECIAL else ""
            for n in range(1, length[i]):
                counts[start[i] + n - 1] = before[i - 1 if joined else i] + self._total(joined + text[start[i]:start[i] + n])
        return PrefixCounts(counts, bounds, np.diff(sums[first]))


def prefix_token_counts(docs: DataFrame, doc_id: str, text: str, tokenizer: str, limit: int) -> DataFrame:
    """Token counts of every row of ``docs`` and of all prefixes of its text, without begin, end or padding tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``head_chars``, the length in characters of the longest
    prefix of at most ``limit`` tokens, and the table of prefixes: the arrays ``ends`` (1, 2, ... characters) and
    ``counts`` (tokens), which ``tokens_of_prefix`` and ``longest_prefix`` read. A null text is empty, and an
    empty one has an empty table. Repeated rows are counted each. ``tokenizer`` is the path of a byte-level
    tokenizer file, read once where the job starts.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder.shared(spec.value, len)
        for batch in cut(batches, "text", 1 << 20):
            counts, bounds, totals = encoder.prefix_counts([t or "" for t in batch.column("text").to_pylist()])
            fit = np.concatenate(([-1], np.flatnonzero(counts <= limit)))
            last = fit[np.searchsorted(fit, bounds[1:]) - 1]
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc"), "n_bytes": pc.binary_length(batch.column("text")).cast(pa.int64()).fill_null(0),
                "n_tokens": pa.array(totals, pa.int64()), "head_chars": pa.array(np.maximum(last + 1 - bounds[:-1], 0), pa.int64()),
                "counts": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(counts))})

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc {kind}, n_bytes long, n_tokens long, head_chars long, counts array<int>")
    return counted.select(F.col("doc").alias(doc_id), "n_bytes", "n_tokens", "head_chars",
                          F.slice(F.sequence(F.lit(1), F.size("counts") + 1), 1, F.size("counts")).alias("ends"), "counts")


def longest_prefix(budget: int | Column, counts: str = "counts") -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    within = F.transform(counts, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(within), F.lit(0))


def tokens_of_prefix(chars: int | Column, counts: str = "counts") -> Column:
    """Tokens of the first ``chars`` characters, or of the whole text if it has fewer."""
    return F.coalesce(F.get(counts, F.least(F.lit(chars) if isinstance(chars, int) else chars, F.size(counts)) - 1), F.lit(0))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of all its prefixes (``counts``), and where to cut those of more than 512."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counted = prefix_token_counts(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 512)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "head_chars",
                          "ends", "counts")
