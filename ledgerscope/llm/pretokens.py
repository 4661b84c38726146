"""Exact subword encoding of many texts at the cost of encoding their distinct words.

A subword tokenizer first splits a text into pieces (roughly words) and encodes each on its own. The same
pieces come again and again, so each Python worker keeps the encoding of the pieces it has met. The split
rule, the normalisation and the special tokens are read from the tokenizer's own JSON file.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable
from typing import Any

import regex

#: The split rule that a byte-level pre-tokenizer has built in.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces kept per worker; when there are more, the worker starts anew.
MAX_KEPT = 1_000_000

_shared: dict[tuple[str, str], PieceEncoder] = {}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    shifted = {b: 256 + i for i, b in enumerate(others)}
    return [chr(shifted.get(b, b)) for b in range(256)]


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, to hand to tasks on machines that may not have the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class PieceEncoder:
    """Splits texts into pieces and maps each to ``value`` of its token ids (``encoded[piece]``)."""

    def __init__(self, spec: str, value: Callable[[list[int]], Any]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model, self.value = Tokenizer.from_str(spec).model, value
        rules = json.loads(spec)
        steps = rules["pre_tokenizer"].get("pretokenizers", [rules["pre_tokenizer"]])
        split = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_SPLIT)
        self.split = regex.compile(split.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        normal = (rules["normalizer"] or {}).get("normalizers", [])
        self.lower = any(n["type"] == "Lowercase" for n in normal)
        self.compose = any(n["type"] == "NFC" for n in normal)
        self.special = {t["content"]: value([t["id"]]) for t in rules["added_tokens"]}
        self.around_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.characters = dict(enumerate(byte_characters()))
        self.encoded = dict(self.special)

    @classmethod
    def shared(cls, spec: str, value: Callable[[list[int]], Any]) -> PieceEncoder:
        """The worker's encoder for this tokenizer and value, with what it has learnt from earlier tasks."""
        key = (spec, f"{cls.__qualname__} {value.__qualname__}")
        if key not in _shared:
            _shared[key] = cls(spec, value)
        return _shared[key]

    def _plain(self, text: str) -> list[str]:
        if self.compose and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lower:  # str.lower() treats a final capital sigma by its context, tokenizers don't
            text = text.lower() if "Σ" not in text else "".join(map(str.lower, text))
        return self.split(text)

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text`` in order; special strings in it are pieces of their own."""
        if any(s in text for s in self.special):
            return [p for part in self.around_special(text)
                    for p in ([part] if part in self.special else self._plain(part))]
        return self._plain(text)

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Make sure that ``encoded`` has every piece of ``texts``."""
        if len(self.encoded) > MAX_KEPT:
            self.encoded = dict(self.special)
        new = set().union(*texts).difference(self.encoded)
        tokenize, value, characters = self.model.tokenize, self.value, self.characters
        for piece in new:
            written = piece.encode().decode("latin-1").translate(characters)
            self.encoded[piece] = value([t.id for t in tokenize(written)])
