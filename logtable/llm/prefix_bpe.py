"""Byte-level BPE by dynamic programming over prefixes, and the way back to text.

For every prefix of a word the encoding ends in exactly one token. An automaton
over the vocabulary lists the tokens that end at a position; the one that fits
the last token of the prefix before it is the prefix's last token. Following
these from the end of the word gives its ids, the same as by merging pairs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from logtable.llm.merge_rules import MergeRules
from logtable.llm.workers import kept

# The word pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space inside a run of white space, where cutting before the space could change words.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
CACHED_WORDS, CACHED_PAIRS = 500_000, 1_000_000


def byte_letters() -> list[str]:
    """The printable letter by which such vocabularies write each byte."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(moved)) for b in range(256)]


class PrefixEncoder:
    """Encodes and decodes with the vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        merges = {tuple(m): i for i, m in enumerate(spec["model"]["merges"])}
        self.rules = MergeRules(lambda a, b: merges.get((a, b)))
        ids = spec["model"]["vocab"]
        self.letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(self.letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.id_bytes = {t: i.to_bytes(4, "little") for t, i in {**ids, **self.special}.items()}
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, t)) for t, i in ids.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.between = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.endings = ahocorasick.Automaton()
        for token in ids:
            self.endings.add_word(token, token)
        self.endings.make_automaton()
        self.words: dict[str, bytes] = {}
        self.cache: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        """The ids of one word as little-endian unsigned 32-bit integers."""
        text, fits = "".join(map(self.letters.__getitem__, word.encode())), self.rules.fits
        last = [""] * (len(text) + 1)
        for at, token in self.endings.iter(text):
            if not last[at + 1] and fits[last[at + 1 - len(token)], token]:
                last[at + 1] = token
        found, end = [], len(text)
        while end:
            found.append(self.id_bytes[last[end]])
            end -= len(last[end])
        return b"".join(reversed(found))

    def piece(self, text: str) -> bytes:
        parts = WORDS.findall(text)
        for part in parts:
            if part not in self.words:
                self.words[part] = self.word(part)
        return b"".join(map(self.words.__getitem__, parts))

    def plain(self, text: str) -> bytes:
        """The ids of a text without special tokens.

        Words never cross a space that stands alone, so what lies between such
        spaces is encoded once and then looked up.
        """
        cache = self.cache
        if max(len(cache), len(self.words)) > CACHED_WORDS:
            cache.clear()
            self.words.clear()
        if len(self.rules.fits) > CACHED_PAIRS:
            self.rules.fits.clear()
        if INNER_SPACE.search(text):
            return self.piece(text)
        first, *rest = text.split(" ")
        for word in rest:
            if word not in cache:
                cache[word] = self.piece(" " + word)
        return self.piece(first) + b"".join(map(cache.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        if self.between is None or not any(t in text for t in self.special):
            return self.plain(text)
        return b"".join(self.id_bytes[part] if part in self.special else self.plain(part)
                        for part in self.between.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def round_trip(documents: DataFrame, definition: bytes) -> DataFrame:
    """Encode each text and decode its ids.

    Takes doc_id and text (null: empty) and ignores other columns. Returns per
    row doc_id, n_tokens, ids (binary, little-endian unsigned 32-bit) and
    decoded. Repeated rows stay repeated; an empty text has no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(PrefixEncoder, definition)
        for batch in batches:
            ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def digest(binary: bytes) -> str:
    return hashlib.sha256(binary).hexdigest()
