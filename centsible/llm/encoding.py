"""Encode texts with a fixed byte-pair tokenizer, and decode them again.

Texts are cut where a rolling hash of the last characters hits a pattern, so a
passage shared by several documents falls into the same chunks wherever it
stands, and a task puts each distinct chunk together once, from words that it
encodes once each.  A cut may split a word: every join is put together anew over
both sides, out to the next white space.  The tokenizer must treat white space as a hard boundary that yields no
token, so that the pieces agree exactly with encoding the text whole;
``ChunkEncoder`` refuses any other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import by_size, codes

CUT_EVERY = 256
#: Characters of words, and of chunks, whose ids a task remembers.
CACHED_CHARS = 2_000_000
CACHED_LENGTH = 4 * CUT_EVERY
ENCODED = "ids binary, decoded string"


def cut_points(text: str) -> list[int]:
    """Positions after which the rolling hash of four characters asks for a cut."""
    c = codes(text)
    if len(c) < CUT_EVERY:
        return []
    h = c[3:] * np.uint32(0x85EBCA6B)
    for back, factor in ((2, 0xC2B2AE35), (1, 0x27D4EB2F), (0, 0x165667B1)):
        h += c[back:len(c) - 3 + back] * np.uint32(factor)
    h ^= h >> np.uint32(15)
    return (np.flatnonzero(h % np.uint32(CUT_EVERY) == 0) + 4).tolist()


class ChunkEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        whole, parts = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("ab cd", "abcd"))
        alone = [i for t in ("ab", "cd") for i in self.tokenizer.encode(t, add_special_tokens=False).ids]
        spaced = self.tokenizer.encode(" ab \n\t cd ", add_special_tokens=False).ids
        if not whole == alone == spaced:
            raise ValueError(f"{path}: white space is not a boundary without tokens")
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, bytes] = {"": b""}
        self.chunks: dict[str, bytes] = {}
        self.word_chars = self.chunk_chars = 0

    def learn(self, words: set[str]) -> None:
        """Encode new words together, and split the ids where words begin."""
        if self.word_chars > CACHED_CHARS:
            self.words, self.word_chars = {"": b""}, 0
        missing = list(words.difference(self.words))
        if missing:
            self.word_chars += sum(map(len, missing))
            encoded = self.tokenizer.encode(" ".join(missing), add_special_tokens=False)
            begins = np.cumsum([0, *(len(word) + 1 for word in missing)])
            ends = np.searchsorted([start for start, _ in encoded.offsets], begins).tolist()
            ids = np.array(encoded.ids, "<u4").tobytes()
            for word, first, last in zip(missing, ends, ends[1:]):
                self.words[word] = ids[4 * first:4 * last]

    def encode_words(self, words: list[str]) -> bytes:
        return b"".join(map(self.words.__getitem__, words))

    def encode_chunk(self, chunk: str) -> bytes:
        found = self.chunks.get(chunk)
        if found is None:
            found = self.encode_words(chunk.split(" "))
            if self.chunk_chars > CACHED_CHARS:
                self.chunks, self.chunk_chars = {}, 0
            if len(chunk) <= CACHED_LENGTH:
                self.chunks[chunk] = found
                self.chunk_chars += len(chunk)
        return found

    def encode(self, text: str) -> bytes:
        text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
        self.learn(set(text.split(" ")))
        out, at = [], 0
        for cut in cut_points(text):
            if cut <= at:
                continue
            left = text.rfind(" ", at, cut)
            right = text.find(" ", cut)
            left, right = at if left < 0 else left, len(text) if right < 0 else right
            out += [self.encode_chunk(text[at:left]), self.encode_words(text[left:right].split(" "))]
            at = right
        return b"".join([*out, self.encode_chunk(text[at:])])

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """Struct of ``ids`` (packed little-endian unsigned 32-bit integers) and
    ``decoded`` (those ids as text, special tokens included).

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can
    read.  A null text counts as empty, and an empty one has no ids and decodes
    to the empty string.  Texts of any length are encoded whole."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with_cache = encoder(tokenizer)
        for batch in batches:
            texts = batch.tolist()
            for part in by_size(texts):
                ids = [with_cache.encode(t) for t in texts[part]]
                yield pd.DataFrame({"ids": ids, "decoded": [with_cache.decode(i) for i in ids]})
        with_cache.forget()
    return F.pandas_udf(run, ENCODED)(F.coalesce(text, F.lit("")))


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
