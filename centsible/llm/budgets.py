"""Exact token counts for every prefix of a text.

``prefix_token_counts`` stores, for each number of leading characters, how many
tokens that prefix has; the length of a text, whether it fits a limit and where
to cut it are then look-ups, without encoding anything again.

Within a word the counts come from dynamic programming over its bytes: the last
token of each prefix is the one vocabulary entry that can follow the last token
of the shorter prefix it extends, where two tokens can stand side by side only
if the tokenizer keeps them apart.  The tokenizer must be a byte-level one with
the usual split into contractions, words, numbers, signs and white space.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import by_size

CACHE_ENTRIES = 600_000
CACHED_LENGTH = 64
CONTRACTION = regex.compile(r"'(?:s|t|re|ve|m|ll|d)")
#: White space together with what follows it: only there does a later character change an earlier split.
UNIT = regex.compile(r"(?:\s*[^\S ])?'(?:s|t|re|ve|m|ll|d)|\s*(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+")
#: White space and all up to the next white space: whole units, found several times faster.
#: Separator controls are signs here, as in the tokenizer's own split.
SEGMENT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
COUNTS = "n_bytes long, prefix_tokens array<int>"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b if b in plain else next(moved)) for b in range(256)]


class PrefixCounter:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        self.vocabulary = set(tokenizer.get_vocab(with_added_tokens=False))
        sizes = {}
        for token in self.vocabulary:
            if len(token) > 2:
                sizes.setdefault(token[-3:], {1, 2}).add(len(token))
        #: Lengths of the tokens that may end in three given characters, longest first.
        self.sizes = {ending: sorted(found, reverse=True) for ending, found in sizes.items()}
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.bytes = dict(enumerate(byte_characters()))
        self.apart: dict[str, bool] = {}
        self.steps: dict[str, bytes] = {}
        self.latest: tuple[str, list[str], list[int]] = "", [""], [0]

    def can_follow(self, left: str, right: str) -> bool:
        pair = f"{left} {right}"
        found = self.apart.get(pair)
        if found is None:
            if len(self.apart) > CACHE_ENTRIES:
                self.apart.clear()
            found = [t.value for t in self.model.tokenize(left + right)] == [left, right]
            self.apart[pair] = found
        return found

    def word(self, word: str) -> list[int]:
        """Tokens of each prefix of one word, from the empty one on.  What it
        has in common with the word before is taken over."""
        raw = word.encode()
        text = raw.decode("latin-1").translate(self.bytes)
        before, last, count = self.latest
        common = next((i for i, (a, b) in enumerate(zip(text, before)) if a != b), min(len(text), len(before)))
        last, count = last[:common + 1], count[:common + 1]
        vocabulary, sizes = self.vocabulary, self.sizes
        for end in range(common + 1, len(text) + 1):
            for size in sizes.get(text[end - 3:end], (2, 1)) if end > 2 else (2, 1):
                start = end - size
                if start >= 0 and (token := text[start:end]) in vocabulary and (not start or self.can_follow(last[start], token)):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
            else:
                raise ValueError(f"the vocabulary cannot spell {text[:end][-20:]!r}")
        self.latest = text, last, count
        if len(raw) == len(word):
            return count[:]
        ends = [i for i, byte in enumerate(raw) if byte & 0xC0 != 0x80]
        return [count[i] for i in [*ends, len(raw)]]

    def unit(self, unit: str) -> bytes:
        """How the count changes with each character of a unit, as 32-bit integers."""
        core = unit.lstrip() if not unit.isspace() else ""
        blank = unit[:len(unit) - len(core)]
        counts = self.word(unit if blank == " " else blank)
        if core and blank != " ":
            if blank[-1:] == " ":
                before, inside = self.word(blank[:-1])[-1], self.word(" " + core)[2:]
            else:
                before = sum(self.word(part)[-1] for part in (blank[:-1], blank[-1:]) if part)
                inside = self.word(core)[1:]
                if CONTRACTION.fullmatch(core):
                    inside[:-1] = range(1, len(core))
            counts += [before + n for n in inside]
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def segment(self, segment: str) -> bytes:
        """How the count changes with each character of a segment; its short
        units are kept, since they return with other signs around them."""
        steps, out = self.steps, []
        for unit in UNIT.findall(segment):
            found = steps.get(unit)
            if found is None:
                found = self.unit(unit)
                if len(unit) <= CACHED_LENGTH:
                    steps[unit] = found
            out.append(found)
        return b"".join(out)

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        """Tokens of each prefix of each text, where special strings are ordinary
        text.  New segments are worked out in sorted order, so that neighbours
        share their beginnings."""
        segments, steps = [SEGMENT.findall(text) for text in texts], self.steps
        if len(steps) > CACHE_ENTRIES:
            steps.clear()
        missing = sorted(set().union(*segments).difference(steps))
        for segment in missing:
            steps[segment] = self.segment(segment)
        out = [np.zeros(len(text) + 1, np.int32) for text in texts]
        for own, counts in zip(segments, out):
            np.cumsum(np.frombuffer(b"".join(map(steps.__getitem__, own)), "<i4"), out=counts[1:])
        for segment in missing:
            if len(segment) > CACHED_LENGTH:
                del steps[segment]
        return out

    def with_special(self, text: str) -> np.ndarray:
        """Tokens of each prefix of a text that holds special strings."""
        out, at, before = [np.zeros(1, np.int32)], 0, 0
        for found in self.special.finditer(text):
            partly, ahead = self.plain([text[at:found.end() - 1], text[at:found.start()]])
            before, start = before + int(ahead[-1]) + 1, before
            out += [partly[1:] + start, np.array([before], np.int32)]
            at = found.end()
        return np.concatenate([*out, self.plain([text[at:]])[0][1:] + before])

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """Tokens of each prefix of each text, from the empty one on."""
        special = {i for i, text in enumerate(texts) if self.special and self.special.search(text)}
        plain = iter(self.plain([text for i, text in enumerate(texts) if i not in special]))
        return [self.with_special(text) if i in special else next(plain) for i, text in enumerate(texts)]


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, prefix_tokens``: per row, the UTF-8 length of the text and
    the token count of each of its prefixes, from the empty one to the whole.

    Null texts count as empty and have the single count 0.  Other columns are
    left out; repeated rows are all returned."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(tokenizer)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in by_size(texts):
                yield pd.DataFrame({"id": batch["id"].iloc[part].array, "n_bytes": [len(t.encode()) for t in texts[part]],
                                    "prefix_tokens": count.counts(texts[part])})
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"id {rows.schema['id'].dataType.simpleString()}, {COUNTS}").withColumnRenamed("id", key)


def total_tokens(prefix_tokens: Column) -> Column:
    return F.element_at(prefix_tokens, -1).cast("long")


def longest_prefix(prefix_tokens: Column, limit: int) -> Column:
    """Characters of the longest prefix with at most ``limit`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= limit, i))
    return F.array_max(fits).cast("long")
