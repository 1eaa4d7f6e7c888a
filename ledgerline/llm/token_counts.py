"""Count tokens per section of a text that is encoded as a whole.

Encoding sections one by one gives other tokens than the whole text does, so
each document is encoded once.  The byte lengths of its tokens give their
spans, which are joined to the sections' spans.  A token that crosses a
boundary belongs by rule to the section of its first byte, of its last, or to
the one that holds most of it (the earlier if equal).
"""

from __future__ import annotations

import base64
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.textbatch import map_texts, utf8

# How the byte-pair vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RankTokenizer:
    """A byte-level tokenizer from a file of ranks; each worker builds its own encoder."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pattern = pattern

    @cached_property
    def encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def lengths(self) -> np.ndarray:
        """Bytes of each token."""
        lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            lengths[rank] = len(token)
        return lengths

    def token_ends(self, text: str) -> np.ndarray:
        return np.cumsum(self.lengths[np.asarray(self.encoder.encode_ordinary(text), np.int64)])


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "first") -> np.ndarray:
    """The number of tokens of each section; both cover the same bytes without gaps."""
    starts = np.append(0, token_ends[:-1]) if len(token_ends) else token_ends
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    own = first if rule == "first" else last
    if rule == "most":
        own = first.copy()
        for token in np.flatnonzero(first != last):
            inside = range(first[token], last[token] + 1)
            own[token] = max(inside, key=lambda s: (min(section_ends[s], token_ends[token])
                                                    - max(section_ends[s - 1] if s else 0, starts[token]), -s))
    return np.bincount(own, minlength=len(section_ends))


def _annotate(tokenizer: RankTokenizer, rule: str, texts: pa.Array) -> list[pa.Array]:
    data, offsets = utf8(texts)
    breaks = np.flatnonzero(data == 10) + 1
    counts, sizes = [], []
    for text, start, end in zip(texts.to_pylist(), offsets[:-1], offsets[1:]):
        inner = breaks[np.searchsorted(breaks, start, "right"):np.searchsorted(breaks, end, "right")] - start
        ends = np.append(inner, end - start)
        counts.append(attribute(tokenizer.token_ends(text or ""), ends, rule))
        sizes.append(np.diff(ends, prepend=0))
    return [pa.array(counts, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int64()))]


def section_tokens(docs: DataFrame, tokenizer: RankTokenizer, keep: list[str], text: str = "text", rule: str = "first") -> DataFrame:
    """``document`` (the kept columns), ``tokens`` and ``bytes``: one number per section.

    Sections are lines, each with its line break; a text that is NULL, empty or
    ends in a line break has an empty last one.  The tokens of all sections add
    up to those of the whole text under every ``rule`` (first, last or most).
    """
    if rule not in ("first", "last", "most"):
        raise ValueError(f"unknown rule {rule}")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    numbers = T.ArrayType(T.LongType())
    return map_texts(docs, text, keep, lambda texts: _annotate(shared.value, rule, texts),
                     [T.StructField("tokens", numbers), T.StructField("bytes", numbers)])
