"""Find and remove passages of benchmark items in training documents.

The word sequences of all items form one generalised suffix automaton.  Each
document's words stream through it, and at every word the automaton's state
gives the longest piece of any item that ends there.  Where that reaches
``window`` words (or a whole shorter item), the piece is a hit.

The automaton grows with the items only and is broadcast; documents are read
once, never shuffled, and no state outlives a document.  Most words occur in no
item: words are first looked up by hash in the items' vocabulary, and only runs
of known words that are long enough to hold a window enter the automaton.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.textbatch import ASCII_LOWER, byte_class, map_texts, span_hashes, utf8, words

WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))  # after lower-casing A-Z

MAX_ITEM_BYTES = 256 << 20  # of all items together, as they are broadcast

HIT_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.LongType())),
]


class SuffixAutomaton:
    """All pieces of the added sequences; ``step`` tracks the longest match."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state for ``parent`` + ``word`` exactly, split off a longer one if need be."""
        child = self.next[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        clone = self._state(self.length[parent] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = clone
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = clone
            parent = self.link[parent]
        return clone

    def add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            state, parent = self._state(self.length[last] + 1, {}, 0), last
            while parent >= 0 and word not in self.next[parent]:
                self.next[parent][word] = state
                parent = self.link[parent]
            if parent >= 0:
                self.link[state] = self._split(parent, word)
            last = state

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], matched + 1
        return 0, 0


class ItemIndex:
    """The automaton, the vocabulary and the windows of all items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window = window
        self.automaton = SuffixAutomaton()
        self.windows: dict[tuple[int, ...], set[str]] = defaultdict(set)
        hashes, _, numbers, _, _ = word_hashes(pa.array([text for _, text in items], pa.string()))
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        bounds = np.searchsorted(numbers, np.arange(len(items) + 1))
        for k, (item, _) in enumerate(items):
            sequence = ids[bounds[k]:bounds[k + 1]].tolist()
            if not sequence:
                continue
            self.automaton.add(sequence)
            size = min(window, len(sequence))
            for at in range(len(sequence) - size + 1):
                self.windows[tuple(sequence[at:at + size])].add(item)
        self.sizes = sorted({len(w) for w in self.windows}, reverse=True)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of the words, -1 for those in no item."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def hits(self, sequence: list[int]):
        """``(first, last + 1, items)`` of every window that occurs in the words."""
        state = matched = 0
        for at, word in enumerate(sequence, 1):
            state, matched = self.automaton.step(state, matched, word)
            for size in self.sizes:
                if size <= matched and (found := self.windows.get(tuple(sequence[at - size:at]))):
                    yield at - size, at, found


def word_hashes(texts: pa.Array):
    data, offsets = utf8(texts)
    data = ASCII_LOWER[data]
    starts, ends, numbers = words(data, offsets, WORD_BYTES)
    return span_hashes(data, starts, ends), starts, numbers, ends, offsets


def _annotate(index: ItemIndex, texts: pa.Array) -> list[pa.Array]:
    hashes, starts, numbers, ends, offsets = word_hashes(texts)
    n_words = np.bincount(numbers, minlength=len(texts))
    hit = np.zeros(len(hashes), bool)
    items: dict[int, set[str]] = defaultdict(set)
    if index.sizes and len(hashes):
        ids = index.known(hashes)
        # A run ends at an unknown word and at the end of its document.
        key = np.where(ids >= 0, numbers, -1)
        edges = np.flatnonzero(np.diff(key)) + 1
        first, last = np.append(0, edges), np.append(edges, len(key))
        long = (key[first] >= 0) & (last - first >= index.sizes[-1])
        for a, b in zip(first[long].tolist(), last[long].tolist()):
            for i, j, found in index.hits(ids[a:b].tolist()):
                hit[a + i:a + j] = True
                items[int(numbers[a])] |= found
    spans: list[list[int]] = [[] for _ in range(len(texts))]
    marked = np.flatnonzero(hit)
    if len(marked):
        breaks = np.flatnonzero((np.diff(marked) > 1) | (np.diff(numbers[marked]) > 0))
        for a, b in zip(marked[np.append(0, breaks + 1)], marked[np.append(breaks, len(marked) - 1)]):
            base = offsets[numbers[a]]
            spans[numbers[a]] += [int(starts[a] - base), int(ends[b] - base)]
    n_hit = np.bincount(numbers[hit], minlength=len(texts))
    return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
            pa.array([sorted(items.get(k, ())) for k in range(len(texts))], pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.int64()))]


def benchmark_hits(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """``document`` (the kept columns), ``n_words, n_hit, items, spans`` of every document.

    ``spans`` lists start and end byte of each maximal hit run of words, in
    turn.  Words are runs of ASCII letters, digits and non-ASCII characters,
    A-Z lower-cased.  NULL and empty texts have no words and no hits; items
    without words match nothing; an item shorter than ``window`` must occur
    whole; items that repeat are all reported.  An empty items table hits
    nothing.  Raises ValueError if the items are too large to broadcast.
    """
    rows = items.select(F.col(item_id).cast("string"), F.col(item_text).cast("string"))
    size = rows.agg(F.sum(F.octet_length(F.col(item_text)) + 16)).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"the items hold {size} bytes; {MAX_ITEM_BYTES} can be broadcast")
    listed = [(row[0] or "", row[1]) for row in rows.collect()]
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex(listed, window))
    return map_texts(docs, text, keep, lambda texts: _annotate(index.value, texts), HIT_FIELDS)


def remove_hits(docs: DataFrame, items: DataFrame, max_coverage: float = 0.5, text: str = "text", **options) -> DataFrame:
    """The documents with every hit passage cut out, in their own columns.

    A document of which more than ``max_coverage`` of the words are hit goes
    as a whole.  Untouched documents come back unchanged, NULL texts too.
    """
    hits = benchmark_hits(docs, items, docs.columns, text, **options)
    hits = hits.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    old = F.col(f"document.`{text}`")
    # Between one span's end and the next one's start the text stays.
    stays = F.concat(F.array(F.lit(0).cast("long")), "spans", F.array(F.octet_length(old).cast("long")))
    raw = old.cast("binary")
    pieces = F.transform(F.sequence(F.lit(0), (F.size("spans") / 2).cast("int")), lambda i: F.decode(F.substring(
        raw, (F.get(stays, (2 * i).cast("int")) + 1).cast("int"),
        (F.get(stays, (2 * i + 1).cast("int")) - F.get(stays, (2 * i).cast("int"))).cast("int")), "UTF-8"))
    cut = F.when(F.size("spans") > 0, F.concat_ws("", pieces)).otherwise(old)
    return hits.select(*[(cut if c == text else F.col(f"document.`{c}`")).alias(c) for c in docs.columns])
