"""Pack documents into training sequences of even attention cost.

A document's tokens end with a separator.  Its cost is linear plus quadratic in
its tokens, as attention stays inside documents.  Tasks pack their documents
pool by pool: the longest first, each into the sequence of the lowest cost that
still has room for it.  Documents longer than a sequence fill whole ones; others
are cut only when no sequence has room for all their tokens.

A pool has just as much room as tokens.  What is left after its whole sequences
goes to shorter ones, each a power of two long, so nothing is padded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.textbatch import slices
from ledgerline.llm.token_counts import RankTokenizer

POOL_TOKENS = 1 << 20
PART_CHARACTERS = 1 << 20
BATCH_PIECES = 8192
SPLIT_POINT = re.compile("(?<=[A-Za-z])(?= [A-Za-z])")


class SequenceTokenizer:
    """Token ids of whole texts, with a separator after each.

    The strings of ``special`` tokens stand for their ids wherever they occur.
    """

    def __init__(self, ranks: RankTokenizer, special: dict[str, int], separator: int):
        self.ranks, self.pattern, self.special, self.separator = ranks.ranks, ranks.pattern, special, separator

    @cached_property
    def encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("sequences", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """A very long text is encoded in parts; each starts at a space between letters, which no token crosses."""
        parts, start = [], 0
        while start < len(text):
            cut = SPLIT_POINT.search(text, start + PART_CHARACTERS)
            end = cut.start() if cut else len(text)
            parts.append(np.array(self.encoder.encode(text[start:end], allowed_special="all"), "<u4"))
            start = end
        return np.concatenate([*parts, np.array([self.separator], "<u4")])


def sequence_rooms(tokens: int, length: int) -> np.ndarray:
    """Lengths of the sequences that hold exactly ``tokens``: whole ones, then distinct powers of two."""
    rest = tokens % length
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.array([length] * (tokens // length) + powers, np.int64)


def pack(sizes: np.ndarray, length: int, linear: float = 1.0, quadratic: float = 1 / 1024) -> np.ndarray:
    """Rows ``document, start, tokens, sequence, offset``, in the documents' order, for documents of the given sizes."""
    whole = sizes // length
    owner = np.repeat(np.arange(len(sizes)), whole)
    number = np.arange(len(owner))
    starts = (number - np.repeat(np.cumsum(whole) - whole, whole)) * length
    pieces = [np.column_stack([owner, starts, np.full_like(owner, length), number, np.zeros_like(owner)])]
    tails = sizes - whole * length
    rooms = sequence_rooms(int(tails.sum()), length)
    filled, costs, cut = np.zeros_like(rooms), np.zeros(len(rooms)), []
    for document in np.argsort(-tails, kind="stable"):
        start, left = int(whole[document]) * length, int(tails[document])
        while left:
            room = rooms - filled
            fits = room >= left
            to = int(np.where(fits, costs, np.inf).argmin() if fits.any() else room.argmax())
            tokens = min(left, int(room[to]))
            cut.append((document, start, tokens, len(owner) + to, filled[to]))
            filled[to] += tokens
            costs[to] += linear * tokens + quadratic * tokens * tokens
            start, left = start + tokens, left - tokens
    pieces = np.concatenate([*pieces, np.array(cut, np.int64).reshape(-1, 5)])
    return pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]


def _batches(documents: list[pa.Array], ids: list[np.ndarray], length: int, costs: dict, first: int) -> Iterator[pa.RecordBatch]:
    """One pool's pieces, with sequences numbered from ``first``."""
    sizes = np.array([len(i) for i in ids], np.int64)
    pieces, tokens, documents = pack(sizes, length, **costs), np.concatenate(ids), pa.concat_arrays(documents)
    ends = np.cumsum(pieces[:, 2])
    for low in range(0, len(pieces), BATCH_PIECES):
        part = pieces[low:low + BATCH_PIECES]
        begin = int(ends[low] - pieces[low, 2])
        offsets = np.append(0, ends[low:low + len(part)] - begin).astype(np.int32) * np.int32(4)
        data = tokens[begin:begin + int(part[:, 2].sum())]
        binary = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays(
            [documents.take(pa.array(part[:, 0])), pa.array(part[:, 1]), pa.array(part[:, 2]), binary,
             pa.array(sizes[part[:, 0]]), pa.array(part[:, 3] + first), pa.array(part[:, 4])],
            ["document", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: SequenceTokenizer, keep: list[str], text: str = "text", length: int = 2048,
                   linear: float = 1.0, quadratic: float = 1 / 1024, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """One row per piece of a document: ``document`` (the kept columns), ``start``, ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  The pieces of a
    document follow each other from ``start`` 0, and those of a sequence from
    ``offset`` 0, without gaps.  A NULL or empty text is its separator alone.
    Repeated rows are packed one by one; an empty table gives no rows.  A task
    holds one pool of ``pool_tokens``, or a single longer document, at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    source = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("document"), docs[f"`{text}`"].cast("string").alias("text"))
    schema = T.StructType([source.schema["document"], *[
        T.StructField(name, T.BinaryType() if name == "ids" else T.LongType())
        for name in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")]])
    costs = {"linear": linear, "quadratic": quadratic}

    def run(batches):
        first = TaskContext.get().partitionId() << 40
        documents, ids, held = [], [], 0
        for part in slices(batches, "text"):
            documents.append(part["document"])
            for value in part["text"].to_pylist():
                ids.append(shared.value.encode(value or ""))
                held += len(ids[-1])
            if held >= pool_tokens:
                yield from _batches(documents, ids, length, costs, first)
                first += len(ids) + held // length + 64
                documents, ids, held = [], [], 0
        if ids:
            yield from _batches(documents, ids, length, costs, first)

    return source.mapInArrow(run, schema)
