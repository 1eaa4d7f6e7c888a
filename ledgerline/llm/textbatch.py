"""Vectorised text helpers for Arrow batches inside Spark tasks.

All of them see a batch of texts as one UTF-8 byte array with offsets, so
splitting, hashing and counting run in numpy without a Python loop per word.
Hashes are 64 bits, depend only on the bytes, and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20  # text handled at once; a longer single text goes alone

_RANDOM = np.random.Generator(np.random.PCG64(20240501))
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


BLANKS = byte_class((0x20, 0x20), (0x09, 0x0D))


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES,
           rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of up to ``rows`` rows holding about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes + 1, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, done + limit, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span, from one running polynomial sum."""
    n = len(data)
    powers = np.full(n + 1, BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:n], out=sums[1:])
    inverse = np.full(n + 1, BASE_INVERSE)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the longest runs of word bytes."""
    inside = is_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def map_texts(docs, text: str, keep: list[str], annotate, fields: list):
    """Run ``annotate`` on every text; carry the ``keep`` columns beside its results.

    ``annotate`` takes an Arrow column of texts and returns one Arrow array per
    entry of ``fields`` (Spark ``StructField``), each as long as its input.
    The kept columns travel inside one struct column, ``document``, so their
    names never clash with those of the results.
    """
    source = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("document"),
                         docs[f"`{text}`"].cast("string").alias("text"))
    schema = T.StructType([source.schema["document"], *fields])
    names = [f.name for f in schema]

    def run(batches):
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part["document"], *annotate(part["text"])], names)

    return source.mapInArrow(run, schema)
