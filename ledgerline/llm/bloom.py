"""Bloom filters of fixed size over the 64-bit hashes of a distributed table.

Each task fills its own pair of filters: hashes seen at all, and hashes seen a
second time.  Merging two pairs also marks what both have seen once as seen
twice.  Only used pieces of the filters are shuffled.  A fuller filter lets more
hashes through, so what it admits must be confirmed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.textbatch import mix

BITS = 1 << 27
PROBES = 3
PIECE = 1 << 11  # bytes of a filter that travel as one row


def probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter positions of each hash, one column per probe."""
    step = mix(hashes) | np.uint64(1)
    return np.stack([(hashes + np.uint64(k) * step) % np.uint64(bits) for k in range(PROBES)], 1)


def admits(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the packed filter may hold."""
    at = probes(hashes, len(found) * 8)
    return ((found[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1).all(1)


def _add(found: np.ndarray, hashes: np.ndarray) -> None:
    at = probes(hashes, len(found) * 8).ravel()
    np.bitwise_or.at(found, (at >> np.uint64(3)).astype(np.int64), np.uint8(128) >> (at & np.uint64(7)).astype(np.uint8))


def _pieces(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    once, twice = once.reshape(-1, PIECE), twice.reshape(-1, PIECE)
    used = np.flatnonzero(once.any(1))
    for some in np.array_split(used, len(used) // 1024 + 1):
        yield pa.RecordBatch.from_arrays([
            pa.array(some, pa.int32()), pa.array([once[k].tobytes() for k in some], pa.binary()),
            pa.array([twice[k].tobytes() for k in some], pa.binary())], ["piece", "once", "twice"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for piece, *pair in zip(*(batch[k].to_pylist() for k in ("piece", "once", "twice"))):
            once, twice = (np.frombuffer(b, np.uint8) for b in pair)
            seen, again = merged.get(piece, (np.uint8(0), np.uint8(0)))
            merged[piece] = seen | once, again | twice | (seen & once)
    yield pa.RecordBatch.from_arrays([
        pa.array(list(merged), pa.int32()), pa.array([v[0].tobytes() for v in merged.values()], pa.binary()),
        pa.array([v[1].tobytes() for v in merged.values()], pa.binary())], ["piece", "once", "twice"])


def fill_filter(hashes: DataFrame, repeated: bool, bits: int = BITS) -> np.ndarray:
    """The packed filter of the only column's hashes, or of those that come twice."""
    def run(batches):
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            own, counts = np.unique(batch[0].to_numpy(zero_copy_only=False).view(np.uint64), return_counts=True)
            _add(twice, own[(counts > 1) | admits(once, own)])
            _add(once, own)
        yield from _pieces(once, twice)

    schema = "piece int, once binary, twice binary"
    merged = hashes.mapInArrow(run, schema).repartition("piece").mapInArrow(_merge, schema)
    found = np.zeros((bits // 8 // PIECE, PIECE), np.uint8)
    for piece, part in merged.select("piece", "twice" if repeated else "once").collect():
        found[piece] = np.frombuffer(part, np.uint8)
    return found.ravel()
