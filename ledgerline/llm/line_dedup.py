"""Remove lines that many documents share, such as menus and legal notices.

Two Bloom filters hold the keys that some document has and those that a second
document has too.  Only lines in the second filter can repeat, so only their
digests are shuffled, counted exactly and, where the first document keeps its
line, compared for the first one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.bloom import BITS, admits, fill_filter
from ledgerline.llm.textbatch import ASCII_LOWER, BLANKS, map_texts, slices, span_hashes, utf8

STRIPPED = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and start, end, document and hash of each stripped, non-empty line."""
    data, offsets = utf8(texts)
    data = ASCII_LOWER[data]
    breaks = np.flatnonzero(data == 10)
    bounds = np.unique(np.concatenate([offsets, breaks, breaks + 1]))
    starts, ends = bounds[:-1], bounds[1:]
    solid = np.flatnonzero(~BLANKS[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    some = first <= last
    starts, ends = solid[first[some]], solid[last[some]] + 1
    return data, starts, ends, np.searchsorted(offsets, starts, "right") - 1, span_hashes(data, starts, ends)


def once_per_document(numbers: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the first line of each (document, key)."""
    order = np.lexsort((hashes, numbers))
    n, h = numbers[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (n[1:] != n[:-1]) | (h[1:] != h[:-1])
    return order[new]


def document_keys(texts: pa.Array) -> np.ndarray:
    """The hash of each line that a document holds, once per document."""
    _, _, _, numbers, hashes = line_keys(texts)
    return hashes[once_per_document(numbers, hashes)]


def repeated_filter(docs: DataFrame, text: str, bits: int) -> np.ndarray:
    """The filter of line keys that two or more documents may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(document_keys(part["text"]).view(np.int64))], ["hash"])

    return fill_filter(docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "hash long"), True, bits)


def _suspects(found: np.ndarray, texts: pa.Array) -> list[pa.Array]:
    data, starts, ends, numbers, hashes = line_keys(texts)
    maybe = np.flatnonzero(admits(found, hashes))
    maybe = maybe[once_per_document(numbers[maybe], hashes[maybe])]
    raw = data.tobytes()
    digests: list[list[bytes]] = [[] for _ in range(len(texts))]
    for number, start, end in zip(numbers[maybe].tolist(), starts[maybe].tolist(), ends[maybe].tolist()):
        digests[number].append(hashlib.md5(raw[start:end]).digest())
    return [pa.array(digests, pa.list_(pa.binary()))]


def _digest(line):
    """The same digest of a line's key as the tasks compute, as a column."""
    return F.unhex(F.md5(F.translate(F.btrim(line, F.lit(STRIPPED)), UPPER, LOWER)))


def drop_shared_lines(docs: DataFrame, order: str = "doc_id", text: str = "text", min_documents: int = 2,
                      keep_first: bool = True, filter_bits: int = BITS) -> DataFrame:
    """The documents, with ``n_lines``, ``n_dropped`` and ``kept_text`` in a struct ``lines``.

    Lines count as equal when they match after stripping blanks at both ends
    and lower-casing A-Z.  A line that ``min_documents`` or more documents
    hold (each counted once) goes; with ``keep_first`` its first occurrence
    in the document of the smallest ``order`` stays.  Empty lines always stay.
    NULL and empty texts are one empty line.  Repeated rows are documents of
    their own; rows that tie on ``order`` and text each keep the first line.
    An existing column ``lines`` is replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    row = F.md5(F.concat_ws("\n", F.col(order).cast("string"), whole))
    found = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, text, filter_bits))
    suspects = map_texts(docs.select(row.alias("row"), F.col(order).alias("order"), F.col(text).alias("text")),
                         "text", ["row", "order"], lambda texts: _suspects(found.value, texts),
                         [T.StructField("keys", T.ArrayType(T.BinaryType()))])
    suspects = suspects.select("document.*", F.explode("keys").alias("key"))
    shared = (suspects.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min("order").alias("first"))
              .where(F.col("documents") >= min_documents).select("key", "first"))
    is_first = F.lit(keep_first) & F.col("order").eqNullSafe(F.col("first"))
    drops = (suspects.join(shared, "key").groupBy("row")
             .agg(F.collect_set(F.when(~is_first, F.col("key"))).alias("gone"),
                  F.collect_set(F.when(is_first, F.col("key"))).alias("once")))
    held = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "lines"]).alias("document"),
                       row.alias("row"), F.split(whole, "\n", -1).alias("all"))
    keys = F.transform("all", _digest)
    stays = F.filter(F.arrays_zip("all", keys.alias("key"), F.sequence(F.lit(1), F.size("all")).alias("at")),
                     lambda x: ~F.array_contains("gone", x["key"])
                     & (~F.array_contains("once", x["key"]) | (F.array_position(keys, x["key"]) == x["at"])))
    kept = F.when(F.col("gone").isNull(), F.col("all")).otherwise(F.transform(stays, lambda x: x["all"]))
    return (held.join(drops, "row", "left").withColumn("kept", kept)
            .select("document.*", F.struct(F.size("all").cast("long").alias("n_lines"),
                                           (F.size("all") - F.size("kept")).cast("long").alias("n_dropped"),
                                           F.array_join("kept", "\n").alias("kept_text")).alias("lines")))
