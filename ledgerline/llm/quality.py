"""Text quality scored by a factorisation machine.

A document becomes a sparse vector: hashed words, statistics of its structure
and, if asked, numeric metadata columns.  The machine adds a bias, one weight
per feature and, for every pair of features, the product of their low-rank
factors.  All pairs together cost linear time, as for each factor the sum over
pairs is half of (sum of terms) squared minus the sum of squared terms.

Training takes at most ``max_rows`` labelled documents, picked by a hash of
their id; scoring reads each whole text once, in numpy, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.textbatch import ASCII_LOWER, byte_class, slices, span_hashes, utf8, words

WORD_BUCKETS = 1 << 12
FACTORS = 8
WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

# Kinds of bytes whose shares describe a text's structure.
BYTE_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t\r", b"\n", b".,;:", b"!?", b"\"'()-", bytes(range(128, 256))], 1):
    BYTE_KINDS[list(_bytes)] = _kind
N_KINDS = 10
N_STATISTICS = N_KINDS + 4


def statistics(data: np.ndarray, offsets: np.ndarray, starts, ends, numbers, distinct) -> np.ndarray:
    """Structure of each text: sizes, shares of byte kinds, word length and variety."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    documents = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(documents * N_KINDS + BYTE_KINDS[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    count = np.bincount(numbers, minlength=n)
    letters = np.bincount(numbers, ends - starts, minlength=n)
    return np.column_stack([np.sqrt(kinds / np.maximum(sizes, 1)[:, None]), np.log1p(sizes), np.log1p(count),
                            letters / np.maximum(count, 1), distinct / np.maximum(count, 1)]).astype(np.float32)


def features(texts: pa.Array):
    """Sparse hashed words ``(document, bucket, value)``, unit length each, and the statistics."""
    data, offsets = utf8(texts)
    lowered = ASCII_LOWER[data]
    starts, ends, numbers = words(lowered, offsets, WORD_BYTES)
    buckets = (span_hashes(lowered, starts, ends) >> np.uint64(52)).astype(np.int64)
    cells, counts = np.unique(numbers * WORD_BUCKETS + buckets, return_counts=True)
    documents, buckets = cells // WORD_BUCKETS, cells % WORD_BUCKETS
    values = np.log1p(counts)
    norms = np.sqrt(np.bincount(documents, values ** 2, minlength=len(texts)))
    distinct = np.bincount(documents, minlength=len(texts))
    return (documents, buckets, (values / norms[documents]).astype(np.float32),
            statistics(data, offsets, starts, ends, numbers, distinct))


@dataclass
class SparseRows:
    """Rows of word buckets and their values, laid end to end."""

    starts: np.ndarray
    sizes: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def matrix(self, rows: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """The given rows in full, followed by their dense features."""
        sizes = self.sizes[rows]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)
        full = np.zeros((len(rows), WORD_BUCKETS), np.float32)
        full[np.repeat(np.arange(len(rows)), sizes), self.buckets[at]] = self.values[at]
        return np.hstack([full, dense[rows]])


@dataclass
class FactorisationMachine:
    """Weights over word buckets followed by standardised dense features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def dense(self, values: np.ndarray) -> np.ndarray:
        return np.clip((np.nan_to_num(values) - self.mean) / self.spread, -4, 4) / 4

    def scores(self, documents, buckets, values, dense: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``dense``."""
        n, dense = len(dense), self.dense(dense)
        total = self.bias + np.bincount(documents, self.weights[buckets] * values, minlength=n)
        total += dense @ self.weights[WORD_BUCKETS:]
        for f in range(self.factors.shape[1]):
            terms, own = self.factors[buckets, f] * values, dense * self.factors[WORD_BUCKETS:, f]
            sums = np.bincount(documents, terms, minlength=n) + own.sum(1)
            squares = np.bincount(documents, terms ** 2, minlength=n) + (own ** 2).sum(1)
            total += 0.5 * (sums ** 2 - squares)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    @classmethod
    def fit(cls, words: SparseRows, dense: np.ndarray, labels: np.ndarray, steps: int = 800,
            batch: int = 128, rate: float = 0.01, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
        """Minimise the log loss with Adam over shuffled batches; only a batch is held in full."""
        random = np.random.default_rng(seed)
        size = WORD_BUCKETS + dense.shape[1]
        model = cls(0.0, np.zeros(size, np.float32), random.normal(0, 0.02, (size, FACTORS)).astype(np.float32),
                    np.nan_to_num(dense).mean(0), np.nan_to_num(dense).std(0) + 1e-6)
        dense = model.dense(dense).astype(np.float32)
        state = [np.zeros((size, FACTORS + 1), np.float32) for _ in range(2)]
        step, batches = 0, max(1, len(dense) // batch)
        for _ in range(-(-steps // batches)):
            for rows in np.array_split(random.permutation(len(dense)), batches):
                step += 1
                part, v = words.matrix(rows, dense), model.factors
                sums = part @ v
                squared = part ** 2
                raw = model.bias + part @ model.weights + 0.5 * (sums ** 2 - squared @ v ** 2).sum(1)
                error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30)))) - labels[rows]).astype(np.float32) / len(rows)
                slope = np.column_stack([part.T @ error, part.T @ (sums * error[:, None]) - v * (squared.T @ error)[:, None]])
                slope += decay * np.column_stack([model.weights, v])
                state[0] = 0.9 * state[0] + 0.1 * slope
                state[1] = 0.99 * state[1] + 0.01 * slope ** 2
                move = rate * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
                model.weights = model.weights - move[:, 0]
                model.factors = v - move[:, 1:]
                model.bias -= 5 * rate * float(error.sum())
        return model


def _inputs(docs: DataFrame, text: str, metadata: list[str]) -> DataFrame:
    extra = F.array(*[F.coalesce(F.col(c).cast("float"), F.lit(0).cast("float")) for c in metadata])
    return docs.withColumn("__metadata", extra if metadata else F.array().cast("array<float>"))


def _dense(part: pa.RecordBatch, found: np.ndarray) -> np.ndarray:
    extra = part["document"].field("__metadata")
    extra = np.array(extra.to_pylist(), np.float32).reshape(len(found), -1)
    return np.hstack([found, np.sign(extra) * np.log1p(np.abs(extra))])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          metadata: tuple[str, ...] = (), max_rows: int = 8000) -> FactorisationMachine:
    """Fit the machine on at most ``max_rows`` labelled documents.

    Labels that are NULL or name no document are ignored; a key with several
    labels counts with the smallest.  Without any labels the scores are 0.5.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key)
              .agg(F.min(label).cast("int").alias("__label")).orderBy(F.xxhash64(key), key).limit(max_rows))
    known = _inputs(docs.join(F.broadcast(picked), key), text, list(metadata))
    source = known.select(F.struct("__metadata").alias("document"), F.col(text).cast("string").alias("text"), "__label")

    def run(batches):
        for part in slices(batches, "text"):
            documents, buckets, values, found = features(part["text"])
            bounds = np.searchsorted(documents, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(bounds, pa.array(buckets, pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(values, pa.float32())),
                pa.array(list(_dense(part, found)), pa.list_(pa.float32())), part["__label"]],
                ["buckets", "values", "dense", "label"])

    rows = source.mapInArrow(run, "buckets array<int>, values array<float>, dense array<float>, label int").toArrow()
    if not rows.num_rows:
        size = N_STATISTICS + len(metadata)
        return FactorisationMachine(0.0, np.zeros(WORD_BUCKETS + size), np.zeros((WORD_BUCKETS + size, FACTORS)),
                                    np.zeros(size), np.ones(size))
    dense = np.array(rows["dense"].to_pylist(), np.float32)
    order = np.lexsort(dense.T)  # the same model whatever order the rows came in
    buckets, values = rows["buckets"].combine_chunks(), rows["values"].combine_chunks()
    bounds = buckets.offsets.to_numpy() - buckets.offsets[0].as_py()
    found = SparseRows(bounds[:-1][order], np.diff(bounds)[order], buckets.flatten().to_numpy(), values.flatten().to_numpy())
    return FactorisationMachine.fit(found, dense[order], rows["label"].to_numpy()[order])


def score(docs: DataFrame, model: FactorisationMachine, keep: list[str], text: str = "text",
          metadata: tuple[str, ...] = ()) -> DataFrame:
    """``document`` (the kept columns) and ``score``, the probability of label 1.

    Every row gets a score; NULL and empty texts count as texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = _inputs(docs, text, list(metadata)).select(
        F.struct(*[F.col(f"`{c}`") for c in keep], "__metadata").alias("document"), F.col(f"`{text}`").cast("string").alias("text"))

    def run(batches):
        for part in slices(batches, "text"):
            documents, buckets, values, found = features(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["document"], pa.array(shared.value.scores(documents, buckets, values, _dense(part, found)), pa.float64())],
                ["document", "score"])

    schema = T.StructType([source.schema["document"], T.StructField("score", T.DoubleType())])
    return source.mapInArrow(run, schema)
