"""Remove passages that occur more than once in a corpus, by prefix doubling.

The rank of a position says which string of a given length starts there; ranks
of twice the length follow from pairs of ranks, that of the position and that
one length on.  Positions whose rank is unique drop out, the others go on to
longer strings, up to the threshold.  Ranks are 64-bit fingerprints, so a task
doubles them for its own texts; Spark sorts ranks with their positions to find
the repeated ones.

Doubling every position of a corpus would sort many times its size.  Each string
of the threshold length holds one lowest-ranked seed, so the first ranks are
compared at those positions only, one in about 85.  A run of strings with the
same seed occurrence (a stretch) is then compared as one longer string: if that
repeats, all its strings do.  Only stretches with a repeated seed and a string
of their own, mostly at the ends of passages, are compared start by start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.bloom import admits, fill_filter
from ledgerline.llm.groups import map_groups
from ledgerline.llm.textbatch import BYTE_VALUES, mix, slices, span_hashes, utf8
from ledgerline.session import checkpoint_root

SEED = 32  # length of the strings whose ranks are compared first
CROWDED = 10_000  # stretches of one seed beyond which their starts are compared apart
SLICE = 1 << 18  # bytes whose ranks fit a processor's cache
STEPS = [np.uint64(2 * k + 1) for k in np.random.Generator(np.random.PCG64(9)).integers(1, 2**62, 16).tolist()]


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of each position for strings of ``length``, by doubling."""
    found, size, level = BYTE_VALUES[data], 1, 0
    while size < length:
        step = min(size, length - size)  # the last pair may overlap
        found = found[:-step] * STEPS[level] + found[step:] if len(found) > step else found[:0]
        size, level = size + step, level + 1
    return mix(found)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of window starts that have the same lowest seed: text number, first and last start, seed."""
    seeds = ranks(data, SEED)
    width = length - SEED + 1
    if len(seeds) < width:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]
    low, size = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64), 1
    while size < width:
        step = min(size, width - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fits = np.zeros(len(at) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(fits, offsets[long], 1)
    np.add.at(fits, offsets[long + 1] - length + 1, -1)
    fits = np.cumsum(fits)[:-1] > 0
    edge = np.append(True, at[1:] != at[:-1])
    edge[offsets[long]] = True
    first = np.flatnonzero(edge & fits)
    ends = np.append(np.flatnonzero(edge | ~fits), len(at))
    last = ends[np.searchsorted(ends, first, "right")] - 1
    return np.searchsorted(offsets, first, "right") - 1, first, last, seeds[at[first]]


def _stretch_rows(batches: Iterator[pa.RecordBatch], length: int):
    """Each slice of texts with its stretches, their contents' hashes and their identities."""
    for part in slices(batches, "text", SLICE):
        data, offsets = utf8(part["text"])
        numbers, first, last, seeds = stretches(data, offsets, length)
        keys, sums = (part[c].to_numpy()[numbers] for c in ("id", "crc"))
        at = first - offsets[numbers]
        same = mix(mix(keys.view(np.uint64) + sums.astype(np.uint64)) + at.astype(np.uint64))
        yield data, numbers, first, last, seeds, keys, sums, at, same


def _compare_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, _, first, last, seeds, keys, sums, at, same in _stretch_rows(batches, length):
            content = span_hashes(data, first, last + length)
            _, least, inverse, counts = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
            # Copies within the slice are known to repeat; one stands for them, the rest are dealt out evenly.
            seen = np.where(counts[inverse] == 1, 0, np.where(least[inverse] == np.arange(len(first)), 1, 2))
            seeds = np.where(seen == 2, same, seeds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (seeds.view(np.int64), content.view(np.int64), seen.astype(np.int8), keys, sums, at, last - first + at)],
                ["seed", "content", "seen", "id", "crc", "first", "last"])
    return run


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark stretches that repeat, and one of each content to compare start by start.

    Rows come sorted by seed and content; a batch's last row waits for the next.
    """
    names = ["seed", "content", "seen", "id", "crc", "first", "last"]
    held: list[np.ndarray] | None = None
    before: tuple | None = None  # seed, content of the row before the held one; whether its seed had another content

    def judged(rows: list[np.ndarray], upto: int) -> pa.RecordBatch:
        nonlocal before
        seed, content, seen = rows[:3]
        same_seed = np.append(before is not None and before[0] == seed[0], seed[1:] == seed[:-1])
        same = same_seed & np.append(before is not None and before[1] == content[0], content[1:] == content[:-1])
        after_seed, after = np.append(same_seed[1:], False), np.append(same[1:], False)
        changes = np.cumsum(same_seed & ~same) + int(before is not None and before[2] and same_seed[0])
        heads = np.maximum.accumulate(np.where(same_seed, 0, np.arange(len(seed))))
        others = changes > np.where(heads > 0, changes[heads], 0)
        repeats = same | after | (seen > 0)
        compare = ~after & (others | after_seed)
        if upto:
            before = seed[upto - 1], content[upto - 1], bool(others[upto - 1])
        some = np.flatnonzero((repeats | compare)[:upto])
        return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (seed, *rows[3:], repeats, compare)],
                                          ["seed", "id", "crc", "first", "last", "repeats", "compare"])

    for batch in batches:
        if batch.num_rows:
            rows = [batch[c].to_numpy() for c in names]
            rows = rows if held is None else [np.append(h, c) for h, c in zip(held, rows)]
            yield judged(rows, len(rows[0]) - 1)
            held = [c[-1:] for c in rows]
    if held is not None:
        yield judged(held, 1)


def _starts(length: int, compare, crowded):
    """The stretches to compare, grouped by seed; those of crowded seeds start by start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, _, first, last, seeds, keys, sums, at, same in _stretch_rows(batches, length):
            wanted = admits(compare.value, same)
            alone = wanted & admits(crowded.value, seeds)
            whole = np.flatnonzero(wanted & ~alone)
            raw = data.tobytes()
            contents = [raw[a:b + length] for a, b in zip(first[whole].tolist(), last[whole].tolist())]
            names = ["seed", "id", "crc", "first", "content"]
            yield pa.RecordBatch.from_arrays([*[pa.array(c[whole]) for c in (seeds.view(np.int64), keys, sums, at)],
                                              pa.array(contents, pa.binary())], names)
            for k in np.flatnonzero(alone):
                own = ranks(data[first[k]:last[k] + length], length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.view(np.int64)), pa.array(np.full(len(own), keys[k])), pa.array(np.full(len(own), sums[k])),
                     pa.array(at[k] + np.arange(len(own))), pa.nulls(len(own), pa.binary())], names)
    return run


def _repeated_starts(length: int):
    def run(table: pa.Table) -> pa.RecordBatch | None:
        if table.num_rows < 2:
            return None
        first = table["first"].to_numpy()
        if table["content"].null_count:  # one start each, all of the same rank
            rows, starts = np.arange(len(first)), first
        else:
            data, offsets = utf8(table["content"].combine_chunks())
            own = ranks(data, length)
            sizes = np.diff(offsets) - length + 1
            rows = np.repeat(np.arange(len(first)), sizes)
            inner = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            own, starts = own[offsets[rows] + inner], first[rows] + inner
            _, inverse, counts = np.unique(own, return_inverse=True, return_counts=True)
            again = counts[inverse] > 1
            rows, starts = rows[again], starts[again]
            edge = np.flatnonzero((np.diff(rows) != 0) | (np.diff(starts) != 1))
            if not len(rows):
                return None
            begin, end = np.append(0, edge + 1), np.append(edge, len(rows) - 1)
            rows, starts, ends = rows[begin], starts[begin], starts[end]
            return pa.RecordBatch.from_arrays([pa.array(table["id"].to_numpy()[rows]), pa.array(table["crc"].to_numpy()[rows]),
                                               pa.array(starts), pa.array(ends)], ["id", "crc", "first", "last"])
        return pa.RecordBatch.from_arrays([pa.array(table[c].to_numpy()[rows]) for c in ("id", "crc")] + [pa.array(starts)] * 2,
                                          ["id", "crc", "first", "last"])
    return run


def _cut(length: int):
    """Remove the bytes that repeated strings cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = utf8(part["text"])
            found = part["ranges"]
            runs = np.diff(found.offsets.to_numpy())
            base = np.repeat(offsets[:-1], runs)
            own = found.flatten()
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, base + own.field("first").to_numpy(), 1)
            np.add.at(change, base + own.field("last").to_numpy() + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            starts = gone.copy()
            starts[1:] &= ~gone[:-1]
            starts[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
            total, spans = (np.append(0, np.cumsum(x))[offsets] for x in (gone, starts))
            kept = data[~gone].tobytes()
            bounds = offsets - total
            yield pa.RecordBatch.from_arrays(
                [part["document"], pa.array(np.diff(offsets)), pa.array(np.diff(total)), pa.array(np.diff(spans)),
                 pa.array([kept[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["document", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``document`` (the kept columns), ``n_bytes, n_removed, n_spans, kept`` of every document.

    A byte goes if it lies in a string of ``length`` bytes that starts anywhere
    else too, in the same document or another.  Texts are judged as UTF-8, all on
    the input; ``kept`` is binary, as a cut may split a character.  NULL texts are
    empty, and texts shorter than ``length`` stay.  ``key`` is an integer or NULL;
    repeated rows are documents of their own and so remove each other.
    """
    checkpoint_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), whole.alias("text"),
                        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-1)).alias("id"), F.crc32(whole).alias("crc"))
    texts = named.select("id", "crc", "text")
    judged = (texts.mapInArrow(_compare_stretches(length), "seed long, content long, seen byte, id long, crc long, first long, last long")
              .repartition("seed").sortWithinPartitions("seed", "content")
              .mapInArrow(_judge, "seed long, id long, crc long, first long, last long, repeats boolean, compare boolean").checkpoint())
    compare = judged.where("compare")
    crowded = compare.groupBy("seed").count().where(F.col("count") > CROWDED).select("seed")

    def identity(batches):
        for batch in batches:
            keys, sums, at = (batch[c].to_numpy().view(np.uint64) for c in ("id", "crc", "first"))
            yield pa.RecordBatch.from_arrays([pa.array(mix(mix(keys + sums) + at).view(np.int64))], ["hash"])

    filters = [context.broadcast(fill_filter(h, False)) for h in (
        compare.select("id", "crc", "first").mapInArrow(identity, "hash long"), crowded)]
    starts = texts.mapInArrow(_starts(length, *filters), "seed long, id long, crc long, first long, content binary")
    found = map_groups(starts, ["seed"], _repeated_starts(length), "id long, crc long, first long, last long")
    ranges = (judged.where("repeats").select("id", "crc", "first", "last").unionByName(found)
              .groupBy("id", "crc").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    schema = T.StructType([named.schema["document"], *[T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")],
                           T.StructField("kept", T.BinaryType())])
    none = F.array().cast("array<struct<first:bigint,last:bigint>>")
    return (named.join(ranges, ["id", "crc"], "left").select("document", "text", F.coalesce("ranges", none).alias("ranges"))
            .mapInArrow(_cut(length), schema))
