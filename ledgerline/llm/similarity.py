"""Group documents whose sets of word shingles are similar.

The join is a T-occurrence search: two sets of sizes a and b reach the Jaccard
limit if they share at least T shingles, and T follows from a and b.  Inverted
lists are skipped where they are long.  A fixed-size table of counts over the
corpus puts every set in the same order, rare shingles first; similar sets share
one of their first few, so only the short lists of those are merged.  Candidates
are then probed by binary search for all their other shingles, whose long lists
are never built.

Documents with equal sets form one class and are compared once.  A list of m
candidates is first linked through one member, which takes m - 1 comparisons
instead of all pairs.  Members that this leaves in different components may still
be linked with each other.  Few such pairs are compared one by one.  Lists with
many pairs connect their members into families instead, which are dealt into
blocks of bounded size.  A task with the whole sets of two blocks builds their
inverted lists, merges the short ones of each set, probes the long ones by binary
search, and returns no more links than it takes to connect its documents.

Whole sets are large to shuffle.  Each set therefore also has a small histogram
of its hashes.  Two sets differ by at least as many shingles as their histograms
do, which rules most false candidates out before any whole set is moved.  A short
histogram, the signature, travels with the members of lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bloom import admits, fill_filter
from ledgerline.llm.groups import map_groups
from ledgerline.llm.textbatch import ASCII_LOWER, BLANKS, mix, slices, span_hashes, utf8, words
from ledgerline.operators.graph import linked_components
from ledgerline.session import checkpoint_root

COUNTERS = 1 << 20
SLICE = 1 << 19
CELLS = 1 << 20  # members of a list compared at once, times the list's length
PAIRS = 1 << 16  # signatures compared at once
BLOCK = 1 << 21  # shingles of a block
DENSE = 4  # pairs a member, up to which a list's pairs are compared one by one
SIGNATURE = 64  # bytes
# A shingle's hash has 52 bits, which leaves 12 to sort the up to 4,096 texts of a slice apart.
HASH_BITS = np.uint64(52)
HASH = np.uint64(2**52 - 1)
SECOND = np.uint64(0x5851F42D4C957F2D)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of the distinct shingles, ordered by both.

    A text of fewer words than ``width`` has one shingle, one without words none.
    """
    data, offsets = utf8(texts)
    data = ASCII_LOWER[data]
    starts, ends, numbers = words(data, offsets, ~BLANKS)
    hashes = span_hashes(data, starts, ends)
    count = np.bincount(numbers, minlength=len(texts))
    first = np.cumsum(count) - count
    left = (first + count)[numbers] - np.arange(len(numbers))  # words from here to the text's end
    begins = (left >= width) | (np.arange(len(numbers)) == first[numbers])
    value = np.zeros(len(hashes), np.uint64)
    for step in range(width):
        later = np.zeros(len(hashes), np.uint64)
        later[:max(0, len(hashes) - step)] = hashes[step:]
        value = mix(value * SECOND + np.where(left > step, later, np.uint64(step)))
    return sorted_apart(numbers[begins], value[begins] & HASH, unique=True)


def sorted_apart(numbers: np.ndarray, value: np.ndarray, unique: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Sort by text number, then by hash."""
    both = np.sort(numbers.astype(np.uint64) << HASH_BITS | value)
    if unique and len(both):
        both = both[np.append(True, both[1:] != both[:-1])]
    return (both >> HASH_BITS).astype(np.int64), both & HASH


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the shingles of each counter, over the whole corpus."""
    pieces = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for part in slices(batches, "text", SLICE):
            _, value = shingle_sets(part["text"], width)
            counts += np.bincount((value % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield batch(enumerate(counts.reshape(pieces, -1)))

    def batch(parts) -> pa.RecordBatch:
        numbers, values = zip(*parts)
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([v.astype(np.int64).tobytes() for v in values], pa.binary())],
                                          ["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for part in batches:
            for piece, counts in zip(part["piece"].to_pylist(), part["counts"].to_pylist()):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield batch(sums.items())

    schema = "piece int, counts binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema)
    found = np.zeros((pieces, COUNTERS // pieces), np.int64)
    for piece, counts in merged.collect():
        found[piece] = np.frombuffer(counts, np.int64)
    return found.ravel()


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _size_buckets(n: np.ndarray) -> np.ndarray:
    """The largest power of two up to each size."""
    return 1 << (np.frexp(np.maximum(n, 1))[1].astype(np.int64) - 1)


def _histograms(numbers: np.ndarray, value: np.ndarray, buckets: np.ndarray) -> pa.Array:
    """How many hashes of each set fall into each of its buckets, one byte a bucket.

    Buckets are a power of two.  Counts stop at 255, which only lets more pairs pass.
    """
    bounds = np.append(0, np.cumsum(buckets))
    cells = bounds[numbers] + (value & (buckets[numbers] - 1).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(cells, minlength=bounds[-1]), 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(buckets), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(counts)])


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """A lower bound of how many shingles are in one of two sets only, from their histograms."""
    a, b = sorted((a.astype(np.int64), b.astype(np.int64)), key=len)
    return int(np.abs(b.reshape(-1, len(a)).sum(0) - a).sum())


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size of its set, a fingerprint of it in two halves, its histogram and signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            numbers, value = shingle_sets(part["text"], width)
            bounds = np.searchsorted(numbers, np.arange(part.num_rows + 1))
            sums = [np.append(np.uint64(0), np.cumsum(mix(value ^ salt))) for salt in (np.uint64(1), SECOND)]
            keys = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
            n = np.diff(bounds)
            bins = [_histograms(numbers, value, b) for b in (_size_buckets(n), np.full(len(n), SIGNATURE))]
            yield pa.RecordBatch.from_arrays([part["id"], part["text_hash"], *map(pa.array, (n, *keys)), *bins],
                                             ["id", "text_hash", "n", "key1", "key2", "histogram", "signature"])

    return docs.mapInArrow(run, "id long, text_hash long, n long, key1 long, key2 long, histogram binary, signature binary")


def _selected(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Slices of the texts whose ids the filter admits."""
    for batch in batches:
        some = batch.filter(pa.array(admits(wanted, batch["hash"].to_numpy().view(np.uint64))))
        yield from slices([some], "text", SLICE)


def _rare_shingles(docs: DataFrame, ids: DataFrame, counts: np.ndarray, shared: _Shared, width: int, percent: int) -> DataFrame:
    """The first shingles of each document in ``ids``, by a common order that puts rare ones first.

    They are all but those that a match may lack, and one.
    """
    wanted, counts = shared.send_ids(ids), shared.send(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.ceil(np.log2(counts.value + 1.0) * 2).astype(np.uint64) << np.uint64(44)
        for part in _selected(batches, wanted.value):
            numbers, value = shingle_sets(part["text"], width)
            numbers, value = sorted_apart(numbers, rank[(value % np.uint64(COUNTERS)).astype(np.int64)] | value >> np.uint64(8))
            bounds = np.searchsorted(numbers, np.arange(part.num_rows + 1))
            n = np.diff(bounds)
            place = np.arange(len(value)) - bounds[numbers]
            some = place < (n + (-percent * n) // 100 + 1)[numbers]
            numbers = numbers[some]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (value[some].view(np.int64), part["id"].to_numpy()[numbers],
                                                                    n[numbers], place[some])], ["shingle", "id", "n", "place"])

    return docs.mapInArrow(run, "shingle long, id long, n long, place long")


class _Shared:
    """Values that all executors need for some steps, and drop once those are stored.

    A step that is run again after the loss of an executor gets them again.
    """

    def __init__(self, context):
        self.context, self.sent = context, []

    def send(self, value):
        self.sent.append(self.context.broadcast(value))
        return self.sent[-1]

    def send_ids(self, ids: DataFrame):
        """A filter that admits the ids."""
        return self.send(fill_filter(ids.select(F.xxhash64("id").alias("hash")).distinct(), False))

    def drop(self) -> None:
        while self.sent:
            self.sent.pop().unpersist()


def _merge_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of every list of two or more, with the list's first as ``hub``.

    Rows come sorted by list.  A batch's last row waits for the next batch, so
    a list of any length passes through without being held.
    """
    names = ["shingle", "id", "n", "place"]
    held = [np.zeros(0, np.int64)] * 4
    before, hub = None, (0, 0, 0)  # the list of the row before the held one, and its hub

    def members(rows: list[np.ndarray], upto: int) -> pa.RecordBatch:
        nonlocal before, hub
        lists = rows[0]
        same = lists[1:] == lists[:-1]
        goes_on = np.append(before is not None and before == lists[0], same)
        head = np.maximum.accumulate(np.where(goes_on, 0, np.arange(len(lists))))
        old = (head == 0) & goes_on[0]
        hubs = [np.where(old, h, c[head]) for h, c in zip(hub, rows[1:])]
        some = np.flatnonzero((goes_on | np.append(same, False))[:upto])
        if upto:
            before, hub = lists[upto - 1], tuple(h[upto - 1] for h in hubs)
        return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (*rows, *hubs)], [*names, "hub", "hub_n", "hub_place"])

    for batch in batches:
        if batch.num_rows:
            rows = [np.append(h, batch[c].to_numpy()) for h, c in zip(held, names)]
            yield members(rows, len(rows[0]) - 1)
            held = [c[-1:] for c in rows]
    if len(held[0]):
        yield members(held, 1)


def _could_match(n, other, percent: int):
    """Sets of these sizes can reach the limit if the smaller lies within the larger."""
    return (100 * n >= percent * other) & (100 * other >= percent * n)


def _reaches(sizes, apart, percent: int):
    """Whether two sets of ``sizes`` in all can match with ``apart`` shingles in one of them only.

    They share (sizes - apart) / 2 of (sizes + apart) / 2.
    """
    return 100 * (sizes - apart) >= percent * (sizes + apart)


def _links_between(percent: int):
    """Pairs of a list's members from different components that may still match.

    Of a list with more than ``DENSE`` pairs a member, only ties are returned: each
    member in a pair with the first of them.
    """
    def run(table: pa.Table) -> pa.RecordBatch | None:
        ids, n, place, own = (table[c].to_numpy() for c in ("id", "n", "place", "component"))
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE).astype(np.int16)
        left, pairs, found = n - place, [], 0  # shingles from the shared one on
        tied = np.zeros(len(ids), bool)
        step = max(1, CELLS // len(ids))
        for start in range(0, len(ids), step):
            rows = slice(start, start + step)
            need = -(-percent * (n[rows, None] + n) // (100 + percent))
            good = ((own[rows, None] != own) & (ids[rows, None] < ids) & _could_match(n[rows, None], n, percent)
                    & (np.minimum(left[rows, None], left) >= need))
            a, b = np.nonzero(good)
            a += start
            for k in range(0, len(a), PAIRS):
                some, other = a[k:k + PAIRS], b[k:k + PAIRS]
                if found > DENSE * len(ids):
                    new = ~(tied[some] & tied[other])
                    some, other = some[new], other[new]
                apart = np.abs(signatures[some] - signatures[other]).sum(1, dtype=np.int64)
                keep = _reaches(n[some] + n[other], apart, percent)
                some, other = some[keep], other[keep]
                tied[some] = tied[other] = True
                found += len(some)
                if found <= DENSE * len(ids):
                    pairs.append((ids[some], ids[other]))
        if not found:
            return None
        dense = found > DENSE * len(ids)
        if dense:
            members = ids[tied]
            pairs = [(np.full(len(members) - 1, members[0]), members[1:])]
        a, b = (np.concatenate(side) for side in zip(*pairs))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), dense))], ["a", "b", "dense"])
    return run


def _connecting_links(percent: int):
    """Links between a family's members in two blocks, as many as it takes to connect what is linked."""
    def run(table: pa.Table) -> pa.RecordBatch | None:
        ids, component, block, low, high = (table[c].to_numpy().copy() for c in ("id", "component", "block", "low", "high"))
        sets = table["shingles"].combine_chunks()
        bounds, values = sets.offsets.to_numpy(), sets.values.to_numpy().view(np.uint64)
        values, bounds = values[bounds[0]:bounds[-1]], bounds - bounds[0]
        n = np.diff(bounds).astype(np.int64)
        order = np.argsort(values, kind="stable")
        holders, lists = np.repeat(np.arange(len(ids)), n)[order], values[order]
        starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
        lengths, own_list = np.diff(np.append(starts, len(lists))), np.empty(len(lists), np.int64)
        own_list[order] = np.repeat(np.arange(len(starts)), lengths)
        links = []
        for x in range(len(ids)):
            mine = np.arange(bounds[x], bounds[x + 1])
            mine = mine[np.argsort(lengths[own_list[mine]], kind="stable")]
            # A match shares at least so many shingles that it is in one of the short lists.
            short = int(n[x] + (-percent * n[x]) // 100 + 1)
            merged = own_list[mine[:short]]
            size = lengths[merged]
            inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            shared = np.bincount(holders[np.repeat(starts[merged], size) + inside], minlength=x)[:x]
            others = np.flatnonzero(shared)
            others = others[(component[others] != component[x]) & _could_match(n[others], n[x], percent)
                            & ((low[x] == high[x]) | (block[others] != block[x]))]
            probes = np.sort(values[mine[short:]])
            for y in others[np.argsort(-shared[others], kind="stable")]:
                if component[y] != component[x]:
                    other = values[bounds[y]:bounds[y + 1]]
                    at = np.minimum(np.searchsorted(other, probes), n[y] - 1)
                    both = shared[y] + np.count_nonzero(other[at] == probes)
                    if 100 * both >= percent * (n[x] + n[y] - both):
                        links.append((ids[x], ids[y]))
                        component[component == component[y]] = component[x]
        if not links:
            return None
        return pa.RecordBatch.from_arrays([pa.array(side) for side in np.array(links, np.int64).T], ["a", "b"])
    return run


def _family_links(families: DataFrame, placed: DataFrame, sizes: DataFrame, docs: DataFrame, shared: _Shared, width: int, percent: int) -> DataFrame:
    """The links that connect different components (``node, component`` in ``placed``) of each family."""
    members = (families.select(F.col("node").alias("id"), F.col("component").alias("family"))
               .join(sizes, "id").join(placed, F.col("id") == F.col("node"), "left")
               .withColumn("component", F.coalesce("component", "id")).drop("node").checkpoint())
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .join(_whole_sets(docs, members.select("id"), shared, width), "id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "id", "component", "shingles"))
    return map_groups(dealt, ["family", "low", "high"], _connecting_links(percent), "a long, b long").checkpoint()


def _plausible(pairs: DataFrame, described: DataFrame, shared: _Shared, percent: int) -> DataFrame:
    """The pairs whose histograms do not rule the limit out."""
    wanted = shared.send_ids(pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.filter(pa.array(admits(wanted.value, batch["hash"].to_numpy().view(np.uint64))))
            yield some.select(["id", "n", "histogram"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            apart = np.array([least_difference(*(np.frombuffer(batch[c][k].as_buffer(), np.uint8) for c in ("bins_a", "bins_b")))
                              for k in range(batch.num_rows)], np.int64)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(_reaches(sizes, apart, percent)))

    bins = (described.where("n > 0 and id is not null").select("id", "n", "histogram", F.xxhash64("id").alias("hash"))
            .mapInArrow(select, "id long, n long, histogram binary"))
    sides = [bins.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("histogram").alias(f"bins_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(run, "a long, b long").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, described: DataFrame, shared: _Shared, width: int, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the limit."""
    pairs = _plausible(pairs.checkpoint(), described, shared, percent).checkpoint()
    sets = _whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), shared, width).checkpoint()
    shared.drop()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            bounds = [batch[c].offsets.to_numpy() for c in ("set_a", "set_b")]
            values = [batch[c].values.to_numpy().view(np.uint64) for c in ("set_a", "set_b")]
            for k in range(batch.num_rows):
                small, large = sorted((v[o[k]:o[k + 1]] for v, o in zip(values, bounds)), key=len)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = np.count_nonzero(large[at] == small)
                keep[k] = 100 * shared >= percent * (len(small) + len(large) - shared)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep))

    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    return joined.mapInArrow(run, "a long, b long").checkpoint()


def _whole_sets(docs: DataFrame, ids: DataFrame, shared: _Shared, width: int) -> DataFrame:
    """The sorted shingles of the documents in ``ids``; texts are read again, not shuffled."""
    wanted = shared.send_ids(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _selected(batches, wanted.value):
            numbers, value = shingle_sets(part["text"], width)
            yield pa.RecordBatch.from_arrays(
                [part["id"], _lists(np.searchsorted(numbers, np.arange(part.num_rows + 1)), value)], ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key, text_hash, n_shingles, component_id`` of every document.

    Words are parted by ASCII blanks and A-Z lower-cased.  Two documents are
    linked if their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the least key reachable by links.
    Documents without words are alone.  ``key`` is an integer; repeated rows are
    linked with each other, and so are NULL keys with what equals them in text.
    """
    checkpoint_root(docs.sparkSession)
    shared = _Shared(docs.sparkSession.sparkContext)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    docs = docs.withColumns({"text_hash": F.xxhash64("text"), "hash": F.xxhash64("id")})
    counts = shingle_counts(docs, width)
    described = _describe(docs, width).checkpoint()
    same = ["key1", "key2", "n"]
    classes = described.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("id"), F.first("signature").alias("signature")).checkpoint()

    named = docs.where("id is not null")
    lists = (_rare_shingles(named, classes, counts, shared, width, percent)
             .repartition("shingle").withColumn("draw", F.xxhash64("id", F.pmod("shingle", F.lit(3))))
             .sortWithinPartitions("shingle", "draw").drop("draw")
             .mapInArrow(_merge_lists, "shingle long, id long, n long, place long, hub long, hub_n long, hub_place long").checkpoint())
    shared.drop()
    n, hub_n = F.col("n"), F.col("hub_n")
    need = F.ceil(percent * (n + hub_n) / (100 + percent) - 1e-9)
    first = (lists.where(_could_match(n, hub_n, percent) & (F.col("id") != F.col("hub"))
                         & (F.least(n - F.col("place"), hub_n - F.col("hub_place")) >= need))
             .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    links = _verified(first, named, described, shared, width, percent)

    found = linked_components(links, "a", "b")
    placed = (lists.select("shingle", "id", "n", "place").join(found, F.col("id") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "id")).drop("node"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = (placed.join(mixed, "shingle", "left_semi")
               .join(classes.select("id", "signature"), "id"))
    between = map_groups(members, ["shingle"], _links_between(percent), "a long, b long, dense boolean").distinct().checkpoint()
    families = linked_components(between.where("dense"), "a", "b")
    links = (links.unionByName(_verified(between.where("not dense").select("a", "b"), named, described, shared, width, percent))
             .unionByName(_family_links(families, found, classes.select("id", "n"), named, shared, width, percent)))
    shared.drop()

    found = linked_components(links, "a", "b")
    component = F.coalesce("component", "least")
    groups = (classes.select(*same, F.col("id").alias("least")).join(found, F.col("least") == F.col("node"), "left")
              .select(*same, component.alias("component_id")))
    return (described.join(groups, same, "left")
            .select(F.col("id").alias(key), "text_hash", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The document of the least key of each group; all columns stay as they are.

    Documents without a key or without words always stay.  Of repeated rows one
    stays.
    """
    found = similar_groups(docs, key, text, **options)
    gone = found.where((F.col(key) != F.col("component_id")) & (F.col("n_shingles") > 0))
    again = found.where("n_shingles > 0").groupBy(key, "text_hash").count().where(F.col(key).isNotNull() & (F.col("count") > 1))
    rows = docs.withColumn("__text_hash", F.xxhash64(F.col(text).cast("string")))
    same = [rows[key].cast("long") == F.col("gone_key"), F.col("__text_hash") == F.col("gone_hash")]
    named = [F.col(key).alias("gone_key"), F.col("text_hash").alias("gone_hash")]
    rows = rows.join(gone.select(*named).distinct(), same, "left_anti")
    if again.limit(1).count():
        single = rows.join(again.select(*named), same, "left_anti")
        rows = single.unionByName(rows.join(again.select(*named), same, "left_semi").dropDuplicates([key, "__text_hash"]))
    return rows.drop("__text_hash")
