"""Group near-equal vectors with a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
direction.  Vectors close to a split go to both sides (spill), and what one
tree parts another keeps together.  Vectors are compared within leaves only,
verified links are united, and each group found is then compared within itself
to count all links of its members.

Equal vectors are compared once.  The upper levels are fitted on a sample of at
most ``sample`` vectors and route every vector; dense regions fill the sample
too, so they are split as finely as the rest.  A task splits what one upper leaf
holds further, until leaves are small enough to compare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.groups import map_groups
from ledgerline.operators.graph import linked_components
from ledgerline.session import checkpoint_root

LEAF = 256
SPILL = 0.08  # share of a node's vectors, on either side of the median, that go both ways
BLOCK = 2048


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    matrix = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)  # squares of extreme values stay finite
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def split_node(vectors: np.ndarray, random: np.random.Generator):
    """A direction between two of the vectors, and the limits of its left and right side."""
    a, b = random.choice(len(vectors), 2, replace=False)
    direction = vectors[a] - vectors[b] + random.normal(0, 1e-3, vectors.shape[1])
    low, high = np.quantile(vectors @ direction, [0.5 - SPILL, 0.5 + SPILL])
    return direction, low, high


def leaves(vectors: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
    """Overlapping sets of row numbers, of at most ``LEAF`` rows if splits can part them."""
    done, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) > LEAF:
            direction, low, high = split_node(vectors[rows], random)
            places = vectors[rows] @ direction
            sides = [rows[places <= high], rows[places >= low]]
            if max(map(len, sides)) < len(rows):
                todo += sides
                continue
        done.append(rows)
    return done


class Tree:
    """The upper levels of one tree, fitted on a sample."""

    def __init__(self, sample: np.ndarray, least: int, seed: int):
        self.nodes: list[tuple | None] = []
        self._grow(sample, least, np.random.default_rng(seed))

    def _grow(self, sample: np.ndarray, least: int, random: np.random.Generator) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        if len(sample) >= 2 * least:
            direction, low, high = split_node(sample, random)
            places = sample @ direction
            sides = [sample[places <= high], sample[places >= low]]
            if max(map(len, sides)) < len(sample):
                self.nodes[at] = (direction, low, high, *[self._grow(s, least, random) for s in sides])
        return at

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf number of every place the vectors go to."""
        rows, found, todo = [], [], [(0, np.arange(len(vectors)))]
        while todo:
            at, own = todo.pop()
            if self.nodes[at] is None:
                rows.append(own)
                found.append(np.full(len(own), at))
            elif len(own):
                direction, low, high, left, right = self.nodes[at]
                places = vectors[own] @ direction
                todo += [(left, own[places <= high]), (right, own[places >= low])]
        return np.concatenate(rows), np.concatenate(found)


def star_links(vectors: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row that is linked to others, with the first row reachable from it."""
    close = vectors @ vectors.T >= limit
    label = np.arange(len(vectors))
    while True:
        least = np.where(close, label, len(label)).min(1, initial=len(label))
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            rows = np.flatnonzero(label != np.arange(len(label)))
            return rows, label[rows]
        label = least


def _blocks(vectors: np.ndarray, limit: float):
    """Links within a leaf, which is compared block by block if it could not be split."""
    if len(vectors) <= 2 * BLOCK:
        yield star_links(vectors, limit)
        return
    for i in range(0, len(vectors), BLOCK):
        for j in range(0, i + 1, BLOCK):
            rows = np.unique(np.r_[i:min(i + BLOCK, len(vectors)), j:min(j + BLOCK, len(vectors))])
            a, b = star_links(vectors[rows], limit)
            yield rows[a], rows[b]


def _candidate_links(limit: float):
    def run(table: pa.Table) -> pa.RecordBatch | None:
        if table.num_rows < 2:
            return None
        ids, vectors = table["id"].to_numpy(), unit_vectors(table["vector"])
        random = np.random.default_rng(int(table["tree"][0].as_py()) + 1)
        pairs = [(ids[rows[a]], ids[rows[b]]) for rows in leaves(vectors, random) for a, b in _blocks(vectors[rows], limit)]
        a, b = (np.concatenate(side) for side in zip(*pairs))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _count_links(limit: float):
    def run(table: pa.Table) -> pa.RecordBatch:
        ids, vectors, copies = table["id"].to_numpy(), unit_vectors(table["vector"]), table["copies"].to_numpy()
        own = table["own"].to_numpy(zero_copy_only=False)
        one = table["low"][0].as_py() == table["high"][0].as_py()
        first, second = (own, own) if one else (own, ~own)
        counts = np.zeros(len(ids), np.int64)
        close = vectors[first] @ vectors[second].T >= limit
        counts[first] += close @ copies[second]
        if one:  # a vector's link with itself counts its other copies
            counts[first] += np.where(np.diag(close), 0, copies[first]) - 1
        else:
            counts[second] += copies[first] @ close
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], ["id", "links"])
    return run


def group_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                  limit: float = 0.93, trees: int = 8, sample: int = 20_000) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row of ``rows``.

    Only rows of equal, non-NULL label are compared.  Vectors that are NULL,
    empty, zero or hold NULL or non-finite values link with nothing.  Repeated
    rows are vectors of their own and link with each other.
    """
    checkpoint_root(rows.sparkSession)
    spark = rows.sparkSession
    values = F.col("vector")
    sound = (F.col("label").isNotNull() & values.isNotNull()
             & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
             & F.exists(values, lambda x: x != 0))
    rows = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    classes = (rows.where("sound").groupBy("label", "vector").agg(F.min("key").alias("id"), F.count(F.lit(1)).alias("copies"))
               .withColumn("width", F.size("vector")).checkpoint())
    total = classes.count()
    fitted = classes.orderBy(F.xxhash64("id")).limit(sample).select("width", "vector").toArrow()
    forests = {}
    for width in set(fitted["width"].to_pylist()):
        own = unit_vectors(fitted.filter(pa.compute.equal(fitted["width"], width))["vector"])
        # Upper leaves of a few thousand vectors, but never of fewer than 16 sampled ones.
        least = max(16, int(len(fitted) * 4096 / max(total, 1)))
        forests[width] = [Tree(own, least, seed) for seed in range(trees)]
    shared = spark.sparkContext.broadcast(forests)

    def route(table_batches):
        for batch in table_batches:
            widths = batch["width"].to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                vectors = unit_vectors(part["vector"])
                for number, tree in enumerate(shared.value.get(width) or [Tree(vectors[:0], 1, 0)]):
                    at, leaf = tree.route(vectors)
                    some = part.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), number), pa.int32()), pa.array(leaf, pa.int32()), *[some[c] for c in ("width", "label", "id", "vector")]],
                        ["tree", "leaf", "width", "label", "id", "vector"])

    kind, id_type = (dict(classes.dtypes)[c] for c in ("label", "id"))
    routed = classes.select("width", "label", "id", "vector").mapInArrow(
        route, f"tree int, leaf int, width int, label {kind}, id {id_type}, vector array<double>")
    links = map_groups(routed, ["tree", "label", "width", "leaf"], _candidate_links(limit), f"a {id_type}, b {id_type}")
    groups = linked_components(links, "a", "b").checkpoint()

    # All links of a group, counted between blocks of its members.
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (classes.join(groups, F.col("id") == F.col("node")).join(blocks, "component")
               .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       (F.col("block") <= F.col("other")).alias("own"), "id", "vector", "copies"))
    counts = (map_groups(members, ["component", "low", "high"], _count_links(limit), f"id {id_type}, links long")
              .groupBy("id").agg(F.sum("links").alias("links")))
    found = (classes.join(groups, F.col("id") == F.col("node"), "left").join(counts, "id", "left")
             .select("label", "vector", F.coalesce("component", "id").alias("component_id"),
                     F.coalesce("links", F.col("copies") - 1).alias("n_links")))
    found = rows.where("sound").join(found, ["label", "vector"]).select("key", "n_links", "component_id")
    alone = rows.where(~F.col("sound")).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return (found.unionByName(alone).withColumn("kept", F.col("key").eqNullSafe(F.col("component_id")))
            .withColumnRenamed("key", key))
