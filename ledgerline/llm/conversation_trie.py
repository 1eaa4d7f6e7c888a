"""A trie of conversations: one node per distinct sequence of first turns.

A node is known by a digest of its turns, each chained to those before it.  All
conversations start in one container under the root.  A container of more than
``limit`` conversations bursts by next turn, and so do those that this makes;
its node becomes a head.  As every node's conversations can be counted at once,
so can all bursts be found.

Each remaining container is sorted and swept into nodes by one task, the longest
sequences first, which hands sums from nodes to their parents.  The sums of
heads are found by grouping: what lies below a container or a head is entered
once, at its smallest conversation, and counts for all heads above that.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.digests import ordered_digests
from ledgerline.session import checkpoint_root

LIMIT = 512
NODE_FIELDS = ["node", "above", "depth", "conversation", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class Trie(NamedTuple):
    """``nodes`` (see :func:`build_trie`) and ``ends``: the ``node`` at which each ``conversation`` ends."""

    nodes: DataFrame
    ends: DataFrame


def _chain(batches):
    """``conversation, depth, node, above, size, last`` of every turn; a row without role and text is the root."""
    kept = None
    names = ["conversation", "depth", "node", "above", "size", "last"]
    for batch in batches:
        columns = {name: [] for name in names}

        def give(row, last):
            for name, value in zip(names, (*row, last)):
                columns[name].append(value)

        for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("conversation", "role", "text"))):
            if kept is not None:
                give(kept, role is None)
            if role is None:
                kept = (conversation, 0, b"", None, 0)
            else:
                digest = hashlib.blake2b(kept[2], digest_size=16)
                digest.update(len(role).to_bytes(8, "little") + role)
                digest.update(text)
                kept = (conversation, kept[1] + 1, digest.digest(), kept[2], len(text))
        kinds = [batch["conversation"].type, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[n], k) for n, k in zip(names, kinds)], names)
    if kept is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((*kept, True), kinds)], names)


def _sweep(batches):
    """The nodes of containers, from rows sorted by container, depth (the largest first), node and conversation."""
    waiting, current, kind = {}, None, None

    def close(node, above, depth, size, container, head, least, members):
        """Finish a node: its children get their parent, and its own sums wait for the next level."""
        children, leaves, saved, rows = waiting.pop(node, (0, 0, 0, []))
        saved += (members - 1) * size
        own = [node, above, depth, least, None, members, children, leaves or 1, saved]
        for row in rows:
            row[4] = least
        if node == container:
            own[4] = head
            return [*rows, own]
        before = waiting.get(above, (0, 0, 0, []))
        waiting[above] = (before[0] + 1, before[1] + own[7], before[2] + saved, before[3])
        before[3].append(own)
        return rows

    def batch_of(rows):
        kinds = [pa.binary(), pa.binary(), pa.int64(), kind, kind, *[pa.int64()] * 4]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NODE_FIELDS)

    for batch in batches:
        done, kind = [], batch["conversation"].type
        names = ("node", "above", "depth", "size", "container", "head", "conversation")
        for row in zip(*(batch[n].to_pylist() for n in names)):
            if current is not None and current[0] == row[0]:
                current[-1] += 1
                continue
            if current is not None:
                done += close(*current)
            current = [*row, 1]
        yield batch_of(done)
    if current is not None:
        yield batch_of(close(*current))


def build_trie(turns: DataFrame, conversations: DataFrame, limit: int = LIMIT) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text), with the ids of ``conversations`` as its members.

    Every node has its digest ``node`` and that of its parent, ``above``; its
    ``depth`` in turns; the smallest ``conversation`` that starts with it and that
    of its ``parent`` (NULL at the root); the numbers of such conversations, of
    children and of childless nodes at or below it; and ``saved_tokens``, the
    bytes of text below and at it that are stored once instead of once per
    conversation.

    Turns are taken by number (NULL first), then by role and text.  NULL roles
    and texts are empty.  A conversation without turns ends at the root.  Rows
    without a conversation are left out, and turns of unlisted ones are an
    error of the caller's.  Without conversations there are no nodes.
    """
    checkpoint_root(turns.sparkSession)
    members = conversations.select(F.col("conv_id").alias("conversation")).distinct()
    said = turns.select(F.col("conv_id").alias("conversation"), F.lit(True).alias("said"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = (said.unionByName(members.withColumn("said", F.lit(False)), allowMissingColumns=True)
               .where("conversation IS NOT NULL").repartition("conversation")
               .sortWithinPartitions("conversation", "said", "turn", "role", "text"))
    kind = T.StructField("conversation", ordered.schema["conversation"].dataType)
    number = {name: T.StructField(name, T.LongType()) for name in ("depth", "size", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    node, above = T.StructField("node", T.BinaryType()), T.StructField("above", T.BinaryType())
    paths = (ordered.select("conversation", F.col("role").cast("binary"), F.col("text").cast("binary"))
             .mapInArrow(_chain, T.StructType([kind, number["depth"], node, above, number["size"], T.StructField("last", T.BooleanType())]))
             .checkpoint())

    heads = (paths.groupBy("node").agg(F.first("above").alias("above"), F.first("depth").alias("depth"), F.first("size").alias("size"),
                                       F.min("conversation").alias("least"), F.count(F.lit(1)).alias("n_convs"))
             .where(F.col("n_convs") > limit).checkpoint())
    path = Window.partitionBy("conversation").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    under = (paths.join(heads.select("node", "least"), "node", "left")
             .withColumn("container", F.first(F.when(F.col("least").isNull(), F.col("node")), ignorenulls=True).over(path))
             .withColumn("head", F.last("least", ignorenulls=True).over(path)))
    swept = (under.where("container IS NOT NULL").select("node", "above", "depth", "size", "container", "head", "conversation")
             .repartition("container").sortWithinPartitions("container", F.col("depth").desc(), "node", "conversation")
             .mapInArrow(_sweep, T.StructType([
                 node, above, number["depth"], kind, T.StructField("parent", kind.dataType),
                 *[number[n] for n in NODE_FIELDS[5:]]])).checkpoint())
    nodes = swept.unionByName(_head_nodes(paths, heads, swept))
    return Trie(nodes, paths.where("last").select("node", "conversation"))


def _head_nodes(paths: DataFrame, heads: DataFrame, swept: DataFrame) -> DataFrame:
    """The nodes above all containers."""
    over = heads.select(F.col("node").alias("above"), F.col("least").alias("parent"))
    tops = swept.join(over.select("above"), "above", "left_semi")
    children = tops.select("above").unionByName(heads.select("above")).groupBy(F.col("above").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    known = heads.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    entered = tops.select("conversation", "depth", "n_leaves", "saved_tokens").unionByName(known.select(
        F.col("least").alias("conversation"), "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")))
    passed = paths.join(heads.select("node"), "node", "left_semi").select("conversation", "depth", "node")
    deeper = Window.partitionBy("conversation").orderBy(F.col("depth").desc())
    sums = (passed.unionByName(entered, allowMissingColumns=True)
            .select("node", *[F.sum(c).over(deeper).alias(c) for c in ("n_leaves", "saved_tokens")])
            .where("node IS NOT NULL").groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]))
    return (known.join(sums, "node").join(over, "above", "left")
            .withColumnRenamed("least", "conversation").select(*NODE_FIELDS))


def trie_report(turns: DataFrame, conversations: DataFrame, limit: int = LIMIT) -> DataFrame:
    """One row per node, with a digest of the ids of the conversations that end there."""
    trie = build_trie(turns, conversations, limit)
    ends = ordered_digests(trie.ends, "node", "conversation", F.col("conversation").cast("string"), ",")
    return trie.nodes.join(ends, "node", "left").select(
        F.col("conversation").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
