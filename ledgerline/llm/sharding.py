"""Shard documents by a k-d tree over their metadata.

The tree splits the documents where their bytes divide evenly, each time along
the metadata dimension in which the node is widest, until every leaf is one
shard.  Weighted medians come from histograms: each pass sums bytes over 65,536
slices of the node's range and narrows the range to the slice that holds the
median, for all nodes of a level at once.  Only those sums are shuffled.

Documents at one place of a dimension are told apart by their text, then by
their id.  Copies so stay in one shard, unless their group is cut for balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

SLICES = 1 << 16
PASSES = 4
MAX_SHARDS = 1_000_000  # a level's cuts, at most one a shard, are broadcast


def size_dimension(size: Column) -> Column:
    """Sizes on a logarithmic scale from 0 to 1."""
    return F.log2(size + 1) / 48


def name_dimension(name: Column) -> Column:
    """A fixed place from 0 to 1 for each name; NULL has one too."""
    return F.pmod(F.xxhash64(name), F.lit(1 << 30)) / (1 << 30)


def _keys(key: str, text: str, dimensions: list[Column]) -> Column:
    """Per dimension 30 bits of place, then 20 of the text's hash and 12 of the id's."""
    tie = F.pmod(F.xxhash64(F.col(text)), F.lit(1 << 20)) * (1 << 12) + F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 12))
    return F.array(*[F.floor(F.least(F.greatest(d, F.lit(0.0)), F.lit(1 - 2 ** -30)) * (1 << 30)) * (1 << 32) + tie for d in dimensions])


def _cuts(rows: DataFrame, spread: list[int]) -> DataFrame:
    """``first, leaves, axis, cut`` for every node that is to be split."""
    axes = range(len(spread))
    width = F.array(*[(F.max(F.col("keys")[i]) - F.min(F.col("keys")[i])) / F.lit(max(1, spread[i])) for i in axes])
    cuts = rows.where("leaves > 1").groupBy("first", "leaves").agg(
        F.sum("size").alias("bytes"), width.alias("width"),
        F.array(*[F.min(F.col("keys")[i]) for i in axes]).alias("lows"),
        F.array(*[F.max(F.col("keys")[i]) for i in axes]).alias("highs"))
    axis = F.array_position("width", F.array_max("width")).cast("int") - 1
    cuts = cuts.select("first", "leaves", axis.alias("axis"), F.get("lows", axis).alias("low"), F.get("highs", axis).alias("high"),
                       (F.col("bytes") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("goal"),
                       F.lit(0).cast("long").alias("below"), F.lit(0).cast("long").alias("inside"))
    node = ["first", "leaves"]
    for _ in range(PASSES):
        step = F.floor((F.col("high") - F.col("low")) / SLICES) + 1
        place = F.get("keys", F.col("axis"))
        upto = F.sum("inside").over(Window.partitionBy(*node).orderBy("slice"))
        cuts = (rows.join(F.broadcast(cuts.drop("inside")), node).where(place.between(F.col("low"), F.col("high")))
                .groupBy(*node, "axis", "goal", "below", "low", step.alias("step"), F.floor((place - F.col("low")) / step).alias("slice"))
                .agg(F.sum("size").alias("inside"))
                .withColumn("upto", F.col("below") + upto).where(F.col("upto") >= F.col("goal"))
                .groupBy(*node, "axis", "goal").agg(F.min(F.struct("slice", "low", "step", "upto", "inside")).alias("at"))
                .select(*node, "axis", (F.col("at.low") + F.col("at.slice") * F.col("at.step")).alias("low"),
                        (F.col("at.low") + (F.col("at.slice") + 1) * F.col("at.step") - 1).alias("high"), "goal",
                        (F.col("at.upto") - F.col("at.inside")).alias("below"), F.col("at.inside").alias("inside")))
    before = (F.col("goal") - F.col("below")) * 2 < F.col("inside")
    return cuts.select(*node, "axis", F.when(before, F.col("low")).otherwise(F.col("high") + 1).alias("cut"))


def _split(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    right, half = F.get("keys", F.col("axis")) >= F.col("cut"), F.floor(F.col("leaves") / 2)
    return (rows.join(F.broadcast(cuts), ["first", "leaves"], "left")
            .withColumn("first", F.when(right, F.col("first") + half).otherwise(F.col("first")))
            .withColumn("leaves", F.when(right, F.col("leaves") - half).when(~right, half).otherwise(F.col("leaves")))
            .drop("axis", "cut"))


def shard_documents(docs: DataFrame, dimensions: list[Column], shards: int | None = None, target_bytes: int | None = None,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``document`` (all columns), ``size`` and ``shard`` from 0, of near equal bytes.

    ``shards`` or ``target_bytes`` says how many leaves there are.  A document
    weighs its UTF-8 bytes plus 1, so NULL and empty texts count too.
    Rows that are equal in text and id share a shard.  An empty table stays empty.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), size.alias("size"),
                       _keys(key, text, dimensions).alias("keys"))
    slim = rows.select("size", "keys").checkpoint()
    axes = range(len(dimensions))
    whole = slim.agg(F.sum("size"), *[F.max(F.col("keys")[i]) - F.min(F.col("keys")[i]) for i in axes]).first()
    shards = shards or max(1, -(-(whole[0] or 0) // target_bytes))
    if shards > MAX_SHARDS:
        raise ValueError(f"{shards} shards; {MAX_SHARDS} can be made at once")
    start = {"first": F.lit(0).cast("long"), "leaves": F.lit(shards).cast("long")}
    slim, rows = slim.withColumns(start), rows.withColumns(start)
    for _ in range((shards - 1).bit_length()):
        cuts = _cuts(slim, [s or 1 for s in whole[1:]]).checkpoint()
        slim, rows = _split(slim, cuts), _split(rows, cuts)
    return rows.select("document", "size", F.col("first").cast("int").alias("shard"))


def number_rows(rows: DataFrame, group: str, order: str, name: str = "slot", parts: int = 512) -> DataFrame:
    """``rows`` with a gapless number from 0 within each group, without sorting a group in one task."""
    checkpoint_root(rows.sparkSession)
    rows = rows.withColumn("__part", F.pmod(F.xxhash64(order), F.lit(parts))).checkpoint()
    counts = rows.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__n"))
    offset = F.sum("__n").over(Window.partitionBy(group).orderBy("__part")) - F.col("__n")
    own = F.row_number().over(Window.partitionBy(group, "__part").orderBy(order)) - 1
    return (rows.join(F.broadcast(counts.withColumn("__offset", offset).drop("__n")), [group, "__part"])
            .withColumn(name, (F.col("__offset") + own).cast("long")).drop("__offset", "__part"))
