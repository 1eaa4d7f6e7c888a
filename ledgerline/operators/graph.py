"""Connected components by joins, for links of any number and shape.

The links are rewritten until each component is a star around its least node.
One round lets every node hand its larger neighbours, then its smaller ones,
to the least node it knows.  This shortens paths by a factor each round, so a
long chain needs few rounds, and no round holds a node's neighbours together:
minimums are aggregated before the shuffle and joined back.  Every round is
checkpointed to the shared folder, which keeps the lineage short and lets a
lost executor cost one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def _to_least(links: DataFrame) -> DataFrame:
    """``u, v, m``: each link with the least neighbour of ``u``."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that a link joins to another.

    ``component`` is the least node reachable.  NULLs, self-links, repeated
    links and their direction do not matter.
    """
    checkpoint_root(links.sparkSession)
    # Links point from the larger node to the smaller.
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    before = None
    while True:
        digest = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if digest == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = digest
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = F.least("u", "m")
        links = _to_least(both).where("v > u").select(F.col("v").alias("u"), least.alias("v")).distinct()
        near = _to_least(links)
        links = (near.select("u", F.col("m").alias("v")).unionByName(
                 near.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct().checkpoint())


def connected_components(pairs: DataFrame, group: str, item: str) -> DataFrame:
    """``item, component``: the least item reachable through shared groups.

    ``pairs`` holds (group, item) memberships; NULLs are ignored.  Items that
    share no group with another item form their own component.
    """
    known = pairs.where(F.col(group).isNotNull() & F.col(item).isNotNull()).select(F.col(group).alias("g"), F.col(item).alias("i"))
    links = known.join(known.groupBy("g").agg(F.min("i").alias("hub")), "g").select("i", "hub")
    found = linked_components(links, "i", "hub")
    return (known.select("i").distinct().join(found, F.col("i") == F.col("node"), "left")
            .select(F.col("i").alias(item), F.coalesce("component", "i").alias("component")))


def clusters(components: DataFrame, item: str) -> DataFrame:
    """Components of two or more items: ``item, cluster_id, cluster_size``."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select(item, F.col("component").alias("cluster_id"), "cluster_size"))
