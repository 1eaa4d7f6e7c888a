"""Mix sources by temperature and lay the mix out as permuted blocks.

A source's weight is its share of all tokens to the power of an exponent: 1
keeps the corpus's own shares, 0 makes all sources equal.  The exponent is
bisected until the weights reach a wanted entropy, or until the most repeated
source is read no more often than allowed.  The budget is the least with which
every document appears, so nothing is dropped and small sources repeat.

Each source is dealt into blocks of about equal size by a hash.  A pass over
the source is a permutation of its blocks; the last pass ends within the block
where the budget does, and only that block's documents are put in order to cut
it.  All steps are DataFrame expressions, and texts are never shuffled while
the plan of blocks is small enough to broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

MAX_BROADCAST_ROWS = 200_000  # of about 100 bytes


def word_count(text: str) -> Column:
    """Words between blanks, a token measure that needs no tokenizer."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x09-\x0D ]+")), F.lit(0)).cast("long")


def fit_exponent(totals: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """The exponent nearest to 1 that meets ``min_entropy`` (in nats), or the
    one nearest to 0 that keeps within ``max_repeats``.

    ``totals`` has one row of ``tokens`` per source.  Both measures fall as the
    exponent grows, so bisection finds it; one aggregation evaluates the 63
    midpoints that the next six halvings could visit.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    most = totals.agg(F.max("tokens")).first()[0]
    if not most:
        return 1.0
    part = F.col("tokens") / F.lit(float(most))
    weight = F.pow(part, F.col("exponent"))
    low, high = 0.0, 1.0
    for _ in range(4):
        grid = [low + (high - low) * k / 64 for k in range(65)]
        tried = (totals.where("tokens > 0").withColumn("exponent", F.explode(F.array(*map(F.lit, grid))))
                 .groupBy("exponent").agg(F.sum(weight).alias("sum"), F.sum(weight * F.log(weight)).alias("logs"),
                                          F.max(weight / part).alias("repeats")).orderBy("exponent").collect())
        if max_repeats is not None:
            above = [r["repeats"] > max_repeats for r in tried]
        else:
            above = [math.log(r["sum"]) - r["logs"] / r["sum"] >= min_entropy for r in tried]
        turn = above.index(False) if False in above else 64
        low, high = grid[max(0, turn - 1)], grid[turn]
    return high if max_repeats is not None else low


def _small(df: DataFrame) -> DataFrame:
    """Marked for broadcast if its counted rows allow it."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def mix_sources(docs: DataFrame, tokens: Column, source: str = "source", key: str = "doc_id",
                max_repeats: float | None = None, min_entropy: float | None = None,
                block_tokens: int = 1_000_000, seed: int = 11) -> DataFrame:
    """One row per reading of a document: ``document`` (its columns), ``n_tokens``,
    ``weight`` of its source, ``pass``, ``block`` and ``schedule``.

    Sorting by ``schedule`` (0 to 1) interleaves the sources in proportion to
    their weights.  A NULL source is a source of its own; documents without
    tokens, and sources without any, are read in whole passes only.  Repeated
    rows are read alike.  An empty table gives an empty mix.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
                       F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("of"),
                       F.greatest(tokens, F.lit(0)).cast("long").alias("n_tokens"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("draw"))
    slim = rows.select("of", "n_tokens", "draw").checkpoint()
    totals = slim.groupBy("of").agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    exponent = fit_exponent(totals, max_repeats, min_entropy)
    most = float(totals.agg(F.max("tokens")).first()[0] or 1)
    part = F.greatest(F.col("tokens"), F.lit(1)) / F.lit(most)
    sources = _small(totals.select(
        "of", "tokens", F.pow(part, F.lit(exponent)).alias("weight"),
        F.when(F.col("tokens") > 0, F.greatest(F.lit(1.0), F.pow(part, F.lit(exponent - 1)))).otherwise(1.0).alias("repeats"),
        F.greatest(F.lit(1), F.ceil(F.col("tokens") / block_tokens)).alias("blocks")).checkpoint())
    all_weights = sources.agg(F.sum("weight")).first()[0] or 1.0

    block = F.pmod("draw", "blocks").alias("block")
    placed = slim.join(sources, "of").select("*", block)
    whole = F.floor("repeats")
    before = F.sum("size").over(Window.partitionBy("of", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")) - F.col("size")
    left = F.when(F.col("pass") == whole, (F.col("repeats") - whole) * F.col("tokens") - F.col("before"))
    plan = (placed.groupBy("of", "block", "tokens", "repeats").agg(F.sum("n_tokens").alias("size"))
            .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), whole)))
            .withColumn("before", before).withColumn("left", left)
            .where("left is null or left > 0")
            .select("of", "block", "pass", F.when(F.col("left") < F.col("size"), F.col("left")).alias("left"),
                    ((F.col("pass") * F.col("tokens") + F.col("before"))
                     / F.greatest(F.lit(1.0), F.col("repeats") * F.col("tokens"))).alias("schedule")).checkpoint())
    # The block in which the budget ends: documents up to a last place in its order.
    place = F.xxhash64("draw", "pass")
    ends = (placed.join(_small(plan.where("left is not null")), ["of", "block"]).withColumn("place", place)
            .withColumn("read", F.sum("n_tokens").over(Window.partitionBy("of", "block").orderBy("place")))
            .where(F.col("read") <= F.col("left")).groupBy("of", "block", "pass").agg(F.max("place").alias("last")))
    plan = _small(plan.join(ends, ["of", "block", "pass"], "left").where("left is null or last is not null")
                  .drop("left").checkpoint())
    return (rows.join(sources.select("of", "weight", "blocks"), "of").select("*", block).join(plan, ["of", "block"])
            .where(F.col("last").isNull() | (place <= F.col("last")))
            .select("document", "n_tokens", (F.col("weight") / F.lit(all_weights)).alias("weight"), "pass", "block", "schedule"))
