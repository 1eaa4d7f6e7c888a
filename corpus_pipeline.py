"""From raw documents to training shards: every stage reads what the last one kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, jobs, mixing, quality, sharding, similarity
from ledgerline.session import checkpoint_root


# Texts are much longer than the rows that Spark's default of 10,000 a batch is meant for.
TEXTS_PER_BATCH = 2000


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    model = quality.train(docs, jobs.read_table(spark, sf_dir, "labels"))
    return (quality.score(docs, model, docs.columns).where(F.col("score") >= jobs.MIN_QUALITY)
            .select(*[F.col(f"document.`{c}`") for c in docs.columns]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id of each group of near copies."""
    return similarity.keep_one_per_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return decontamination.remove_hits(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice."""
    mix = mixing.mix_sources(docs, mixing.word_count("text"), max_repeats=2.0)
    return mix.select(*[F.col(f"document.`{c}`") for c in docs.columns])


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the number of their shard."""
    placed = sharding.shard_documents(docs, jobs.document_dimensions(), shards=8)
    return placed.select(*[F.col(f"document.`{c}`") for c in docs.columns if c != "shard"], "shard")


STAGES = [
    ("quality classifier", drop_poor_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
