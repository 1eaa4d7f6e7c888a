"""One function per corpus job, taking ``(spark, folder)`` like the other jobs.

Each reads whole tables from ``<folder>/<name>.parquet``, applies an operator
with its production settings and reduces texts to digests for the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, licences, line_dedup, mixing, packing, passages, quality, sharding, similarity, token_counts, vector_groups


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document inside a ten-word window of a benchmark item."""
    hits = decontamination.benchmark_hits(read_table(spark, sf_dir, "documents"),
                                          read_table(spark, sf_dir, "benchmark"), ["doc_id"])
    return hits.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    docs = line_dedup.drop_shared_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                        min_documents=10, keep_first=False)
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped",
                       F.sha2("lines.kept_text", 256).alias("kept_sha256"))


MIN_QUALITY = 0.3


def held_out() -> Column:
    """A fixed fifth of the ids, whose labels are never learned."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of the ids."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = quality.train(docs, labels.where(~held_out()))
    return (quality.score(docs, model, ["doc_id"])
            .select("document.doc_id", "score").select(
                "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")))


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training order of all documents, small sources read up to twice."""
    mix = mixing.mix_sources(read_table(spark, sf_dir, "documents").select("doc_id", "source", "text"),
                             mixing.word_count("text"), max_repeats=2.0)
    return mix.select("document.doc_id", "document.source", "n_tokens", "weight", "pass", "block", "schedule")


def metadata_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, split by language and size."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    placed = sharding.shard_documents(docs, document_dimensions(), shards=8)
    rows = placed.select("document.doc_id", "size", F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard")
    return sharding.number_rows(rows, "shard", "doc_id").withColumn("grown_shard", F.lit(None).cast("int"))


def document_dimensions() -> list:
    return [sharding.size_dimension(F.coalesce(F.octet_length("text"), F.lit(0))), sharding.name_dimension(F.col("lang"))]


def section_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = token_counts.RankTokenizer(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    counts = token_counts.section_tokens(read_table(spark, sf_dir, "documents"), tokenizer, ["doc_id"])
    return counts.select("document.doc_id", F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_tokens"),
                         F.size("tokens").alias("n_sections"), F.col("tokens").alias("section_tokens"))


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of documents that state a known licence."""
    return licences.licence_matches(read_table(spark, sf_dir, "documents"))


def similar_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.93 or more."""
    return vector_groups.group_vectors(read_table(spark, sf_dir, "embeddings"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similarity.similar_groups(read_table(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur elsewhere too."""
    found = passages.remove_repeated_passages(read_table(spark, sf_dir, "documents"), ["doc_id"])
    return found.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens, with a checksum of its ids there."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = token_counts.RankTokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokenizer = packing.SequenceTokenizer(ranks, {"<|endoftext|>": 50256}, separator=1)
    packed = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer, ["doc_id"])
    return packed.select("document.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
