"""Idempotent micro-batch sinks.

Each micro-batch writes its rows to ``<table>/epoch=<batch id>`` with
overwrite, so a batch replayed after a restart (Spark re-runs the batches it
logged but did not commit) replaces its own earlier output instead of adding
to it.  A keyed table is then read as the latest epoch's row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.keys import earliest_per_key


def write_epoch(batch: DataFrame, table: str, epoch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows written by :func:`write_epoch`, with their ``epoch`` column."""
    try:
        return spark.read.schema(schema).option("basePath", table).parquet(f"{table.rstrip('/')}/epoch=*") \
            .withColumn("epoch", F.col("epoch").cast("bigint"))
    except Exception as exc:  # no epoch written yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema).withColumn("epoch", F.lit(None).cast("bigint"))
        raise


def latest_per_key(spark: SparkSession, table: str, schema, keys: Sequence[str]) -> DataFrame:
    """The row of the latest epoch for every key (NULL keys compare equal)."""
    rows = read_epochs(spark, table, schema)
    return earliest_per_key(rows, list(keys), [F.col("epoch").desc()]).drop("epoch")
