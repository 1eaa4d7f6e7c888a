"""SHA-256 of lines that lie in many rows, without holding a group's lines at once."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ordered_digests(rows: DataFrame, key: str, order: str, line: Column, separator: str) -> DataFrame:
    """``key, sha256``: lowercase hex digest of each key's lines, in order, with ``separator`` between them.

    NULL lines are left out; a key that has no others gets the digest of the
    empty string.  A task reads its sorted rows once and keeps one digest.
    """
    sorted_rows = (rows.select(F.col(key).alias("key"), F.col(order).alias("order"), line.cast("binary").alias("line"))
                   .repartition("key").sortWithinPartitions("key", "order").select("key", "line"))
    between = separator.encode()

    def run(batches):
        current, digest, begun = (), None, False
        for batch in batches:
            keys, digests = [], []
            for value, data in zip(batch["key"].to_pylist(), batch["line"].to_pylist()):
                if (value,) != current:
                    if digest is not None:
                        keys.append(current[0])
                        digests.append(digest.hexdigest())
                    current, digest, begun = (value,), hashlib.sha256(), False
                if data is not None:
                    digest.update(between + data if begun else data)
                    begun = True
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch["key"].type), pa.array(digests, pa.string())], ["key", "sha256"])
            kind = batch["key"].type
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current[0]], kind), pa.array([digest.hexdigest()])], ["key", "sha256"])

    schema = T.StructType([sorted_rows.schema["key"], T.StructField("sha256", T.StringType())])
    return sorted_rows.mapInArrow(run, schema).withColumnRenamed("key", key)
