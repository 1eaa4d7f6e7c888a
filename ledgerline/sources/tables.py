"""Source tables and stored models as Parquet folders.

A stored table counts as complete only once Spark's job commit has written
its ``_SUCCESS`` marker, so a run stopped half way is detected and redone.
Each write makes a new version beside the earlier ones; the frozen date map is
the first version that was finished.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` (``<base_dir>/<name>.parquet``).

    The known source tables are read with their declared schema, so a file
    with extra columns passes them through and a missing column fails early.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    schema = SOURCE_SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks columns {missing}")
    known = [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*known, *extra)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The finished versions of a stored table, in the order they were finished."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and fs.exists(marker):
            found.append((fs.getFileStatus(marker).getModificationTime(), status.getPath().getName()))
    return [f"{path.rstrip('/')}/{name}" for _, name in sorted(found)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table whose write job committed."""
    return bool(_versions(spark, path))


def storage_options(df: DataFrame) -> dict[str, str]:
    """How Parquet stores ``df``.

    Tables of numbers and dates only, such as the wide daily fact, keep the
    differences between rows, which takes less time than a dictionary per column.
    """
    if all(isinstance(f.dataType, (T.NumericType, T.DateType)) for f in df.schema):
        return {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
    return {}


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path`` and read it back.

    Earlier versions stay, so ``df`` may read the table that it refreshes, and
    a failed write leaves the last finished version in use.
    """
    writer = df.write.mode("errorifexists").options(**storage_options(df))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    version = f"{path.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer.parquet(version)
    return df.sparkSession.read.parquet(version)


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table stored by :func:`materialize`, or a plain folder."""
    return spark.read.parquet((_versions(spark, path) or [path])[-1])


def freeze(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` only if no copy is there; return the first finished copy.

    That copy is never touched and stays the one in use, even when two runs
    freeze at once or the inputs change.
    """
    if not is_complete(df.sparkSession, path):
        materialize(df, path)
    return df.sparkSession.read.parquet(_versions(df.sparkSession, path)[0])
