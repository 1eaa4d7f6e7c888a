"""Several stored tables that change together.

Data is written to new folders first.  :meth:`TableSet.commit` then stores one
small list of the folders that make up each table, and readers go by the newest
list: they see all tables as before or all as after, and a run that stops midway
leaves the former ones in use.  A table may consist of parts, so that a change
can replace or add some parts and leave the files of the others alone.  Parts
can also lose rows without being written again: readers then skip those rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources.tables import _fs, is_complete, materialize, read_model, storage_options

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
LISTING = "table string, part string, folder string, schema string, kept string"


class TableSet:
    """The tables stored at ``location``, and the changes that this run is about to commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self._made: set[str] = set()
        self._parts: dict[tuple[str, str], tuple[str, str]] = {}
        self._kept: dict[str, str] = {}  # folder: the condition that its remaining rows meet
        if is_complete(spark, self._listing):
            listed = read_model(spark, self._listing).collect()
            self._parts = {(r.table, r.part): (r.folder, r.schema) for r in listed}
            self._kept = {r.folder: r.kept for r in listed if "kept" in r and r.kept}

    @property
    def _listing(self) -> str:
        return f"{self.location}/current"

    def __contains__(self, table: str) -> bool:
        return any(name == table for name, _ in self._parts)

    def files(self, table: str) -> dict[str, str]:
        """The folder of each part of a table."""
        return {part: folder for (name, part), (folder, _) in self._parts.items() if name == table}

    def frames(self, table: str, parts=None) -> list[DataFrame]:
        """The table, or some of its parts, as one DataFrame per schema (and condition on its rows) of its parts."""
        alike: dict[tuple[str, str], list[str]] = {}
        for (name, part), (folder, schema) in sorted(self._parts.items()):
            if name == table and (parts is None or part in parts):
                alike.setdefault((schema, self._kept.get(folder, "true")), []).append(folder)
        return [self.spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*folders).where(kept)
                for (schema, kept), folders in alike.items()]

    def read(self, table: str) -> DataFrame:
        """The table as this run left it; columns that some parts lack are NULL there."""
        first, *others = self.frames(table)
        for other in others:
            first = first.unionByName(other, allowMissingColumns=True)
        return first

    def _write(self, table: str, rows: DataFrame, part: str | None = None) -> str:
        folder = f"{self.location}/{table}/{uuid.uuid4().hex}"
        writer = rows.write.options(**storage_options(rows))
        (writer.partitionBy(part) if part else writer).parquet(folder)
        self._made.add(folder)
        return folder

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Let the table consist of ``rows``, which may be read from it."""
        folder = self._write(table, rows)
        self._parts = {key: value for key, value in self._parts.items() if key[0] != table}
        self._parts[table, ""] = folder, rows.schema.json()
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` as a new part; return them as stored."""
        part = uuid.uuid4().hex
        self._parts[table, part] = self._write(table, rows), rows.schema.json()
        return self.frames(table, [part])[0]

    def keep(self, table: str, condition: str) -> None:
        """Drop the rows of a table that do not meet the SQL ``condition``; its files stay as they are."""
        for folder in self.files(table).values():
            before = self._kept.get(folder)
            self._kept[folder] = f"({before}) AND ({condition})" if before and before != condition else condition

    def replace_parts(self, table: str, rows: DataFrame, part: str) -> None:
        """Replace the parts that occur in the column ``part``, which is not stored.

        A task keeps the files of several parts open instead of sorting its rows by part.
        """
        conf = rows.sparkSession.conf
        before = conf.get(OPEN_FILES)
        conf.set(OPEN_FILES, "16")
        try:
            folder, schema = self._write(table, rows, part), rows.drop(part).schema.json()
        finally:
            conf.set(OPEN_FILES, before)
        files, path = _fs(self.spark, folder)
        for status in files.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{part}="):
                self._parts[table, name.removeprefix(f"{part}=")] = f"{folder}/{name}", schema

    def commit(self) -> None:
        """Switch readers to the tables as this run left them, and remove what it wrote itself but no longer needs."""
        rows = [(*key, *value, self._kept.get(value[0])) for key, value in self._parts.items()]
        materialize(self.spark.createDataFrame(rows, LISTING).coalesce(1), self._listing)
        used = {folder for folder, _ in self._parts.values()}
        for folder in [f for f in self._made if not any(u == f or u.startswith(f"{f}/") for u in used)]:
            files, path = _fs(self.spark, folder)
            files.delete(path, True)
            self._made.remove(folder)
