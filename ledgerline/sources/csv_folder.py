"""Load a folder of invoice CSV files into stored tables, each file once.

Invoices, quarantined lines and the record of loaded files are committed
together, so a load that stops midway has loaded none of its files, and the next
one takes them again.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.csv_export import classify_lines, good_invoices, quarantined_lines, read_export_files
from ledgerline.sources.table_set import TableSet
from ledgerline.sources.tables import _fs

RECORD = "file_name string, data_lines long, loaded long, quarantined long, blank long, amount_total decimal(38,2)"
INVOICES, QUARANTINE, FILES = "delivered_invoices", "quarantined_lines", "loaded_files"
PIECE_LINES = 500_000  # of a file that several tasks write


def write_line_files(lines: DataFrame, folder: str) -> str:
    """Write recorded export lines (``file_name, line_number, line``) as the files that they came from.

    Several tasks sort and write the pieces of a long file; one more then copies
    them into the file, in order and line by line.  So no task holds a whole file.
    """
    spark, parts = lines.sparkSession, f"{folder.rstrip('/')}_parts"
    piece = F.greatest(F.floor(F.col("line_number") / PIECE_LINES), F.lit(0))
    (lines.withColumn("piece", piece).repartition("file_name", "piece")
     .sortWithinPartitions("file_name", "piece", "line_number").select("file_name", "piece", "line")
     .write.partitionBy("file_name", "piece").text(parts, lineSep="\n"))
    files, root = _fs(spark, parts)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def written(folder) -> list:
        return sorted((f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")), key=str)

    long_files = []
    for status in files.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("file_name="):
            target = path(f"{folder.rstrip('/')}/{unquote(name.removeprefix('file_name='))}")
            files.mkdirs(target.getParent())
            numbered = {int(p.getPath().getName().removeprefix("piece=")): p.getPath() for p in files.listStatus(status.getPath())}
            pieces = [f for number in sorted(numbered) for f in written(numbered[number])]
            if len(pieces) == 1:
                files.rename(pieces[0], target)
            else:
                long_files.append(([str(p) for p in pieces], f"{parts}/joined/{len(long_files)}", target))
    with ThreadPool(8) as pool:
        pool.starmap(lambda pieces, joined, _: _join_pieces(spark, pieces, joined), long_files)
    for _, joined, target in long_files:
        files.rename(written(path(joined))[0], target)
    files.delete(root, True)
    return folder


def _join_pieces(spark: SparkSession, pieces: list[str], folder: str) -> None:
    """Write the lines of text files, one file after the other, as one file in ``folder``."""
    texts = [spark.read.text(p, lineSep="\n") for p in pieces]
    reduce(DataFrame.union, texts).coalesce(1).write.text(folder, lineSep="\n")


def _name_in(spark: SparkSession, folder: str, path: str) -> Column:
    """A file's path relative to ``folder``, from its full path, in which special characters are escaped."""
    files, root = _fs(spark, folder)
    own = files.makeQualified(root).toUri().getPath().rstrip("/")
    whole = F.url_decode(F.replace(F.parse_url(F.col(path), F.lit("PATH")), F.lit("+"), F.lit("%2B")))
    return F.substring(whole, len(own) + 2, 1 << 20)


def load_csv_folder(tables: TableSet, folder: str) -> DataFrame:
    """Load the files of ``folder`` that are not loaded yet; return the record of all loaded ones.

    One row per file: ``file_name`` (relative to the folder), ``data_lines``
    after the header, how many of them were ``loaded``, ``quarantined`` or
    ``blank``, and the ``amount_total`` of the loaded ones.  A file without any
    bytes counts as not yet delivered.
    """
    spark, root = tables.spark, folder.rstrip("/")
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select(F.col("_metadata.file_path").alias("path")))
    found = found.withColumn("file_name", _name_in(spark, folder, "path"))
    if FILES in tables:
        found = found.join(tables.read(FILES), "file_name", "left_anti")
    new = found.collect()
    if not new:
        return tables.read(FILES) if FILES in tables else spark.createDataFrame([], RECORD)
    lines = read_export_files(spark, [f"{root}/{r.file_name}" for r in new], lambda path: _name_in(spark, folder, path))
    classified = classify_lines(lines)
    good = tables.append(INVOICES, good_invoices(classified, with_position=True))
    bad = tables.append(QUARANTINE, quarantined_lines(classified))
    names = spark.createDataFrame([(r.file_name,) for r in new], "file_name string")
    tables.append(FILES, _totals(names, lines, good, bad))
    tables.commit()
    return tables.read(FILES)


def _totals(names: DataFrame, lines: DataFrame, good: DataFrame, bad: DataFrame) -> DataFrame:
    """Control totals of the named files."""
    def count(rows: DataFrame, name: str, *more: Column) -> DataFrame:
        return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias(name), *more)

    counted = (names.join(count(lines, "lines"), "file_name", "left")
               .join(count(good, "loaded", F.sum("amount").alias("amount_total")), "file_name", "left")
               .join(count(bad, "quarantined"), "file_name", "left").na.fill(0))
    data_lines = F.greatest(F.col("lines") - 1, F.lit(0).cast("long"))
    return counted.select("file_name", data_lines.alias("data_lines"), "loaded", "quarantined",
                          (data_lines - F.col("loaded") - F.col("quarantined")).alias("blank"),
                          F.col("amount_total").cast("decimal(38,2)").alias("amount_total"))
