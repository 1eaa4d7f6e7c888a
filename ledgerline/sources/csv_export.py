"""The invoice CSV export: chunked files of bounded size, and their strict loader.

The export has 13 comma-separated columns in source order under an upper-case
header repeated at the top of every file; NULL is an empty field; there is no
quoting.  Loading validates every line with column expressions only (split,
regular expressions, ``try_cast``), so it runs in the JVM at scan speed, and
it sorts lines into good ones (typed invoice rows) and quarantined ones with
the first reason that applies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import earliest_per_key
from ledgerline.schemas import INVOICE_COLUMNS, INVOICES
from ledgerline.session import fresh_location

HEADER = ",".join(c.upper() for c in INVOICE_COLUMNS)
ID_COLUMNS = ["invoice_id", "parent_invoice_id", "transaction_id", "organization_id"]
MONEY_COLUMNS = ["amount", "payment_amount"]
RATE_COLUMNS = ["fx_rate", "fx_rate_payment"]
TEXT_COLUMNS = ["type", "status", "currency", "payment_currency", "payment_method"]
MAX_CHUNK_BYTES = 249 * 1024 * 1024

_INTEGER = r"^[-+]?[0-9]+\z"
_MONEY = r"^[-+]?[0-9]+(\.[0-9]{1,2})?\z"
_RATE = r"^[-+]?[0-9]+(\.[0-9]{1,8})?\z"


def _field(i: int) -> Column:
    # NULL past the end of a short line instead of an index error.
    return F.try_element_at(F.col("__fields"), F.lit(i + 1))


def _once(value: Column) -> Column:
    """``value``, computed once per row.

    Spark copies plain expressions into every later column and filter that
    refers to them, but never what ``explode`` returns, here of one element.
    """
    return F.explode(F.array(value))


def _valid_number(value: Column, pattern: str, type_name: str) -> Column:
    """Empty, or matching ``pattern`` and representable in ``type_name``."""
    return (value == "") | (value.rlike(pattern) & value.try_cast(type_name).isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a good data line) and the typed invoice columns.

    Input: ``file_name, line_number, line``.  A trailing carriage return is
    dropped first.  Line 1 of each file and blank lines get reason
    ``first_line`` / ``blank`` (never reported); other reasons are header,
    field_count, bad_number and bad_text, the first that applies.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    with_fields = lines.withColumn("__text", text).withColumn("__fields", _once(F.split(F.col("__text"), ",", -1)))
    index = {c: i for i, c in enumerate(INVOICE_COLUMNS)}
    numbers_ok = F.lit(True)
    for c in ID_COLUMNS:
        numbers_ok = numbers_ok & _valid_number(_field(index[c]), _INTEGER, "bigint")
    for c in MONEY_COLUMNS:
        numbers_ok = numbers_ok & _valid_number(_field(index[c]), _MONEY, "decimal(18,2)")
    for c in RATE_COLUMNS:
        numbers_ok = numbers_ok & _valid_number(_field(index[c]), _RATE, "decimal(18,8)")
    text_ok = F.lit(True)
    for c in TEXT_COLUMNS:
        text_ok = text_ok & ~_field(index[c]).contains('"')
    reason = (F.when(F.col("line_number") == 1, F.lit("first_line"))
               .when(F.col("__text") == "", F.lit("blank"))
               .when(F.upper(F.trim(F.col("__text"))) == HEADER, F.lit("header"))
               .when(F.size("__fields") != len(INVOICE_COLUMNS), F.lit("field_count"))
               .when(~numbers_ok, F.lit("bad_number"))
               .when(~text_ok, F.lit("bad_text")))
    judged = with_fields.select("file_name", "line_number", "line", "__fields", _once(reason).alias("reason"))
    # Fields of good lines only: short expressions, which the JVM compiles, then give all columns.
    parsed = judged.select("file_name", "line_number", "line", "reason",
                           _once(F.when(F.col("reason").isNull(), F.col("__fields"))).alias("__fields"))
    typed = [(F.nullif(_field(i), F.lit("")) if f.name in TEXT_COLUMNS else _field(i).try_cast(f.dataType)).alias(f.name)
             for i, f in enumerate(INVOICES.fields)]
    return parsed.select("file_name", "line_number", "line", "reason", *typed)


def good_invoices(classified: DataFrame, with_position: bool = False) -> DataFrame:
    """Typed invoice rows of the good lines (optionally with file name and line number)."""
    cols = (["file_name", "line_number"] if with_position else []) + INVOICE_COLUMNS
    return classified.where(F.col("reason").isNull()).select(*cols)


QUARANTINE_REASONS = ("header", "field_count", "bad_number", "bad_text")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Reportable bad lines: ``file_name, line_number, line, reason``."""
    return (classified.where(F.col("reason").isin(*QUARANTINE_REASONS))
            .select("file_name", "line_number", "line", "reason"))


def latest_per_invoice(positioned: DataFrame) -> DataFrame:
    """One row per invoice id: its latest line by (file_name, line_number).

    Merging is a union followed by this rule, so merging the same lines
    twice, or file by file in delivery order, gives the same table.
    """
    return earliest_per_key(
        positioned.where(F.col("invoice_id").isNotNull()), ["invoice_id"],
        [F.col("file_name").desc(), F.col("line_number").desc()])


def upsert(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge positioned invoice rows into the current table, latest delivery winning."""
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_per_invoice(rows)


def format_lines(invoices: DataFrame) -> DataFrame:
    """One CSV line per invoice row: plain decimals, full 64-bit ids, empty for NULL."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in INVOICE_COLUMNS]
    return invoices.select(F.concat_ws(",", *fields).alias("line"))


def export_csv_chunks(invoices: DataFrame, path: str, max_bytes: int = MAX_CHUNK_BYTES) -> DataFrame:
    """Write invoices as CSV files of at most ``max_bytes`` with a header in each.

    A file takes as many lines as fit beside the header if all are as long as
    the longest one.  Tasks write their own partition's files, so nothing is
    shuffled.  Returns one row per written file: ``file_name, rows, bytes``.
    """
    spark = invoices.sparkSession
    lines = format_lines(invoices).withColumn("__bytes", F.octet_length("line") + 1)
    header_bytes = len(HEADER.encode()) + 1
    longest = lines.agg(F.max("__bytes")).collect()[0][0] or 1
    per_file = (max_bytes - header_bytes) // longest
    if per_file < 1:
        raise ValueError(f"a line of {longest} bytes does not fit in {max_bytes}-byte files")
    # Lines are ready as they are: one column, named by the header, without quotes or trimming.
    (lines.select(F.col("line").alias(HEADER))
        .write.mode("errorifexists").option("maxRecordsPerFile", per_file)
        .csv(path, header=True, sep="\x01", quote="\0", emptyValue="", escapeQuotes=False,
             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    written = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_size").alias("bytes"))
    return (written.groupBy("file_name", "bytes").agg((F.count(F.lit(1)) - 1).alias("rows"))
            .select("file_name", "rows", "bytes"))


def read_export_files(spark: SparkSession, paths: str | list[str], name: Callable[[str], Column] = F.col) -> DataFrame:
    """Read CSV export files from disk as ``file_name, line_number, line``.

    The file name is the full path, or what ``name`` makes of the column with it.

    Large files are read in splits by several tasks.  The lines of a split are
    numbered in order, and the lines of the splits before it are added.  Lines
    end at line feeds only.
    """
    place = F.monotonically_increasing_id().alias("place")
    staged = fresh_location(spark, "export_lines") + "/lines"
    (spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
     .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"), place,
             F.col("value").alias("line")).write.parquet(staged))
    lines = spark.read.parquet(staged)
    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split")) - F.col("lines")
    named = splits.withColumn("before", before).withColumn("name", name("file_name"))
    return (lines.join(F.broadcast(named), ["file_name", "split"])
            .select(F.col("name").alias("file_name"), (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_number"), "line"))


def load_invoice_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed good invoices and quarantined lines from raw export lines."""
    classified = classify_lines(lines)
    return good_invoices(classified), quarantined_lines(classified)
