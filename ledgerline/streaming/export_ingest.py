"""Loading invoice export files as they arrive, as a stream.

Export files land as Parquet line files (``file_name, line_number, line``).
Each micro-batch is validated with the same column expressions as the batch
loader; good lines are appended to the invoice table and bad lines to the
quarantine, each through an idempotent epoch sink.  Progress lives in the
checkpoint, so after a stop the stream resumes with the next unprocessed
file, and a batch that was running when it stopped is rewritten, not
duplicated: (file_name, line_number) stays unique in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.schemas import EXPORT_LINES, INVOICES
from ledgerline.sources.csv_export import classify_lines, good_invoices, quarantined_lines
from ledgerline.streaming.sinks import read_epochs, write_epoch

POSITIONED_INVOICES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType())]
    + list(INVOICES.fields))
QUARANTINE = T.StructType(list(EXPORT_LINES.fields) + [T.StructField("reason", T.StringType())])


def _load_batch(batch: DataFrame, table: str, epoch: int) -> None:
    classified = classify_lines(batch).cache()
    try:
        write_epoch(good_invoices(classified, with_position=True), f"{table}/invoices", epoch)
        write_epoch(quarantined_lines(classified), f"{table}/quarantine", epoch)
    finally:
        classified.unpersist()


def start_export_ingest(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start loading line files from ``landing_dir``, oldest first."""
    stream = (spark.readStream.schema(EXPORT_LINES)
              .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d").parquet(landing_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch: _load_batch(batch, table, epoch)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded_invoices(spark: SparkSession, table: str) -> DataFrame:
    return read_epochs(spark, f"{table}/invoices", POSITIONED_INVOICES).drop("epoch")


def loaded_quarantine(spark: SparkSession, table: str) -> DataFrame:
    return read_epochs(spark, f"{table}/quarantine", QUARANTINE).drop("epoch")
