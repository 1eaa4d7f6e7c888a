"""Running USD totals per organization and status over an invoice stream.

A streaming aggregation in update mode: Spark keeps one running count and
sum per (organization_id, status) in its checkpointed state store, and every
micro-batch emits the groups it changed.  The emitted rows go to an
idempotent epoch table; the current totals are the latest row per group.
The result does not depend on batch boundaries, and a restart from the
checkpoint resumes without counting any invoice twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import round_cents, to_usd
from ledgerline.schemas import INVOICES
from ledgerline.streaming.sinks import latest_per_key, write_epoch

TOTALS_SCHEMA = T.StructType([
    T.StructField("organization_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("invoices", T.LongType()),
    T.StructField("amount_usd", T.DecimalType(38, 2)),
])


def status_totals(invoices: DataFrame) -> DataFrame:
    """Per (organization_id, status): rows and per-invoice rounded USD sum (0 if none)."""
    return (invoices.groupBy("organization_id", "status")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.coalesce(F.sum(round_cents(to_usd())), F.lit(0)).cast("decimal(38,2)").alias("amount_usd")))


def start_status_totals(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start the stream from Parquet invoice files in ``source_dir``."""
    stream = (spark.readStream.schema(INVOICES)
              .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d").parquet(source_dir))
    writer = (status_totals(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch: write_epoch(batch, table, epoch)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_status_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals as of the last committed micro-batch."""
    return latest_per_key(spark, table, TOTALS_SCHEMA, ["organization_id", "status"])
