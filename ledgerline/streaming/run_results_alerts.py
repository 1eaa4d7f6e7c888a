"""Alerts from check results as they arrive.

A streaming aggregation keeps, per (run_id, unique_id), the row chosen by
the batch rule (earliest completed_at, then larger failures) in Spark's
checkpointed state, so a repeat that arrives in a later batch is judged
against the row already seen.  Each batch emits the keys it changed to an
idempotent epoch sink; the current alerts are the latest choice per key that
carries the tag and reports failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import RUN_RESULTS
from ledgerline.streaming.sinks import latest_per_key, write_epoch

CHOICES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("compiled_code", T.StringType()),
])

_NO_FAILURES = 2 ** 62


def chosen_results(results: DataFrame) -> DataFrame:
    """Per (run_id, unique_id): the row the batch alert reader would choose."""
    # min() over a struct compares field by field: completed_at, then the
    # negated failure count (NULL failures sort after any count), then the
    # compiled query (NULL last) and the execution time - the batch order.
    rank = F.struct(F.col("completed_at"),
                    F.coalesce(-F.col("failures"), F.lit(_NO_FAILURES).cast("bigint")).alias("neg_failures"),
                    F.col("compiled_code").isNull().alias("no_code"), F.col("compiled_code").alias("code"),
                    F.col("execution_time").isNull().alias("no_time"), F.col("execution_time").alias("time"),
                    F.col("failures"), F.col("tags"), F.col("compiled_code"))
    chosen = results.groupBy("run_id", "unique_id").agg(F.min(rank).alias("c"))
    return chosen.select("run_id", "unique_id", "c.failures", "c.tags", "c.compiled_code")


def start_run_results_alerts(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                             files_per_batch: int = 1, available_now: bool = True):
    stream = (spark.readStream.schema(RUN_RESULTS)
              .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d").parquet(source_dir))
    writer = (chosen_results(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch: write_epoch(batch, table, epoch)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_alerts(spark: SparkSession, table: str, tag: str = "slack_test") -> DataFrame:
    chosen = latest_per_key(spark, table, CHOICES, ["run_id", "unique_id"])
    return (chosen.where(F.array_contains("tags", tag) & (F.col("failures") > 0))
            .select("run_id", F.regexp_extract("unique_id", r"([^.]*)$", 1).alias("check_name"),
                    "failures", "compiled_code"))
