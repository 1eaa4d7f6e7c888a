"""Balance-jump alerts kept current while invoices stream in.

A late invoice changes every later running total of its organization, so an
alert is a function of the organization's whole history.  Each micro-batch:

1. appends its invoices to the seen-invoice table (epoch sink);
2. takes the organizations it touched and rebuilds their paid/refunded balances
   on days with invoices (balances rest on all others) from all seen invoices of those organizations only (a semi-join, so the
   work follows the touched organizations, not the whole table);
3. writes their complete alert rows, plus the list of touched
   organizations, for this epoch.

The current alert set is, for every organization, the alerts of the latest
epoch that touched it: earlier alerts are superseded, and an organization
whose jumps disappeared keeps an empty latest set.  All writes are per epoch
with overwrite, so replays after a restart are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.balances import invoice_day_balances, invoice_days
from ledgerline.plans.daily_fact import SPINE_START, organization_daily
from ledgerline.plans.reports import balance_jumps
from ledgerline.schemas import INVOICES, MONEY, PAID, REFUNDED
from ledgerline.streaming.sinks import read_epochs, write_epoch

ALERTS = T.StructType([
    T.StructField("organization_id", T.LongType()),
    T.StructField("dt", T.DateType()),
    T.StructField("total_simplified_balance_day_on_day_ratio", MONEY),
])
TOUCHED = T.StructType([T.StructField("organization_id", T.LongType())])


def _monitor_batch(batch: DataFrame, epoch: int, organizations: DataFrame, date_map: DataFrame,
                   table: str, as_of, threshold: float) -> None:
    spark = batch.sparkSession
    write_epoch(batch, f"{table}/seen", epoch)
    touched = batch.where(F.col("organization_id").isNotNull()).select("organization_id").distinct()
    write_epoch(touched, f"{table}/touched", epoch)
    touched = read_epochs(spark, f"{table}/touched", TOUCHED).where(F.col("epoch") == epoch).drop("epoch")
    seen = read_epochs(spark, f"{table}/seen", INVOICES).drop("epoch")
    history = seen.join(touched, "organization_id", "left_semi")
    orgs = organizations.join(touched, "organization_id", "left_semi")
    if threshold < 1:  # a balance at rest, whose ratio is 1, counts as well
        balances = organization_daily(history, orgs, date_map, SPINE_START, as_of, statuses=[PAID, REFUNDED])
    else:
        balances = invoice_day_balances(invoice_days(history, orgs, date_map, SPINE_START, as_of))
    write_epoch(balance_jumps(balances.where(F.col("organization_id").isNotNull()), threshold),
                f"{table}/alerts", epoch)


def start_balance_monitor(spark: SparkSession, source_dir: str, organizations: DataFrame,
                          date_map: DataFrame, table: str, checkpoint: str, as_of,
                          threshold: float = 1.5, files_per_batch: int = 1, available_now: bool = True):
    """Start the monitor over Parquet invoice files in ``source_dir``."""
    stream = (spark.readStream.schema(INVOICES)
              .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d").parquet(source_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda b, e: _monitor_batch(b, e, organizations, date_map, table, as_of, threshold)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alert set as of the last committed batch."""
    touched = read_epochs(spark, f"{table}/touched", TOUCHED)
    latest = touched.groupBy("organization_id").agg(F.max("epoch").alias("epoch"))
    alerts = read_epochs(spark, f"{table}/alerts", ALERTS)
    return alerts.join(latest, ["organization_id", "epoch"], "inner").drop("epoch")
