"""Organization-level anomaly scores for day-on-day balance changes.

The fixed rule flags a ratio above 1.5.  This scores each day's change of
the total balance against the organization's own history of changes up to
the day before: the expanding mean and standard deviation of its earlier
changes give a z-score, and days beyond ``z_limit`` standard deviations
(after at least ``min_history`` earlier changes) are anomalous.  A standard
deviation below ``min_spread`` USD counts as that much, so a jump after a flat
history stands out and a change of a few cents does not.  It is one
window over each organization's days, ordered by date, so it runs in the
same shuffle layout as the fact and needs no model outside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import PREVIOUS_BALANCE, RATIO, TOTAL_BALANCE


def balance_anomaly_scores(fact: DataFrame, z_limit: float = 4.0, min_history: int = 14,
                           min_spread: float = 100.0) -> DataFrame:
    """Per organization-day: change, history mean/stddev, z-score and anomaly flag."""
    change = (F.col(TOTAL_BALANCE) - F.col(PREVIOUS_BALANCE)).cast("double")
    history = (Window.partitionBy("organization_id").orderBy("dt")
               .rowsBetween(Window.unboundedPreceding, -1))
    scored = (fact.where(F.col("organization_id").isNotNull())
              .select("organization_id", "dt", TOTAL_BALANCE, PREVIOUS_BALANCE, RATIO,
                      change.alias("balance_change"))
              .withColumns({
                  "history_days": F.count("balance_change").over(history),
                  "history_mean": F.avg("balance_change").over(history),
                  "history_stddev": F.stddev_samp("balance_change").over(history),
              }))
    z = F.when(F.col("history_stddev").isNotNull(),
               (F.col("balance_change") - F.col("history_mean")) / F.greatest("history_stddev", F.lit(min_spread)))
    flagged = (F.col("history_days") >= min_history) & (F.abs(F.col("z_score")) > z_limit)
    return (scored.withColumn("z_score", z)
            .withColumn("is_anomaly", F.coalesce(flagged, F.lit(False))))
