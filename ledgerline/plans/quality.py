"""The seven data-quality checks, their summary, alerts, and recorded results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import checks as C
from ledgerline.operators.keys import earliest_per_key
from ledgerline.plans.reports import balance_jumps

RATIO_CHECK = "check_daily_ratio_above_50pct"


def result_order() -> list:
    """Which recorded row stands for a check that ran more than once in a run."""
    return [F.col("completed_at").asc_nulls_last(), F.col("failures").desc_nulls_last(),
            F.col("compiled_code").asc_nulls_last(), F.col("execution_time").asc_nulls_last()]
ALERT_TAG = "slack_test"


def first_payment_before_creation(dimension: DataFrame) -> DataFrame:
    """Dimension rows whose first payment date precedes the creation day."""
    return C.expression_is_true(
        dimension, F.col("first_payment_date") >= F.to_date("created_date_ts"))


def billing_checks(dimension: DataFrame, mapping: DataFrame, fact: DataFrame,
                   threshold: float = 1.5) -> list[C.Check]:
    """The seven checks on the dimension, the generated mapping and the fact."""
    return [
        C.Check("first_payment_after_creation", "d_organizations",
                first_payment_before_creation(dimension)),
        C.Check("not_null_d_organizations_organization_id", "d_organizations",
                C.not_null(dimension, "organization_id")),
        C.Check("unique_d_organizations_organization_id", "d_organizations",
                C.unique(dimension, "organization_id")),
        C.Check("unique_combination_f_organizations_daily", "f_organizations_daily",
                C.unique_per_day(fact, "organization_id", "dt")),
        C.Check(RATIO_CHECK, "f_organizations_daily", balance_jumps(fact, threshold), [ALERT_TAG]),
        C.Check("unique_s_invoice_dates_mapping_parent_invoice_id", "s_invoice_dates_mapping",
                C.unique(mapping, "parent_invoice_id")),
        C.Check("not_null_s_invoice_dates_mapping_parent_invoice_id", "s_invoice_dates_mapping",
                C.not_null(mapping, "parent_invoice_id")),
    ]


def run_checks(spark: SparkSession, dimension: DataFrame, mapping: DataFrame, fact: DataFrame,
               threshold: float = 1.5) -> DataFrame:
    """Summary of the seven checks: one row each with failures and pass/fail."""
    return C.summarize(spark, billing_checks(dimension, mapping, fact, threshold))


def recorded_alerts(run_results: DataFrame, tag: str = ALERT_TAG) -> DataFrame:
    """Alerts from recorded check results: one per run and tagged check with failures.

    A check recorded twice in a run is judged by its earliest row (larger
    failure count on a tie, then the compiled query and the execution time
    in ascending order, so the choice is deterministic); error rows (NULL
    failures) never alert.
    """
    chosen = earliest_per_key(run_results, ["run_id", "unique_id"], result_order())
    return (chosen.where(F.array_contains("tags", tag) & (F.col("failures") > 0))
            .select("run_id", F.regexp_extract("unique_id", r"([^.]*)$", 1).alias("check_name"),
                    "failures", "compiled_code"))


def check_failure_trend(run_results: DataFrame) -> DataFrame:
    """Weekly runs, failing runs and failures per check (weeks start on Monday, UTC)."""
    week = F.date_trunc("week", F.col("completed_at")).cast("date")
    failing = F.col("status") == "fail"
    return (run_results.groupBy("unique_id", week.alias("week"))
            .agg(F.count_distinct("run_id").alias("runs"),
                 F.count_distinct(F.when(failing, F.col("run_id"))).alias("failing_runs"),
                 F.coalesce(F.sum(F.when(failing, F.col("failures"))), F.lit(0)).cast("bigint")
                 .alias("total_failures")))
