"""The records behind failed data-quality checks, with the rule that they break.

The dimension and the mapping are grouped once by their key, and all of their
checks are answered from those groups.  The daily fact has a row for every day,
so only the rows that break a rule are grouped by its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.checks import unique_per_day
from ledgerline.plans.quality import ALERT_TAG, RATIO_CHECK
from ledgerline.schemas import RATIO

DIMENSION, FACT, MAPPING = "d_organizations", "f_organizations_daily", "s_invoice_dates_mapping"
KEYS = {"organization_id": "bigint", "dt": "date", "parent_invoice_id": "bigint"}

# Check, table, rule, and whether each row counts as a failure (else each key does).
CHECKS = [
    ("first_payment_after_creation", DIMENSION, "first_payment_date is not before the creation day", True),
    ("not_null_d_organizations_organization_id", DIMENSION, "organization_id is not NULL", True),
    ("unique_d_organizations_organization_id", DIMENSION, "organization_id occurs once", False),
    ("unique_combination_f_organizations_daily", FACT, "organization_id and dt occur together once", False),
    (RATIO_CHECK, FACT, "the balance is at most {threshold} times that of the day before", False),
    ("unique_s_invoice_dates_mapping_parent_invoice_id", MAPPING, "parent_invoice_id occurs once", False),
    ("not_null_s_invoice_dates_mapping_parent_invoice_id", MAPPING, "parent_invoice_id is not NULL", True),
]


def _broken(table: DataFrame, keys: list[str], breaks: dict[str, Column]) -> DataFrame:
    """``check_name``, the keys and ``records``: the rows of each key that break a check."""
    counted = table.groupBy(*keys).agg(*[rows.alias(name) for name, rows in breaks.items()])
    found = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("records")) for name in breaks]))
    return counted.select(*keys, found.alias("found")).where("found.records > 0").select(
        "found.check_name", *[(F.col(k) if k in keys else F.lit(None)).cast(kind).alias(k) for k, kind in KEYS.items()],
        "found.records")


def broken_records(dimension: DataFrame, mapping: DataFrame, fact: DataFrame, threshold: float = 1.5) -> DataFrame:
    """One row per failed check and offending key: ``check_name``, the keys, ``records`` and ``rule``.

    Keys that the checked table lacks are NULL.  ``records`` counts the rows of
    that key that break the rule, and for uniqueness all rows that share it.
    """
    rows = F.count(F.lit(1))

    def which(condition: Column) -> Column:
        return F.count(F.when(condition, F.lit(1)))

    def repeated(key: str) -> Column:
        return F.when(which(F.col(key).isNotNull()) > 1, rows)

    names = [name for name, *_ in CHECKS]
    early = F.col("first_payment_date") < F.to_date("created_date_ts")
    found = (_broken(dimension, ["organization_id"], dict(zip(names[:3], (
                which(early), which(F.col("organization_id").isNull()), repeated("organization_id")))))
             .unionByName(_broken(unique_per_day(fact, "organization_id", "dt"), ["organization_id", "dt"], {names[3]: F.sum("n_records")}))
             .unionByName(_broken(fact.where(F.col(RATIO) > F.lit(threshold)), ["organization_id", "dt"], {names[4]: rows}))
             .unionByName(_broken(mapping, ["parent_invoice_id"], dict(zip(names[5:], (
                 repeated("parent_invoice_id"), which(F.col("parent_invoice_id").isNull())))))))
    rule = F.create_map(*[F.lit(v) for name, _, text, _ in CHECKS for v in (name, text.format(threshold=threshold))])
    return found.withColumn("rule", rule[F.col("check_name")])


def summarize_records(records: DataFrame) -> DataFrame:
    """One row per check, failed or not: its table, tags, number of failures and status."""
    checks = records.sparkSession.createDataFrame(
        [(name, table, [ALERT_TAG] if name == RATIO_CHECK else [], by_row) for name, table, _, by_row in CHECKS],
        "check_name string, table_name string, tags array<string>, by_row boolean")
    counts = records.groupBy("check_name").agg(F.sum("records").alias("rows"), F.count(F.lit(1)).alias("keys"))
    failures = F.coalesce(F.when(F.col("by_row"), F.col("rows")).otherwise(F.col("keys")), F.lit(0)).cast("long")
    return (checks.join(counts, "check_name", "left").withColumn("failures", failures)
            .select("check_name", "table_name", "tags", "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")))


def rule_alerts(records: DataFrame, run_id: str, tag: str = ALERT_TAG) -> DataFrame:
    """One alert per failed check with ``tag``: the run, the number of failures and the broken rule."""
    failed = summarize_records(records).where(F.array_contains("tags", tag) & (F.col("failures") > 0))
    rules = records.groupBy("check_name").agg(F.first("rule").alias("rule"))
    return failed.join(rules, "check_name").select(
        F.lit(run_id).alias("run_id"), "check_name", "failures", "rule",
        F.format_string("Data-quality check %s failed with %d failures in run %s: not always true that %s.",
                        "check_name", "failures", F.lit(run_id), "rule").alias("message"))
