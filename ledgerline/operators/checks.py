"""Data-quality checks: each returns its violations as a DataFrame.

A check fails when its frame has rows.  :func:`summarize` turns a set of
checks into one row per check with its failure count, evaluated in a single
Spark job; a check whose evaluation raises is reported as ``error`` without
stopping the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """One row per non-NULL value of ``column`` occurring more than once."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def unique_combination(df: DataFrame, columns: Sequence[str], count_name: str = "n_records") -> DataFrame:
    """One row per key tuple occurring more than once; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def unique_per_day(df: DataFrame, key: str, day: str, count_name: str = "n_records") -> DataFrame:
    """What :func:`unique_combination` gives for ``key`` and the date ``day``, for tables with a row per key and day.

    One group counts each of the days of a month or so apart, so a table of
    dense days is shuffled as a small fraction of its rows.
    """
    number, days = F.unix_date(day), 32
    place = F.coalesce(F.pmod(number, F.lit(days)), F.lit(0))
    counts = F.array(*[F.count(F.when(place == i, F.lit(1))) for i in range(days)])
    return (df.groupBy(key, F.floor(number / days).alias("__block")).agg(counts.alias("__counts"))
              .where(F.array_max("__counts") > 1)
              .select(key, "__block", F.posexplode("__counts").alias("__place", count_name))
              .where(F.col(count_name) > 1)
              .select(key, F.date_from_unix_date((F.col("__block") * days + F.col("__place")).cast("int")).alias(day), count_name))


def expression_is_true(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL predicate passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(pred, F.lit(True)))


def above_threshold(df: DataFrame, column: str, threshold, since=None,
                    day_column: str = "dt") -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold`` (and on/after ``since``)."""
    cond = F.col(column) > F.lit(threshold)
    if since is not None:
        cond = cond & (F.col(day_column) >= F.lit(since).cast("date"))
    return df.where(cond)


@dataclass
class Check:
    """A named check over one table, with optional tags."""

    name: str
    table: str
    violations: DataFrame
    tags: list[str] = field(default_factory=list)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _count_frame(check: Check) -> DataFrame:
    return check.violations.groupBy().agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.name).alias("check_name"), "failures")


def summarize(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """One row per check: name, table, tags, failure count and pass/fail status.

    All counts are computed in one job (a union of global counts).  If that
    job fails, each check is counted on its own so that one broken check is
    reported as ``error`` with NULL failures while the others still report.
    """
    try:
        frames = [_count_frame(c) for c in checks]
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        counts = {r["check_name"]: (r["failures"], None) for r in union.collect()}
    except Exception:  # evaluate one by one to isolate the broken check
        counts = {}
        for c in checks:
            try:
                counts[c.name] = (_count_frame(c).collect()[0]["failures"], None)
            except Exception as exc:
                counts[c.name] = (None, exc)
    rows = []
    for c in checks:
        failures, error = counts[c.name]
        status = "error" if error is not None else ("pass" if failures == 0 else "fail")
        rows.append((c.name, c.table, list(c.tags), failures, status))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


ALERT_TEMPLATE = ("Data-quality check %s failed with %d failures in run %s; "
                  "see the check's rows for the organization-days involved.")


def alerts(summary: DataFrame, run_id: str, tag: str = "slack_test") -> DataFrame:
    """One alert row per check carrying ``tag`` whose failure count is above 0."""
    return (summary
            .where(F.array_contains("tags", tag) & (F.col("failures") > 0))
            .select(F.lit(run_id).alias("run_id"), "check_name", "failures",
                    F.format_string(ALERT_TEMPLATE, F.col("check_name"), F.col("failures"),
                                    F.lit(run_id)).alias("message")))
