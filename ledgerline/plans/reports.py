"""Billing reports: monthly, per organization, per day.

They read the days with invoices (see ``balances``), which give the same
figures as the dense daily fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.calendar import date_spine
from ledgerline.plans.daily_fact import organization_ranges
from ledgerline.plans.dimension import organization_creation, parse_created_ts
from ledgerline.schemas import (
    MONEY,
    PREVIOUS_BALANCE,
    RATIO,
    TOTAL_BALANCE,
    daily_col,
    total_col,
)

_PREFIX, _SUFFIX = "daily_", "_amount_usd"


def fact_status_columns(fact: DataFrame) -> list[str]:
    """Status names of a fact, from its ``daily_<status>_amount_usd`` columns."""
    return [c[len(_PREFIX):-len(_SUFFIX)] for c in fact.columns
            if c.startswith(_PREFIX) and c.endswith(_SUFFIX)]


def _months(spark, start, as_of) -> DataFrame:
    """Every month of the calendar, one row each."""
    return date_spine(spark, start, as_of, "dt").select(F.trunc("dt", "month").alias("month")).distinct()


def monthly_usd_by_status(days: DataFrame, start, as_of) -> DataFrame:
    """Per (month, status): sum of the daily status amounts, 0 in months without any.

    The days are aggregated once by month (S sums), then unpivoted, so there is
    one shuffle of at most (months x partitions) partial rows.
    """
    statuses = fact_status_columns(days)
    sums = days.groupBy(F.trunc("dt", "month").alias("month")).agg(*[F.sum(daily_col(s)).alias(s) for s in statuses])
    monthly = _months(days.sparkSession, start, as_of).join(sums, "month", "left").select(
        "month", *[F.coalesce(s, F.lit(0)).cast(MONEY).alias(s) for s in statuses])
    return monthly.unpivot("month", statuses, "status", "amount_usd")


def monthly_balance_by_country(ends: DataFrame, organizations: DataFrame) -> DataFrame:
    """Month-end total balance per legal-entity country.

    The country comes from the organization row whose creation time the fact
    used (the earliest parseable one).  Organizations are one row per id, so
    the join to month-end rows is against a bounded dimension.
    """
    ts = parse_created_ts("created_date")
    earliest = organization_creation(organizations).select("organization_id", "created_date_ts")
    rows = (organizations.where(F.col("organization_id").isNotNull())
            .select("organization_id", "legal_entity_country_code", "created_date", ts.alias("created_date_ts")))
    country = (rows.join(earliest, ["organization_id", "created_date_ts"], "inner")
               .withColumn("__r", F.row_number().over(
                   Window.partitionBy("organization_id").orderBy(
                       F.col("created_date").asc_nulls_last(),
                       F.col("legal_entity_country_code").asc_nulls_last())))
               .where("__r = 1").select("organization_id", "legal_entity_country_code"))
    return (ends.join(country, "organization_id", "left")
            .groupBy("month", "legal_entity_country_code")
            .agg(F.count(F.lit(1)).alias("organizations"),
                 F.sum(TOTAL_BALANCE).cast("decimal(18,2)").alias("balance_usd")))


def organization_lifetime_totals(totals: DataFrame) -> DataFrame:
    """Per organization: totals on the end day, days in the fact, days with paid or refunded amounts."""
    return totals.select("organization_id", total_col("paid"), total_col("refunded"), TOTAL_BALANCE,
                         "active_days", "invoice_days")


def top_organizations_by_balance(lifetime: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` organizations with the highest end-day balance, ranked 1..k.

    A global top-k: Spark keeps k rows per partition before the single final
    merge, so nothing proportional to the data reaches one task.
    """
    ordered = lifetime.orderBy(F.col(TOTAL_BALANCE).desc_nulls_last(), F.col("organization_id").asc())
    top = ordered.limit(k)
    w = Window.orderBy(F.col(TOTAL_BALANCE).desc_nulls_last(), F.col("organization_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "organization_id", TOTAL_BALANCE)


def refund_ratio_by_organization(lifetime: DataFrame) -> DataFrame:
    """Refunded over paid USD per organization with a positive paid total."""
    paid, refunded = total_col("paid"), total_col("refunded")
    return (lifetime.where(F.col(paid) > 0)
            .select("organization_id", paid, refunded,
                    (F.col(refunded).cast("double") / F.col(paid).cast("double")).alias("refund_ratio")))


def daily_platform_totals(days: DataFrame, organizations: DataFrame, start, as_of) -> DataFrame:
    """Per calendar day: organizations, paid and refunded USD, and summed balance.

    The summed balance moves by what is paid less what is refunded, so its
    running sum needs one row per calendar day, not one per organization.
    """
    def amount(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("decimal(38,2)")

    sums = days.groupBy("dt").agg(F.sum(daily_col("paid")).alias("paid"), F.sum(daily_col("refunded")).alias("refunded"))
    rows = organizations_alive_per_day(organizations, start, as_of).join(sums, "dt", "left").select(
        "dt", "organizations", amount("paid").alias("paid_usd"), amount("refunded").alias("refunded_usd"))
    balance = F.sum(F.col("paid_usd") - F.col("refunded_usd")).over(Window.orderBy("dt"))
    return rows.withColumn("balance_usd", balance.cast("decimal(38,2)"))


def organizations_alive_per_day(organizations: DataFrame, start, as_of) -> DataFrame:
    """Per calendar day: the number of organizations created by then.

    New organizations are counted per first day; the running sum then sees one
    row per calendar day, however many organizations there are.
    """
    first_days = (organization_ranges(organizations, start, as_of).where("organization_id IS NOT NULL")
                  .groupBy(F.col("first_day").alias("dt")).agg(F.count(F.lit(1)).alias("created")))
    so_far = F.sum("created").over(Window.orderBy("dt"))
    return (date_spine(organizations.sparkSession, start, as_of, "dt").join(first_days, "dt", "left")
            .select("dt", F.coalesce(so_far, F.lit(0)).alias("organizations")))


def cohort_balance(ends: DataFrame, organizations: DataFrame) -> DataFrame:
    """Average month-end balance by creation-month cohort and age in months."""
    created = organization_creation(organizations).select(
        "organization_id", F.trunc("created_day", "month").alias("cohort"))
    return (ends.join(created, "organization_id", "inner")
            .withColumn("age", F.months_between("month", "cohort").cast("int"))
            .groupBy("cohort", "age")
            .agg(F.count(F.lit(1)).alias("organizations"),
                 F.avg(F.col(TOTAL_BALANCE).cast("double")).alias("avg_balance_usd")))


def balance_jumps(fact: DataFrame, threshold=1.5, since=None) -> DataFrame:
    """Distinct (organization, day, ratio) whose ratio is strictly above ``threshold``.

    From 1 on, the days with invoices are enough: on others the ratio is 1 or 0.
    """
    cond = F.col(RATIO) > F.lit(threshold)
    if since is not None:
        cond = cond & (F.col("dt") >= F.lit(since).cast("date"))
    return fact.where(cond).select("organization_id", "dt", RATIO).distinct()


def balance_moves(fact: DataFrame, change: float = 0.5) -> DataFrame:
    """Two-sided monitor: |total - previous| > change * |previous|, previous non-zero.

    From 0 on, the days with invoices are enough, as nothing moves on others.
    """
    total, prev = F.col(TOTAL_BALANCE), F.col(PREVIOUS_BALANCE)
    moved = F.abs(total - prev) > F.lit(change).cast("decimal(10,4)") * F.abs(prev)
    return (fact.where(F.col("organization_id").isNotNull() & prev.isNotNull() & (prev != 0) & moved)
            .select("organization_id", "dt", TOTAL_BALANCE, PREVIOUS_BALANCE,
                    F.when(total > prev, F.lit("up")).otherwise(F.lit("down")).alias("direction")))


def paying_organizations_by_month(days: DataFrame, start, as_of) -> DataFrame:
    """Distinct organizations with a positive paid amount on some day, per month.

    Counted exactly: paying (month, organization) pairs are first reduced by a
    partial aggregation before the shuffle, and there are at most as many of
    them as organizations times months.  An exact count meets any error bound a
    sketch would, including small months.
    """
    pairs = (days.where(F.col(daily_col("paid")) > 0)
             .select(F.trunc("dt", "month").alias("month"), "organization_id").distinct())
    counts = pairs.groupBy("month").agg(F.count(F.lit(1)).alias("organizations"))
    return (_months(days.sparkSession, start, as_of).join(counts, "month", "left")
            .select("month", F.coalesce("organizations", F.lit(0)).alias("organizations")))
