"""Balances from the days that have invoices, without a row for every other day.

A day without invoices adds 0 to every total, so an organization's balance can
only move on days with invoices.  Reports that need moves, sums or month ends
start from these sparse rows and give exactly what the dense daily fact gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.calendar import as_date
from ledgerline.operators.windows import running_sum
from ledgerline.plans.daily_fact import column_names, daily_status_sums, organization_ranges, with_balances
from ledgerline.plans.invoice_dates import attach_dates
from ledgerline.schemas import PAID, REFUNDED, TOTAL_BALANCE, daily_col, previous_col, total_col


def invoice_days(invoices: DataFrame, organizations: DataFrame, date_map: DataFrame, start, as_of,
                 statuses: list[str] = (PAID, REFUNDED)) -> DataFrame:
    """The fact's rows on days with invoices: ``organization_id, first_day, dt`` and the amount per status.

    ``first_day`` is the organization's first day in the fact.
    """
    dated = attach_dates(
        invoices.select("parent_invoice_id", "organization_id", "status", "amount", "fx_rate"),
        date_map.select("parent_invoice_id", "random_date")).where(F.col("random_date") <= as_date(as_of))
    return within_ranges(daily_status_sums(dated, list(statuses)), organizations, start, as_of,
                         column_names(list(statuses)))


def within_ranges(daily: DataFrame, organizations: DataFrame, start, as_of, names=(PAID, REFUNDED)) -> DataFrame:
    """The daily amounts that fall into their organization's days of the fact, with its ``first_day``."""
    ranges = organization_ranges(organizations, start, as_of).where("organization_id IS NOT NULL")
    return (daily.join(ranges, "organization_id").where(F.col("dt").between(F.col("first_day"), F.col("last_day")))
            .select("organization_id", "first_day", "dt", *[daily_col(s) for s in names]))


def _zero_after_quiet_day(total: Column, quiet: Column) -> Column:
    """Totals are NULL while every day so far is; one day without invoices makes them 0."""
    return F.when(quiet, F.coalesce(total, F.lit(0).cast("decimal(18,2)"))).otherwise(total)


def invoice_day_balances(days: DataFrame) -> DataFrame:
    """Add total and previous balances and their ratio, as the fact has them on these days."""
    keys, order = ["organization_id"], ["dt"]
    earlier = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    sums = [running_sum(daily_col(s), keys, order, previous).alias(name(s))
            for s in (PAID, REFUNDED) for previous, name in ((False, total_col), (True, previous_col))]
    totals = days.select(*days.columns, *sums, (earlier < F.datediff("dt", "first_day")).alias("__quiet"))
    filled = {c: _zero_after_quiet_day(F.col(c), F.col("__quiet"))
              for s in (PAID, REFUNDED) for c in (total_col(s), previous_col(s))}
    return with_balances(totals.withColumns(filled).drop("__quiet"))


def month_end_balances(days: DataFrame, organizations: DataFrame, start, as_of) -> DataFrame:
    """``organization_id, month`` and the total balance on the organization's last day of each month.

    Amounts are summed by month first; running totals then see one row per
    organization and month, so quiet months carry the balance forward.
    """
    month = F.trunc("dt", "month").alias("month")
    sums = days.groupBy("organization_id", month).agg(
        F.sum(daily_col(PAID)).alias(PAID), F.sum(daily_col(REFUNDED)).alias(REFUNDED), F.count(F.lit(1)).alias("days"))
    ranges = organization_ranges(organizations, start, as_of).where("organization_id IS NOT NULL AND first_day <= last_day")
    months = F.explode(F.sequence(F.trunc("first_day", "month"), "last_day", F.expr("INTERVAL 1 MONTH"))).alias("month")
    rows = (ranges.repartition("organization_id").select("organization_id", "first_day", "last_day", months)
            .join(sums, ["organization_id", "month"], "left"))
    keys, order = ["organization_id"], ["month"]
    so_far = F.sum(F.coalesce("days", F.lit(0))).over(Window.partitionBy(*keys).orderBy(*order))
    lived = F.datediff(F.least(F.last_day("month"), "last_day"), "first_day") + 1
    totals = rows.select("organization_id", "month", (so_far < lived).alias("__quiet"),
                         *[running_sum(s, keys, order).alias(s) for s in (PAID, REFUNDED)])
    paid, refunded = (_zero_after_quiet_day(F.col(s), F.col("__quiet")) for s in (PAID, REFUNDED))
    return totals.select("organization_id", "month", (paid - refunded).cast("decimal(18,2)").alias(TOTAL_BALANCE))
