"""The dense daily fact: one row per organization per day of its life.

Plan, for S statuses:

1. find the statuses over all invoices (a small, bounded collect);
2. date invoices by their parent through the frozen map, sum them per
   (organization, day, status) and turn these sums into one sparse row per
   (organization, day) - partial aggregation runs before each shuffle, and the
   hot organization spreads over its days;
3. give every organization (earliest parseable creation, one row per id) its
   day range, plus one anonymous range for the days before the first
   organization existed, and keep the sparse rows within them;
4. partition the sparse rows by organization and compute all 2S running sums
   in one select, which shares one Window operator and one sort;
5. explode the spans of days between them.  Figures do not change within a
   span, so a day costs no more than the copy of a row, and the dense rows are
   never joined, sorted or shuffled.
"""

from __future__ import annotations

import re

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import period_ratio, round_cents, to_usd
from ledgerline.operators.calendar import as_date, explode_days
from ledgerline.operators.keys import distinct_values
from ledgerline.operators.windows import running_sum
from ledgerline.plans.dimension import organization_creation
from ledgerline.plans.invoice_dates import attach_dates
from ledgerline.schemas import (
    DAILY_BALANCE,
    PAID,
    PREVIOUS_BALANCE,
    RATIO,
    REFUNDED,
    TOTAL_BALANCE,
    daily_col,
    fact_columns,
    previous_col,
    total_col,
)

SPINE_START = "2019-01-14"
_MARK, _PART = "__has_invoices", "__part"


def fact_statuses(invoices: DataFrame, statuses: list[str] | None = None) -> list[str]:
    """Statuses that get fact columns: all non-NULL statuses plus paid and refunded.

    Sorted by code point, case-sensitive.
    """
    found = distinct_values(invoices, "status") if statuses is None else list(statuses)
    return sorted(set(found) | {PAID, REFUNDED})


def column_names(statuses: list[str], stored: dict[str, str] | None = None) -> list[str]:
    """A column name part per status, in their order.

    Characters outside ``[A-Za-z0-9_]`` become ``_``.  Spark resolves columns
    without regard to case, so names that would clash get a number; ``paid``
    and ``refunded`` always keep theirs, and so do ``stored`` statuses.
    """
    names = dict(stored or {})
    for status in sorted(set(statuses) - set(names), key=lambda s: (s not in (PAID, REFUNDED), s)):
        plain = name = re.sub(r"[^A-Za-z0-9_]", "_", status)
        taken = {n.lower() for n in names.values()}
        number = 2
        while name.lower() in taken:
            name, number = f"{plain}_{number}", number + 1
        names[status] = name
    return [names[s] for s in statuses]


def stored_statuses(fact: DataFrame) -> dict[str, str]:
    """The statuses of a built fact with the names of their columns, from the columns' metadata."""
    found = {}
    for field in fact.schema:
        if field.name.startswith("daily_") and field.name.endswith("_amount_usd"):
            name = field.name[len("daily_"):-len("_amount_usd")]
            found[field.metadata.get("status", name)] = name
    return found


def label_statuses(fact: DataFrame, names: dict[str, str]) -> DataFrame:
    """The fact's columns in order, those of daily amounts with their status as metadata."""
    status = {daily_col(name): s for s, name in names.items()}
    return fact.select(*[F.col(c).alias(c, metadata={"status": status[c]}) if c in status else F.col(c)
                         for c in fact_columns([names[s] for s in sorted(names)])])


def add_statuses(fact: DataFrame, names: dict[str, str]) -> DataFrame:
    """``fact`` with columns for all of ``names``; missing ones hold what no invoices of that status give.

    That is 0, but NULL for the previous total of an organization's first day,
    the only one on which those of paid and refunded are both NULL.
    """
    stored, zero = stored_statuses(fact), F.lit(0).cast("decimal(18,2)")
    later = F.col(previous_col(PAID)).isNotNull() | F.col(previous_col(REFUNDED)).isNotNull()
    missing = {c: value for status, s in names.items() if status not in stored
               for c, value in ((daily_col(s), zero), (total_col(s), zero), (previous_col(s), F.when(later, zero)))}
    return label_statuses(fact.withColumns(missing) if missing else fact, names)


def daily_status_sums(dated: DataFrame, statuses: list[str], names: list[str] | None = None) -> DataFrame:
    """One row per (organization_id, dt) with invoices: rounded USD sum per status.

    Cells follow ``round(sum(case when status = s then amount * fx_rate else
    0 end), 2)``: 0 for a status absent that day, NULL only when every invoice
    of the day has that status and a NULL product.  Each invoice is added to one
    sum, that of its status; the few sums of a day then take their columns.
    """
    keys = ["organization_id", "dt"]
    sums = (dated.where(F.col("organization_id").isNotNull() & F.col("random_date").isNotNull())
            .groupBy("organization_id", F.col("random_date").alias("dt"), "status")
            .agg(round_cents(F.sum(F.when(F.col("status").isin(list(statuses)), to_usd("amount", "fx_rate")))).alias("__usd")))
    cells = []
    for s, name in zip(statuses, names or column_names(statuses)):
        own = F.col("status") == F.lit(s)
        others = F.count(F.lit(1)) > F.count(F.when(own, F.lit(1)))
        amount = F.coalesce(F.max(F.when(own, F.col("__usd"))), F.when(others, F.lit(0).cast("decimal(18,2)")))
        cells.append(amount.alias(daily_col(name)))
    return sums.groupBy(*keys).agg(*cells, F.lit(True).alias(_MARK))


def organization_ranges(organizations: DataFrame, start, as_of) -> DataFrame:
    """``organization_id, first_day, last_day`` for every covered organization.

    Plus one row with a NULL id for the days from ``start`` to the day before
    the first creation day (all of them when no organization qualifies).
    """
    first, last = as_date(start), as_date(as_of)
    orgs = organization_creation(organizations)
    ranges = orgs.select("organization_id",
                         F.greatest(F.col("created_day"), first).alias("first_day"),
                         last.alias("last_day"))
    before_any = (orgs.groupBy().agg(F.min("created_day").alias("first_created"))
                  .select(F.lit(None).cast("bigint").alias("organization_id"),
                          first.alias("first_day"),
                          F.least(F.date_sub("first_created", 1), last).alias("last_day")))
    return ranges.unionByName(before_any)


def organization_days(organizations: DataFrame, start, as_of, partitions: int | None = None) -> DataFrame:
    """The dense grid ``organization_id, dt``, hash-partitioned by organization_id."""
    ranges = organization_ranges(organizations, start, as_of)
    ranges = (ranges.repartition(partitions, "organization_id") if partitions
              else ranges.repartition("organization_id"))
    return explode_days(ranges, "first_day", "last_day", "dt").select("organization_id", "dt")


def amount_days(invoices: DataFrame, organizations: DataFrame, date_map: DataFrame, statuses: list[str],
                start, as_of, from_day=None, partitions: int | None = None, names: list[str] | None = None,
                part: Column | None = None) -> DataFrame:
    """The days on which an organization of the fact has invoices, and the day after its last one.

    ``organization_id, first_day, dt, daily_<s>...``, hash-partitioned by
    organization_id; ``first_day`` is the organization's first day in the fact
    and the closing row has no amounts.  With ``from_day`` only days on or
    after it count (the tail that an incremental refresh recomputes).  ``part``,
    a function of organization_id, brings organizations of equal value together.
    """
    spark = invoices.sparkSession
    names = names or column_names(statuses)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = as_date(start) if from_day is None else F.greatest(as_date(start), as_date(from_day))
    dated = attach_dates(
        invoices.select("parent_invoice_id", "organization_id", "status", "amount", "fx_rate"),
        date_map.select("parent_invoice_id", "random_date")).where(F.col("random_date").between(first, as_date(as_of)))
    ranges = organization_ranges(organizations, first, as_of).where(F.col("first_day") <= F.col("last_day"))
    daily = (daily_status_sums(dated, statuses, names).join(ranges, "organization_id")
             .where(F.col("dt").between(F.col("first_day"), F.col("last_day"))))
    closing = ranges.withColumn("dt", F.date_add("last_day", 1))
    days = daily.drop("last_day").unionByName(closing.drop("last_day"), allowMissingColumns=True)
    return days.repartition(n, "organization_id") if part is None else days.withColumn(_PART, part).repartition(n, _PART)


def _continued(running: Column, base: Column) -> Column:
    """A running sum carried on from a stored total (NULL only if both are NULL)."""
    return (F.when(running.isNull() & base.isNull(), F.lit(None))
             .otherwise(F.coalesce(base, F.lit(0)) + F.coalesce(running, F.lit(0)))).cast("decimal(18,2)")


def with_running_totals(days: DataFrame, names: list[str], base: DataFrame | None = None) -> DataFrame:
    """The dense fact from :func:`amount_days`: every day with its amounts, totals, balances and ratio.

    ``base`` optionally carries, per organization_id, the stored totals
    (``total_<s>_amount_usd``) of the day before ``days`` starts; the sums
    then continue from them and the first previous total is the stored one.
    All 2S running sums are built in one select over one window.
    """
    keys, order = [c for c in (_PART, "organization_id") if c in days.columns], ["dt"]
    by_day = Window.partitionBy(*keys).orderBy(*order)
    running = []
    for s in names:
        running.append(running_sum(daily_col(s), keys, order).alias(total_col(s)))
        running.append(running_sum(daily_col(s), keys, order, previous=True).alias(previous_col(s)))
    totals = days.select(
        *days.columns, *running, (F.row_number().over(by_day) - 1).alias("__days_before"),
        F.coalesce(F.date_add(F.lag("dt").over(by_day), 1), "first_day").alias("__since"))
    if base is not None:
        b = base.select(F.col("organization_id").alias("__base_org"), *[F.col(total_col(s)).alias(f"__base_{s}") for s in names])
        totals = totals.join(b, totals["organization_id"].eqNullSafe(b["__base_org"]), "left").withColumns(
            {column(s): _continued(F.col(column(s)), F.col(f"__base_{s}")) for s in names for column in (total_col, previous_col)})
    return explode_days(with_balances(_spans(totals, names)), "first_day", "last_day", "dt").select(*fact_columns(names))


def _spans(totals: DataFrame, names: list[str]) -> DataFrame:
    """Cut time into spans of days with equal figures: ``first_day`` to ``last_day``.

    The quiet days before a day with invoices are one span, but for the first
    of them: its previous total may still be NULL.  Totals are NULL while every
    day so far is; a quiet day counts as 0.
    """
    def span(first: Column, last: Column, quiet: bool) -> Column:
        return F.struct(first.alias("first_day"), last.alias("last_day"), F.lit(quiet).alias("__quiet"))

    since, day, before = F.col("__since"), F.col("dt"), F.date_sub("dt", 1)
    spans = F.inline(F.array(span(since, F.least(since, before), True), span(F.date_add(since, 1), before, True),
                             span(day, F.when(F.col(_MARK), day), False)))
    cut = (totals.withColumnRenamed("first_day", "__opening")
           .select("organization_id", "__opening", "__days_before", spans,
                   *[c(s) for s in names for c in (daily_col, total_col, previous_col)])
           .where(F.col("first_day") <= F.col("last_day")))
    zero, quiet = F.lit(0).cast("decimal(18,2)"), F.col("__quiet")
    quiet_before = F.datediff("first_day", "__opening") > F.col("__days_before")
    figures = {}
    for s in names:
        total, previous = F.col(total_col(s)), F.col(previous_col(s))
        figures[daily_col(s)] = F.when(quiet, zero).otherwise(F.col(daily_col(s)))
        figures[total_col(s)] = (F.when(quiet, F.coalesce(previous, zero))
                                 .when(quiet_before, F.coalesce(total, zero)).otherwise(total))
        figures[previous_col(s)] = F.when(quiet_before, F.coalesce(previous, zero)).otherwise(previous)
    return cut.select("organization_id", "first_day", "last_day", *[c.alias(name) for name, c in figures.items()]).withColumn(
        DAILY_BALANCE, (F.col(daily_col(PAID)) - F.col(daily_col(REFUNDED))).cast("decimal(18,2)"))


def with_balances(totals: DataFrame) -> DataFrame:
    """Add the paid-minus-refunded balances, total and previous, and their ratio."""
    balances = totals.withColumns({
        TOTAL_BALANCE: (F.col(total_col(PAID)) - F.col(total_col(REFUNDED))).cast("decimal(18,2)"),
        PREVIOUS_BALANCE: (F.col(previous_col(PAID)) - F.col(previous_col(REFUNDED))).cast("decimal(18,2)"),
    })
    return balances.withColumn(RATIO, period_ratio(TOTAL_BALANCE, PREVIOUS_BALANCE))


def organization_totals(invoices: DataFrame, organizations: DataFrame, date_map: DataFrame, start, day) -> DataFrame:
    """The fact's totals of ``day``, one row per organization, without its row for every earlier day.

    A day without invoices adds 0 to every total, so the sparse daily sums from
    the organization's first day on are enough.  A total is NULL if all its days
    are, and so is a previous total on the first day.  Also ``active_days`` (days
    in the fact through ``day``) and ``invoice_days`` (those with a paid or
    refunded amount).
    """
    dated = attach_dates(
        invoices.select("parent_invoice_id", "organization_id", "status", "amount", "fx_rate"),
        date_map.select("parent_invoice_id", "random_date")).where(F.col("random_date") <= as_date(day))
    daily = daily_status_sums(dated, [PAID, REFUNDED]).withColumnRenamed("organization_id", "__id")
    ranges = organization_ranges(organizations, start, day).where("organization_id IS NOT NULL AND first_day <= last_day")
    rows = ranges.join(daily, (F.col("organization_id") == F.col("__id")) & (F.col("dt") >= F.col("first_day")), "left")

    def total(status: str, counted: Column, days: Column) -> Column:
        amount = F.when(counted, F.col(daily_col(status)))
        all_null = (F.count(amount) == 0) & (F.count(F.when(counted, F.lit(1))) == days)
        return F.when(~all_null, F.coalesce(F.sum(amount), F.lit(0))).cast("decimal(18,2)")

    earlier = F.datediff("last_day", "first_day")
    paid_or_refunded = (F.coalesce(daily_col(PAID), F.lit(0)) != 0) | (F.coalesce(daily_col(REFUNDED), F.lit(0)) != 0)
    columns = [c for s in (PAID, REFUNDED) for c in (
        total(s, F.col("dt").isNotNull(), earlier + 1).alias(total_col(s)),
        total(s, F.col("dt") < F.col("last_day"), earlier).alias(previous_col(s)))]
    return with_balances(rows.groupBy("organization_id", "first_day", "last_day").agg(
        *columns, (earlier + 1).cast("bigint").alias("active_days"),
        F.count(F.when(paid_or_refunded, F.lit(1))).alias("invoice_days")).drop("first_day", "last_day"))


def organization_daily(invoices: DataFrame, organizations: DataFrame, date_map: DataFrame,
                       start=SPINE_START, as_of=None, statuses: list[str] | None = None,
                       partitions: int | None = None, names: list[str] | None = None, part: Column | None = None) -> DataFrame:
    """Build the daily fact (``3S + 6`` columns) from raw tables.

    ``organizations`` may be the raw table or the dimension; only
    ``organization_id`` and ``created_date`` are read.  ``date_map`` is the
    frozen ``parent_invoice_id -> random_date`` map.  ``as_of`` defaults to
    today.  ``partitions`` sets the number of organization partitions of the
    fact (the session's shuffle partitions when omitted), and ``part`` what
    organizations must share to come into the same one (else their id).
    """
    statuses = fact_statuses(invoices, statuses)
    names = column_names(statuses) if names is None else names
    days = amount_days(invoices, organizations, date_map, statuses, start, as_of, partitions=partitions, names=names, part=part)
    return label_statuses(with_running_totals(days, names), dict(zip(statuses, names)))


def refresh_tail(stored: DataFrame, invoices: DataFrame, organizations: DataFrame, date_map: DataFrame,
                 previous_end, as_of, days_to_reload: int = 4, start=SPINE_START,
                 partitions: int | None = None) -> DataFrame:
    """Bring a stored fact built for ``previous_end`` up to ``as_of``.

    Rows before :func:`first_reloaded_day` are kept as stored; later days are
    those of :func:`recomputed_tail`.  Stored statuses keep their columns; new
    ones get columns as in :func:`add_statuses` on the kept rows.
    """
    tail = recomputed_tail(stored, invoices, organizations, date_map, previous_end, as_of, days_to_reload, start, partitions)
    kept = stored.where(F.col("dt") < F.lit(first_reloaded_day(previous_end, days_to_reload)))
    return add_statuses(kept, stored_statuses(tail)).unionByName(tail)


def first_reloaded_day(previous_end, days_to_reload: int) -> _dt.date:
    """The first day that a refresh of a fact built for ``previous_end`` computes again."""
    end = previous_end if isinstance(previous_end, _dt.date) else _dt.date.fromisoformat(str(previous_end))
    return end - _dt.timedelta(days=days_to_reload - 1)


def recomputed_tail(stored: DataFrame, invoices: DataFrame, organizations: DataFrame, date_map: DataFrame,
                    previous_end, as_of, days_to_reload: int = 4, start=SPINE_START,
                    partitions: int | None = None) -> DataFrame:
    """The fact's days from the first reloaded one through ``as_of``, from the current inputs.

    Running totals are continued from each organization's last kept row.
    """
    cut = first_reloaded_day(previous_end, days_to_reload)
    stored_names = stored_statuses(stored)
    statuses = sorted({*fact_statuses(invoices), *stored_names})
    names = column_names(statuses, stored_names)
    named = dict(zip(statuses, names))
    base = add_statuses(stored.where(F.col("dt") == F.lit(cut - _dt.timedelta(days=1))), named)
    tail = amount_days(invoices, organizations, date_map, statuses, start, as_of, from_day=cut,
                       partitions=partitions, names=names)
    return label_statuses(with_running_totals(tail, names, base), named)
