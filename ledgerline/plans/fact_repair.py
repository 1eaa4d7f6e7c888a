"""Change the stored daily fact: append new days, or repair it when invoices arrive for days long past.

The stored fact is cut into parts by a hash of the organization.  Late invoices
touch the whole history of their organizations and of no others, so only those
histories are built again, and only the parts that hold them are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.keys import distinct_values
from ledgerline.plans.daily_fact import (
    SPINE_START,
    add_statuses,
    column_names,
    first_reloaded_day,
    organization_daily,
    recomputed_tail,
    stored_statuses,
)
from ledgerline.schemas import PAID, REFUNDED, TOTAL_BALANCE, previous_col
from ledgerline.sources.table_set import TableSet

FACT, CHANGES = "f_organizations_daily", "fact_changes"
PARTS = 64


def fact_part(parts: int) -> Column:
    """The part of the stored fact that holds an organization's days."""
    return F.pmod(F.xxhash64("organization_id"), F.lit(parts))


def store_fact(tables: TableSet, fact: DataFrame, parts: int = PARTS) -> None:
    """Stage ``fact`` in parts.

    Its rows are written by the tasks that have them.  Build it with
    ``part=fact_part(parts)``, so that a task has days of few parts and they get few files.
    """
    tables.replace_parts(FACT, fact.withColumn("part", fact_part(parts)), "part")


def read_fact(tables: TableSet, parts=None) -> DataFrame:
    """The stored fact; parts from before a status was first seen hold what no invoices of it give."""
    every = {}
    for frame in tables.frames(FACT):
        every |= stored_statuses(frame)
    frames = tables.frames(FACT, parts) or [tables.frames(FACT)[0].limit(0)]
    return reduce(DataFrame.unionByName, [add_statuses(f, every) for f in frames])


def refresh_fact(tables: TableSet, invoices: DataFrame, organizations: DataFrame, date_map: DataFrame, previous_end, as_of,
                 days_to_reload: int = 4, start=SPINE_START) -> DataFrame:
    """Bring the stored fact from ``previous_end`` up to ``as_of``, writing only the days that are computed again or new."""
    tail = recomputed_tail(read_fact(tables), invoices, organizations, date_map, previous_end, as_of, days_to_reload, start)
    tables.keep(FACT, f"dt < DATE'{first_reloaded_day(previous_end, days_to_reload)}'")
    tables.append(FACT, tail)
    tables.commit()
    return read_fact(tables)


def changed_organizations(before: DataFrame, after: DataFrame, as_of) -> DataFrame:
    """Organizations with a value that differs, since when, and their balance on ``as_of`` before and after.

    Totals are sums of the daily amounts, so figures part only on a day with
    amounts, on an organization's first day or where one fact has ended.  Only
    those days and ``as_of`` are compared.
    """
    keys = ["organization_id", "dt"]
    values = [c for c in after.columns if c not in keys]
    last = F.col("dt") == F.lit(as_of).cast("date")
    ends = [fact.agg(F.max("dt")).first()[0] for fact in (before, after)]
    telling = last | (F.col(previous_col(PAID)).isNull() & F.col(previous_col(REFUNDED)).isNull())
    if None not in ends:
        telling = telling | (F.col("dt") > F.lit(min(ends)))
    for c in values:
        if c.startswith("daily_"):
            telling = telling | ~F.col(c).eqNullSafe(F.lit(0).cast("decimal(18,2)"))
    old = before.where(telling).select(*keys, F.struct(*values).alias("old"))
    new = after.where(telling).select(*keys, F.struct(*values).alias("new"))
    return (old.join(new, keys, "full").groupBy("organization_id").agg(
        F.min(F.when(~F.col("old").eqNullSafe(F.col("new")), F.col("dt"))).alias("first_changed_dt"),
        F.max(F.when(last, F.col(f"old.{TOTAL_BALANCE}"))).alias("old_balance_usd"),
        F.max(F.when(last, F.col(f"new.{TOTAL_BALANCE}"))).alias("new_balance_usd"))
        .where("first_changed_dt IS NOT NULL"))


def repair_fact(tables: TableSet, late: DataFrame, invoices: DataFrame, organizations: DataFrame, date_map: DataFrame,
                start=SPINE_START, as_of=None, parts: int = PARTS) -> DataFrame:
    """Bring the stored fact up to date with ``late`` invoices, which ``invoices`` contains by now.

    Stored and committed in one step with the changes, which are returned: one
    row per organization whose figures differ.  Days of other organizations stay
    as stored, and so do the files of parts without a touched one.
    """
    if not all(part.isdigit() for part in tables.files(FACT)):
        raise ValueError("the stored fact has days outside its parts by organization; store it with store_fact first")
    touched = late.where("organization_id IS NOT NULL").select("organization_id").distinct()
    every = {}
    for frame in tables.frames(FACT):
        every |= stored_statuses(frame)
    statuses = sorted({*every, *distinct_values(late, "status")})
    names = column_names(statuses, every)
    hit = {str(r[0]) for r in touched.select(fact_part(parts)).distinct().collect()}
    if len(statuses) > len(every) and not hit & set(tables.files(FACT)):
        # A new status needs its columns even if the fact counts none of its invoices.
        hit.add(min(tables.files(FACT)))
    if not hit:
        nothing = read_fact(tables, [])
        return changed_organizations(nothing, nothing, as_of)

    stored = add_statuses(read_fact(tables, hit), dict(zip(statuses, names)))
    built = organization_daily(invoices.join(touched, "organization_id", "left_semi"),
                               organizations.join(touched, "organization_id", "left_semi"),
                               date_map, start, as_of, statuses=statuses, names=names,
                               part=fact_part(parts)).where("organization_id IS NOT NULL")
    # Every task gets the touched ids, as the stored days are far too many to be shuffled for them.
    ids = F.broadcast(touched)
    kept = stored.join(ids, "organization_id", "left_anti")
    before = stored.join(ids, "organization_id", "left_semi")
    store_fact(tables, kept.select(*built.columns).unionByName(built), parts)
    after = read_fact(tables, hit).join(ids, "organization_id", "left_semi")
    changes = tables.replace(CHANGES, changed_organizations(before, after, as_of))
    tables.commit()
    return changes
