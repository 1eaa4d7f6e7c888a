"""Refresh all billing tables in one place, again and again.

Every refresh writes its tables beside the stored ones and then switches to all
of them at once, so a refresh that stops midway changes nothing, and running it
again gives what an uninterrupted one does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import round_cents, to_usd
from ledgerline.plans import broken_rules
from ledgerline.plans.daily_fact import SPINE_START, organization_daily
from ledgerline.plans.dimension import organization_dimension
from ledgerline.plans.invoice_dates import extend_date_map, invoice_dates
from ledgerline.plans.invoice_reports import with_outcomes
from ledgerline.schemas import INVOICE_COLUMNS
from ledgerline.sources.csv_export import latest_per_invoice
from ledgerline.sources.csv_folder import INVOICES as DELIVERED
from ledgerline.sources.csv_folder import load_csv_folder
from ledgerline.sources.table_set import TableSet

DATE_MAP, RECORDS, ALERTS, HISTORY, CURRENT, OUTCOMES = (
    "map_invoice_dates", "failed_check_records", "alerts", "check_history", "invoices", "delivery_outcomes")


def refresh_tables(tables: TableSet, invoices: DataFrame, organizations: DataFrame, date_map: DataFrame, as_of,
                   load_ts, seed: int, run_id: str, start=SPINE_START) -> None:
    """Stage the dimension, the date mapping, the fact, their checks and the alerts for the end day ``as_of``.

    Invoices are dated by the map stored here before, or by ``date_map``, which
    is then stored.  The check history has seven rows per end day; those of an
    end day that is refreshed again are replaced.
    """
    stored = {
        broken_rules.DIMENSION: tables.replace(broken_rules.DIMENSION, organization_dimension(organizations, load_ts)),
        broken_rules.MAPPING: tables.replace(broken_rules.MAPPING, invoice_dates(invoices, organizations, seed))}
    frozen = tables.read(DATE_MAP) if DATE_MAP in tables else tables.replace(DATE_MAP, date_map)
    stored[broken_rules.FACT] = tables.replace(
        broken_rules.FACT, organization_daily(invoices, stored[broken_rules.DIMENSION], frozen, start, as_of))
    records = tables.replace(RECORDS, broken_rules.broken_records(
        stored[broken_rules.DIMENSION], stored[broken_rules.MAPPING], stored[broken_rules.FACT]))
    tables.replace(ALERTS, broken_rules.rule_alerts(records, run_id))

    sizes = F.create_map(*[F.lit(v) for name, table in stored.items() for v in (name, str(table.count()))])
    checked = broken_rules.summarize_records(records).select(
        F.lit(as_of).cast("date").alias("as_of"), "check_name", "table_name", sizes[F.col("table_name")].cast("long").alias("table_rows"),
        "failures", "status")
    if HISTORY in tables:
        checked = checked.unionByName(tables.read(HISTORY).where(F.col("as_of") != F.lit(as_of).cast("date")))
    # A few rows for one file; unlike coalesce, this does not make one task do the whole work before it.
    tables.replace(HISTORY, checked.repartition(1))


def take_delivery(tables: TableSet, folder: str, invoices: DataFrame, organizations: DataFrame, date_map: DataFrame, as_of,
                  load_ts, seed: int, run_id: str, start=SPINE_START) -> DataFrame:
    """Load the new files of ``folder``, merge them and refresh all tables; return what became of each delivered invoice.

    The latest delivered line of an invoice replaces all rows of its id in the
    invoice table, which starts as ``invoices``.  Parents without a date get one.
    Every step starts from stored tables, so the same files again change nothing.
    """
    load_csv_folder(tables, folder)
    delivered = latest_per_invoice(tables.read(DELIVERED)).select(*INVOICE_COLUMNS)
    held = tables.read(CURRENT) if CURRENT in tables else invoices.select(*INVOICE_COLUMNS)
    merged = tables.replace(CURRENT, held.join(delivered, "invoice_id", "left_anti").select(*INVOICE_COLUMNS).unionByName(delivered))
    dates = tables.read(DATE_MAP) if DATE_MAP in tables else date_map
    dates = tables.replace(DATE_MAP, extend_date_map(dates, merged, organizations, seed))
    refresh_tables(tables, merged, organizations, dates, as_of, load_ts, seed, run_id, start)
    outcome = F.when(F.col("status").isNull(), "null_status").otherwise(F.col("outcome"))
    outcomes = tables.replace(OUTCOMES, with_outcomes(delivered, dates, organizations, start, as_of).select(
        "invoice_id", "parent_invoice_id", "organization_id", "status", round_cents(to_usd()).alias("amount_usd"),
        "random_date", outcome.alias("outcome")))
    tables.commit()
    return outcomes
