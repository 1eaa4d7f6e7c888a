"""Runnable jobs: each takes a session and the folder holding the source tables.

The folder holds ``organizations.parquet``, ``invoices.parquet``,
``map_invoice_dates.parquet`` (the frozen date map), ``invoice_export_lines``
and ``run_results``.  Every job returns a DataFrame; jobs that store tables
write them under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back.

Defaults: the calendar starts on 2019-01-14 and ends on ``AS_OF``; the load
stamp is ``LOAD_TS``; stand-in dates use seed 42.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.graph import clusters, connected_components
from ledgerline.plans import anomalies, balances, fact_repair, refresh, risk_model
from ledgerline.plans import dimension as dim
from ledgerline.plans import invoice_reports as inv
from ledgerline.plans import quality
from ledgerline.plans import reports
from ledgerline.plans.daily_fact import (
    SPINE_START,
    fact_statuses,
    organization_daily,
    organization_days,
    organization_totals,
)
from ledgerline.plans.invoice_dates import (
    attach_dates,
    extend_date_map,
    freeze_invoice_dates,
    invoice_dates,
    invoice_organizations,
)
from ledgerline.operators import checks as C
from ledgerline.schemas import DAILY_BALANCE, INVOICE_COLUMNS, PAID, PREVIOUS_BALANCE, RATIO, REFUNDED, TOTAL_BALANCE
from ledgerline.session import configure, fresh_location
from ledgerline.sources import csv_export as csv
from ledgerline.sources.csv_folder import load_csv_folder, write_line_files
from ledgerline.sources.table_set import TableSet
from ledgerline.sources.tables import freeze, is_complete, materialize, read_model, read_source

AS_OF = dt.date(2021, 6, 30)
YEAR_END = dt.date(2021, 12, 31)
LOAD_TS = dt.datetime(2021, 7, 1, 0, 0, 0)
SEED = 42
START = dt.date.fromisoformat(SPINE_START)


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_source(spark, base_dir, n) for n in names]


def _fact(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    invoices, orgs, date_map = _tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates")
    return organization_daily(invoices, orgs, date_map, start, as_of)


def _totals(spark, base_dir, start, day) -> DataFrame:
    invoices, orgs, date_map = _tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates")
    return organization_totals(invoices, orgs, date_map, start, day)


def _invoice_days(spark, base_dir, start, as_of, statuses=(PAID, REFUNDED)) -> DataFrame:
    invoices, orgs, date_map = _tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates")
    return balances.invoice_days(invoices, orgs, date_map, start, as_of, statuses or fact_statuses(invoices))


def _moving_balances(spark, base_dir, as_of, every_day: bool) -> DataFrame:
    """Balances on the days with invoices, or the whole fact if ``every_day`` can count."""
    if every_day:
        return _fact(spark, base_dir, START, as_of)
    return balances.invoice_day_balances(_invoice_days(spark, base_dir, START, as_of))


def _month_ends(spark, base_dir, orgs, start, as_of) -> DataFrame:
    return balances.month_end_balances(_invoice_days(spark, base_dir, start, as_of), orgs, start, as_of)


# --- organization dimension ---------------------------------------------------

def organization_dimension_build(spark, base_dir, load_ts=LOAD_TS, location=None) -> DataFrame:
    """Build ``d_organizations`` and store it (replacing a previous copy)."""
    (orgs,) = _tables(spark, base_dir, "organizations")
    location = location or fresh_location(spark, "d_organizations")
    return materialize(dim.organization_dimension(orgs, load_ts), location)


def parse_created_timestamp(spark, base_dir) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return dim.parsed_created_dates(orgs)


def created_date_format_audit(spark, base_dir) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return dim.created_date_format_audit(orgs)


def organization_dedup(spark, base_dir) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return dim.organization_dedup(orgs)


def organization_duplicate_ids_report(spark, base_dir) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return dim.duplicate_ids_report(orgs)


def payment_lag_distribution(spark, base_dir) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return dim.payment_lag_distribution(orgs)


# --- invoice dates -------------------------------------------------------------

def invoice_dates_mapping_build(spark, base_dir, seed=SEED, location=None) -> DataFrame:
    """Generate the stand-in date per parent invoice and store it as a staging table."""
    invoices, orgs = _tables(spark, base_dir, "invoices", "organizations")
    location = location or fresh_location(spark, "s_invoice_dates_mapping")
    return materialize(invoice_dates(invoices, orgs, seed), location)


def invoice_dates_freeze(spark, base_dir, location=None, seed=SEED) -> DataFrame:
    """Freeze the generated mapping at ``location`` (kept if already there)."""
    invoices, orgs = _tables(spark, base_dir, "invoices", "organizations")
    location = location or fresh_location(spark, "map_invoice_dates") + "/frozen"
    return freeze_invoice_dates(invoices, orgs, location, seed)


def invoice_dates_map_extend(spark, base_dir, location=None, seed=SEED) -> DataFrame:
    """Date the parent invoices that the frozen map lacks, and store the longer map.

    A later run with the same ``location`` starts from the map stored there, so
    no date ever changes.
    """
    invoices, orgs, date_map = _tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates")
    location = location or fresh_location(spark, "map_invoice_dates_extended")
    frozen = read_model(spark, location) if is_complete(spark, location) else date_map
    return materialize(extend_date_map(frozen, invoices, orgs, seed), location)


def invoice_organization_join(spark, base_dir) -> DataFrame:
    invoices, orgs = _tables(spark, base_dir, "invoices", "organizations")
    return invoice_organizations(invoices, orgs)


def invoice_dates_attach(spark, base_dir) -> DataFrame:
    invoices, date_map = _tables(spark, base_dir, "invoices", "map_invoice_dates")
    cols = ["invoice_id", "parent_invoice_id", "organization_id", "status", "amount", "fx_rate"]
    return attach_dates(invoices.select(*cols), date_map).select(*cols, "random_date")


# --- the daily fact and its parts -------------------------------------------------

def organizations_daily_fact_build(spark, base_dir, start=START, as_of=AS_OF, location=None) -> DataFrame:
    """Build ``f_organizations_daily`` and store it."""
    location = location or fresh_location(spark, "f_organizations_daily")
    return materialize(_fact(spark, base_dir, start, as_of), location)


def distinct_invoice_statuses(spark, base_dir) -> DataFrame:
    (invoices,) = _tables(spark, base_dir, "invoices")
    return inv.distinct_invoice_statuses(invoices)


def invoice_usd_amounts(spark, base_dir) -> DataFrame:
    (invoices,) = _tables(spark, base_dir, "invoices")
    return inv.invoice_usd_amounts(invoices)


def organization_days_grid(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return organization_days(orgs, start, as_of)


def daily_status_amounts(spark, base_dir) -> DataFrame:
    invoices, date_map = _tables(spark, base_dir, "invoices", "map_invoice_dates")
    return inv.daily_status_amounts(attach_dates(invoices, date_map))


def daily_balance_series(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    return _fact(spark, base_dir, start, as_of).select(
        "organization_id", "dt", DAILY_BALANCE, TOTAL_BALANCE, PREVIOUS_BALANCE, RATIO)


# --- checks and alerts --------------------------------------------------------

def check_first_payment_after_creation(spark, base_dir, load_ts=LOAD_TS) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return quality.first_payment_before_creation(dim.organization_dimension(orgs, load_ts)).select(
        "organization_id", "first_payment_date", "created_date_ts")


def check_not_null_organization_id(spark, base_dir) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return C.not_null(orgs, "organization_id").select("organization_id", "created_date", "first_payment_date")


def check_unique_organization_id(spark, base_dir) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return C.unique(orgs, "organization_id")


def check_fact_grain_unique(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    return C.unique_per_day(_fact(spark, base_dir, start, as_of), "organization_id", "dt")


def check_mapping_parent_not_null(spark, base_dir, seed=SEED) -> DataFrame:
    invoices, orgs = _tables(spark, base_dir, "invoices", "organizations")
    return C.not_null(invoice_dates(invoices, orgs, seed), "parent_invoice_id")


def check_mapping_parent_unique(spark, base_dir) -> DataFrame:
    (date_map,) = _tables(spark, base_dir, "map_invoice_dates")
    return C.unique(date_map, "parent_invoice_id")


def balance_jump_check(spark, base_dir, as_of=AS_OF, threshold=1.5, since=None) -> DataFrame:
    return reports.balance_jumps(_moving_balances(spark, base_dir, as_of, threshold < 1), threshold, since)


def _built_tables(spark, base_dir, as_of, load_ts, seed):
    invoices, orgs, date_map = _tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates")
    root = fresh_location(spark, "billing")
    dimension = materialize(dim.organization_dimension(orgs, load_ts), f"{root}/d_organizations")
    mapping = materialize(invoice_dates(invoices, orgs, seed), f"{root}/s_invoice_dates_mapping")
    fact = materialize(organization_daily(invoices, orgs, date_map, START, as_of),
                       f"{root}/f_organizations_daily")
    return dimension, mapping, fact


def data_quality_checks_run(spark, base_dir, as_of=AS_OF, load_ts=LOAD_TS, seed=SEED) -> DataFrame:
    """Build the three tables once, then count the seven checks' violations."""
    dimension, mapping, fact = _built_tables(spark, base_dir, as_of, load_ts, seed)
    return quality.run_checks(spark, dimension, mapping, fact)


def balance_jump_alerts(spark, base_dir, run_id="manual__2021-07-01T00:00:00+00:00", tag="slack_test",
                        as_of=AS_OF, load_ts=LOAD_TS, seed=SEED) -> DataFrame:
    summary = data_quality_checks_run(spark, base_dir, as_of, load_ts, seed)
    return C.alerts(summary, run_id, tag)


def run_results_alerts(spark, base_dir, tag="slack_test") -> DataFrame:
    (results,) = _tables(spark, base_dir, "run_results")
    return quality.recorded_alerts(results, tag)


def check_failure_trend(spark, base_dir) -> DataFrame:
    (results,) = _tables(spark, base_dir, "run_results")
    return quality.check_failure_trend(results)


# --- reports over the fact -----------------------------------------------------

def monthly_usd_by_status(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    return reports.monthly_usd_by_status(_invoice_days(spark, base_dir, start, as_of, statuses=None), start, as_of)


def monthly_balance_by_country(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return reports.monthly_balance_by_country(_month_ends(spark, base_dir, orgs, start, as_of), orgs)


def organization_lifetime_totals(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    return reports.organization_lifetime_totals(_totals(spark, base_dir, start, as_of))


def top_organizations_by_balance(spark, base_dir, as_of=AS_OF, k=100) -> DataFrame:
    return reports.top_organizations_by_balance(organization_lifetime_totals(spark, base_dir, START, as_of), k)


def refund_ratio_by_organization(spark, base_dir, as_of=AS_OF) -> DataFrame:
    return reports.refund_ratio_by_organization(organization_lifetime_totals(spark, base_dir, START, as_of))


def organizations_alive_per_day(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return reports.organizations_alive_per_day(orgs, start, as_of)


def cohort_balance_by_creation_month(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return reports.cohort_balance(_month_ends(spark, base_dir, orgs, start, as_of), orgs)


def daily_platform_totals(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    (orgs,) = _tables(spark, base_dir, "organizations")
    return reports.daily_platform_totals(_invoice_days(spark, base_dir, start, as_of), orgs, start, as_of)


def organization_balance_as_of(spark, base_dir, as_of=AS_OF, day=dt.date(2020, 12, 31)) -> DataFrame:
    """Total, previous total and ratio of every organization on ``day``; no rows for a day after ``as_of``."""
    return _totals(spark, base_dir, START, day).where(F.lit(day <= as_of)).select(
        "organization_id", TOTAL_BALANCE, PREVIOUS_BALANCE, RATIO)


def balance_drop_alerts(spark, base_dir, as_of=AS_OF, change=0.5) -> DataFrame:
    return reports.balance_moves(_moving_balances(spark, base_dir, as_of, change < 0), change)


def distinct_paying_organizations_by_month_approx(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    return reports.paying_organizations_by_month(_invoice_days(spark, base_dir, start, as_of), start, as_of)


# --- reports over invoices -----------------------------------------------------

def currency_exposure_by_status(spark, base_dir) -> DataFrame:
    (invoices,) = _tables(spark, base_dir, "invoices")
    return inv.currency_exposure_by_status(invoices)


def payment_method_mix(spark, base_dir) -> DataFrame:
    (invoices,) = _tables(spark, base_dir, "invoices")
    return inv.payment_method_mix(invoices)


def fx_rate_outliers(spark, base_dir, tolerance=0.05) -> DataFrame:
    (invoices,) = _tables(spark, base_dir, "invoices")
    return inv.fx_rate_outliers(invoices, tolerance)


def orphan_invoices(spark, base_dir) -> DataFrame:
    invoices, orgs = _tables(spark, base_dir, "invoices", "organizations")
    return inv.orphan_invoices(invoices, orgs)


def unmapped_invoices(spark, base_dir) -> DataFrame:
    invoices, date_map = _tables(spark, base_dir, "invoices", "map_invoice_dates")
    return inv.unmapped_invoices(invoices, date_map)


def invoices_dated_before_creation(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    invoices, date_map, orgs = _tables(spark, base_dir, "invoices", "map_invoice_dates", "organizations")
    return inv.invoices_outside_range(invoices, date_map, orgs, start, as_of)


def parents_shared_across_organizations(spark, base_dir) -> DataFrame:
    (invoices,) = _tables(spark, base_dir, "invoices")
    return inv.parents_shared_across_organizations(invoices)


def invoices_exact_dedup(spark, base_dir) -> DataFrame:
    (invoices,) = _tables(spark, base_dir, "invoices")
    return inv.invoices_exact_dedup(invoices)


def invoice_status_conflicts(spark, base_dir) -> DataFrame:
    (invoices,) = _tables(spark, base_dir, "invoices")
    return inv.invoice_status_conflicts(invoices)


def fact_reconciliation(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    invoices, date_map, orgs = _tables(spark, base_dir, "invoices", "map_invoice_dates", "organizations")
    return inv.fact_reconciliation(invoices, date_map, orgs, start, as_of)


def invoice_amount_quantiles_by_status(spark, base_dir) -> DataFrame:
    (invoices,) = _tables(spark, base_dir, "invoices")
    return inv.amount_quantiles_by_status(invoices)


def receivables_aging_by_organization(spark, base_dir, start=START, as_of=AS_OF) -> DataFrame:
    """What each organization still owes on ``as_of``, by the age of its unpaid invoices."""
    invoices, orgs, date_map = _tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates")
    return inv.receivables_aging(invoices, orgs, date_map, start, as_of)


def top_invoice_organizations_approx(spark, base_dir, share=0.01) -> DataFrame:
    (invoices,) = _tables(spark, base_dir, "invoices")
    return inv.heavy_organizations(invoices, share)


# --- invoice CSV export files -------------------------------------------------------

def _export_lines(spark, base_dir) -> DataFrame:
    (lines,) = _tables(spark, base_dir, "invoice_export_lines")
    return lines


def invoice_csv_ingest(spark, base_dir, location=None) -> DataFrame:
    """Load the export lines into typed invoices; store them and the quarantine."""
    good, bad = csv.load_invoice_lines(_export_lines(spark, base_dir))
    location = location or fresh_location(spark, "invoice_csv_ingest")
    materialize(bad, f"{location}/quarantine")
    return materialize(good, f"{location}/invoices")


def invoice_csv_folder_load(spark, base_dir, location=None) -> DataFrame:
    """Write the recorded export lines as the CSV files they were, then load that folder; one row per file."""
    location = location or fresh_location(spark, "invoice_csv_folder")
    folder = write_line_files(_export_lines(spark, base_dir), fresh_location(spark, "invoice_csv_files") + "/files")
    return load_csv_folder(TableSet(spark, location), folder)


def invoice_csv_quarantine(spark, base_dir, location=None) -> DataFrame:
    """Every export line that cannot be loaded, with where it came from and why."""
    _, bad = csv.load_invoice_lines(_export_lines(spark, base_dir))
    location = location or fresh_location(spark, "invoice_csv_quarantine")
    return materialize(bad, location)


def invoice_csv_export_chunks(spark, base_dir, max_bytes=csv.MAX_CHUNK_BYTES, location=None) -> DataFrame:
    """Write the invoice table as bounded CSV chunk files; one row per file."""
    (invoices,) = _tables(spark, base_dir, "invoices")
    location = location or fresh_location(spark, "invoice_csv_export") + "/files"
    return csv.export_csv_chunks(invoices, location, max_bytes)


def invoice_export_upsert(spark, base_dir, location=None) -> DataFrame:
    """Merge the good export lines into the current invoice table at ``location``, keyed by invoice id."""
    classified = csv.classify_lines(_export_lines(spark, base_dir))
    location = location or fresh_location(spark, "invoices_current")
    current = read_model(spark, location) if is_complete(spark, location) else None
    merged = csv.upsert(current, csv.good_invoices(classified, with_position=True))
    return materialize(merged.select(*INVOICE_COLUMNS, "file_name", "line_number"), location)


# --- refreshes --------------------------------------------------------------------

def fact_incremental_refresh(spark, base_dir, previous_end=dt.date(2021, 5, 31), as_of=AS_OF,
                             days_to_reload=4, stored_location=None, location=None) -> DataFrame:
    """Refresh the fact stored at ``location`` to ``as_of``, writing only the last days.

    A fact for ``previous_end`` is stored there first if there is none: that of
    ``stored_location`` if it is given, else a new one.
    """
    invoices, orgs, date_map = _tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates")
    tables = TableSet(spark, location or fresh_location(spark, "f_organizations_daily"))
    if stored_location or fact_repair.FACT not in tables:
        tables.replace(fact_repair.FACT, read_model(spark, stored_location) if stored_location
                       else organization_daily(invoices, orgs, date_map, START, previous_end))
        tables.commit()
    return fact_repair.refresh_fact(tables, invoices, orgs, date_map, previous_end, as_of, days_to_reload, START)


def billing_refresh_end_to_end(spark, base_dir, as_of=AS_OF, load_ts=LOAD_TS, seed=SEED,
                               run_id="manual__2021-07-01T00:00:00+00:00", location=None) -> DataFrame:
    """Refresh every billing table in order, run the checks and alerts; resumable.

    Tables go to a folder of ``location`` for these parameters.  A table whose
    write committed is reused on a rerun with the same ones, so a run stopped
    part way finishes the missing tables and ends with the same contents.  Checks never block later steps.
    """
    invoices, orgs, date_map = _tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates")
    root = (location or fresh_location(spark, "billing_refresh")).rstrip("/")

    parameters = f"end={as_of}-{zlib.crc32(repr((str(as_of), str(load_ts), seed, run_id)).encode()):08x}"

    def step(name: str, build) -> DataFrame:
        path = f"{root}/{parameters}/{name}"
        if not is_complete(spark, path):
            materialize(build(), path)
        return read_model(spark, path)

    dimension = step("d_organizations", lambda: dim.organization_dimension(orgs, load_ts))
    mapping = step("s_invoice_dates_mapping", lambda: invoice_dates(invoices, orgs, seed))
    frozen = freeze(date_map, f"{root}/map_invoice_dates")
    fact = step("f_organizations_daily",
                lambda: organization_daily(invoices, dimension, frozen, START, as_of))
    summary = step("check_summary", lambda: quality.run_checks(spark, dimension, mapping, fact))
    step("alerts", lambda: C.alerts(summary, run_id))
    return summary


def billing_repeated_refresh(spark, base_dir, end_days=(AS_OF, YEAR_END), load_ts=LOAD_TS, seed=SEED, location=None) -> DataFrame:
    """Refresh all billing tables in one place for one end day after another; return the history of their checks."""
    location = location or fresh_location(spark, "billing_tables")
    for as_of in end_days:
        tables = TableSet(spark, location)
        refresh.refresh_tables(tables, *_tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates"),
                               as_of, load_ts, seed, f"refresh__{as_of}", START)
        tables.commit()
    return TableSet(spark, location).read(refresh.HISTORY)


def failed_check_records(spark, base_dir, as_of=YEAR_END, load_ts=LOAD_TS, seed=SEED,
                         run_id="manual__2022-01-01T00:00:00+00:00", location=None) -> DataFrame:
    """Refresh the billing tables and return the records that break a data-quality rule, stored with the alerts."""
    tables = TableSet(spark, location or fresh_location(spark, "failed_checks"))
    refresh.refresh_tables(tables, *_tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates"),
                           as_of, load_ts, seed, run_id, START)
    tables.commit()
    return tables.read(refresh.RECORDS)


def invoice_delivery_end_to_end(spark, base_dir, start=START, as_of=YEAR_END, load_ts=LOAD_TS, seed=SEED,
                                run_id="delivery__2022-01-01T00:00:00+00:00", location=None) -> DataFrame:
    """Take the recorded export files through loading, merging, dating, the refresh, checks and alerts."""
    folder = write_line_files(_export_lines(spark, base_dir), fresh_location(spark, "delivery") + "/files")
    tables = TableSet(spark, location or fresh_location(spark, "delivered_billing"))
    return refresh.take_delivery(tables, folder, *_tables(spark, base_dir, "invoices", "organizations", "map_invoice_dates"),
                                 as_of, load_ts, seed, run_id, start)


# --- graph and scoring ------------------------------------------------------------

def organization_clusters_by_shared_parents(spark, base_dir) -> DataFrame:
    """Organizations linked through shared parent invoices, directly or transitively."""
    (invoices,) = _tables(spark, base_dir, "invoices")
    components = connected_components(invoices, "parent_invoice_id", "organization_id")
    return clusters(components, "organization_id")


def balance_anomaly_scores(spark, base_dir, as_of=AS_OF) -> DataFrame:
    """Score each organization-day balance change against the organization's history."""
    return anomalies.balance_anomaly_scores(_fact(spark, base_dir, START, as_of))


def invoice_failure_risk_model(spark, base_dir) -> DataFrame:
    """Every invoice scored with a learned chance of ending failed."""
    (invoices,) = _tables(spark, base_dir, "invoices")
    return risk_model.failure_risk(invoices)
