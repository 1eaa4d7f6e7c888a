"""Every job with a reference SQL text gives the same rows as DuckDB on the same tables."""

import os

import pytest

from compare import diff, duckdb_connection
from ledgerline import jobs
from ledgerline.plans import dimension_sql as dsql
from ledgerline.plans import invoice_dates_sql as isql
from ledgerline.plans import invoice_reports_sql as rsql
from ledgerline.plans import quality_sql as qsql
from ledgerline.plans import reports_sql as fsql
from ledgerline.sources import csv_export_sql as csql

CASES = {
    "organization_dimension_build": dsql.ORGANIZATION_DIMENSION_SQL,
    "parse_created_timestamp": dsql.PARSED_CREATED_DATES_SQL,
    "created_date_format_audit": dsql.CREATED_DATE_OUTCOMES_SQL,
    "organization_dedup": dsql.ORGANIZATION_DEDUP_SQL,
    "organization_duplicate_ids_report": dsql.DUPLICATE_IDS_SQL,
    "payment_lag_distribution": dsql.PAYMENT_LAG_SQL,
    "invoice_dates_mapping_build": isql.INVOICE_DATES_SQL,
    "invoice_dates_freeze": isql.INVOICE_DATES_SQL,
    "invoice_organization_join": isql.INVOICE_ORGANIZATIONS_SQL,
    "invoice_dates_attach": isql.ATTACHED_DATES_SQL,
    "distinct_invoice_statuses": rsql.DISTINCT_STATUSES_SQL,
    "invoice_usd_amounts": rsql.INVOICE_USD_SQL,
    "organization_days_grid": fsql.ORGANIZATION_DAYS_SQL,
    "daily_status_amounts": rsql.DAILY_STATUS_AMOUNTS_SQL,
    "daily_balance_series": fsql.DAILY_BALANCE_SERIES_SQL,
    "check_first_payment_after_creation": dsql.FIRST_PAYMENT_BEFORE_CREATION_SQL,
    "check_not_null_organization_id": dsql.NULL_ORGANIZATION_IDS_SQL,
    "check_unique_organization_id": dsql.REPEATED_ORGANIZATION_IDS_SQL,
    "check_fact_grain_unique": fsql.REPEATED_FACT_KEYS_SQL,
    "check_mapping_parent_not_null": isql.MAPPING_NULL_PARENT_SQL,
    "check_mapping_parent_unique": isql.REPEATED_MAP_PARENTS_SQL,
    "balance_jump_check": fsql.BALANCE_JUMPS_SQL,
    "data_quality_checks_run": qsql.CHECK_SUMMARY_SQL,
    "balance_jump_alerts": qsql.BALANCE_JUMP_ALERTS_SQL,
    "run_results_alerts": qsql.RECORDED_ALERTS_SQL,
    "check_failure_trend": qsql.FAILURE_TREND_SQL,
    "monthly_usd_by_status": fsql.MONTHLY_USD_BY_STATUS_SQL,
    "monthly_balance_by_country": fsql.MONTHLY_BALANCE_BY_COUNTRY_SQL,
    "organization_lifetime_totals": fsql.ORGANIZATION_LIFETIME_SQL,
    "top_organizations_by_balance": fsql.TOP_ORGANIZATIONS_SQL,
    "refund_ratio_by_organization": fsql.REFUND_RATIO_SQL,
    "organizations_alive_per_day": fsql.ALIVE_PER_DAY_SQL,
    "cohort_balance_by_creation_month": fsql.COHORT_BALANCE_SQL,
    "daily_platform_totals": fsql.PLATFORM_TOTALS_SQL,
    "organization_balance_as_of": fsql.BALANCE_ON_DAY_SQL,
    "balance_drop_alerts": fsql.BALANCE_MOVES_SQL,
    "distinct_paying_organizations_by_month_approx": fsql.PAYING_ORGANIZATIONS_SQL,
    "currency_exposure_by_status": rsql.CURRENCY_EXPOSURE_SQL,
    "payment_method_mix": rsql.PAYMENT_METHOD_MIX_SQL,
    "fx_rate_outliers": rsql.FX_RATE_OUTLIERS_SQL,
    "orphan_invoices": rsql.ORPHAN_INVOICES_SQL,
    "unmapped_invoices": rsql.UNMAPPED_INVOICES_SQL,
    "invoices_dated_before_creation": rsql.DATED_OUTSIDE_RANGE_SQL,
    "parents_shared_across_organizations": rsql.SHARED_PARENTS_SQL,
    "invoices_exact_dedup": rsql.EXACT_DUPLICATES_SQL,
    "invoice_status_conflicts": rsql.STATUS_CONFLICTS_SQL,
    "fact_reconciliation": rsql.FACT_RECONCILIATION_SQL,
    "top_invoice_organizations_approx": rsql.HEAVY_ORGANIZATIONS_SQL,
    "organization_clusters_by_shared_parents": rsql.SHARED_PARENT_CLUSTERS_SQL,
    "invoice_csv_ingest": csql.LOADED_INVOICES_SQL,
    "invoice_csv_quarantine": csql.QUARANTINED_LINES_SQL,
    "invoice_export_upsert": csql.CURRENT_INVOICES_SQL,
    "fact_incremental_refresh": fsql.DAILY_FACT_SQL,
    "billing_refresh_end_to_end": qsql.CHECK_SUMMARY_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir, spark, tmp_path_factory):
    """A folder of tables and a connection that also sees the daily fact built from them."""
    folder = os.path.join(data_dir, request.param)
    con = duckdb_connection(folder)
    fact = str(tmp_path_factory.mktemp("fact") / "one")
    jobs.organizations_daily_fact_build(spark, folder).coalesce(1).write.parquet(fact)
    (part,) = [f for f in os.listdir(fact) if f.endswith(".parquet")]
    con.execute(f"CREATE VIEW daily_fact AS SELECT * FROM read_parquet('{fact}/{part}')")
    return folder, con


def test_last_totals_add_up_from_invoices(spark, tables):
    """The fact's last day holds each organization's sums of its dated invoices."""
    folder, con = tables
    last = con.sql("SELECT organization_id, total_paid_amount_usd FROM daily_fact "
                   "WHERE dt = DATE '2021-06-30' AND organization_id IS NOT NULL").fetchall()
    dated = jobs.daily_status_amounts(spark, folder).where("status = 'paid' and dt <= '2021-06-30'")
    born = {r[0]: r[1] for r in con.sql("SELECT organization_id, min(dt) FROM daily_fact GROUP BY 1").fetchall()}
    sums = {}
    for row in dated.collect():
        if row.organization_id in born and row.dt >= born[row.organization_id]:
            sums[row.organization_id] = sums.get(row.organization_id, 0) + (row.amount_usd or 0)
    assert last and {k: v or 0 for k, v in last} == {k: sums.get(k, 0) for k, _ in last}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    os.environ["TZ"] = "UTC"
    df = getattr(jobs, name)(spark, folder)
    rel = con.sql(CASES[name])
    assert [c.lower() for c in rel.columns] == df.columns
    problem = diff([tuple(r) for r in df.collect()], rel.fetchall())
    assert problem is None, problem
