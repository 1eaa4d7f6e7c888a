"""Shared fragments of the DuckDB reference queries.

The reference queries restate each job in plain SQL over views named like the
source tables (``organizations``, ``invoices``, ``map_invoice_dates``,
``invoice_export_lines``, ``run_results``).  They are written in the most
direct shape (a calendar joined to organizations by a range condition, then
grouped) so that they check the rewritten Spark plans independently.
"""

from __future__ import annotations


def parsed_ts(col: str = "created_date") -> str:
    """SQL for the accepted creation-time forms (three-digit fraction, then seconds)."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S.%gZ') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') END")


def usd(amount: str = "amount", rate: str = "fx_rate") -> str:
    """SQL for an invoice amount in USD rounded to cents."""
    return f"CAST(round(CAST({amount} AS DECIMAL(38,2)) * {rate}, 2) AS DECIMAL(18,2))"


START_SQL = "DATE '2019-01-14'"
AS_OF_SQL = "DATE '2021-06-30'"
LOAD_TS_SQL = "TIMESTAMPTZ '2021-07-01 00:00:00+00'"

# Earliest parseable creation per organization id: the organizations the fact covers.
CREATED_ORGS_CTE = f"""created_orgs AS (
    SELECT organization_id, min(ts) AS created_date_ts, CAST(min(ts) AS DATE) AS created_day
    FROM (SELECT organization_id, {parsed_ts()} AS ts FROM organizations)
    WHERE organization_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY organization_id)"""

STATUSES = ["cancelled", "credited", "failed", "open", "paid", "pending", "processing",
            "refunded", "skipped"]
