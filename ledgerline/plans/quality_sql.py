"""DuckDB reference queries for the check summary and the alert readers."""

from ledgerline.plans.dimension_sql import (
    FIRST_PAYMENT_BEFORE_CREATION_SQL,
    NULL_ORGANIZATION_IDS_SQL,
    REPEATED_ORGANIZATION_IDS_SQL,
)
from ledgerline.plans.invoice_dates_sql import INVOICE_DATES_SQL
from ledgerline.plans.reports_sql import BALANCE_JUMPS_SQL, REPEATED_FACT_KEYS_SQL

_CHECKS = [
    ("first_payment_after_creation", "d_organizations", FIRST_PAYMENT_BEFORE_CREATION_SQL, False),
    ("not_null_d_organizations_organization_id", "d_organizations", NULL_ORGANIZATION_IDS_SQL, False),
    ("unique_d_organizations_organization_id", "d_organizations", REPEATED_ORGANIZATION_IDS_SQL, False),
    ("unique_combination_f_organizations_daily", "f_organizations_daily", REPEATED_FACT_KEYS_SQL, False),
    ("check_daily_ratio_above_50pct", "f_organizations_daily", BALANCE_JUMPS_SQL, True),
    ("unique_s_invoice_dates_mapping_parent_invoice_id", "s_invoice_dates_mapping",
     f"SELECT parent_invoice_id FROM ({INVOICE_DATES_SQL}) WHERE parent_invoice_id IS NOT NULL "
     "GROUP BY 1 HAVING count(*) > 1", False),
    ("not_null_s_invoice_dates_mapping_parent_invoice_id", "s_invoice_dates_mapping",
     f"SELECT * FROM ({INVOICE_DATES_SQL}) WHERE parent_invoice_id IS NULL", False),
]

CHECK_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, '{table}' AS table_name, "
    f"{'[' + chr(39) + 'slack_test' + chr(39) + ']' if tagged else 'CAST([] AS VARCHAR[])'} AS tags, "
    f"count(*) AS failures, CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({sql})"
    for name, table, sql, tagged in _CHECKS)

BALANCE_JUMP_ALERTS_SQL = f"""
SELECT 'manual__2021-07-01T00:00:00+00:00' AS run_id, check_name, failures,
       printf('Data-quality check %s failed with %d failures in run %s; '
              || 'see the check''s rows for the organization-days involved.',
              check_name, failures, 'manual__2021-07-01T00:00:00+00:00') AS message
FROM ({CHECK_SUMMARY_SQL})
WHERE list_contains(tags, 'slack_test') AND failures > 0"""

RECORDED_ALERTS_SQL = """
SELECT run_id, regexp_extract(unique_id, '([^.]*)$', 1) AS check_name, failures, compiled_code
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, unique_id
                                   ORDER BY completed_at ASC NULLS LAST, failures DESC NULLS LAST,
                                            compiled_code ASC NULLS LAST, execution_time ASC NULLS LAST) AS rn
      FROM run_results)
WHERE rn = 1 AND list_contains(tags, 'slack_test') AND failures > 0"""

FAILURE_TREND_SQL = """
SELECT unique_id, CAST(date_trunc('week', completed_at) AS DATE) AS week,
       count(DISTINCT run_id) AS runs,
       count(DISTINCT CASE WHEN status = 'fail' THEN run_id END) AS failing_runs,
       CAST(coalesce(sum(CASE WHEN status = 'fail' THEN failures END), 0) AS BIGINT) AS total_failures
FROM run_results GROUP BY 1, 2"""
