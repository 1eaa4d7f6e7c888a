"""DuckDB reference queries for stand-in invoice dates."""

from ledgerline.plans.sql_common import parsed_ts

# Seeded day offset 2..101 from the first 32 bits of md5('42:' || parent id).
_OFFSET = ("CAST(CAST(concat('0x', substr(md5(concat('42:', coalesce(CAST(parent_invoice_id AS VARCHAR), ''))), 1, 8))"
           " AS BIGINT) % 100 + 2 AS INTEGER)")

INVOICE_DATES_SQL = f"""
WITH earliest AS (
    SELECT organization_id, min({parsed_ts()}) AS created_date_ts
    FROM organizations WHERE organization_id IS NOT NULL GROUP BY organization_id),
anchored AS (
    SELECT i.parent_invoice_id, min(e.created_date_ts) AS anchor_ts
    FROM invoices i LEFT JOIN earliest e ON i.organization_id = e.organization_id
    GROUP BY i.parent_invoice_id)
SELECT parent_invoice_id, CAST(CAST(anchor_ts AS DATE) + {_OFFSET} AS DATE) AS random_date
FROM anchored"""

MAPPING_NULL_PARENT_SQL = f"SELECT * FROM ({INVOICE_DATES_SQL}) WHERE parent_invoice_id IS NULL"

REPEATED_MAP_PARENTS_SQL = """
SELECT parent_invoice_id, count(*) AS n_records FROM map_invoice_dates
WHERE parent_invoice_id IS NOT NULL GROUP BY parent_invoice_id HAVING count(*) > 1"""

INVOICE_ORGANIZATIONS_SQL = f"""
SELECT i.invoice_id, i.parent_invoice_id, i.organization_id, o.created_date_ts
FROM invoices i
LEFT JOIN (SELECT organization_id, {parsed_ts()} AS created_date_ts FROM organizations
           WHERE organization_id IS NOT NULL) o
  ON i.organization_id = o.organization_id"""

ATTACHED_DATES_SQL = """
SELECT i.invoice_id, i.parent_invoice_id, i.organization_id, i.status, i.amount, i.fx_rate, m.random_date
FROM invoices i JOIN map_invoice_dates m ON i.parent_invoice_id = m.parent_invoice_id"""
