"""DuckDB reference queries for the reports over raw invoices."""

from ledgerline.plans.sql_common import AS_OF_SQL, CREATED_ORGS_CTE, START_SQL, usd

INVOICE_USD_SQL = f"SELECT invoice_id, organization_id, status, {usd()} AS amount_usd FROM invoices"

DISTINCT_STATUSES_SQL = """
SELECT status, CAST(row_number() OVER (ORDER BY status) AS INTEGER) AS position, count(*) AS invoices
FROM invoices WHERE status IS NOT NULL GROUP BY status"""

CURRENCY_EXPOSURE_SQL = f"""
SELECT upper(trim(currency)) AS currency, status, count(*) AS invoices,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       CAST(sum({usd()}) AS DECIMAL(38,2)) AS amount_usd
FROM invoices GROUP BY 1, 2"""

PAYMENT_METHOD_MIX_SQL = """
SELECT payment_method, count(*) AS invoices, count(DISTINCT organization_id) AS organizations,
       CAST(coalesce(round(sum(CASE WHEN status = 'paid' THEN CAST(amount AS DECIMAL(38,2)) * fx_rate END), 2), 0) AS DECIMAL(38,2))
           AS paid_usd
FROM invoices GROUP BY payment_method"""

FX_RATE_OUTLIERS_SQL = """
WITH r AS (
    SELECT invoice_id, upper(trim(currency)) AS currency, fx_rate FROM invoices
    WHERE currency IS NOT NULL AND fx_rate IS NOT NULL),
ranked AS (
    SELECT currency, fx_rate, row_number() OVER (PARTITION BY currency ORDER BY fx_rate) AS pos,
           count(*) OVER (PARTITION BY currency) AS n
    FROM r),
med AS (SELECT currency, fx_rate AS median_rate FROM ranked WHERE pos = (n + 1) // 2)
SELECT r.invoice_id, r.currency, r.fx_rate, m.median_rate,
       CAST(r.fx_rate AS DOUBLE) / CAST(m.median_rate AS DOUBLE) - 1 AS deviation
FROM r JOIN med m ON r.currency = m.currency
WHERE m.median_rate <> 0 AND abs(r.fx_rate - m.median_rate) > 0.05 * abs(m.median_rate)"""

ORPHAN_INVOICES_SQL = """
SELECT invoice_id, organization_id,
       CASE WHEN organization_id IS NULL THEN 'null_organization' ELSE 'unknown_organization' END AS reason
FROM invoices i
WHERE organization_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM organizations o WHERE o.organization_id = i.organization_id)"""

UNMAPPED_INVOICES_SQL = f"""
SELECT invoice_id, parent_invoice_id, organization_id, reason, amount_usd FROM (
    SELECT i.invoice_id, i.parent_invoice_id, i.organization_id, {usd('i.amount', 'i.fx_rate')} AS amount_usd,
           CASE WHEN i.parent_invoice_id IS NULL THEN 'null_parent'
                WHEN NOT EXISTS (SELECT 1 FROM map_invoice_dates m
                                 WHERE m.parent_invoice_id = i.parent_invoice_id) THEN 'unmapped_parent'
                WHEN NOT EXISTS (SELECT 1 FROM map_invoice_dates m
                                 WHERE m.parent_invoice_id = i.parent_invoice_id
                                   AND m.random_date IS NOT NULL) THEN 'null_date' END AS reason
    FROM invoices i)
WHERE reason IS NOT NULL"""

DATED_OUTSIDE_RANGE_SQL = f"""
WITH {CREATED_ORGS_CTE}
SELECT * FROM (
    SELECT i.invoice_id, i.organization_id, m.random_date, c.created_day,
           CASE WHEN m.random_date < greatest(c.created_day, {START_SQL}) THEN 'before_start'
                WHEN m.random_date > {AS_OF_SQL} THEN 'after_end' END AS reason
    FROM invoices i
    JOIN map_invoice_dates m ON i.parent_invoice_id = m.parent_invoice_id
    JOIN created_orgs c ON i.organization_id = c.organization_id
    WHERE m.random_date IS NOT NULL)
WHERE reason IS NOT NULL"""

SHARED_PARENTS_SQL = """
SELECT parent_invoice_id, count(DISTINCT organization_id) AS organizations,
       list_sort(list_distinct(list(organization_id))) AS organization_ids, count(*) AS invoices
FROM invoices WHERE parent_invoice_id IS NOT NULL
GROUP BY parent_invoice_id HAVING count(DISTINCT organization_id) >= 2"""

EXACT_DUPLICATES_SQL = """
SELECT invoice_id, parent_invoice_id, transaction_id, organization_id, type, status, currency,
       payment_currency, payment_method, amount, payment_amount, fx_rate, fx_rate_payment, count(*) AS copies
FROM invoices GROUP BY ALL"""

STATUS_CONFLICTS_SQL = """
SELECT invoice_id, list_sort(list_distinct(list(status))) AS statuses, bool_or(status IS NULL) AS has_null_status,
       count(*) AS rows
FROM invoices GROUP BY invoice_id
HAVING count(DISTINCT coalesce('v' || status, 'n')) >= 2"""

DAILY_STATUS_AMOUNTS_SQL = """
SELECT i.organization_id, m.random_date AS dt, i.status,
       CAST(round(sum(CAST(i.amount AS DECIMAL(38,2)) * i.fx_rate), 2) AS DECIMAL(18,2)) AS amount_usd, count(*) AS invoices
FROM invoices i JOIN map_invoice_dates m ON i.parent_invoice_id = m.parent_invoice_id
WHERE i.organization_id IS NOT NULL AND m.random_date IS NOT NULL
GROUP BY 1, 2, 3"""

FACT_RECONCILIATION_SQL = f"""
WITH {CREATED_ORGS_CTE},
m AS (SELECT parent_invoice_id, count(*) AS copies, min(random_date) AS random_date
      FROM map_invoice_dates WHERE parent_invoice_id IS NOT NULL GROUP BY 1),
r AS (
    SELECT i.status, {usd('i.amount', 'i.fx_rate')} AS usd,
           CASE WHEN i.parent_invoice_id IS NULL THEN 'null_parent'
                WHEN m.copies IS NULL THEN 'unmapped_parent'
                WHEN m.random_date IS NULL THEN 'null_date'
                WHEN c.created_day IS NULL THEN 'no_organization'
                WHEN m.random_date < greatest(c.created_day, {START_SQL}) THEN 'before_start'
                WHEN m.random_date > {AS_OF_SQL} THEN 'after_end'
                ELSE 'counted' END AS outcome
    FROM invoices i
    LEFT JOIN m ON i.parent_invoice_id = m.parent_invoice_id
    LEFT JOIN created_orgs c ON i.organization_id = c.organization_id
    WHERE i.status IS NOT NULL)
SELECT status, outcome, count(*) AS invoices, CAST(coalesce(sum(usd), 0) AS DECIMAL(38,2)) AS amount_usd
FROM r GROUP BY 1, 2"""

HEAVY_ORGANIZATIONS_SQL = """
SELECT organization_id, count(*) AS invoices FROM invoices WHERE organization_id IS NOT NULL
GROUP BY organization_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoices WHERE organization_id IS NOT NULL)"""

# Connected components by reachability over organization pairs that share a parent.
SHARED_PARENT_CLUSTERS_SQL = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT parent_invoice_id AS p, organization_id AS o FROM invoices
    WHERE parent_invoice_id IS NOT NULL AND organization_id IS NOT NULL),
edges AS (SELECT DISTINCT a.o AS src, b.o AS dst FROM pairs a JOIN pairs b ON a.p = b.p WHERE a.o <> b.o),
reach(src, dst) AS (
    SELECT DISTINCT src, src FROM edges
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS organization_id, min(dst) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY src"""
