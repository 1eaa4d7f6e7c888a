"""DuckDB reference queries for the daily fact and the reports built on it."""

from ledgerline.plans.sql_common import AS_OF_SQL, CREATED_ORGS_CTE, START_SQL, STATUSES, parsed_ts

DAILY_FACT_SQL = "SELECT * FROM daily_fact"  # a view of the fact under test

ORGANIZATION_DAYS_SQL = f"""
WITH {CREATED_ORGS_CTE},
spine AS (
    SELECT CAST(d AS DATE) AS dt
    FROM range(CAST({START_SQL} AS TIMESTAMP), CAST({AS_OF_SQL} AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT o.organization_id, s.dt FROM spine s LEFT JOIN created_orgs o ON s.dt >= o.created_day"""

DAILY_BALANCE_SERIES_SQL = f"""
SELECT organization_id, dt, daily_simplified_balance_usd, total_simplified_balance_usd,
       total_previous_simplified_balance_usd, total_simplified_balance_day_on_day_ratio
FROM ({DAILY_FACT_SQL})"""

REPEATED_FACT_KEYS_SQL = f"""
SELECT organization_id, dt, count(*) AS n_records FROM ({DAILY_FACT_SQL})
GROUP BY organization_id, dt HAVING count(*) > 1"""

BALANCE_JUMPS_SQL = f"""
SELECT DISTINCT organization_id, dt, total_simplified_balance_day_on_day_ratio
FROM ({DAILY_FACT_SQL}) WHERE total_simplified_balance_day_on_day_ratio > 1.5"""

_UNPIVOT = " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', dt) AS DATE) AS month, '{s}' AS status, daily_{s}_amount_usd AS v FROM fact"
    for s in STATUSES)

MONTHLY_USD_BY_STATUS_SQL = f"""
WITH fact AS ({DAILY_FACT_SQL})
SELECT month, status, CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) AS amount_usd
FROM ({_UNPIVOT}) GROUP BY month, status"""

_MONTH_ENDS = f"""fact AS ({DAILY_FACT_SQL}),
ends AS (
    SELECT organization_id, CAST(date_trunc('month', dt) AS DATE) AS month, total_simplified_balance_usd
    FROM (SELECT *, row_number() OVER (PARTITION BY organization_id, date_trunc('month', dt) ORDER BY dt DESC) AS rn
          FROM fact WHERE organization_id IS NOT NULL)
    WHERE rn = 1)"""

MONTHLY_BALANCE_BY_COUNTRY_SQL = f"""
WITH {CREATED_ORGS_CTE}, {_MONTH_ENDS},
country AS (
    SELECT organization_id, legal_entity_country_code FROM (
        SELECT o.organization_id, o.legal_entity_country_code,
               row_number() OVER (PARTITION BY o.organization_id
                                  ORDER BY o.created_date ASC NULLS LAST,
                                           o.legal_entity_country_code ASC NULLS LAST) AS rn
        FROM (SELECT organization_id, legal_entity_country_code, created_date, {parsed_ts()} AS ts
              FROM organizations) o
        JOIN created_orgs c ON o.organization_id = c.organization_id AND o.ts = c.created_date_ts)
    WHERE rn = 1)
SELECT e.month, c.legal_entity_country_code, count(*) AS organizations,
       CAST(sum(e.total_simplified_balance_usd) AS DECIMAL(18,2)) AS balance_usd
FROM ends e LEFT JOIN country c ON e.organization_id = c.organization_id
GROUP BY e.month, c.legal_entity_country_code"""

ORGANIZATION_LIFETIME_SQL = f"""
WITH fact AS ({DAILY_FACT_SQL}),
counts AS (
    SELECT organization_id, count(*) AS active_days,
           count(CASE WHEN coalesce(daily_paid_amount_usd, 0) <> 0
                        OR coalesce(daily_refunded_amount_usd, 0) <> 0 THEN 1 END) AS invoice_days
    FROM fact WHERE organization_id IS NOT NULL GROUP BY organization_id)
SELECT f.organization_id, f.total_paid_amount_usd, f.total_refunded_amount_usd, f.total_simplified_balance_usd,
       c.active_days, c.invoice_days
FROM fact f JOIN counts c ON f.organization_id = c.organization_id
WHERE f.dt = {AS_OF_SQL}"""

TOP_ORGANIZATIONS_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_simplified_balance_usd DESC NULLS LAST, organization_id)
                AS INTEGER) AS rank,
           organization_id, total_simplified_balance_usd
    FROM ({ORGANIZATION_LIFETIME_SQL}))
WHERE rank <= 100"""

REFUND_RATIO_SQL = f"""
SELECT organization_id, total_paid_amount_usd, total_refunded_amount_usd,
       CAST(total_refunded_amount_usd AS DOUBLE) / CAST(total_paid_amount_usd AS DOUBLE) AS refund_ratio
FROM ({ORGANIZATION_LIFETIME_SQL}) WHERE total_paid_amount_usd > 0"""

ALIVE_PER_DAY_SQL = f"""
SELECT dt, count(organization_id) AS organizations FROM ({ORGANIZATION_DAYS_SQL}) GROUP BY dt"""

COHORT_BALANCE_SQL = f"""
WITH {CREATED_ORGS_CTE}, {_MONTH_ENDS}
SELECT CAST(date_trunc('month', c.created_day) AS DATE) AS cohort,
       CAST(datediff('month', date_trunc('month', c.created_day), e.month) AS INTEGER) AS age,
       count(*) AS organizations,
       avg(CAST(e.total_simplified_balance_usd AS DOUBLE)) AS avg_balance_usd
FROM ends e JOIN created_orgs c ON e.organization_id = c.organization_id
GROUP BY 1, 2"""

PLATFORM_TOTALS_SQL = f"""
SELECT dt, count(organization_id) AS organizations,
       CAST(coalesce(sum(daily_paid_amount_usd), 0) AS DECIMAL(38,2)) AS paid_usd,
       CAST(coalesce(sum(daily_refunded_amount_usd), 0) AS DECIMAL(38,2)) AS refunded_usd,
       CAST(coalesce(sum(total_simplified_balance_usd), 0) AS DECIMAL(38,2)) AS balance_usd
FROM ({DAILY_FACT_SQL}) GROUP BY dt"""

BALANCE_ON_DAY_SQL = f"""
SELECT organization_id, total_simplified_balance_usd, total_previous_simplified_balance_usd,
       total_simplified_balance_day_on_day_ratio
FROM ({DAILY_FACT_SQL}) WHERE dt = DATE '2020-12-31' AND organization_id IS NOT NULL"""

BALANCE_MOVES_SQL = f"""
SELECT organization_id, dt, total_simplified_balance_usd, total_previous_simplified_balance_usd,
       CASE WHEN total_simplified_balance_usd > total_previous_simplified_balance_usd THEN 'up' ELSE 'down' END
           AS direction
FROM ({DAILY_FACT_SQL})
WHERE organization_id IS NOT NULL AND total_previous_simplified_balance_usd IS NOT NULL
  AND total_previous_simplified_balance_usd <> 0
  AND abs(total_simplified_balance_usd - total_previous_simplified_balance_usd)
      > 0.5 * abs(total_previous_simplified_balance_usd)"""

PAYING_ORGANIZATIONS_SQL = f"""
SELECT CAST(date_trunc('month', dt) AS DATE) AS month,
       count(DISTINCT CASE WHEN daily_paid_amount_usd > 0 THEN organization_id END) AS organizations
FROM ({DAILY_FACT_SQL}) GROUP BY 1"""
