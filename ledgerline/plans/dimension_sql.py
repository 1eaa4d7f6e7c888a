"""DuckDB reference queries for the organization dimension and its reports."""

from ledgerline.plans.sql_common import LOAD_TS_SQL, parsed_ts

_TS = parsed_ts()
_MILLIS = "regexp_full_match(created_date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z')"
_SECONDS = "regexp_full_match(created_date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')"

ORGANIZATION_DIMENSION_SQL = f"""
SELECT organization_id, first_payment_date, last_payment_date, legal_entity_country_code,
       count_total_contracts_active, created_date, {_TS} AS created_date_ts, {LOAD_TS_SQL} AS load_date
FROM organizations"""

PARSED_CREATED_DATES_SQL = f"""
SELECT organization_id, created_date, {_TS} AS created_date_ts, CAST({_TS} AS DATE) AS created_day
FROM organizations"""

CREATED_DATE_OUTCOMES_SQL = f"""
SELECT outcome, count(*) AS rows FROM (
    SELECT CASE WHEN created_date IS NULL THEN 'missing'
                WHEN {_MILLIS} AND try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL THEN 'millis'
                WHEN {_SECONDS} AND try_strptime(created_date, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN 'seconds'
                ELSE 'unparseable' END AS outcome
    FROM organizations)
GROUP BY outcome"""

ORGANIZATION_DEDUP_SQL = f"""
SELECT organization_id, first_payment_date, last_payment_date, legal_entity_country_code,
       count_total_contracts_active, created_date, created_date_ts
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY organization_id
        ORDER BY created_date_ts ASC NULLS LAST, created_date ASC NULLS LAST,
                 first_payment_date ASC NULLS LAST, last_payment_date ASC NULLS LAST,
                 legal_entity_country_code ASC NULLS LAST, count_total_contracts_active ASC NULLS LAST) AS rn
    FROM (SELECT *, {_TS} AS created_date_ts FROM organizations WHERE organization_id IS NOT NULL))
WHERE rn = 1"""

DUPLICATE_IDS_SQL = f"""
SELECT organization_id, count(*) AS n_records,
       count(DISTINCT coalesce('v' || created_date, 'n')) AS distinct_created_dates,
       min({_TS}) AS earliest_created_ts,
       count(DISTINCT coalesce('v' || created_date, 'n')) > 1 AS conflicting
FROM organizations
WHERE organization_id IS NOT NULL
GROUP BY organization_id
HAVING count(*) >= 2"""

PAYMENT_LAG_SQL = f"""
SELECT CAST(first_payment_date - CAST(created_date_ts AS DATE) AS INTEGER) AS lag_days,
       count(*) AS organizations
FROM ({ORGANIZATION_DEDUP_SQL})
WHERE created_date_ts IS NOT NULL AND first_payment_date IS NOT NULL
GROUP BY 1"""

FIRST_PAYMENT_BEFORE_CREATION_SQL = f"""
SELECT organization_id, first_payment_date, created_date_ts
FROM (SELECT organization_id, first_payment_date, {_TS} AS created_date_ts FROM organizations)
WHERE first_payment_date < CAST(created_date_ts AS DATE)"""

NULL_ORGANIZATION_IDS_SQL = """
SELECT organization_id, created_date, first_payment_date FROM organizations WHERE organization_id IS NULL"""

REPEATED_ORGANIZATION_IDS_SQL = """
SELECT organization_id, count(*) AS n_records FROM organizations
WHERE organization_id IS NOT NULL GROUP BY organization_id HAVING count(*) > 1"""
