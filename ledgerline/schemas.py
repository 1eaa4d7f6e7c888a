"""Schemas of the source tables and names of the fact's columns."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 8)

ORGANIZATIONS = T.StructType([
    T.StructField("organization_id", T.LongType()),
    T.StructField("first_payment_date", T.DateType()),
    T.StructField("last_payment_date", T.DateType()),
    T.StructField("legal_entity_country_code", T.LongType()),
    T.StructField("count_total_contracts_active", T.LongType()),
    T.StructField("created_date", T.StringType()),
])

# Column order of the invoice CSV export header.
INVOICES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("parent_invoice_id", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("organization_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("payment_currency", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("payment_amount", MONEY),
    T.StructField("fx_rate", RATE),
    T.StructField("fx_rate_payment", RATE),
])

INVOICE_COLUMNS = [f.name for f in INVOICES.fields]

DATE_MAP = T.StructType([
    T.StructField("parent_invoice_id", T.LongType()),
    T.StructField("random_date", T.DateType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

RUN_RESULTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("execution_time", T.DoubleType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("compiled_code", T.StringType()),
])

SOURCE_SCHEMAS = {
    "organizations": ORGANIZATIONS,
    "invoices": INVOICES,
    "map_invoice_dates": DATE_MAP,
    "invoice_export_lines": EXPORT_LINES,
    "run_results": RUN_RESULTS,
}

# The two statuses that define the simplified balance (paid minus refunded).
PAID = "paid"
REFUNDED = "refunded"


def daily_col(status: str) -> str:
    return f"daily_{status}_amount_usd"


def total_col(status: str) -> str:
    return f"total_{status}_amount_usd"


def previous_col(status: str) -> str:
    return f"total_previous_{status}_amount_usd"


DAILY_BALANCE = "daily_simplified_balance_usd"
TOTAL_BALANCE = "total_simplified_balance_usd"
PREVIOUS_BALANCE = "total_previous_simplified_balance_usd"
RATIO = "total_simplified_balance_day_on_day_ratio"


def fact_columns(statuses: list[str]) -> list[str]:
    """Output columns of the daily fact, in order, for the given status names."""
    cols = ["dt", "organization_id"]
    cols += [daily_col(s) for s in statuses]
    cols.append(DAILY_BALANCE)
    for s in statuses:
        cols += [total_col(s), previous_col(s)]
    cols += [TOTAL_BALANCE, PREVIOUS_BALANCE, RATIO]
    return cols
