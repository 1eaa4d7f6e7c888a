"""DuckDB reference queries for loading the invoice CSV export lines."""

from ledgerline.schemas import INVOICES
from ledgerline.sources.csv_export import HEADER

_INDEX = {f.name: i + 1 for i, f in enumerate(INVOICES.fields)}


def _num(name: str, pattern: str, type_name: str) -> str:
    f = f"fs[{_INDEX[name]}]"
    return f"({f} = '' OR (regexp_full_match({f}, '{pattern}') AND TRY_CAST({f} AS {type_name}) IS NOT NULL))"


_NUMBERS_OK = " AND ".join(
    [_num(c, "[-+]?[0-9]+", "BIGINT") for c in ("invoice_id", "parent_invoice_id", "transaction_id",
                                                 "organization_id")]
    + [_num(c, "[-+]?[0-9]+(\\.[0-9]{1,2})?", "DECIMAL(18,2)") for c in ("amount", "payment_amount")]
    + [_num(c, "[-+]?[0-9]+(\\.[0-9]{1,8})?", "DECIMAL(18,8)") for c in ("fx_rate", "fx_rate_payment")])
_QUOTED = " OR ".join(f"contains(fs[{_INDEX[c]}], '\"')" for c in
                      ("type", "status", "currency", "payment_currency", "payment_method"))
_DUCK_TYPES = {"LongType()": "BIGINT", "StringType()": "VARCHAR", "DecimalType(18,2)": "DECIMAL(18,2)",
               "DecimalType(18,8)": "DECIMAL(18,8)"}
_TYPED = ", ".join(
    f"CAST(NULLIF(fs[{_INDEX[f.name]}], '') AS {_DUCK_TYPES[str(f.dataType)]}) AS {f.name}" for f in INVOICES.fields)

CLASSIFIED_LINES_SQL = f"""
SELECT file_name, line_number, line, fs,
       CASE WHEN line_number = 1 THEN 'first_line'
            WHEN t = '' THEN 'blank'
            WHEN upper(trim(t)) = '{HEADER}' THEN 'header'
            WHEN len(fs) <> 13 THEN 'field_count'
            WHEN NOT ({_NUMBERS_OK}) THEN 'bad_number'
            WHEN {_QUOTED} THEN 'bad_text' END AS reason
FROM (SELECT *, string_split(t, ',') AS fs
      FROM (SELECT *, regexp_replace(line, '\\r$', '') AS t FROM invoice_export_lines))"""

LOADED_INVOICES_SQL = f"SELECT {_TYPED} FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL"

QUARANTINED_LINES_SQL = f"""
SELECT file_name, line_number, line, reason FROM ({CLASSIFIED_LINES_SQL})
WHERE reason IN ('header', 'field_count', 'bad_number', 'bad_text')"""

CURRENT_INVOICES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT {_TYPED}, file_name, line_number,
           row_number() OVER (PARTITION BY invoice_id ORDER BY file_name DESC, line_number DESC) AS rn
    FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL)
WHERE rn = 1 AND invoice_id IS NOT NULL"""

POSITIONED_INVOICES_SQL = f"""
SELECT file_name, line_number, {_TYPED} FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL"""
