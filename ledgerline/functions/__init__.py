"""Column expressions (JVM-side, inside whole-stage code generation)."""

from ledgerline.functions.columns import (
    conditional_sum,
    created_date_outcome,
    day_offset,
    normalized_currency,
    parse_created_ts,
    period_ratio,
    round_cents,
    safe_divide,
    to_usd,
)

__all__ = [
    "conditional_sum",
    "created_date_outcome",
    "day_offset",
    "normalized_currency",
    "parse_created_ts",
    "period_ratio",
    "round_cents",
    "safe_divide",
    "to_usd",
]
