"""Scalar column expressions shared by the models and reports.

All of them are built from ``pyspark.sql.functions`` so they run in the JVM
and stay inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY

# Accepted creation-time texts: UTC with a literal T and Z, with exactly three
# fraction digits or none.  Anything else (blanks, offsets, six digits, a
# space for T, day-first dates) is rejected before parsing.
MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d\.\d{3}Z\z"
SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\dZ\z"
MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wall_clock(text: Column, fraction: bool) -> Column:
    """Build a TIMESTAMP_NTZ from validated text, NULL for impossible dates.

    The fields are taken from fixed positions and assembled with
    ``try_make_timestamp_ntz``, so the wall-clock time is kept as written and
    no session time zone (nor daylight-saving gap) can shift it.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    seconds = F.substring(text, 18, 6 if fraction else 2).cast("decimal(16,6)")
    return F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)


def parse_created_ts(text) -> Column:
    """Parse a creation text: three-digit fraction form first, then whole seconds.

    Returns ``timestamp_ntz``; NULL when neither form matches exactly.
    """
    text = _col(text)
    return (F.when(text.rlike(MILLIS_PATTERN), _wall_clock(text, True))
             .when(text.rlike(SECONDS_PATTERN), _wall_clock(text, False)))


def created_date_outcome(text) -> Column:
    """Classify a creation text: millis, seconds, unparseable or missing."""
    text = _col(text)
    millis = text.rlike(MILLIS_PATTERN) & _wall_clock(text, True).isNotNull()
    seconds = text.rlike(SECONDS_PATTERN) & _wall_clock(text, False).isNotNull()
    return (F.when(text.isNull(), F.lit("missing"))
             .when(millis, F.lit("millis"))
             .when(seconds, F.lit("seconds"))
             .otherwise(F.lit("unparseable")))


def to_usd(amount="amount", rate="fx_rate") -> Column:
    """Exact product of an amount and its USD rate (decimal(37,10))."""
    return _col(amount) * _col(rate)


def round_cents(value) -> Column:
    """Round half away from zero to cents and keep the money type."""
    return F.round(_col(value), 2).cast(MONEY)


def conditional_sum(condition: Column, value: Column) -> Column:
    """Sum of ``value`` where ``condition`` holds, counting other rows as 0.

    NULL only when every row meets the condition with a NULL value, which is
    the behaviour of ``sum(case when cond then v else 0 end)``.
    """
    return F.sum(F.when(condition, value).otherwise(F.lit(0)))


def safe_divide(numerator, divisor) -> Column:
    """``numerator / divisor``, or 0 when the divisor is 0 or NULL."""
    numerator, divisor = _col(numerator), _col(divisor)
    return (F.when(divisor.isNull() | (divisor == 0), F.lit(0))
             .otherwise(numerator / divisor))


def period_ratio(current, previous) -> Column:
    """Absolute ratio of two cent amounts, rounded to cents; 0 on a 0/NULL divisor.

    Both sides are cast to decimal(18,2) first so that Spark divides them with
    twenty fraction digits before the single rounding step.
    """
    cur = _col(current).cast(MONEY)
    prev = _col(previous).cast(MONEY)
    return F.abs(F.round(safe_divide(cur, prev), 2)).cast(MONEY)


def day_offset(key, seed: int = 42, low: int = 2, high: int = 101) -> Column:
    """A repeatable pseudo-random whole number of days in [low, high].

    Hashes ``'<seed>:' || key`` with MD5 and reduces the first 32 bits modulo
    the width of the range, so the value depends on seed and key alone, not on
    partitioning, run or scale.  A NULL key hashes as the empty string.
    """
    width = high - low + 1
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(_col(key).cast("string"), F.lit(""))))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (bits % F.lit(width) + F.lit(low)).cast("int")


def normalized_currency(currency="currency") -> Column:
    """Upper-cased, trimmed currency code (NULL stays NULL)."""
    return F.upper(F.trim(_col(currency)))
