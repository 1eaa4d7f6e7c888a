"""Calendar operators: a date spine and per-entity day ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date column from a column, a ``date`` or an ISO string, or today when ``None``."""
    if isinstance(value, Column):
        return value
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def date_spine(spark: SparkSession, start, as_of=None, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` through ``as_of`` (today when omitted), none if it comes later."""
    ends = spark.range(1).select(as_date(start).alias("first"), as_date(as_of).alias("last"))
    return explode_days(ends, "first", "last", name).select(name)


def explode_days(df: DataFrame, first: Column | str, last: Column | str, name: str = "dt") -> DataFrame:
    """One row per input row and day of its range ``[first, last]``.

    Rows whose range is empty or has a NULL end produce nothing (``sequence``
    would otherwise count backwards).  The explosion runs inside the tasks
    that hold the input rows, so the output keeps the input's partitioning:
    partition the (small) input by the entity key first and the (large)
    grid never needs a shuffle.  This replaces a range join of a calendar
    with the entities, which Spark would plan as a nested-loop join.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    keep = [c for c in df.columns]
    return (df.where(first.isNotNull() & last.isNotNull() & (first <= last))
              .select(*keep, F.explode(F.sequence(first, last)).alias(name)))
